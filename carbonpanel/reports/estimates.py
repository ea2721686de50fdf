"""Approximate aggregations using sketches: mergeable, bounded-size summaries built per partition."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_sketch_agg,
    theta_union_agg,
)

from carbonpanel.operators.clean import coerce_measures
from carbonpanel.operators.combine import stack
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.feeds import Feeds, filter_valid_observations
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import MEASURES
from carbonpanel.workspace import output_folder

# 2^14 buckets or entries give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# This size keeps the quantile rank error below 0.07% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches are merged in a two-level tree aggregation, so no single task has to merge all partial sketches.
TASKS_PER_MERGE = 256


def _group_adjacent_partitions(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "branch", expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")
    ).groupBy(*keys, "branch")


def reporting_sketches(observations_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the reporting countries for each metric and year."""
    sketch_agg = hll_sketch_agg("country", DISTINCT_SKETCH_BITS).alias("sketch")
    partial_sketches_df = _group_adjacent_partitions(
        filter_valid_observations(observations_df), "metric", "year"
    ).agg(sketch_agg)
    return partial_sketches_df.groupBy("metric", "year").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_reporting_countries(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct countries over a cube of metric and year; null keys mark subtotals and the grand total."""
    return sketches_df.cube("metric", "year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_countries")
    )


def approx_reporting_countries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate how many countries report each indicator.

    Stores one sketch per metric and year, and computes the rollups from those sketches alone.
    """
    sketch_dir = f"{output_folder(spark, output, 'approx_reporting_countries')}/reporting_sketches"
    return estimate_reporting_countries(
        write_table(
            reporting_sketches(read_table(spark, data_dir, "indicator_obs")), sketch_dir
        )
    )


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of individual emission records per measure and year, for setting plausibility thresholds.

    Rows with a null year cover all years and are computed by merging the yearly KLL sketches.
    """
    emissions_df = coerce_measures(
        read_table(spark, data_dir, "emission_rows").select("year", *MEASURES)
    )
    sketch_aggs = (
        expr(f"kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE}) AS {name}")
        for name in MEASURES
    )
    merged_df = (
        _group_adjacent_partitions(emissions_df, "year")
        .agg(*sketch_aggs)
        .unpivot("year", list(MEASURES), "measure", "sketch")
        .groupingSets([["measure", "year"], ["measure"]], "measure", "year")
        .agg(expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"))
        .withColumn("n_values", expr("kll_sketch_get_n_double(sketch)"))
    )
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {rank}D) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return merged_df.where("n_values > 0").selectExpr(
        "measure", "year", "n_values", *quantiles
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct countries per year in each feed, their union and their intersection, without a join.

    Theta sketches support intersection, which avoids deriving the overlap by subtracting noisy estimates.
    """
    feeds = Feeds.read(spark, data_dir).with_country()
    sources = {"indicators": feeds.indicator_obs, "emissions": feeds.emission_rows}
    union_df = stack(
        df.select("year", col("country").alias(name)) for name, df in sources.items()
    )
    sketches_df = (
        _group_adjacent_partitions(union_df, "year")
        .agg(
            *(
                theta_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name)
                for name in sources
            )
        )
        .groupBy("year")
        .agg(
            *(
                theta_union_agg(name, DISTINCT_SKETCH_BITS).alias(name)
                for name in sources
            )
        )
    )
    return sketches_df.selectExpr(
        "year",
        "theta_sketch_estimate(indicators) AS n_indicators",
        "theta_sketch_estimate(emissions) AS n_emissions",
        f"theta_sketch_estimate(theta_union(indicators, emissions, {DISTINCT_SKETCH_BITS})) AS n_either",
        "least(theta_sketch_estimate(theta_intersection(indicators, emissions)), n_indicators, n_emissions) AS n_both",
    )
