"""Reconciliation of emission totals across the three ingestion paths: API responses, CSV uploads and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide

from carbonpanel.operators.clean import with_country
from carbonpanel.operators.combine import stack
from carbonpanel.operators.measures import finite_sums
from carbonpanel.operators.pivot import AggregationRule
from carbonpanel.sources.responses import (
    emission_observations,
    parse_responses,
    read_responses,
)
from carbonpanel.sources.tables import read_table
from carbonpanel.sources.uploads import read_uploads
from carbonpanel.vocabulary import EMISSIONS, KEYS


def reconcile_emission_deliveries(
    spark: SparkSession, data_dir: str, limit: float = 0.25
) -> DataFrame:
    """Return the country-years whose total emissions differ between ingestion paths.

    Each path's total matches what its own jobs would publish. ``spread`` is the range of the totals
    divided by their largest absolute value; only rows where it exceeds ``limit`` are returned.
    """
    observations = emission_observations(
        parse_responses(read_responses(spark, data_dir))
    )
    files = read_uploads(spark, data_dir).current().accepted().of_source(EMISSIONS)
    source_dfs = [
        observations.where("metric = 'total'").select(*KEYS, "value", "seq"),
        files.typed_rows(["total"]).selectExpr(*KEYS, "total AS file_total"),
        read_table(spark, data_dir, "emission_rows").selectExpr(
            *KEYS, "total AS feed_total"
        ),
    ]
    totals = (
        with_country(stack(source_dfs))
        .groupBy(*KEYS)
        .agg(
            AggregationRule.FIRST.pick(lit(True)).alias("response_total"),
            *finite_sums(["file_total", "feed_total"])
        )
    )
    max_total, min_total = (
        func("response_total", "file_total", "feed_total") for func in (greatest, least)
    )
    spread = try_divide(
        max_total - min_total, greatest(F.abs(max_total), F.abs(min_total))
    )
    return totals.withColumn("spread", spread).where(col("spread") > limit)
