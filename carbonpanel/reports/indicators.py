"""Revision history and missing value imputation for indicator time series."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
)

from carbonpanel.operators.combine import stack
from carbonpanel.operators.measures import sum_measures
from carbonpanel.operators.ordering import PrefixScan
from carbonpanel.operators.skew import build_hot_key_condition
from carbonpanel.sources.feeds import Feeds, filter_valid_observations
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import FIGURE_KEYS, GINI, INDICATOR_CODES, KEYS, POVERTY_GAP


def build_version_history(observations_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of consecutive equal values, ordered by ``seq``.

    Most keys have few observations and use a regular window. Hot keys use a distributed
    prefix scan instead, after map-side deduplication of redelivered rows.
    """
    is_hot_key = build_hot_key_condition(observations_df, FIGURE_KEYS)
    non_skewed_df = (
        observations_df if is_hot_key is None else observations_df.where(~is_hot_key)
    )
    versions_df = _build_versions(
        non_skewed_df.repartition(*FIGURE_KEYS).distinct(), PrefixScan.by_window
    )
    if is_hot_key is None:
        return versions_df
    return versions_df.unionByName(
        _build_versions(
            observations_df.where(is_hot_key).distinct(), PrefixScan.by_slices
        )
    )


def _build_versions(
    observations_df: DataFrame, run_scan: Callable[[PrefixScan, DataFrame], DataFrame]
) -> DataFrame:
    counted_df = observations_df.withColumn("obs", lit(1))
    lagged_df = run_scan(
        PrefixScan(FIGURE_KEYS, ["seq"], sums=["obs"], previous=["value"]), counted_df
    )
    changes_df = lagged_df.where("NOT value <=> value_previous").withColumnRenamed(
        "obs", "starts"
    )
    versions_df = run_scan(
        PrefixScan(
            FIGURE_KEYS, ["seq"], sums=["starts"], following=["seq", "obs_before"]
        ),
        changes_df,
    )
    return versions_df.selectExpr(
        *FIGURE_KEYS,
        "int(starts_before + 1) AS version",
        "value",
        "seq AS from_seq",
        "seq_next AS to_seq",
        "fetched_at",
        "coalesce(obs_before_next, obs_all) - obs_before AS n_obs",
    )


def indicator_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each indicator value, with the ``seq`` range over which it was current."""
    return build_version_history(
        filter_valid_observations(read_table(spark, data_dir, "indicator_obs"))
    )


def indicator_revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the magnitude and direction of revisions per indicator and year, to help assess new releases.

    A revision is the latest value minus the first, as a percentage of the mean of their absolute values. Both
    reported averages exclude unrevised values. ``bias_score`` is the sign test z-score: an absolute value above
    about 2 indicates systematic bias in first releases.
    """
    revisions_df = (
        filter_valid_observations(read_table(spark, data_dir, "indicator_obs"))
        .groupBy(*FIGURE_KEYS)
        .agg(
            min_by("value", "seq").alias("earliest"),
            max_by("value", "seq").alias("latest"),
        )
        .withColumn(
            "revision",
            expr(
                "try_divide(200 * nullif(latest - earliest, 0), abs(latest) + abs(earliest))"
            ),
        )
    )
    return revisions_df.groupBy("metric", "year").agg(
        expr("count(*) AS n_figures"),
        expr("count_if(latest > earliest) AS n_raised"),
        expr("count_if(latest < earliest) AS n_lowered"),
        expr("avg(revision) AS mean_revision_percent"),
        expr("avg(abs(revision)) AS mean_size_percent"),
        expr("try_divide(sum(signum(revision)), sqrt(count(revision))) AS bias_score"),
    )


def fill_indicator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing years between the first and last observed years of each indicator series.

    ``gap_years`` is the gap length for an interpolated value, and 0 for an observed value.
    """
    observations_df = filter_valid_observations(
        read_table(spark, data_dir, "indicator_obs"), INDICATOR_CODES
    )
    latest_df = observations_df.groupBy(*FIGURE_KEYS).agg(
        max_by("value", "seq").alias("value")
    )
    series_window = Window.partitionBy("country", "metric").orderBy("year")
    segments_df = latest_df.withColumns(
        {
            "span": coalesce(lead("year").over(series_window) - col("year"), lit(1)),
            "next_value": lead("value").over(series_window),
        }
    )
    return segments_df.withColumn(
        "step", explode(expr("sequence(0, span - 1)"))
    ).selectExpr(
        "country",
        "metric",
        "year + step AS year",
        "IF(step = 0, value, value + (next_value - value) * step / span) AS value",
        "IF(step = 0, 0, span - 1) AS gap_years",
    )


def attach_latest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join yearly emissions to each country's most recent inequality and poverty values, regardless of age.

    Household surveys do not run every year. Survey and emission rows are unioned and sorted by year
    within each country, then the survey values are forward-filled, which avoids a range join.
    """
    feeds = Feeds.read(spark, data_dir).with_country()
    survey_codes = {"gini": GINI, "poverty_gap": POVERTY_GAP}
    emissions_df = sum_measures(feeds.emission_rows, ["total"]).withColumn(
        "is_emission_year", lit(True)
    )
    country_window = Window.partitionBy("country").orderBy(
        "year", asc_nulls_first("is_emission_year")
    )
    forward_fill_exprs = {}
    for name in survey_codes:
        forward_fill_exprs[name] = last(name, ignorenulls=True).over(country_window)
        forward_fill_exprs[f"{name}_year"] = F.max(
            expr(f"IF({name} IS NULL, NULL, year)")
        ).over(country_window)
    filled_df = stack([emissions_df, feeds.figures(survey_codes)]).withColumns(
        forward_fill_exprs
    )
    return filled_df.where("is_emission_year").select(
        *KEYS, "total", *forward_fill_exprs
    )
