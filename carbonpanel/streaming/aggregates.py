"""Streaming aggregations that incrementally update output tables.

Every aggregation is independent of row order and micro-batch boundaries. Partial aggregation runs
before the shuffle, so a hot key reaches the state store once per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from carbonpanel.functions.numbers import is_finite
from carbonpanel.operators.clean import with_country
from carbonpanel.operators.combine import stack
from carbonpanel.operators.measures import finite_sums, with_energy_percent
from carbonpanel.operators.pivot import AggregationRule
from carbonpanel.sinks.keyed import TOMBSTONE
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, filter_valid_observations
from carbonpanel.sources.responses import is_retryable
from carbonpanel.streaming.runner import StreamRun
from carbonpanel.vocabulary import (
    FIGURE_KEYS,
    INCOME,
    INDICATOR_CODES,
    KEYS,
    MEASURES,
    POPULATION,
)


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a wide table of the latest indicator values. A late row never overwrites one with a higher ``seq``."""
    run = StreamRun.of(spark, data_dir, output, "latest_indicators", interval)
    observations_df = filter_valid_observations(
        run.read("indicator_obs"), INDICATOR_CODES
    )
    latest_df = observations_df.groupBy(*KEYS).agg(
        *AggregationRule.LAST.columns(INDICATOR_COLUMNS), F.max("seq").alias("last_seq")
    )
    return run.maintain(latest_df, KEYS)


def stream_emission_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the totals of the seven emission measures and the energy share per country and year."""
    run = StreamRun.of(spark, data_dir, output, "emission_totals", interval)
    totals_df = (
        run.read("emission_rows")
        .groupBy(*KEYS)
        .agg(count("*").alias("n_rows"), *finite_sums(MEASURES))
    )
    return run.maintain(with_energy_percent(totals_df), KEYS)


def stream_combined_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the combined panel, emitting a country-year once it has data from both feeds.

    The feeds are unioned and aggregated rather than joined. A stream-stream join without a watermark
    would keep every row in state, whereas the aggregation keeps one entry per country and year.
    """
    run = StreamRun.of(spark, data_dir, output, "combined_panel", interval)
    metrics_by_column = {"population": POPULATION, "gdp_per_head": INCOME}
    observations_df = filter_valid_observations(
        run.read("indicator_obs"), list(metrics_by_column.values())
    )
    emissions_df = (
        with_country(run.read("emission_rows"))
        .where(is_finite("total"))
        .select(*KEYS, "total")
    )
    panel_df = (
        stack([observations_df, emissions_df])
        .groupBy(*KEYS)
        .agg(
            *AggregationRule.LAST.columns(metrics_by_column),
            F.sum("total").alias("total")
        )
        .where("population IS NOT NULL AND total IS NOT NULL")
        .withColumn("tonnes_per_head", try_divide("total", "population"))
    )
    return run.maintain(panel_df, KEYS)


def stream_failure_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain request counts and failure rates per source and UTC hour. Response bodies are never read."""
    run = StreamRun.of(spark, data_dir, output, "failure_rates", interval)
    hour_start = expr(
        "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600)) AS hour_start"
    )
    counts_df = (
        run.read("api_responses")
        .groupBy("source", hour_start)
        .agg(
            count("*").alias("n_requests"),
            expr("count_if(NOT status <=> 200) AS n_failed"),
            count_if(is_retryable()).alias("n_retryable"),
        )
    )
    return run.maintain(
        counts_df.withColumn("failure_rate", expr("n_failed / n_requests")),
        ["source", "hour_start"],
    )


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    limit: float = 0.1,
) -> DataFrame:
    """Maintain alerts for data points whose relative change from first to latest value exceeds ``limit``.

    An alert is deleted when a later observation brings the change back within the threshold. Keys whose
    value never changed cannot have had an alert and are filtered out, so most rows cause no write.
    """
    run = StreamRun.of(spark, data_dir, output, "revision_alerts", interval)
    revision_stats_df = (
        filter_valid_observations(run.read("indicator_obs"))
        .groupBy(*FIGURE_KEYS)
        .agg(
            expr("min_by(value, seq) AS first_value"),
            expr("max_by(value, seq) AS latest_value"),
            expr("max(seq) AS latest_seq"),
            expr("min(value) < max(value) AS was_revised"),
        )
    )
    change = col("latest_value") - col("first_value")
    baseline = F.abs("first_value")
    revised_df = revision_stats_df.where("was_revised").drop("was_revised")
    alert_columns = {
        "change_ratio": try_divide(change, baseline),
        TOMBSTONE: F.abs(change) <= limit * baseline,
    }
    return run.maintain(revised_df.withColumns(alert_columns), FIGURE_KEYS)
