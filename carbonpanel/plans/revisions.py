"""Upsert batches of indicator observations into a table of current values."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    expr,
    max_by,
    zeroifnull,
)
from pyspark.sql.types import StructType

from carbonpanel.operators.combine import stack
from carbonpanel.sinks.keyed import KeyedTable
from carbonpanel.sinks.parquet import read_output
from carbonpanel.sources.feeds import filter_valid_observations
from carbonpanel.sources.tables import read_table
from carbonpanel.storage import Storage
from carbonpanel.vocabulary import FIGURE_KEYS
from carbonpanel.workspace import output_folder, scratch_folder

log = logging.getLogger(__name__)

_FIGURE_SCHEMA = "country string, year int, metric string, value double, seq bigint, fetched_at timestamp, n_writes int"

# Derive the date from epoch days so the quarter is independent of the session time zone.
_UTC_QUARTER_SQL = "trunc(date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))), 'quarter') AS quarter"

# Existing table rows have a null quarter and get a null outcome.
_OUTCOME_SQL = """
    CASE WHEN quarter IS NULL THEN NULL
         WHEN held_seq IS NULL THEN 'inserted'
         WHEN seq > held_seq THEN 'updated'
         ELSE 'ignored'
    END"""


class MergeCounts(NamedTuple):
    """The number of keys inserted, updated and ignored in one batch."""

    inserted: int
    updated: int
    ignored: int


def open_figure_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table holding the current row for each country, year and metric."""
    return KeyedTable(
        spark,
        f"{output}/indicator_figures",
        FIGURE_KEYS,
        StructType.fromDDL(_FIGURE_SCHEMA),
    )


def quarterly_offers(observations: DataFrame) -> DataFrame:
    """Return the valid observation with the highest ``seq`` for each key and UTC ``quarter`` of ``fetched_at``."""
    grouped = filter_valid_observations(observations).groupBy(
        expr(_UTC_QUARTER_SQL), *FIGURE_KEYS
    )
    return grouped.agg(
        *(max_by(name, "seq").alias(name) for name in ("value", "seq", "fetched_at"))
    )


def classify_upserts(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Add each incoming row's merge ``outcome`` and its key's ``n_writes``, assuming quarters are merged in order.

    Each row is compared with its key's highest ``seq`` across the existing rows and earlier quarters.
    This classifies all quarters in one pass and reads the table once regardless of backlog size. Each window
    partition has at most one incoming row per quarter and one existing row per batch since the last snapshot.
    """
    existing_df = table.read_unmerged().select(*FIGURE_KEYS, "seq", "n_writes")
    key_window = Window.partitionBy(*FIGURE_KEYS).orderBy(asc_nulls_first("quarter"))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A key's `seq` and `n_writes` increase with every write, so the stored maximums are the current values.
    existing_writes = zeroifnull(F.max("n_writes").over(cumulative_window))
    new_writes = count_if(col("outcome") != "ignored").over(cumulative_window)
    return (
        stack([incoming_df, existing_df])
        .withColumn("held_seq", F.max("seq").over(preceding_window))
        .withColumn("outcome", expr(_OUTCOME_SQL))
        .withColumn("n_writes", (existing_writes + new_writes).cast("int"))
        .where("quarter IS NOT NULL")
        .drop("held_seq")
    )


def merge_by_quarter(
    table: KeyedTable, observations: DataFrame
) -> dict[str, MergeCounts]:
    """Upsert the valid observations in one batch per quarter of ``fetched_at``, oldest first.

    A row is inserted if its key is new, or replaces an existing row with a lower ``seq``. Each batch
    is atomic and idempotent. Returns the merge counts for each batch, keyed by the first day of its
    quarter.
    """
    spark = observations.sparkSession
    classified_df = classify_upserts(table, quarterly_offers(observations))
    staging_dir = scratch_folder(spark, "quarterly_offers")
    classified_df.write.partitionBy("quarter").parquet(staging_dir)

    counts = {}
    for batch in Storage(spark).children(staging_dir):
        quarter = batch.name.removeprefix("quarter=")
        counts[quarter] = _commit_batch(
            table, read_output(spark, batch.path, classified_df.drop("quarter").schema)
        )
        log.info("merged the quarter from %s: %s", quarter, counts[quarter])
    return counts


def _commit_batch(table: KeyedTable, batch_df: DataFrame) -> MergeCounts:
    outcome, counts = col("outcome"), Observation()
    observed_df = batch_df.observe(
        counts, *(count_if(outcome == name).alias(name) for name in MergeCounts._fields)
    )
    table.commit(
        observed_df.where(outcome != "ignored").drop("outcome"), table.last_batch() + 1
    )
    return MergeCounts(**counts.get)


def upsert_indicator_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the observation feed into ``indicator_figures`` in quarterly batches, and return the table.

    ``n_writes`` counts the batches that inserted or updated each key.
    """
    table = open_figure_table(
        spark, output_folder(spark, output, "upsert_indicator_revisions")
    )
    merge_by_quarter(table, read_table(spark, data_dir, "indicator_obs"))
    return table.read()
