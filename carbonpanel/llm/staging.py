"""Stage intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, struct

from carbonpanel.operators.skew import skew_join
from carbonpanel.storage import Storage, literal_path
from carbonpanel.workspace import scratch_folder

BROADCAST_BYTES = 32 * 1024 * 1024

_STAGING_CONF = {
    # Delete shuffle files when the query finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: both the JVM and the Python worker buffer them off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}
# Small row groups limit per-task buffering when rows contain long texts or arrays.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
}


@dataclass(frozen=True)
class StagedTable:
    """A table written by :func:`stage`, with the row count and metrics observed during the write."""

    table: DataFrame
    rows: int
    metrics: Mapping[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the folder created by :func:`stage`. The table must not be read afterwards."""
        _ScratchStorage(self.table.sparkSession).remove(self._folder)


def stage(table: DataFrame, purpose: str, **metrics: Column) -> StagedTable:
    """Materialize ``table`` in a new folder, collecting its row count and aggregate ``metrics`` in the same pass."""
    spark = table.sparkSession
    folder = scratch_folder(spark, purpose)
    observation = Observation()
    observed_df = table.observe(
        observation,
        count("*").alias("rows"),
        *(value.alias(name) for name, value in metrics.items())
    )
    with _temporary_conf_defaults(spark, _STAGING_CONF):
        observed_df.write.options(**_WRITER_OPTIONS).parquet(folder)
    metric_values = observation.get
    return StagedTable(
        spark.read.schema(table.schema).parquet(literal_path(folder)),
        metric_values["rows"],
        metric_values,
        folder,
    )


def is_broadcastable(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes``, an upper bound on the size of ``table``, is within the threshold."""
    return broadcast(table) if is_broadcastable(size_bytes) else table


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of at most ``size_bytes``, broadcasting it if small enough and salting hot keys otherwise."""
    if is_broadcastable(size_bytes):
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how)


def anti_join_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the ``docs`` rows whose ``key`` is not in ``excluded_keys`` (one numeric column), without sorting texts."""
    keys = stage(excluded_keys.toDF("unwanted"), "unwanted_keys")
    hinted_keys = (
        broadcast(keys.table)
        if is_broadcastable(32 * keys.rows)
        else keys.table.distinct().hint("shuffle_hash")
    )
    keyed_docs = docs.select(struct("*").alias("row"), key.alias("key"))
    return keyed_docs.join(
        hinted_keys, col("key") == col("unwanted"), "left_anti"
    ).select("row.*")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the config values that are not already set on the session."""
    applied = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    for key, value in applied.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)


class _ScratchStorage(Storage):
    def remove(self, folder: str) -> None:
        fs, path = self._locate(folder)
        fs.delete(path, True)
