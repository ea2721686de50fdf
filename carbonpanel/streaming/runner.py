"""Run streaming queries with idempotent sinks, so a restart neither loses nor duplicates rows.

Spark replays a micro-batch if the query stopped before committing it. Every sink therefore keys
its writes by batch ID, so a retry overwrites the previous attempt.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carbonpanel.sinks.keyed import TOMBSTONE, KeyedTable
from carbonpanel.sinks.parquet import repartition_for_write, partition_overwrite_writer
from carbonpanel.sources.tables import stream_table
from carbonpanel.workspace import output_folder

BATCH = "batch"

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup on every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job, with its tables and checkpoint stored under ``folder``.

    Without an ``interval``, the run processes all available data and stops; the next run with the same
    ``folder`` resumes from the checkpoint. With a trigger interval such as ``"5 minutes"``, it keeps running.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    interval: str | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        job_name: str,
        interval: str | None,
    ) -> "StreamRun":
        """Create a run in a subdirectory named ``job_name``, so multiple jobs can share an ``output``."""
        return cls(
            spark,
            data_dir,
            f"{output_folder(spark, output, job_name)}/{job_name}",
            interval,
        )

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, table_name)

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the query, calling ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _STREAM_START_LOCK, _use_rocksdb_state_store(self.spark):
            query = writer.foreachBatch(process_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into a keyed table and return its contents.

        No watermark is set because late data must never be dropped. The state holds one entry per key.
        """
        table = KeyedTable(
            self.spark,
            f"{self.folder}/table",
            keys,
            aggregated_df.drop(TOMBSTONE).schema.toNullable(),
        )

        def upsert(changes_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch():
                table.commit(changes_df, batch_id)
            else:
                # This batch is already committed to the table, but must still be evaluated to update the state store.
                changes_df.write.format("noop").mode("overwrite").save()

        self.each_batch(aggregated_df, upsert)
        return table.read()


def append_batch(
    rows: DataFrame, batch: int, folder: str, partitions: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table partitioned by ``partitions`` and then by batch ID."""
    batch_df = repartition_for_write(rows, *partitions).withColumn(BATCH, lit(batch))
    partition_overwrite_writer(batch_df, *partitions, BATCH).parquet(folder)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session configures otherwise.

    State grows with the number of keys, and Spark's default store keeps all of it on the heap. A query
    copies the configuration when it starts, so the session's settings can be restored immediately.
    """
    defaults = {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
