"""A durable log of completed work, stored as an append-only Parquet table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.sinks.parquet import read_output


@dataclass(frozen=True)
class Ledger:
    """A log of completed work. Jobs write their data before recording entries, so interrupted work is reprocessed."""

    spark: SparkSession
    folder: str
    schema: str

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if none have been recorded."""
        return read_output(self.spark, self.folder, self.schema)

    def record(self, entries_df: DataFrame) -> None:
        """Append entries to the ledger."""
        entries_df.hint("rebalance").write.mode("append").parquet(self.folder)
