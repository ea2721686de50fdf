"""Track every ingested ``seq`` to deduplicate redelivered rows, however late they arrive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from carbonpanel.operators.bloom import maybe_among
from carbonpanel.sinks.parquet import write_table
from carbonpanel.storage import Storage, literal_path
from carbonpanel.streaming.runner import BATCH, append_batch

# Ranges of 2 ** RUN_BITS sequence numbers are bucketed round-robin, so a batch of new rows touches few buckets.
RUN_BITS = 24
N_BUCKETS = 256


@dataclass(frozen=True)
class SeqIndex:
    """A bucketed index of the ``seq`` values ingested before ``batch``, stored in ``folder`` with a high-water mark.

    Values above the high-water mark are new and need no lookup. For the rest, only the matching buckets are read and
    pruned with a Bloom filter of those values, so shuffle size scales with the batch rather than the full history.
    """

    spark: SparkSession
    folder: str
    batch: int

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per ``seq`` not seen in an earlier batch. Rows sharing a ``seq`` must be exact duplicates."""
        deduplicated_df = batch_df.distinct()
        high_water_mark = self._highest_before().first()[0] if self.batch else None
        if high_water_mark is None:
            return deduplicated_df
        spark = self.spark
        candidates_df = batch_df.where(col("seq") <= high_water_mark)
        bucket_names = {
            f"bucket={bucket}"
            for bucket, in candidates_df.select(_bucket()).distinct().collect()
        }
        bucket_paths = [
            literal_path(entry.path)
            for entry in Storage(spark).children(self._numbers)
            if entry.name in bucket_names
        ]
        if not bucket_paths:
            return deduplicated_df
        index_df = (
            spark.read.schema(f"seq bigint, {BATCH} int")
            .option("basePath", self._numbers)
            .parquet(*bucket_paths)
        )
        seen_df = maybe_among(
            index_df.where(col(BATCH) < self.batch).select("seq", BATCH),
            candidates_df,
            "seq",
        )
        # The optimizer would push an anti join below `distinct`, shuffling all duplicates of a row to one task.
        late_df = (
            candidates_df.distinct()
            .join(seen_df, "seq", "left")
            .where(col(BATCH).isNull())
            .drop(BATCH)
        )
        return deduplicated_df.where(col("seq") > high_water_mark).unionByName(late_df)

    def add(self, ingested_df: DataFrame) -> None:
        """Write this batch's ``seq`` values and the new high-water mark, overwriting any earlier attempt."""
        seq_df = ingested_df.select("seq")
        append_batch(
            seq_df.withColumn("bucket", _bucket()),
            self.batch,
            self._numbers,
            ["bucket"],
        )
        combined_df = seq_df.union(self._highest_before()) if self.batch else seq_df
        write_table(
            combined_df.agg(F.max("seq").alias("seq")),
            f"{self.folder}/highest/{self.batch}",
        )

    @property
    def _numbers(self) -> str:
        return f"{self.folder}/numbers"

    def _highest_before(self) -> DataFrame:
        return self.spark.read.schema("seq bigint").parquet(
            literal_path(f"{self.folder}/highest/{self.batch - 1}")
        )


def _bucket() -> Column:
    return pmod(shiftright("seq", RUN_BITS), lit(N_BUCKETS)).cast("int")
