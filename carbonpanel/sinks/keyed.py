"""A merge-on-read table that supports batch upserts on plain Parquet.

Each batch writes only its changed rows to a separate directory and becomes visible once its commit
marker exists. Commits are therefore atomic, and their cost scales with the batch size rather than
the table size. Readers select the latest row per key. A full snapshot is periodically written after
a batch, which bounds the number of directories that a reader merges.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from carbonpanel.operators.bounded import local_table
from carbonpanel.storage import Storage, literal_path

BATCHES_PER_SNAPSHOT = 24

# A batch can set this column to true to delete a key.
TOMBSTONE = "withdrawn"

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``root`` with ``keys`` as its primary key. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    keys: Sequence[str]
    schema: StructType

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "KeyedTable":
        """Open an existing table, reading its keys and schema from a commit marker."""
        storage = Storage(spark)
        commit_marker = storage.any_file(f"{root}/commits")
        if commit_marker is None:
            raise FileNotFoundError(f"no batch has taken effect in {root}")
        metadata = json.loads(storage.first_line(commit_marker.path))
        return cls(
            spark, root, metadata["keys"], StructType.fromJson(metadata["schema"])
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return max((batch_id for batch_id, _ in self._committed()), default=-1)

    def commit(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key, overwriting any partial output from a failed attempt."""
        active_commits = self._live()
        if active_commits and batch_id <= active_commits[-1][0]:
            raise ValueError(
                f"batch {batch_id} does not follow batch {active_commits[-1][0]} of {self.root}"
            )
        self._write(changes_df, batch_id, _CHANGES)
        if len(active_commits) + 1 >= BATCHES_PER_SNAPSHOT:
            self._write(self.read(), batch_id, _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        active_commits = self._live()
        df = self._scan(active_commits)
        if len(active_commits) > 1:
            latest_batch = F.max("batch").over(Window.partitionBy(*self.keys))
            df = df.withColumn("newest", latest_batch).where("batch = newest")
        return df.where(f"{TOMBSTONE} IS NOT TRUE").select(*self.schema.names)

    def read_unmerged(self) -> DataFrame:
        """Return the current rows plus some superseded versions, for callers that already group by key."""
        return self._scan(self._live()).select(*self.schema.names)

    def _scan(self, commits: Sequence[tuple[int, str]]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(TOMBSTONE, BooleanType()),
                StructField("batch", LongType()),
            ]
        )
        if not commits:
            return local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(
            *(literal_path(self._folder(*commit)) for commit in commits)
        )

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        df.write.mode("overwrite").parquet(self._folder(batch_id, kind))
        metadata = json.dumps(
            {"keys": list(self.keys), "schema": self.schema.jsonValue()}
        )
        Storage(self.spark).create(f"{self.root}/commits/{batch_id}.{kind}", metadata)

    def _folder(self, batch_id: int, kind: str) -> str:
        return f"{self.root}/data/batch={batch_id}/kind={kind}"

    def _committed(self) -> list[tuple[int, str]]:
        markers = (
            entry.name.split(".")
            for entry in Storage(self.spark).children(f"{self.root}/commits")
        )
        return sorted((int(batch_id), kind) for batch_id, kind in markers)

    def _live(self) -> list[tuple[int, str]]:
        """Return the commits from the latest snapshot onward, or all commits if there is no snapshot."""
        commits = self._committed()
        return commits[
            max(
                (i for i, (_, kind) in enumerate(commits) if kind == _SNAPSHOT),
                default=0,
            ) :
        ]
