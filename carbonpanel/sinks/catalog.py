"""Publish Parquet directories as external tables in the session catalog."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carbonpanel.functions.names import quoted
from carbonpanel.sinks.parquet import YearTable
from carbonpanel.storage import Storage
from carbonpanel.workspace import run_concurrently


@dataclass(frozen=True)
class Warehouse:
    """A root directory of datasets and the catalog database in which they are registered."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, database: str | None = None
    ) -> "Warehouse":
        """Return the warehouse at ``root``. The default database name is derived from a hash of ``root``."""
        root = root.rstrip("/")
        return cls(
            spark,
            root,
            database or f"carbonpanel_{hashlib.sha256(root.encode()).hexdigest()[:12]}",
        )

    def folder(self, dataset: str) -> str:
        """Return the dataset's storage path."""
        return f"{self.root}/{dataset}"

    def table_name(self, dataset: str) -> str:
        """Return the dataset's fully qualified table name."""
        return f"{quoted(self.database)}.{quoted(dataset)}"

    def table(self, dataset: str) -> DataFrame:
        """Read the dataset through the catalog."""
        return self.spark.table(self.table_name(dataset))

    def publish(
        self,
        dataset: str,
        year_table: YearTable,
        only_years: Sequence[int] | None = None,
    ) -> None:
        """Register an external table or update its catalog metadata. Data files are not modified.

        All year partitions in storage are registered, unless ``only_years`` specifies which ones to add.
        """
        table_name = self.table_name(dataset)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :folder",
            {"folder": Storage(self.spark).full_path(self.folder("_database"))},
        )
        if self.spark.catalog.tableExists(table_name):
            self._add_new_columns(table_name, year_table)
        else:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({year_table.schema.toNullable().toDDL()}) USING parquet "
                f"PARTITIONED BY ({year_table.column}) LOCATION :folder",
                {"folder": Storage(self.spark).full_path(year_table.root)},
            )
        if only_years is None:
            self.spark.catalog.recoverPartitions(table_name)
        elif only_years:
            partition_specs = " ".join(
                f"PARTITION ({year_table.column} = {year})" for year in only_years
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(table_name)

    def name_years(self, dataset: str, years: Sequence[int]) -> None:
        """Create or replace a view of a published table for each given year, such as ``combined_2025``."""
        statements = (
            f"CREATE OR REPLACE VIEW {self.table_name(f'{dataset}_{year}')} "
            f"AS SELECT * FROM {self.table_name(dataset)} WHERE year = {year}"
            for year in years
        )
        run_concurrently(
            self.spark, (partial(self.spark.sql, statement) for statement in statements)
        )

    def _add_new_columns(self, table_name: str, year_table: YearTable) -> None:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()[0]
        )
        storage = Storage(self.spark)
        if "location" not in metadata or storage.uri(
            metadata["location"]
        ) != storage.uri(year_table.root):
            raise ValueError(
                f"{table_name} already exists and is not the table in {year_table.root}"
            )
        existing_columns = {column["name"] for column in metadata["columns"]}
        if new_fields := [
            field
            for field in year_table.schema.toNullable()
            if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
