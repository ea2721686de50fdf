"""Parquet sinks for full-table overwrites and year-partition overwrites."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_set,
    count,
    expr,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from carbonpanel.functions.literals import sql_list
from carbonpanel.functions.names import quoted
from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.clean import add_missing_measures
from carbonpanel.operators.years import Years, select_years, normalise_years
from carbonpanel.sources.parquet import read_year_partitions, list_partition_years
from carbonpanel.storage import Storage, literal_path
from carbonpanel.workspace import run_concurrently

log = logging.getLogger(__name__)

WRITERS_PER_PARTITION = 8


@dataclass(frozen=True)
class YearTable:
    """A Parquet table partitioned by year. ``years`` lists the partitions that were just written or opened."""

    spark: SparkSession
    root: str
    schema: StructType
    years: Sequence[int]
    column: str = "year"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        measures: Sequence[str],
        years: Years = None,
    ) -> "YearTable":
        """Open the existing partitions for ``years``. The schema includes ``measures`` even if no partitions exist."""
        schema = add_missing_measures(
            read_year_partitions(spark, root, years), measures
        ).schema
        return cls(spark, root, schema, list_partition_years(spark, root, years))

    @property
    def locations(self) -> dict[int, str]:
        """The partition path for each year in ``years``."""
        return {year: f"{self.root}/{self.column}={year}" for year in self.years}

    def read(self, years: Years = None) -> DataFrame:
        """Read the selected years, or all stored years by default."""
        return select_years(
            read_output(self.spark, self.root, self.schema), years, self.column
        )


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the given columns in schema order, returning an empty DataFrame if ``path`` does not exist."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if Storage(spark).find(path) is None:
        return local_table(spark, [], struct)
    return (
        spark.read.schema(struct)
        .parquet(literal_path(path))
        .select(*map(quoted, struct.names))
    )


def repartition_for_write(table: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition rows so that each output partition is written as a few large files.

    Salting spreads each output partition across several tasks. Adaptive query execution then splits
    large shuffle partitions further and coalesces small ones.
    """
    salt_column = "writer number"
    salted_df = table.withColumn(
        salt_column, spark_partition_id() % WRITERS_PER_PARTITION
    )
    return salted_df.hint("rebalance", *partition_columns, quoted(salt_column)).drop(
        salt_column
    )


def partition_overwrite_writer(
    table: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that dynamically overwrites the partitions present in ``table`` once all tasks finish."""
    return (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )


def write_table(table: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite ``path``, log the row count and return a DataFrame that reads the written data.

    ``single_file`` is for consumers that require one file. It writes in a single task, so use it only for small tables.
    """
    observation = Observation()
    output_df = table.coalesce(1) if single_file else table
    output_df.observe(observation, count("*").alias("rows")).write.mode(
        "overwrite"
    ).parquet(path)
    log.info("wrote %d rows to %s", observation.get["rows"], path)
    return read_output(table.sparkSession, path, table.schema)


def write_years(
    table: DataFrame,
    root: str,
    years: Years = None,
    *,
    column: str = "year",
    cluster_by: Sequence[str] = (),
    compact: bool = True,
) -> YearTable:
    """Overwrite selected year partitions, leaving the others unchanged.

    If ``years`` is given, exactly those partitions are overwritten: a year with no rows is truncated, and a row
    from any other year fails the write before anything is replaced. Otherwise, the years in ``table`` are overwritten.

    ``cluster_by`` sorts each year by those columns, so that files cover non-overlapping ranges.
    ``compact`` repartitions the rows into evenly sized files; disable it to avoid a shuffle if the input is
    already suitably partitioned. A large year partition is always written by multiple tasks.
    """
    spark = table.sparkSession
    expected_years = [] if years is None else normalise_years(years)
    if years is not None:
        table = _require_allowed_years(table, column, expected_years)
    sort_keys = [column, *map(asc_nulls_last, cluster_by)]
    if compact:
        table = (
            table.repartitionByRange(*sort_keys)
            if cluster_by
            else repartition_for_write(table, column)
        )

    observation = Observation()
    observed_df = table.observe(
        observation, collect_set(column).alias("years")
    ).sortWithinPartitions(*sort_keys)
    partition_overwrite_writer(observed_df, column).parquet(root)
    written_years = set(observation.get["years"])
    year_table = YearTable(
        spark, root, table.schema, sorted(written_years.union(expected_years)), column
    )
    clear_years(spark, root, set(expected_years) - written_years, table.schema, column)
    for year, partition_path in year_table.locations.items():
        log.info("wrote %d to %s", year, partition_path)
    return year_table


def clear_years(
    spark: SparkSession,
    root: str,
    years: Iterable[int],
    schema: StructType,
    column: str = "year",
) -> None:
    """Truncate the given year partitions by overwriting them with an empty DataFrame."""

    def truncate_partition(year: int) -> None:
        local_table(spark, [], schema).drop(column).write.mode("overwrite").parquet(
            f"{root}/{column}={year}"
        )

    run_concurrently(spark, (partial(truncate_partition, year) for year in years))


def _require_allowed_years(
    table: DataFrame, column: str, years: Sequence[int]
) -> DataFrame:
    is_allowed = f"{column} IN {sql_list(years)}"
    error_message = f"format_string('a row of {column} %s is outside the years being replaced', {column})"
    return table.withColumn(
        column, expr(f"IF({is_allowed}, {column}, raise_error({error_message}))")
    )
