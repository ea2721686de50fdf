"""Readers for Parquet datasets whose schema evolves from year to year."""

import re
from collections import defaultdict
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.clean import coerce_measures, normalise_columns
from carbonpanel.operators.combine import stack
from carbonpanel.operators.years import Years, normalise_years
from carbonpanel.storage import Storage, literal_path
from carbonpanel.vocabulary import KEYS
from carbonpanel.workspace import run_concurrently

_KEY_SCHEMA = "country string, year int"


def list_partition_years(
    spark: SparkSession, root: str, years: Years = None, column: str = "year"
) -> list[int]:
    """List the selected years that have a partition directory, such as ``year=2020``, under ``root``."""
    matches = (
        re.fullmatch(f"{column}=(-?[0-9]+)", entry.name)
        for entry in Storage(spark).children(root)
    )
    existing_years = {int(match[1]) for match in matches if match}
    return sorted(
        existing_years
        if years is None
        else existing_years.intersection(normalise_years(years))
    )


def read_year_partitions(
    spark: SparkSession, root: str, years: Years = None, column: str = "year"
) -> DataFrame:
    """Read the selected year partitions, merging their schemas by column name.

    A partition is always written in full, so one file per partition is enough to infer its schema.
    """
    storage = Storage(spark)
    partition_paths = [
        f"{root}/{column}={year}"
        for year in list_partition_years(spark, root, years, column)
    ]
    sample_files = [
        literal_path(file.path)
        for file in map(storage.any_file, partition_paths)
        if file
    ]
    if not sample_files:
        return local_table(spark, [], _KEY_SCHEMA)
    schema = (
        spark.read.options(basePath=root, mergeSchema=True)
        .parquet(*sample_files)
        .schema
    )
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*map(literal_path, partition_paths))
    )


def find_data_sets(storage: Storage, root: str, pattern: str) -> list[str]:
    """Recursively find the files and directories under ``root`` whose name matches a glob pattern."""
    matches_pattern = partial(fnmatchcase, pat=pattern)
    return [
        entry.path
        for entry in storage.walk(root, matches_pattern).values()
        if matches_pattern(entry.name)
    ]


def stack_parquet(
    spark: SparkSession, root: str, pattern: str = "*data.parquet"
) -> DataFrame:
    """Union all matching datasets under ``root`` by normalised column name.

    A measure may be an integer in one year and a double in the next, which schema merging does not support.
    Instead, datasets with the same schema are read in one scan, and the scans are unioned with all numeric
    measures cast to double. Missing columns are filled with nulls. Returns an empty DataFrame if nothing matches.
    """

    def read_schema(path: str) -> StructType:
        return spark.read.parquet(path).schema

    def read_schema_group(schema: StructType, group_paths: list[str]) -> DataFrame:
        df = normalise_columns(spark.read.schema(schema).parquet(*group_paths))
        numeric_types = (
            "tinyint",
            "smallint",
            "int",
            "bigint",
            "float",
            "double",
            "decimal",
        )
        non_numeric_columns = [
            name
            for name, dtype in df.dtypes
            if dtype.split("(")[0] not in numeric_types
        ]
        typed_df = coerce_measures(df, keep=[*KEYS, *non_numeric_columns])
        return (
            typed_df.withColumn("year", typed_df["year"].cast("int"))
            if "year" in typed_df.columns
            else typed_df
        )

    paths = [
        literal_path(path) for path in find_data_sets(Storage(spark), root, pattern)
    ]
    if not paths:
        return local_table(spark, [], _KEY_SCHEMA)
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths, run_concurrently(spark, (partial(read_schema, path) for path in paths))
    ):
        paths_by_schema[schema].append(path)
    return stack(
        read_schema_group(schema, group_paths)
        for schema, group_paths in paths_by_schema.items()
    )
