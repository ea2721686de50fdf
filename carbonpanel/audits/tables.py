"""Key checks and column profiling for the processed and published tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carbonpanel.functions.literals import sql_string_literal
from carbonpanel.functions.names import quoted
from carbonpanel.operators.combine import stack
from carbonpanel.operators.measures import aggregate_into_rows
from carbonpanel.operators.quality import check_keys
from carbonpanel.plans.processing import sum_emissions
from carbonpanel.plans.publishing import DATASETS, load_tables
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.csv_folder import read_yearly_files
from carbonpanel.vocabulary import EMISSIONS, INDICATORS, MEASURES
from carbonpanel.workspace import output_folder


def check_tables(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Run key checks on each table and write the results to the warehouse. Failed checks do not raise."""
    results = (
        check_keys(df).select(lit(name).alias("dataset"), "*")
        for name, df in tables.items()
    )
    return write_table(stack(results), warehouse.folder("check_results"))


def check_published_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the three tables from the current uploads and count their missing and duplicate keys."""
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "check_published_tables"), database
    )
    load_tables(read_yearly_files(spark, data_dir), warehouse)
    return check_tables({name: warehouse.table(name) for name in DATASETS}, warehouse)


def profile_by_year(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, min, max and mean per year and measure."""
    profile_exprs = (
        f"""{sql_string_literal(measure)} AS measure, count(*) AS n_rows, count(*) - count({column}) AS n_null,
            min({column}) AS min_value, max({column}) AS max_value, avg({column}) AS mean_value"""
        for measure, column in zip(measures, map(quoted, measures))
    )
    return aggregate_into_rows(df, ["year"], profile_exprs)


def profile_processed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both processed tables, reporting each measure's completeness and value range per year.

    An indicator is included only for the years in which a file contains its column.
    """
    files = read_yearly_files(spark, data_dir).accepted()
    profiles = {
        EMISSIONS: profile_by_year(sum_emissions(files.of_source(EMISSIONS)), MEASURES)
    }
    indicator_files = files.of_source(INDICATORS)
    if measures := indicator_files.measure_columns():
        uploaded_columns = indicator_files.catalogue.selectExpr(
            "file_year AS year", "explode(columns) AS measure"
        )
        full_profile = profile_by_year(indicator_files.typed_rows(measures), measures)
        profiles[INDICATORS] = full_profile.join(
            uploaded_columns, ["year", "measure"], "left_semi"
        )
    return stack(
        profile.select(lit(name).alias("dataset"), "*")
        for name, profile in profiles.items()
    )
