"""Publish the indicator, emission and combined tables to a warehouse, partitioned by year."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.combine import join_range_partitioned, stack
from carbonpanel.operators.years import Years, select_years, normalise_years
from carbonpanel.plans.combining import COMBINED, select_standard_columns
from carbonpanel.plans.processing import report_refused, store_sources
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.parquet import YearTable, write_years
from carbonpanel.sources.csv_folder import read_yearly_files
from carbonpanel.sources.uploads import CsvFiles
from carbonpanel.vocabulary import DEFAULT_YEAR, EMISSIONS, INDICATORS
from carbonpanel.workspace import run_concurrently, output_folder

DATASETS = (INDICATORS, EMISSIONS, COMBINED)
REJECTED_FILES = "refused_files"

_ACTION_SQL = """
    CASE WHEN has_indicators AND has_emissions THEN 'combine'
         WHEN has_indicators THEN 'indicators_only'
         WHEN has_emissions THEN 'emissions_only'
         ELSE 'no_data'
    END"""


def write_combined_panel(
    indicators: DataFrame, emissions: DataFrame, root: str, years: Sequence[int]
) -> YearTable:
    """Overwrite the combined panel's partitions for ``years``, clustered by country so lookups skip most files."""
    panel = join_range_partitioned(
        select_years(indicators, years),
        select_years(emissions, years),
        ["year", "country"],
    )
    return write_years(panel, root, years, cluster_by=["country"], compact=False)


def load_tables(
    files: CsvFiles, warehouse: Warehouse, replace: Years = None
) -> dict[str, YearTable]:
    """Process and join both sources, then register the three tables.

    By default, each source overwrites the years it has a file for, and the panel the years common to both.
    Years in ``replace`` are overwritten in all three tables, so a year without a file is cleared.
    """
    write_sources = partial(store_sources, files, warehouse.root, replace)
    write_rejects = partial(
        report_refused, files.refused(), warehouse.folder(REJECTED_FILES)
    )
    (indicators, emissions), _ = run_concurrently(
        files.spark, [write_sources, write_rejects]
    )
    shared_years = sorted(set(indicators.years) & set(emissions.years))
    combined = write_combined_panel(
        indicators.read(), emissions.read(), warehouse.folder(COMBINED), shared_years
    )
    tables = dict(zip(DATASETS, (indicators, emissions, combined)))
    run_concurrently(
        files.spark, (partial(warehouse.publish, *table) for table in tables.items())
    )
    return tables


def name_years(warehouse: Warehouse, tables: Mapping[str, YearTable]) -> None:
    """Create a view for each newly written year of each table."""
    for dataset, table in tables.items():
        warehouse.name_years(dataset, table.years)


def source_availability(files: CsvFiles, years: Sequence[int]) -> DataFrame:
    """Return one row per year showing which sources have an accepted file and the resulting ``action``."""
    years_df = local_table(files.spark, [(year,) for year in years], "year int")
    available_df = select_years(
        files.accepted().catalogue.selectExpr("file_year AS year", "source"), years
    )
    source_flags = (
        expr(f"bool_or(source <=> '{source}') AS has_{source}")
        for source in (INDICATORS, EMISSIONS)
    )
    return (
        stack([years_df, available_df])
        .groupBy("year")
        .agg(*source_flags)
        .withColumn("action", expr(_ACTION_SQL))
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Rebuild one year of the three published tables from the current uploads.

    Only that year's rows are read and only its partitions are overwritten, so reruns and retries after
    a failure are idempotent. Returns the full published panel.
    """
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "daily_refresh"), database
    )
    name_years(
        warehouse,
        load_tables(read_yearly_files(spark, data_dir, year), warehouse, replace=year),
    )
    return select_standard_columns(warehouse.table(COMBINED))


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Years = None,
    database: str | None = None,
) -> DataFrame:
    """Backfill multiple years in one run and return a per-year summary of the published tables.

    Each source is loaded for the years it has a file for, and the panel is built where both do. Other
    partitions are unchanged. ``years`` defaults to the range from the first to the last year with a file.
    """
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "historical_backfill"), database
    )
    files = read_yearly_files(spark, data_dir, years)
    if years is None:
        available_years = files.accepted().years()
        years = (
            range(available_years[0], available_years[-1] + 1)
            if available_years
            else []
        )
    years = normalise_years(years)
    name_years(warehouse, load_tables(files, warehouse))

    published_df = stack(
        [
            warehouse.table(INDICATORS).selectExpr("year", "1 AS n_indicator_rows"),
            warehouse.table(EMISSIONS).selectExpr("year", "1 AS n_emission_rows"),
            select_standard_columns(warehouse.table(COMBINED)).selectExpr(
                "year", "1 AS n_combined_rows", "total"
            ),
        ]
    )
    count_cols = ["n_indicator_rows", "n_emission_rows", "n_combined_rows"]
    by_year = select_years(published_df, years).groupBy("year")
    stats_df = by_year.agg(
        *(count(name).alias(name) for name in count_cols),
        F.sum("total").alias("combined_total"),
    )
    return (
        source_availability(files, years)
        .join(stats_df, "year", "left")
        .fillna(0, count_cols)
    )
