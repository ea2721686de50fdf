"""Pipeline steps that operate on warehouse tables written by a previous run.

Each step is idempotent and neither reads raw files nor modifies its inputs. If an input is
missing, the step fails before writing any output.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.audits.tables import check_tables
from carbonpanel.functions.names import quoted
from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.years import Years
from carbonpanel.plans.combining import COMBINED, select_standard_columns
from carbonpanel.plans.processing import EMISSION_METRICS, INDICATOR_METRICS
from carbonpanel.plans.publishing import DATASETS, write_combined_panel
from carbonpanel.plans.serving import materialise_model
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.parquet import YearTable, write_table
from carbonpanel.sources.parquet import list_partition_years
from carbonpanel.storage import Storage
from carbonpanel.vocabulary import DEFAULT_YEAR, EMISSIONS, INDICATORS, KEYS

# The default model: each country's latest population and emissions as of `:year`, with its row and year counts.
LATEST_FIGURES = "latest_figures"
LATEST_FIGURES_MODEL = """
    WITH yearly AS (
        SELECT country, year AS panel_year, count(*) AS n, max(sp_pop_totl) AS people, max(total) AS tonnes
        FROM IDENTIFIER(:panel) WHERE year <= :year GROUP BY country, year
    )
    SELECT country, :year AS year, sum(n) AS n_rows, int(count(*)) AS n_years, max(panel_year) AS latest_year,
           max_by(people, panel_year) AS population, max_by(tonnes, panel_year) AS total,
           try_divide(total, population) AS tonnes_per_head
    FROM yearly GROUP BY country
"""

_METRICS_BY_DATASET = {
    INDICATORS: INDICATOR_METRICS,
    EMISSIONS: EMISSION_METRICS,
    COMBINED: INDICATOR_METRICS + EMISSION_METRICS,
}


def open_dataset(warehouse: Warehouse, dataset: str, years: Years = None) -> YearTable:
    """Open a dataset by path, so it does not need to be registered in this session's catalog."""
    dataset_dir = warehouse.folder(dataset)
    if Storage(warehouse.spark).find(dataset_dir) is None:
        raise FileNotFoundError(
            f"there is no stored table {dataset} in {warehouse.root}"
        )
    return YearTable.open(
        warehouse.spark, dataset_dir, _METRICS_BY_DATASET.get(dataset, ()), years
    )


def combine_stored_tables(
    spark: SparkSession,
    warehouse_dir: str,
    years: Years = None,
    database: str | None = None,
) -> DataFrame:
    """Join the stored indicators and emissions for ``years`` (all by default) and publish the panel."""
    warehouse = Warehouse.at(spark, warehouse_dir, database)
    indicators, emissions = (
        open_dataset(warehouse, source, years) for source in (INDICATORS, EMISSIONS)
    )
    panel_dir = warehouse.folder(COMBINED)
    years_to_overwrite = sorted(
        set(indicators.years) & set(emissions.years)
        | set(list_partition_years(spark, panel_dir, years))
    )
    warehouse.publish(
        COMBINED,
        write_combined_panel(
            indicators.read(), emissions.read(), panel_dir, years_to_overwrite
        ),
    )
    return warehouse.table(COMBINED)


def run_stored_model(
    spark: SparkSession,
    warehouse_dir: str,
    name: str = LATEST_FIGURES,
    sql: str = LATEST_FIGURES_MODEL,
    year: int = DEFAULT_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Run a SQL model on the stored panel, then overwrite and return the ``year`` partition of dataset ``name``.

    The model reads ``IDENTIFIER(:panel)`` and returns rows for ``:year``. Standard metrics are exposed under their
    canonical column names, even if the stored columns required a suffix.
    """
    if not name.isidentifier() or name.lower() in DATASETS:
        raise ValueError(f"a model needs a plain name other than {', '.join(DATASETS)}")
    warehouse = Warehouse.at(spark, warehouse_dir, database)
    view_name = f"panel_{uuid.uuid4().hex}"
    panel_df = open_dataset(warehouse, COMBINED).read()
    extra_columns = (
        quoted(column)
        for column in panel_df.columns
        if column not in (*KEYS, *_METRICS_BY_DATASET[COMBINED])
    )
    select_standard_columns(panel_df, *extra_columns).createTempView(view_name)
    try:
        return materialise_model(warehouse, view_name, name, sql, year)
    finally:
        spark.catalog.dropTempView(view_name)


def check_stored_tables(
    spark: SparkSession, warehouse_dir: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Count missing and duplicate keys in stored tables or model results, and write to ``check_results``."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return check_tables(
        {dataset: open_dataset(warehouse, dataset).read() for dataset in datasets},
        warehouse,
    )


def describe_stored_tables(
    spark: SparkSession, warehouse_dir: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Write the column names and data types of stored tables or model results to ``table_columns``."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    column_metadata = [
        (
            dataset,
            position,
            field.name,
            field.dataType.simpleString(),
            field.name in KEYS,
        )
        for dataset in datasets
        for position, field in enumerate(open_dataset(warehouse, dataset).schema, 1)
    ]
    schema = "dataset string, position int, column_name string, data_type string, is_key boolean"
    return write_table(
        local_table(spark, column_metadata, schema),
        warehouse.folder("table_columns"),
        single_file=True,
    )
