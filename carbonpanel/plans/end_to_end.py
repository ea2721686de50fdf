"""End-to-end pipeline from saved responses to the published and validated panel.

Each stage reads only the previous stage's persisted output, so a run can resume from the stage that failed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.functions.names import ANY_INTEGER
from carbonpanel.operators.quality import require_valid_keys
from carbonpanel.operators.years import Years, select_years, year_range
from carbonpanel.plans.combining import COMBINED
from carbonpanel.plans.extraction import ExtractionSpec, extract
from carbonpanel.plans.processing import (
    EMISSION_METRICS,
    INDICATOR_METRICS,
    store_sources,
)
from carbonpanel.plans.publishing import write_combined_panel
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.parquet import YearTable
from carbonpanel.sources.csv_folder import read_csv_folders
from carbonpanel.sources.feeds import INDICATOR_COLUMNS
from carbonpanel.sources.responses import read_responses
from carbonpanel.vocabulary import (
    EMISSIONS,
    INDICATOR_CODES,
    INDICATORS,
    KEYS,
    MEASURES,
)
from carbonpanel.workspace import run_concurrently, output_folder

STAGES = ("extract", "process", "publish")
RAW = "raw"

_METRICS_BY_DATASET = {INDICATORS: INDICATOR_METRICS, EMISSIONS: EMISSION_METRICS}


def extract_stage(responses: DataFrame, warehouse: Warehouse, years: Years) -> None:
    """Stage raw yearly files, always with all seven codes or measures so that no file is rejected downstream."""
    specs = (
        ExtractionSpec(INDICATORS, columns=INDICATOR_CODES),
        ExtractionSpec(EMISSIONS, columns=MEASURES),
    )
    raw_dir = warehouse.folder(RAW)
    run_concurrently(
        warehouse.spark,
        (partial(extract, responses, spec, raw_dir, years) for spec in specs),
    )


def process_stage(warehouse: Warehouse, years: Years) -> None:
    """Convert the staged files to Parquet, partitioned by year."""
    source_dirs = {
        source: warehouse.folder(f"{RAW}/{source}") for source in _METRICS_BY_DATASET
    }
    store_sources(
        read_csv_folders(warehouse.spark, source_dirs, years, ANY_INTEGER),
        warehouse.root,
    )


def publish_stage(warehouse: Warehouse, years: Years) -> None:
    """Register both processed tables in the catalog, join them, then register the panel and validate its keys."""

    def register_table(source: str) -> YearTable:
        table = YearTable.open(
            warehouse.spark,
            warehouse.folder(source),
            _METRICS_BY_DATASET[source],
            years,
        )
        warehouse.publish(source, table)
        return table

    indicators, emissions = run_concurrently(
        warehouse.spark,
        (partial(register_table, source) for source in _METRICS_BY_DATASET),
    )
    shared_years = sorted(set(indicators.years) & set(emissions.years))
    combined = write_combined_panel(
        indicators.read(), emissions.read(), warehouse.folder(COMBINED), shared_years
    )
    warehouse.publish(COMBINED, combined)
    require_valid_keys(
        select_years(warehouse.table(COMBINED), years), "the combined panel"
    )


def responses_to_published_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    start_at: str = STAGES[0],
    database: str | None = None,
) -> DataFrame:
    """Extract, process, publish and validate a range of years, and return the published panel.

    Keeps the first reported value per country, year and metric. Stages before ``start_at`` are skipped.
    """
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    remaining_stages = STAGES[STAGES.index(start_at) :]
    warehouse = Warehouse.at(
        spark,
        output_folder(spark, output_dir, "responses_to_published_panel"),
        database,
    )
    years = year_range(first_year, last_year)
    if "extract" in remaining_stages:
        extract_stage(read_responses(spark, data_dir), warehouse, years)
    if "process" in remaining_stages:
        process_stage(warehouse, years)
    publish_stage(warehouse, years)
    return warehouse.table(COMBINED).select(
        *KEYS, *INDICATOR_COLUMNS, *EMISSION_METRICS
    )
