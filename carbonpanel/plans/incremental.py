"""Incremental jobs that track progress in a ledger, so each run processes only pending work."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from carbonpanel.operators.bounded import collect_at_most, local_table
from carbonpanel.operators.years import MAX_YEARS, distinct_years
from carbonpanel.plans.combining import COMBINED
from carbonpanel.plans.processing import (
    EMISSION_METRICS,
    INDICATOR_METRICS,
    store_emissions,
    store_sources,
)
from carbonpanel.plans.publishing import write_combined_panel
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.ledger import Ledger
from carbonpanel.sinks.parquet import YearTable
from carbonpanel.sources.csv_folder import read_all_files, read_yearly_files
from carbonpanel.sources.uploads import CsvFiles
from carbonpanel.vocabulary import EMISSIONS, INDICATORS, KEYS
from carbonpanel.workspace import output_folder

log = logging.getLogger(__name__)

YEARS_PER_BATCH = 10


def backfill_remaining_years(
    files: CsvFiles,
    warehouse: Warehouse,
    run_no: int | None = None,
    years_per_step: int = YEARS_PER_BATCH,
) -> list[int]:
    """Build the combined panel for years that have both sources and are not marked complete in the ledger.

    Years are processed in batches, so an interruption loses at most one batch. A year is published
    only after it is recorded in the ledger, so a partially written partition is never visible and is
    overwritten by the next run. Rows are tagged with ``run_no``, which defaults to the ledger's highest
    run number plus one. Returns the years built by this run.
    """
    spark = files.spark
    root = warehouse.folder(COMBINED)
    ledger = Ledger(spark, warehouse.folder("finished_years"), "year int, run_no int")
    run_no_by_year = dict(collect_at_most(ledger.read(), MAX_YEARS, "finished years"))
    if run_no is None:
        run_no = max(run_no_by_year.values(), default=0) + 1
    source_years = (
        set(files.of_source(source).accepted().years())
        for source in (INDICATORS, EMISSIONS)
    )
    pending_years = sorted(set.intersection(*source_years) - run_no_by_year.keys())

    # The previous run may have been interrupted after recording a batch but before publishing it.
    completed_table = YearTable.open(
        spark, root, (*INDICATOR_METRICS, *EMISSION_METRICS), list(run_no_by_year)
    )
    output_schema = completed_table.read().withColumn("run_no", lit(run_no)).schema
    warehouse.publish(
        COMBINED,
        replace(completed_table, schema=output_schema),
        only_years=completed_table.years,
    )

    for start in range(0, len(pending_years), years_per_step):
        batch_years = pending_years[start : start + years_per_step]
        indicators, emissions = (
            table.read() for table in store_sources(files, warehouse.root, batch_years)
        )
        batch_table = write_combined_panel(
            indicators.withColumn("run_no", lit(run_no)), emissions, root, batch_years
        )
        ledger.record(
            local_table(spark, [(year, run_no) for year in batch_years], ledger.schema)
        )
        warehouse.publish(COMBINED, batch_table, only_years=batch_years)
    log.info("backfill run %d built the years %s", run_no, pending_years)
    return pending_years


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
    run_no: int | None = None,
    database: str | None = None,
) -> DataFrame:
    """Start or resume a backfill of the combined panel, and return the published table."""
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "resume_backfill"), database
    )
    backfill_remaining_years(
        read_yearly_files(spark, data_dir, years), warehouse, run_no
    )
    return warehouse.table(COMBINED)


def rebuild_changed_years(files: CsvFiles, output: str) -> list[int]:
    """Rebuild the processed emission partitions for years with uploads not yet in the ledger.

    Uploads are tracked by ID, so a re-upload to an existing path is detected. A year whose files no
    longer produce rows is cleared. Returns the rebuilt years; nothing is written if there are no new
    uploads.
    """
    ledger = Ledger(files.spark, f"{output}/processed_uploads", "upload_id bigint")
    # An upload supersedes the previous emission file at the same path, regardless of its own source.
    path_window = Window.partitionBy("path").orderBy("upload_id")
    uploads_df = files.catalogue.withColumn("replaced", lag("source").over(path_window))
    pending_df = uploads_df.where(f"'{EMISSIONS}' IN (source, replaced)").join(
        ledger.read(), "upload_id", "left_anti"
    )
    pending_df = pending_df.selectExpr("upload_id", "file_year AS year").where(
        "year IS NOT NULL"
    )
    years = distinct_years(pending_df)
    if years:
        store_emissions(files.current(), f"{output}/{EMISSIONS}", years)
        ledger.record(pending_df.select("upload_id"))
    log.info("rebuilt the emission years %s", years)
    return years


def refresh_reuploaded_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the processed emissions; ``refreshed`` flags the rebuilt years.

    In a folder of yearly files, a change in a file's size or modification time counts as a re-upload.
    """
    output = output_folder(spark, output, "refresh_reuploaded_years")
    rebuilt_years = rebuild_changed_years(read_all_files(spark, data_dir), output)
    emissions_df = YearTable.open(
        spark, f"{output}/{EMISSIONS}", EMISSION_METRICS
    ).read()
    return emissions_df.select(
        *KEYS, *EMISSION_METRICS, col("year").isin(rebuilt_years).alias("refreshed")
    )
