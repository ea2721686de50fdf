"""Incrementally sync the published tables with a CSV landing directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from carbonpanel.audits.uploads import validate_csv_rows
from carbonpanel.operators.combine import stack
from carbonpanel.plans.combining import COMBINED
from carbonpanel.plans.processing import report_refused
from carbonpanel.plans.publishing import REJECTED_FILES, load_tables, name_years
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.ledger import Ledger
from carbonpanel.sinks.parquet import read_output, write_years
from carbonpanel.sources.csv_folder import NOT_CSV, read_csv_folders
from carbonpanel.sources.uploads import CsvFiles
from carbonpanel.storage import Storage
from carbonpanel.vocabulary import EMISSIONS, INDICATORS
from carbonpanel.workspace import output_folder

log = logging.getLogger(__name__)


def sync_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the published year partitions that have new or overwritten source files.

    ``raw_dir`` has one subdirectory per source. File sizes and modification times are compared with the manifest
    from the previous sync, and nothing is written if they match. Deleting a file does not trigger a rebuild.
    ``refused_files`` records why files were rejected, and ``faulty_lines`` lists rows loaded despite validation issues.

    Returns one row per file with its ``change`` type, whether it is ``loaded``, whether its year was ``rebuilt``,
    and that year's current totals: population or emissions (depending on the source) and the panel row count.
    """
    storage = Storage(spark)
    if storage.find(raw_dir) is None:
        raise FileNotFoundError(f"there is no folder {raw_dir}")
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "sync_raw_folder"), database
    )
    ledger = Ledger(
        spark,
        warehouse.folder("synced_files"),
        "sync_no int, name string, upload_id bigint",
    )
    last_sync_no = ledger.read().agg(F.max("sync_no")).first()[0] or 0
    previous_manifest_df = ledger.read().where(col("sync_no") == last_sync_no).dropna()
    current_files = read_csv_folders(
        spark, {entry.name: entry.path for entry in storage.children(raw_dir)}
    )
    files = _detect_changes(current_files, previous_manifest_df)

    changed_years = files.where("change IN ('new', 'replaced')").years()
    unmatched_df = (
        stack([files.catalogue, previous_manifest_df])
        .groupBy("upload_id")
        .count()
        .where("count = 1")
    )
    if changed_years or not unmatched_df.isEmpty():
        _rebuild_years(files, warehouse, changed_years)
        # Add a null sentinel row so the sync is recorded even if the directory is empty.
        manifest_df = stack(
            [files.catalogue.select("name", "upload_id"), spark.range(1).select()]
        )
        ledger.record(manifest_df.withColumn("sync_no", lit(last_sync_no + 1)))
    log.info("rebuilt the years %s", changed_years)
    return _report(files, warehouse, changed_years)


def _detect_changes(files: CsvFiles, previous_manifest_df: DataFrame) -> CsvFiles:
    known_df = previous_manifest_df.select("upload_id", lit(True).alias("is_known"))
    missing_df = previous_manifest_df.join(
        files.catalogue.select("upload_id"), "upload_id", "left_anti"
    )
    overwritten_df = missing_df.select(
        "name", lit(True).alias("is_overwritten")
    ).distinct()
    change_type_sql = f"""
        CASE WHEN problem = '{NOT_CSV}' THEN 'ignored'
             WHEN is_known THEN 'unchanged'
             WHEN is_overwritten THEN 'replaced'
             ELSE 'new'
        END"""
    joined_df = files.catalogue.join(known_df, "upload_id", "left").join(
        overwritten_df, "name", "left"
    )
    return files.catalogued(
        joined_df.withColumn("change", expr(change_type_sql)), files.lines
    )


def _rebuild_years(files: CsvFiles, warehouse: Warehouse, years: list[int]) -> None:
    if not years:
        report_refused(files.refused(), warehouse.folder(REJECTED_FILES))
        return
    name_years(warehouse, load_tables(files, warehouse, replace=years))
    validation_df = validate_csv_rows(files.accepted().of_years(years)).selectExpr(
        "path", "line", "reasons", "file_year AS year"
    )
    write_years(
        validation_df.where("size(reasons) > 0"),
        warehouse.folder("faulty_lines"),
        years,
    )


def _report(
    files: CsvFiles, warehouse: Warehouse, rebuilt_years: list[int]
) -> DataFrame:
    schemas = {
        INDICATORS: "sp_pop_totl double",
        EMISSIONS: "total double",
        COMBINED: "country string",
    }
    dataset_dfs = (
        read_output(files.spark, warehouse.folder(name), f"year int, {schemas[name]}")
        for name in schemas
    )
    yearly_totals_df = (
        stack(dataset_dfs)
        .groupBy("year")
        .agg(
            F.sum("sp_pop_totl").alias("population"),
            F.sum("total").alias("total"),
            count("country").alias("n_combined"),
        )
    )
    return (
        files.catalogue.withColumnRenamed("file_year", "year")
        .join(yearly_totals_df, "year", "left")
        .select(
            col("name").alias("path"),
            "change",
            "year",
            isnull("problem").alias("loaded"),
            coalesce(col("year").isin(rebuilt_years), lit(False)).alias("rebuilt"),
            expr(
                f"IF(problem IS NULL, IF(source = '{INDICATORS}', population, total), NULL) AS source_sum"
            ),
            expr(
                "IF(problem IS NULL, coalesce(n_combined, 0), NULL) AS n_combined_rows"
            ),
        )
    )
