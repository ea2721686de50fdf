"""Land uploaded files in the raw zone as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from carbonpanel.functions.cells import cell_at
from carbonpanel.functions.names import safe_file_name
from carbonpanel.operators.bounded import MAX_FILES, collect_at_most, local_table
from carbonpanel.operators.skew import lookup_join
from carbonpanel.sinks.csv import CSV_FILE, CsvLayout, write_csv_files
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.csv_folder import scan_cells
from carbonpanel.sources.uploads import CsvFiles, column_index, read_uploads
from carbonpanel.workspace import run_concurrently, output_folder


def land_uploads(files: CsvFiles, output: str) -> CsvFiles:
    """Write the latest readable, non-empty upload for each path, and return those uploads.

    This is equivalent to applying all uploads in order, but avoids writing the superseded ones.
    Unreadable and empty uploads are skipped and listed in ``skipped_uploads``.
    """
    non_empty_df = (
        files.readable()
        .data_lines()
        .select("upload_id")
        .distinct()
        .withColumn("has_rows", lit(True))
    )
    latest_non_empty_id = F.max(expr("IF(has_rows, upload_id, NULL)")).over(
        Window.partitionBy("path")
    )
    derived_cols = {
        "kept_id": latest_non_empty_id,
        CSV_FILE: safe_file_name(col("path")),
    }
    catalogue = files.catalogue.join(non_empty_df, "upload_id", "left").withColumns(
        derived_cols
    )
    files = CsvFiles.catalogued(catalogue, files.lines)
    latest_uploads = files.where("upload_id = kept_id")
    skipped_df = files.catalogue.where("has_rows IS NULL").selectExpr(
        "upload_id", "path", "IF(readable, 'no_rows', problem) AS reason"
    )

    layouts = {
        name: CsvLayout(
            tuple(headers),
            tuple(f"get(cells, {index})" for index in range(len(headers))),
        )
        for name, headers in collect_at_most(
            latest_uploads.catalogue.select(CSV_FILE, "headings"), MAX_FILES, "files"
        )
    }
    output_df = latest_uploads.data_rows(CSV_FILE).select(CSV_FILE, "line_id", "cells")
    run_concurrently(
        files.spark,
        [
            partial(
                write_csv_files, output_df, f"{output}/uploads", layouts, "line_id"
            ),
            partial(
                write_table, skipped_df.hint("rebalance"), f"{output}/skipped_uploads"
            ),
        ],
    )
    return latest_uploads


def reload_skipping_empty_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all uploads into the raw zone, skipping empty files so they never overwrite existing data.

    Returns the written files' row counts by path and country, with the ID of the retained upload.
    """
    output = output_folder(spark, output, "reload_skipping_empty_files")
    uploads_df = land_uploads(read_uploads(spark, data_dir), output).catalogue.select(
        CSV_FILE,
        "path",
        "upload_id",
        col("file_year").alias("year"),
        column_index("country").alias("country_at"),
    )
    max_country_index = uploads_df.agg(F.max("country_at")).first()[0]
    if max_country_index is None:
        return local_table(
            spark,
            [],
            "path string, country string, upload_id bigint, year int, n_rows bigint",
        )
    cells_df = scan_cells(
        spark,
        [f"{output}/uploads"],
        max_country_index + 1,
        multi_line=True,
        partitions=[CSV_FILE],
    )
    joined_df = lookup_join(cells_df.select(CSV_FILE, "cells"), uploads_df, [CSV_FILE])
    country = cell_at("cells", "country_at").alias("country")
    return joined_df.groupBy("path", country, "upload_id", "year").agg(
        count("*").alias("n_rows")
    )
