"""Data-quality checks on uploaded CSV files: file names, headers, cells, rows and re-uploads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    get,
    lag,
    lead,
    posexplode,
    size,
    when,
)

from carbonpanel.functions.cells import cell_at
from carbonpanel.functions.numbers import to_number
from carbonpanel.operators.clean import with_column_evaluated_once
from carbonpanel.operators.measures import sum_measures
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.csv_folder import read_all_files, read_yearly_files
from carbonpanel.sources.uploads import CsvFiles, column_index, read_uploads
from carbonpanel.vocabulary import EMISSIONS, KEYS
from carbonpanel.workspace import output_folder

# Relative tolerance for comparing totals, since floating-point sums depend on summation order.
SAME_TOTAL_TOLERANCE = 1e-9


def _is_invalid_number(cell: Column) -> Column:
    return (cell != "") & to_number(cell).isNull()


def audit_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's year, normalised column names, row count and rejection reason, if any."""
    files = read_all_files(spark, data_dir, for_parsing=False)
    row_counts = files.data_lines().groupBy("upload_id").count()
    return files.catalogue.join(row_counts, "upload_id", "left").selectExpr(
        "upload_id",
        "file_year",
        "is_current",
        "array_join(columns, ',') AS column_names",
        "coalesce(count, 0) AS n_rows",
        "problem",
    )


def audit_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, empty and invalid cells per file and measure, to show what numeric coercion discards.

    ``top_bad_text`` is the most frequent invalid value, which usually points to a format the parser should support.
    """
    files = read_yearly_files(spark, data_dir).readable()
    # Pad or truncate each row to the header width, so missing cells count as empty and extra cells are ignored.
    padded_cells = expr(
        "slice(concat(cells, array_repeat('', width - size(cells))), 1, width)"
    )
    rows = files.data_rows(size("columns").alias("width"))
    cells = rows.select("upload_id", posexplode(padded_cells).alias("place", "cell"))
    cell = col("cell")
    value_counts = cells.groupBy(
        "upload_id", "place", when(_is_invalid_number(cell), cell).alias("bad_text")
    ).agg(
        expr("count_if(cell != '') AS n_filled"),
        expr("count_if(coalesce(cell, '') = '') AS n_empty"),
    )
    column_stats = value_counts.groupBy("upload_id", "place").agg(
        expr("sum(n_filled) FILTER (WHERE bad_text IS NULL) AS n_numbers"),
        expr("sum(n_empty) AS n_empty"),
        expr("sum(n_filled) FILTER (WHERE bad_text IS NOT NULL) AS n_bad"),
        expr(
            "min(struct(-n_filled, bad_text)) FILTER (WHERE bad_text IS NOT NULL).bad_text AS top_bad_text"
        ),
    )
    measures = files.catalogue.selectExpr(
        "upload_id", "posexplode(columns) AS (place, measure)"
    )
    measure_stats = measures.where(~col("measure").isin(*KEYS)).join(
        column_stats, ["upload_id", "place"], "left"
    )
    return measure_stats.drop("place").fillna(0, ["n_numbers", "n_empty", "n_bad"])


def validate_csv_rows(files: CsvFiles) -> DataFrame:
    """Return every data row with its file's ``path`` and ``file_year``, and any validation errors in ``reasons``."""
    rows = files.data_rows(
        "path",
        "file_year",
        size("columns").alias("width"),
        column_index("country").alias("country_at"),
        column_index("year").alias("year_at"),
    )
    width = col("width")
    year_index = col("year_at")
    country_index = col("country_at")

    def is_invalid_measure(cell: Column, index: Column) -> Column:
        return (
            (index < width)
            & (index != country_index)
            & (index != year_index)
            & _is_invalid_number(cell)
        )

    error_conditions = {
        "too_few_cells": size("cells") < width,
        "too_many_cells": size("cells") > width,
        "no_country": cell_at("cells", country_index).isNull(),
        "wrong_year": (year_index >= 0)
        & ~to_number(get("cells", year_index)).eqNullSafe(col("file_year")),
        "bad_number": size(F.filter("cells", is_invalid_measure)) > 0,
    }
    reasons = array_compact(
        array(
            *(when(condition, reason) for reason, condition in error_conditions.items())
        )
    )
    return with_column_evaluated_once(rows, "reasons", reasons).select(
        *files.lines.columns, "path", "file_year", "reasons"
    )


def quarantine_csv_rows(
    files: CsvFiles, quarantine_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write invalid data rows to ``quarantine_dir``; return the valid (unchanged) and quarantined rows."""
    validated = validate_csv_rows(files).drop("file_year")
    quarantined = write_table(
        validated.where("size(reasons) > 0").hint("rebalance"), quarantine_dir
    )
    return (
        validated.where("size(reasons) = 0").select(*files.lines.columns),
        quarantined,
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines in the current files and return one row per line and reason."""
    quarantine_dir = (
        f"{output_folder(spark, output, 'quarantine_csv_lines')}/quarantined_lines"
    )
    _, quarantined = quarantine_csv_rows(
        read_yearly_files(spark, data_dir).readable(), quarantine_dir
    )
    return quarantined.selectExpr("line_id", "explode(reasons) AS reason", "upload_id")


def diff_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country totals added, removed or changed by each re-upload of an emission file.

    Each upload is aggregated once. Its totals serve as both the new values for that upload and the
    old values for the next upload with the same path.
    """
    path_window = Window.partitionBy("path").orderBy("upload_id")
    files = read_uploads(spark, data_dir).of_source(EMISSIONS).readable()
    files = files.with_details(
        earlier=lag("upload_id").over(path_window),
        later=lead("upload_id").over(path_window),
    )
    upload_cols = ["upload_id", "earlier", "later", "file_year"]
    rows = files.where("earlier IS NOT NULL OR later IS NOT NULL").data_rows(
        *upload_cols[1:],
        column_index("country").alias("country_at"),
        column_index("total").alias("total_at"),
    )
    amounts = rows.select(
        *upload_cols,
        cell_at("cells", "country_at").alias("country"),
        to_number(get("cells", "total_at")).alias("total"),
    )
    totals = sum_measures(amounts, ["total"], [*upload_cols, "country"]).where(
        "country IS NOT NULL"
    )
    old_and_new_totals = totals.selectExpr(
        "stack(2, IF(earlier IS NULL, NULL, upload_id), true, later, false) AS (upload_id, is_new)",
        "country",
        "file_year AS year",
        "total",
    )
    diffs = (
        old_and_new_totals.where("upload_id IS NOT NULL")
        .groupBy("upload_id", *KEYS)
        .agg(
            expr(
                "IF(bool_and(is_new), 'added', IF(bool_or(is_new), 'changed', 'removed')) AS change"
            ),
            expr("max(total) FILTER (WHERE NOT is_new) AS old_total"),
            expr("max(total) FILTER (WHERE is_new) AS new_total"),
        )
    )
    return diffs.where(
        f"""change != 'changed' OR (old_total IS NULL) != (new_total IS NULL)
            OR abs(new_total - old_total) > {SAME_TOTAL_TOLERANCE} * greatest(abs(old_total), abs(new_total))"""
    )
