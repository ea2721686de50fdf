"""Read yearly CSV files from storage directories, as input for the same jobs that process uploads."""

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    lit,
    regexp_extract,
    xxhash64,
)

from carbonpanel.functions.cells import split_cells
from carbonpanel.functions.names import FOUR_DIGITS
from carbonpanel.operators.bounded import MAX_FILES, collect_at_most, local_table
from carbonpanel.operators.clean import with_column_evaluated_once
from carbonpanel.operators.combine import stack
from carbonpanel.operators.years import Years
from carbonpanel.sources.tables import SCHEMAS, table_path
from carbonpanel.sources.uploads import CsvFiles, add_upload_metadata, read_uploads
from carbonpanel.storage import Entry, Storage, literal_path
from carbonpanel.vocabulary import EMISSIONS, INDICATORS

# Maps compressed file extensions to Spark codec names.
CODECS = {
    "bz2": "bzip2",
    "deflate": "deflate",
    "gz": "gzip",
    "lz4": "lz4",
    "snappy": "snappy",
}
CSV_EXTENSION_PATTERN = re.compile(
    rf"\.csv(?:\.({'|'.join(CODECS)}))?\Z", re.ASCII | re.IGNORECASE
)
NOT_CSV = "not_csv"

_FILE_CATALOGUE_SCHEMA = (
    "source string, name string, path string, uri string, is_folder boolean, is_csv boolean, "
    "version string, header string"
)
# Unicode noncharacters, which do not occur in text. With this delimiter the CSV reader returns whole lines
# while still skipping the header.
_NO_SEPARATOR = "\ufffe\uffff"


class StoredCsvFiles(CsvFiles):
    """CSV files in storage. Lines are read lazily, and only from the files that remain in the catalogue.

    The catalogue also includes each file's ``name``, relative to its source directory. ``upload_id`` identifies a
    file version: it changes with the file's size or modification time. ``line_id`` is always null.
    """

    def data_lines(self, *extra_columns: Column | str) -> DataFrame:
        non_empty_df = self.catalogue.where("header IS NOT NULL").selectExpr(
            "*", "greatest(size(columns), 1) AS n_cells"
        )
        files = set(
            collect_at_most(
                non_empty_df.select("path", "is_folder", "n_cells"),
                MAX_FILES,
                "yearly files",
            )
        )
        metadata_df = non_empty_df.select(
            _uri_path("uri"), "n_cells", "upload_id", *extra_columns
        )
        metadata_df = broadcast(metadata_df) if self.small else metadata_df
        scans = []
        if file_paths := sorted(
            literal_path(file.path) for file in files if not file.is_folder
        ):
            lines_df = self.spark.read.csv(
                file_paths, "line string", sep=_NO_SEPARATOR, quote="", header=True
            )
            lines_df = lines_df.select(_uri_path("_metadata.file_path"), "line").join(
                metadata_df, "location"
            )
            scans.append(
                with_column_evaluated_once(lines_df, "cells", split_cells(col("line")))
            )
        if multipart_dirs := sorted(file.path for file in files if file.is_folder):
            cells_df = scan_cells(
                self.spark,
                multipart_dirs,
                max(file.n_cells for file in files),
                multi_line=True,
            )
            parent_uri = expr(
                "left(file_uri, length(file_uri) - length(substring_index(file_uri, '/', -1)) - 1)"
            )
            cells_df = cells_df.select(_uri_path(parent_uri), "cells").join(
                metadata_df, "location"
            )
            cells_df = cells_df.withColumn("cells", F.slice("cells", 1, col("n_cells")))
            scans.append(cells_df.withColumn("line", array_join("cells", ",", "")))
        combined_df = (
            stack(scans) if scans else self.lines.join(metadata_df, "upload_id")
        )
        return combined_df.withColumn("line_id", lit(None).cast("bigint")).drop(
            "location", "n_cells"
        )


def read_all_files(
    spark: SparkSession, data_dir: str, for_parsing: bool = True
) -> CsvFiles:
    """Read all known versions of every yearly file.

    Uses the upload tables if they exist in ``data_dir``, and otherwise falls back to the ``indicators``
    and ``emissions`` subdirectories that an extraction writes.
    """
    storage = Storage(spark)
    if storage.find(table_path(data_dir, "csv_uploads")):
        return read_uploads(spark, data_dir, for_parsing)
    source_dirs = {source: f"{data_dir}/{source}" for source in (INDICATORS, EMISSIONS)}
    if not any(map(storage.find, source_dirs.values())):
        raise FileNotFoundError(
            f"{data_dir} has neither upload tables nor a folder of yearly files"
        )
    return read_csv_folders(spark, source_dirs)


def read_yearly_files(
    spark: SparkSession, data_dir: str, years: Years = None
) -> CsvFiles:
    """Read the current files for the selected years, plus those with no year in their name."""
    return read_all_files(spark, data_dir).current().of_years(years)


def read_csv_folders(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    years: Years = None,
    year_pattern: str = FOUR_DIGITS,
) -> StoredCsvFiles:
    """Recursively catalogue the files in each source directory. A source may also be the path of a single file.

    Names must end in ``.csv`` (case-insensitive) with an optional compression suffix, e.g. ``emissions_2021.CSV.gz``.
    Other files, such as backups or partial downloads, are listed with the problem ``not_csv`` and never opened.

    A directory with such a name is treated as one file whose part files share a header. Multiline fields are
    supported only in these part files, so that a single large file remains splittable across tasks.
    """
    storage, listing = Storage(spark), []
    for source, source_dir in source_dirs.items():
        for name, entry in storage.walk(
            source_dir, CSV_EXTENSION_PATTERN.search
        ).items():
            is_csv = bool(CSV_EXTENSION_PATTERN.search(name))
            metadata = (
                _read_file_metadata(storage, entry) if is_csv else (entry.version, None)
            )
            listing.append(
                (
                    source,
                    name,
                    entry.path,
                    storage.uri(entry.path),
                    entry.is_folder,
                    is_csv,
                    *metadata,
                )
            )
    uploads_df = local_table(spark, listing, _FILE_CATALOGUE_SCHEMA).withColumn(
        "upload_id", xxhash64("source", "name", "version")
    )
    problem_expr = f"""
        CASE WHEN NOT is_csv THEN '{NOT_CSV}'
             WHEN source NOT IN ('{INDICATORS}', '{EMISSIONS}') THEN 'unknown_source'
             ELSE problem
        END"""
    status_columns = {"problem": expr(problem_expr), "is_current": lit(True)}
    catalogue_df = add_upload_metadata(uploads_df, year_pattern).withColumns(
        status_columns
    )
    return StoredCsvFiles.catalogued(
        catalogue_df, local_table(spark, [], SCHEMAS["csv_lines"])
    ).of_years(years)


def scan_cells(
    spark: SparkSession,
    paths: Sequence[str],
    n_columns: int,
    multi_line: bool,
    partitions: Sequence[str] = (),
) -> DataFrame:
    """Read CSV data rows into a ``cells`` array, along with ``file_uri`` and the ``partitions`` columns.

    Spark's warning that the headers do not match the schema is expected: the caller maps cells to columns.
    """
    cell_columns = [f"cell_{i}" for i in range(n_columns)]
    df = spark.read.csv(
        [literal_path(path) for path in paths],
        schema=", ".join(f"{name} string" for name in (*cell_columns, *partitions)),
        header=True,
        escape='"',
        multiLine=multi_line,
    )
    return df.selectExpr(
        f"array({', '.join(cell_columns)}) AS cells",
        "_metadata.file_path AS file_uri",
        *partitions,
    )


def _read_file_metadata(storage: Storage, entry: Entry) -> tuple[str, str | None]:
    """Return a file's version hash and header line."""
    parts = [
        part
        for part in (storage.children(entry.path) if entry.is_folder else [entry])
        if not part.is_folder
    ]
    header = next((storage.first_line(part.path) for part in parts if part.size), None)
    return (
        hashlib.sha256(" ".join(part.version for part in parts).encode()).hexdigest(),
        header,
    )


def _uri_path(uri: Column | str) -> Column:
    """Strip the scheme and host from a URI, since file listings and scans format them differently."""
    return regexp_extract(uri, "^[^/]*(?://[^/]*)?(.*)", 1).alias("location")
