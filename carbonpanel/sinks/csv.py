"""Write CSV files with per-file headers.

A logical file named ``emissions_2020.csv`` is stored as the partition directory ``csv_file=emissions_2020.csv``.
Each part file starts with the header, and reading the part files in name order preserves the row order.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, expr

from carbonpanel.operators.bounded import MAX_FILES, local_table
from carbonpanel.sinks.parquet import read_output, partition_overwrite_writer
from carbonpanel.workspace import run_concurrently, materialize, scratch_folder

log = logging.getLogger(__name__)

CSV_FILE = "csv_file"
# Up to this row count, sorting and writing a layout's files in a single task is faster than setting up a shuffle.
UNSHUFFLED_ROWS = 20_000

_LAYOUT_ID_SCHEMA = f"{CSV_FILE} string, layout int"

# Minimal quoting: fields are quoted only when needed, quotes are escaped by doubling and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvLayout(NamedTuple):
    """A file's column headers and the SQL expression that produces each column."""

    headings: tuple[str, ...]
    cells: tuple[str, ...]


class CsvWriteError(RuntimeError):
    """Raised when one or more files fail to write. All other files were written successfully."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"could not write {', '.join(sorted(failures))}")
        self.failures = failures


def write_csv_files(
    rows: DataFrame,
    root: str,
    layouts: CsvLayout | Mapping[str, CsvLayout],
    order_by: str,
) -> dict[str, int]:
    """Write each row to the file named in its ``CSV_FILE`` column and return the row count per file.

    ``layouts`` is a shared layout or a mapping of file name to layout. Files that receive rows are fully
    overwritten. Other files are unchanged, so empty input never deletes data. Files with the same layout are
    written together; on failure they are retried individually, so one failing file does not block the rest.
    """
    spark = rows.sparkSession
    if not layouts:
        return {}
    dfs_by_layout, row_counts = _group_by_layout(rows, layouts)
    files_by_layout = defaultdict(list)
    for name in sorted(row_counts):
        files_by_layout[
            layouts if isinstance(layouts, CsvLayout) else layouts[name]
        ].append(name)

    def write_layout(layout: CsvLayout) -> dict[str, Exception]:
        fits_single_task = (
            sum(row_counts[name] for name in files_by_layout[layout]) <= UNSHUFFLED_ROWS
        )
        layout_df = (
            dfs_by_layout[layout].coalesce(1)
            if fits_single_task
            else dfs_by_layout[layout]
        )
        return _write_isolating_failures(
            layout_df, root, layout, files_by_layout[layout], order_by
        )

    results = run_concurrently(
        spark, (partial(write_layout, layout) for layout in files_by_layout)
    )
    failures = {
        name: error
        for layout_failures in results
        for name, error in layout_failures.items()
    }
    for name in sorted(row_counts.keys() - failures.keys()):
        log.info("wrote %d rows to %s in %s", row_counts[name], name, root)
    if failures:
        raise CsvWriteError(failures) from next(iter(failures.values()))
    return row_counts


def _group_by_layout(
    rows: DataFrame, layouts: CsvLayout | Mapping[str, CsvLayout]
) -> tuple[dict[CsvLayout, DataFrame], dict[str, int]]:
    """Count rows per file and materialize them once, partitioned by layout so each write scans only its own rows."""
    spark = rows.sparkSession
    observation = Observation()
    # The top-k sketch is exact as long as the number of distinct file names is within its capacity.
    metrics = expr(
        f"approx_top_k({CSV_FILE}, {MAX_FILES}, {2 * MAX_FILES}) AS sizes"
    ), count("*").alias("rows")
    distinct_layouts = (
        [layouts]
        if isinstance(layouts, CsvLayout)
        else list(dict.fromkeys(layouts.values()))
    )
    if len(distinct_layouts) == 1:
        dfs_by_layout = {
            distinct_layouts[0]: materialize(rows.observe(observation, *metrics))
        }
    else:
        layout_ids = {layout: i for i, layout in enumerate(distinct_layouts)}
        staging_dir = scratch_folder(spark, "csv_rows")
        lookup_df = local_table(
            spark,
            ((name, layout_ids[layout]) for name, layout in layouts.items()),
            _LAYOUT_ID_SCHEMA,
        )
        rows.join(broadcast(lookup_df), CSV_FILE).observe(
            observation, *metrics
        ).write.partitionBy("layout").parquet(staging_dir)
        dfs_by_layout = {
            layout: read_output(spark, f"{staging_dir}/layout={i}", rows.schema)
            for layout, i in layout_ids.items()
        }
    row_counts = dict(observation.get["sizes"])
    if sum(row_counts.values()) != observation.get["rows"]:
        raise ValueError(f"found more than {MAX_FILES} files")
    return dfs_by_layout, row_counts


def _write_isolating_failures(
    rows: DataFrame,
    root: str,
    layout: CsvLayout,
    file_names: Sequence[str],
    order_by: str,
) -> dict[str, Exception]:
    try:
        _write(rows, root, layout, file_names, order_by)
    except (PySparkException, Py4JJavaError) as error:
        if len(file_names) == 1:
            return {file_names[0]: error}
        log.warning(
            "writing %d files together failed; trying them one by one", len(file_names)
        )
        retry_results = (
            _write_isolating_failures(rows, root, layout, [name], order_by)
            for name in file_names
        )
        return {
            name: error
            for failures in retry_results
            for name, error in failures.items()
        }
    return {}


def _write(
    rows: DataFrame,
    root: str,
    layout: CsvLayout,
    file_names: Sequence[str],
    order_by: str,
) -> None:
    sorted_df = rows.where(col(CSV_FILE).isin(list(file_names))).orderBy(
        CSV_FILE, order_by
    )
    # Append a space to any header that collides with the partition column name. Readers trim it.
    headers = (
        f"{header} " if header.lower() == CSV_FILE else header
        for header in layout.headings
    )
    output_df = sorted_df.selectExpr(CSV_FILE, *layout.cells).toDF(CSV_FILE, *headers)
    # Quote single-column output, or an empty value would be written as a blank line.
    is_single_column = len(layout.cells) == 1
    partition_overwrite_writer(output_df, CSV_FILE).csv(
        root, quoteAll=is_single_column, **_DIALECT
    )
