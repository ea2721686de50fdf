"""Test helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from carbonpanel.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
EMISSION_HEADER = "country,co2,ch4,n2o,co2e_100yr,co2e_20yr,total,energy"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_data(scale: str) -> str:
    """Return the directory of the shared sample tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def add_rows(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named input table and create any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_schema = pa.schema(
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, schema.split(", "))
            )
            records = [
                dict(zip(arrow_schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema),
                table_dir / f"{len(os.listdir(table_dir))}.parquet",
            )
    return str(data_dir)


def response(
    seq, source, key, body, *, year=2020, status=200, run=1, at=BASE_TIMESTAMP
) -> tuple:
    return (seq, run, source, year, key, status, at, body)


def make_observation(seq, country, year, metric, value, at=BASE_TIMESTAMP) -> tuple:
    return (seq, country, year, metric, value, at)


def make_report(
    country, year, total, *, energy=None, co2=None, at=BASE_TIMESTAMP
) -> tuple:
    return (country, year, co2, None, None, None, None, total, energy, at)


def uploads(
    *files: tuple[str, str, str | None],
    first_id: int = 1,
    at: datetime = BASE_TIMESTAMP,
) -> dict[str, list]:
    """Build ``csv_uploads`` and ``csv_lines`` rows from ``(source, path, text)`` tuples in arrival order."""
    tables = {"csv_uploads": [], "csv_lines": []}
    for upload_id, (source, path, text) in enumerate(files, first_id):
        header, *lines = [None] if text is None else text.split("\n")
        tables["csv_uploads"].append((upload_id, source, path, at, header))
        tables["csv_lines"] += [
            (upload_id * 100_000 + index, upload_id, line)
            for index, line in enumerate(lines)
        ]
    return tables


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values, then by rounded floats, so floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        float_keys = [
            (value != value, float(f"{value:.9g}"))
            for value in row
            if isinstance(value, float)
        ]
        return exact_keys, [
            (is_nan, 0.0 if is_nan else value) for is_nan, value in float_keys
        ]

    return sorted(rows, key=sort_key)


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def list_file_mtimes(directory: Path, pattern: str = "*.parquet") -> dict[str, int]:
    """Map each data file under a directory to its modification time, to detect which files a job rewrote."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in directory.rglob(pattern)
        if file.is_file()
    }


def expected_rows(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert_close(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )


def assert_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
                a != a and b != b
            )
        return a == b

    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def csv_text(root: Path, name: str) -> str:
    """Return the concatenated contents of a CSV output's part files."""
    return "".join(
        part.read_text() for part in sorted((root / f"csv_file={name}").glob("part-*"))
    )


def plan_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the metric from each physical plan node that reports it. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    for node in nodes:
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
    return values
