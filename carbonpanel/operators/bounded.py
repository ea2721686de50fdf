"""Helpers for collecting DataFrames within size limits and creating small ones from local data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_ROWS = 20_000
SMALL_BYTES = 16 * 1024 * 1024

# Maximum number of yearly files whose names or headers a job processes. Row counts are not limited.
MAX_FILES = 100_000


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ValueError rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def collect_if_small(table: DataFrame) -> DataFrame | None:
    """Return a local copy of ``table`` if it is small enough to broadcast, otherwise None."""
    head = table.limit(SMALL_ROWS + 1).toArrow()
    if head.num_rows > SMALL_ROWS or head.nbytes > SMALL_BYTES:
        return None
    return table.sparkSession.createDataFrame(head, table.schema)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers needed by one created from a list."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
