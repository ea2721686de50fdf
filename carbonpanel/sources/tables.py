"""Schemas and readers for the input tables. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from carbonpanel.storage import Storage, literal_path
from carbonpanel.workspace import shuffle_partitions

SCHEMAS = {
    "api_responses": (
        "request_seq bigint, run_id bigint, source string, year int, request_key string, status int, "
        "fetched_at timestamp, body string"
    ),
    "csv_uploads": "upload_id bigint, source string, path string, uploaded_at timestamp, header string",
    "csv_lines": "line_id bigint, upload_id bigint, line string",
    "indicator_obs": "seq bigint, country string, year int, metric string, value double, fetched_at timestamp",
    "emission_rows": (
        "country string, year int, co2 double, ch4 double, n2o double, co2e_100yr double, "
        "co2e_20yr double, total double, energy double, fetched_at timestamp"
    ),
    "countries": "country string, country_name string, region string, income_level string",
}

# Splits a large backlog into micro-batches, so an interrupted stream does not have to reprocess all of it.
FILES_PER_BATCH = 2_000

# Number of consecutive rows kept together when a raw text table is repartitioned.
_ROWS_PER_BATCH = {"api_responses": 128, "csv_lines": 2_048}
# By default Spark does not split a file of up to this size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_TASKS_FOR_MIN_SPLIT = 16


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(table_path(data_dir, name))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table that is expensive to parse, repartitioning as needed to avoid stragglers.

    Spark splits files by compressed size, and repetitive text compresses so well that one split can
    hold a large share of the rows. Only skewed input or a single small file is repartitioned, in row blocks.
    """
    df = read_table(spark, data_dir, name)
    block_size = _ROWS_PER_BATCH[name]
    # With dynamic allocation, few cores may be available yet, so also consider the shuffle partition count.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    entry = Storage(spark).find(table_path(data_dir, name))
    if not entry.is_folder and entry.size <= _MIN_SPLIT_BYTES:
        num_partitions = min(num_partitions, _TASKS_FOR_MIN_SPLIT)
    else:
        # Counting rows reads only the Parquet footers.
        max_rows, total_rows = (
            df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        if not total_rows or max_rows <= max(
            2 * total_rows / num_partitions, 4 * block_size
        ):
            return df
        num_partitions = min(num_partitions, total_rows // block_size)
    return df.repartition(
        num_partitions,
        col("_metadata.file_path"),
        expr(f"_metadata.row_index DIV {block_size}"),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source with its declared schema."""
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    pattern = table_path(literal_path(data_dir), f"{{{name}}}")
    # By default Spark ignores files over a week older than the newest one. Raise maxFileAge to include late files.
    reader = spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)
