"""Corpus table readers and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, octet_length, xxhash64

from carbonpanel.sources.tables import table_path
from carbonpanel.storage import literal_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(literal_path(table_path(data_dir, "documents")))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``doc_id`` in the ``labels`` table that is labelled high quality and not flagged as toxic."""
    labels_df = spark.read.parquet(literal_path(table_path(data_dir, "labels")))
    return labels_df.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def null_safe_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to which of them are null."""
    return xxhash64(*(isnull(column) for column in columns), *columns)


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether ``doc_id`` is unique and non-null across all rows."""
    return docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def document_key(docs: DataFrame) -> Column:
    """Return a non-null numeric key that two rows of ``docs`` share only if they have the same id and text.

    Uses ``doc_id`` itself when it is unique and non-null, since sequential ids compress well in a shuffle.
    """
    return (
        col("doc_id").cast("long")
        if has_unique_ids(docs)
        else null_safe_hash("doc_id", text_or_empty())
    )


def text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their task count."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
