"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from carbonpanel.functions.names import quoted_col
from carbonpanel.operators.bounded import collect_if_small
from carbonpanel.workspace import shuffle_partitions

# A key is hot if it reaches both this row count and this fraction of an average task's input.
HOT_KEY_ROWS = 20_000
HOT_SHARE_OF_TASK = 0.5
MAX_HOT_KEYS = 1_000
MAX_SALTS = 1_024
SALT = "join salt"

# Expected number of sampled rows for a key at the HOT_KEY_ROWS threshold.
_HOT_KEY_SAMPLE_HITS = 50


def build_hot_key_condition(table: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``table``, or None if there are none.

    Hot keys are estimated from a small sample. This only affects which execution path a key's rows
    take; callers return exact results either way.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    key_hash = xxhash64(*keys)
    sampled = (
        table.select(*keys)
        .sample(fraction, seed=0)
        .select(key_hash.alias("fingerprint"))
    )
    # The rollup adds a grand total row with a null fingerprint.
    frequent_keys = (
        sampled.rollup("fingerprint")
        .count()
        .where(col("count") >= HOT_KEY_ROWS * fraction)
    )
    sample_counts = dict(frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    sampled_rows_per_task = sample_counts.pop(None, 0) / shuffle_partitions(
        table.sparkSession
    )
    hot_key_hashes = [
        key
        for key, count in sample_counts.items()
        if count >= HOT_SHARE_OF_TASK * sampled_rows_per_task
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def deterministic_salt(table: DataFrame) -> Column:
    """Build a salt by hashing each row with its input partition id.

    Unlike a random salt, it is stable across task retries. Unlike a plain row hash, it also spreads
    exact duplicates from different partitions. Double columns must come from a materialized table,
    because a recomputed floating-point sum can differ in its last bit.
    """
    hashable_columns = (
        quoted_col(name) for name, dtype in table.dtypes if "map<" not in dtype
    )
    return F.hash(spark_partition_id(), *hashable_columns)


def with_salt(
    left: DataFrame, right: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides, salting hot-key rows in ``left`` and replicating those in ``right`` per salt."""
    num_salts = min(MAX_SALTS, shuffle_partitions(left.sparkSession))
    salted = left.withColumn(
        SALT, when(is_hot, pmod(deterministic_salt(left), num_salts)).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    return salted, right.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` to distribute them across tasks."""
    salted, replicated = with_salt(left, right, is_hot)
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join of two large tables, salting any hot keys detected in ``left``.

    ``left`` should come directly from a materialized table, since its join keys are scanned twice.
    """
    is_hot = build_hot_key_condition(left, keys)
    return (
        left.join(right, list(keys), how)
        if is_hot is None
        else salted_join(left, right, keys, is_hot, how)
    )


def lookup_join(
    left: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup`` if it is small enough, otherwise fall back to :func:`skew_join`."""
    small_lookup = collect_if_small(lookup)
    if small_lookup is None:
        return skew_join(left, lookup, keys, how)
    return left.join(broadcast(small_lookup), list(keys), how)
