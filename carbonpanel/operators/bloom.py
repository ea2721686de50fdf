"""Bloom filtering of a large table by another table's keys, to reduce the data shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# The filter is capped at this many 64-bit words regardless of the number of keys, so it is safe to broadcast.
FILTER_WORDS = 1 << 20

_WORD, _BITS = "filter word", "filter bits"


def maybe_among(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return all rows of ``df`` whose ``column`` value occurs in ``keys_df``, plus possible false positives.

    Uses a blocked Bloom filter in which each key sets three bits of one word. With three million keys,
    the false positive rate is about 0.5%.
    """
    bloom_filter = keys_df.groupBy(_word_index(column).alias(_WORD)).agg(
        bit_or(_bit_mask(column)).alias(_BITS)
    )
    probed = df.withColumn(_WORD, _word_index(column)).join(
        broadcast(bloom_filter), _WORD
    )
    return probed.where(
        col(_BITS).bitwiseAND(_bit_mask(column)) == _bit_mask(column)
    ).drop(_WORD, _BITS)


def _word_index(column: str) -> Column:
    return pmod(xxhash64(column), lit(FILTER_WORDS))


def _bit_mask(column: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({column}) >> {shift} & 63))"
            for shift in (40, 46, 52)
        )
    )
