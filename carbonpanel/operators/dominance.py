"""Two-dimensional dominance queries: the minimum value among dominating rows, without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, least, lit

from carbonpanel.operators.ordering import PrefixScan, add_row_numbers


def with_min_dominating_value(
    points: DataFrame, group_by: Sequence[str], x: str, y: str, value: str
) -> DataFrame:
    """Add ``least``, the minimum ``value`` over rows in the group whose ``x`` and ``y`` are both >= the current row's.

    The current row is included. Values must be unique within a group, and all of these columns must be non-null.

    Rows are numbered by descending ``x``, so a row's dominating rows all precede it. That prefix splits into one block
    of 2 ** k rows per set bit k of the row's index. For all k at once, each row is grouped with the preceding block, and
    a running minimum by descending ``y`` gives that block's result. This scans n log n rows in balanced partitions.
    """
    numbered = add_row_numbers(points, [*group_by, desc(x), desc(y), value], "point")
    n_levels = max(1, numbered.count().bit_length())
    exploded = numbered.withColumn(
        "level", explode(lit(list(range(n_levels))))
    ).selectExpr(
        *group_by,
        "point",
        "level",
        "(point - 1) >> (level + 1) AS pair_of_blocks",
        f"-{y} AS falling",
        f"IF(getbit(point - 1, level) = 0, {value}, NULL) AS offer",
    )
    scanned = PrefixScan(
        [*group_by, "level", "pair_of_blocks"], ["falling", "point"], minima=["offer"]
    ).by_slices(exploded)
    block_minima = scanned.where("offer IS NULL AND offer_least IS NOT NULL")
    point_minima = block_minima.groupBy("point").agg(
        F.min("offer_least").alias("least")
    )
    return (
        numbered.join(point_minima, "point", "left")
        .withColumn("least", least("least", value))
        .drop("point")
    )
