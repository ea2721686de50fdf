"""Row numbers, running sums and lag/lead values for groups that are too large for one task.

A window function processes a whole group in one task. This module instead range-partitions the rows
into evenly sized slices, runs windows within each slice, and joins a small carry table with the
contributions of the other slices. Only groups that span a partition boundary need an entry, so the
carry table has at most two rows per slice regardless of data size and is safe to broadcast. Range
boundaries are sampled and would change on recomputation, so the slices are checkpointed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from carbonpanel.functions.literals import sql_list
from carbonpanel.operators.skew import deterministic_salt
from carbonpanel.workspace import materialize

_SLICE = "slice_no"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def sort_with_skew_handling(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort a materialized DataFrame like ``orderBy``, salting so that a hot key can span several partitions."""
    salt_column = "sort salt"
    partitioned = df.withColumn(salt_column, deterministic_salt(df)).repartitionByRange(
        *order_by, salt_column
    )
    return partitioned.drop(salt_column).sortWithinPartitions(*order_by)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Sort by ``order_by`` and add a global 1-based row number. The ordering must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id() % (1 << _ROW_BITS) + 1
    sliced = materialize(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), output_column: local_row_number}
        )
    )
    partition_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = expr(f"array{sql_list(offsets)}[{_SLICE}]")
    return sliced.withColumn(output_column, col(output_column) + offset).drop(_SLICE)


@dataclass(frozen=True)
class PrefixScan:
    """An ordered scan over each group that adds the following columns.

    * ``x_before`` and ``x_all`` for each ``x`` in ``sums``: the sum over the preceding rows and
      the group total.
    * ``x_previous`` for each ``x`` in ``previous``: the value in the previous row (lag).
    * ``x_next`` for each ``x`` in ``following``: the value in the next row (lead).
    * ``x_least`` for each ``x`` in ``minima``: the minimum over the preceding rows.

    The ordering must have no ties. Group columns and scanned columns, except ``minima``, must be non-null.
    """

    group: Sequence[str]
    order: Sequence[str]
    sums: Sequence[str] = ()
    previous: Sequence[str] = ()
    following: Sequence[str] = ()
    minima: Sequence[str] = ()

    def by_window(self, df: DataFrame) -> DataFrame:
        """Run the scan with a single shuffle. Each group must fit in one task."""
        return df.withColumns(self._within(self.group))

    def by_slices(self, df: DataFrame) -> DataFrame:
        """Run the scan over range partitions, supporting groups of any size."""
        partitioned = df.repartitionByRange(*self.group, *self.order)
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        slice_keys = [*self.group, _SLICE]
        scan_columns = {}
        for name, local_value in self._within(slice_keys).items():
            if name.endswith("_before"):
                scan_columns[name] = local_value + zeroifnull(name)
            elif name.endswith("_least"):
                scan_columns[name] = least(local_value, name)
            else:
                scan_columns[name] = (
                    coalesce(name, local_value)
                    if name.endswith("_all")
                    else coalesce(local_value, name)
                )
        return (
            sliced.join(broadcast(self._carry(sliced)), slice_keys, "left")
            .withColumns(scan_columns)
            .drop(_SLICE)
        )

    def _within(self, partition_by: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                f"{name}_before": zeroifnull(F.sum(name).over(preceding_frame))
                for name in self.sums
            },
            **{f"{name}_all": F.sum(name).over(full_frame) for name in self.sums},
            **{f"{name}_previous": lag(name).over(window) for name in self.previous},
            **{f"{name}_next": lead(name).over(window) for name in self.following},
            **{
                f"{name}_least": F.min(name).over(preceding_frame)
                for name in self.minima
            },
        }

    def _carry(self, sliced: DataFrame) -> DataFrame:
        """Compute the values carried into each slice for groups that span a partition boundary."""
        sort_key = struct(*self.order) if len(self.order) > 1 else self.order[0]
        slice_aggregates = sliced.groupBy(*self.group, _SLICE).agg(
            *(F.sum(name).alias(f"{name}_sum") for name in self.sums),
            *(max_by(name, sort_key).alias(f"{name}_last") for name in self.previous),
            *(min_by(name, sort_key).alias(f"{name}_first") for name in self.following),
            *(F.min(name).alias(f"{name}_min") for name in self.minima),
        )
        window = Window.partitionBy(*self.group).orderBy(_SLICE)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry = slice_aggregates.select(
            *self.group,
            _SLICE,
            count("*").over(full_frame).alias("n_pieces"),
            *(
                F.sum(f"{name}_sum").over(preceding_frame).alias(f"{name}_before")
                for name in self.sums
            ),
            *(
                F.sum(f"{name}_sum").over(full_frame).alias(f"{name}_all")
                for name in self.sums
            ),
            *(
                lag(f"{name}_last").over(window).alias(f"{name}_previous")
                for name in self.previous
            ),
            *(
                lead(f"{name}_first").over(window).alias(f"{name}_next")
                for name in self.following
            ),
            *(
                F.min(f"{name}_min").over(preceding_frame).alias(f"{name}_least")
                for name in self.minima
            ),
        )
        return carry.where("n_pieces > 1").drop("n_pieces")
