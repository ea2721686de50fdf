"""Pivot long-format observations (keys, ``metric``, ``value``, ``seq``) to one column per metric."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, max_by, min_by, when

from carbonpanel.operators.bounded import collect_at_most
from carbonpanel.vocabulary import KEYS

# Up to this many metrics, conditional aggregation is faster than `pivot`, which shuffles twice.
MAX_CONDITIONAL_AGGREGATES = 32
MAX_YEARLY_COLUMNS = 200_000


class AggregationRule(Enum):
    """How to resolve multiple observations of the same key and metric. Null values are ignored."""

    FIRST = "first"
    LAST = "last"
    MEAN = "mean"

    def pick(self, condition: Column) -> Column:
        """Build an aggregate that applies this rule to the observations matching ``condition``."""
        if self is AggregationRule.MEAN:
            return avg(when(condition, col("value")))
        agg_func = min_by if self is AggregationRule.FIRST else max_by
        return agg_func("value", when(condition, expr("IF(value IS NULL, NULL, seq)")))

    def columns(self, metrics: Mapping[str, str]) -> list[Column]:
        """Build one aggregate per metric. ``metrics`` maps output column names to metric codes."""
        metric = col("metric")
        return [self.pick(metric == code).alias(name) for name, code in metrics.items()]


def pivot_metrics(
    observations: DataFrame,
    columns: Mapping[str, str],
    rule: AggregationRule,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Pivot to one row per observed key. ``columns`` maps output column names to metric codes."""
    if not columns:
        return observations.select(*keys).distinct()
    grouped = observations.groupBy(*keys)
    if len(columns) > MAX_CONDITIONAL_AGGREGATES:
        pivoted = grouped.pivot("metric", list(columns.values())).agg(
            rule.pick(lit(True))
        )
        return pivoted.toDF(*keys, *columns)
    return grouped.agg(*rule.columns(columns))


def metrics_by_year(observations: DataFrame) -> dict[int, list[str]]:
    """Return each year's distinct metrics (the columns of its wide table), sorted by code point."""
    year_metric_pairs = observations.select("year", "metric").distinct()
    yearly_metrics = defaultdict(list)
    for year, metric in sorted(
        collect_at_most(year_metric_pairs, MAX_YEARLY_COLUMNS, "yearly columns")
    ):
        yearly_metrics[year].append(metric)
    return dict(yearly_metrics)
