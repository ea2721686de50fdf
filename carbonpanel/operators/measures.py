"""Measure aggregations and derived metrics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from carbonpanel.functions.names import quoted_col
from carbonpanel.functions.numbers import finite
from carbonpanel.vocabulary import KEYS, MEASURES


def finite_sums(measures: Sequence[str]) -> list[Column]:
    """Build a sum of finite values for each measure, aliased to its name. The sum is null if there are none."""
    return [F.sum(finite(quoted_col(name))).alias(name) for name in measures]


def sum_measures(
    df: DataFrame, measures: Sequence[str] = MEASURES, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Sum each measure by key, including null keys.

    Partial aggregation runs before the shuffle, so a country with many rows does not cause
    shuffle skew.
    """
    missing = sorted(set(measures) - set(df.columns))
    if missing:
        raise ValueError(f"cannot sum the absent measures {', '.join(missing)}")
    if not measures:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*finite_sums(measures))


def aggregate_into_rows(
    df: DataFrame, keys: Sequence[str], row_exprs: Iterable[str]
) -> DataFrame:
    """Aggregate by key and return one row per key and entry in ``row_exprs``.

    Each entry is a SQL select list of aggregates, and all entries must use the same aliases.
    This produces a row per measure without unpivoting the input first.
    """
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    return (
        df.groupBy(*keys)
        .agg(expr(f"array({structs}) AS rows"))
        .select(*keys, inline("rows"))
    )


def with_energy_percent(df: DataFrame) -> DataFrame:
    """Add energy as a percentage of the total, or null if the total is zero."""
    return df.withColumn("energy_percent", expr("try_divide(energy, total) * 100"))


def with_total_emissions(indicators: DataFrame) -> DataFrame:
    """Add ``total_emissions`` (population times CO2 per capita) if both input columns exist."""
    if not {"sp_pop_totl", "en_atm_co2e_pc"} <= set(indicators.columns):
        return indicators
    return indicators.withColumn(
        "total_emissions", expr("sp_pop_totl * en_atm_co2e_pc")
    )
