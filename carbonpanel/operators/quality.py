"""Data quality checks for key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from carbonpanel.functions.names import quoted
from carbonpanel.vocabulary import KEYS


class KeyCheckError(ValueError):
    """Raised when a table has null or duplicate keys."""


def check_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Run both key checks and return one ``check_name, n_rows, failures, passed`` row for each.

    ``null_key`` counts rows with a null key column. ``duplicate_key`` counts non-null keys that occur more than once.
    """
    has_null = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    key_counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("n"))
        .selectExpr("n", f"{has_null} AS has_null")
    )
    totals = key_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE has_null), 0) AS null_key",
        "count_if(n > 1 AND NOT has_null) AS duplicate_key",
    )
    results = totals.unpivot(
        "n_rows", ["null_key", "duplicate_key"], "check_name", "failures"
    )
    return results.selectExpr(
        "check_name", "n_rows", "failures", "failures = 0 AS passed"
    )


def require_valid_keys(
    df: DataFrame, description: str, keys: Sequence[str] = KEYS
) -> None:
    """Raise :class:`KeyCheckError` unless the keys are non-null and unique."""
    failed_checks = check_keys(df, keys).where("NOT passed").collect()
    if failed_checks:
        failure_summary = ", ".join(
            f"{row.check_name}: {row.failures}" for row in failed_checks
        )
        raise KeyCheckError(f"{description} fails its key checks ({failure_summary})")
