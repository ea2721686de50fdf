"""Helpers for selecting the years a job processes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carbonpanel.functions.literals import sql_list
from carbonpanel.operators.bounded import collect_at_most

# Years have four digits, which bounds the size of any per-year collection.
MAX_YEARS = 10_000

# One year, a range or list of years, or None for all.
Years = int | Sequence[int] | None


def year_range(first_year: int | None, last_year: int | None = None) -> range | None:
    """Return the inclusive range from ``first_year`` to ``last_year``.

    ``last_year`` defaults to ``first_year``, and a reversed range is empty. Returns None (all years)
    if neither bound is set.
    """
    if first_year is None:
        if last_year is not None:
            raise ValueError("a last year needs a first year")
        return None
    return range(first_year, (first_year if last_year is None else last_year) + 1)


def normalise_years(years: int | Sequence[int]) -> list[int]:
    """Return the years as a sorted, deduplicated list."""
    return [years] if isinstance(years, int) else sorted(set(years))


def select_years(df: DataFrame, years: Years, column: str = "year") -> DataFrame:
    """Filter to the given years. Partition pruning applies if the table is partitioned by year."""
    return (
        df
        if years is None
        else df.where(f"{column} IN {sql_list(normalise_years(years))}")
    )


def distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct non-null years in ascending order."""
    years = df.select("year").dropna().distinct()
    return sorted(
        row.year for row in collect_at_most(years, MAX_YEARS, "different years")
    )
