"""Rolling statistics for comparing a country's yearly values with the surrounding years."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import coalesce, lag, lead, percentile

YEARS_PER_SIDE = 3


def neighbouring_medians(column: str) -> tuple[Column, Column]:
    """Return rolling medians of a non-null column over the preceding and following years, per country.

    Medians are robust to a single neighbouring outlier. At either end of a series, the empty frame falls back to
    the adjacent year's value. An isolated outlier is therefore far from both medians, while a year next to a
    level shift is close to one of them.
    """
    window = Window.partitionBy("country").orderBy("year")
    frames = (
        window.rowsBetween(-YEARS_PER_SIDE, -1),
        window.rowsBetween(1, YEARS_PER_SIDE),
    )
    median_before, median_after = (
        percentile(column, 0.5).over(frame) for frame in frames
    )
    return coalesce(median_before, lead(column).over(window)), coalesce(
        median_after, lag(column).over(window)
    )
