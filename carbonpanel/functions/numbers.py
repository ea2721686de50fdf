"""Numeric parsing and cleaning for strings and doubles. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, rint, when

# Decimal notation with optional surrounding spaces. A plain cast would also accept `1d`, `0x1p3` and `inf`.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return true unless the double is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    parsed = when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN without parsing twice.
    return nanvl(parsed % math.inf, lit(None))


def parse_bounded_int(text: Column, min_value: int, max_value: int) -> Column:
    """Parse ``text`` as an integer (``2021.0`` is accepted), returning null if it is invalid or out of bounds."""
    number = to_number(text)
    return when(
        number.between(min_value, max_value) & (number == rint(number)),
        number.cast("int"),
    )


def median_of_sorted(column: str) -> Column:
    """Return the median of each sorted, non-empty array in ``column``."""
    return expr(
        f"({column}[int((size({column}) - 1) DIV 2)] + {column}[int(size({column}) DIV 2)]) / 2"
    )
