"""Matching raw country codes against the country register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim

from carbonpanel.functions.names import ascii_upper


def with_registered_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``registered_code``, the best match in the country register for each row's ``country``.

    Tries an exact code match, then the trimmed, upper-cased code, then a unique country name.
    The result is null if nothing matches. Pre-aggregate ``df`` to a few rows per code
    to avoid skew, since all rows with the same code are joined in one task.
    """
    unique_names = (
        countries.groupBy("country_name")
        .agg(count("*").alias("n_named"), F.min("country").alias("named_code"))
        .where("n_named = 1")
    )
    code = col("country")
    return (
        df.join(
            countries.select(code.alias("exact_code")),
            code == col("exact_code"),
            "left",
        )
        .join(unique_names, code == col("country_name"), "left")
        .join(
            countries.select(code.alias("tidied_code")),
            ascii_upper(trim(code)) == col("tidied_code"),
            "left",
        )
        .select(
            *df.columns,
            coalesce("exact_code", "tidied_code", "named_code").alias("registered_code")
        )
    )
