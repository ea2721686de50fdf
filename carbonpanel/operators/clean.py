"""Cleaning the column names, values and keys of a country-year table."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit

from carbonpanel.functions.names import quoted_col, normalise_name
from carbonpanel.functions.numbers import finite, to_number
from carbonpanel.vocabulary import KEYS

# Also filters out null countries, for which the comparison evaluates to null.
HAS_COUNTRY = "country != ''"


def normalise_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising ValueError if this would produce duplicates."""
    names = [normalise_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def coerce_measures(df: DataFrame, keep: Sequence[str] = KEYS) -> DataFrame:
    """Cast all columns except ``keep`` to double. Invalid values become null; no rows are dropped."""

    def to_double(name: str, dtype: str) -> Column:
        return (
            to_number(quoted_col(name))
            if dtype == "string"
            else finite(quoted_col(name).try_cast("double"))
        )

    return df.select(
        *(
            quoted_col(name) if name in keep else to_double(name, dtype).alias(name)
            for name, dtype in df.dtypes
        )
    )


def add_missing_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add any missing ``measures`` as null columns of type double."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: lit(None).cast("double")
            for name in measures
            if name not in existing_cols
        }
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.dropna(subset=list(keys))


def with_country(df: DataFrame) -> DataFrame:
    """Keep the rows whose country is neither null nor empty."""
    return df.where(HAS_COUNTRY)


def melt(
    df: DataFrame,
    keep: Sequence[str],
    labels: Mapping[str, str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot double columns to long format, preserving nulls. ``labels`` maps each column to its label."""
    if not labels:
        return df.limit(0).selectExpr(
            *keep, f"string(NULL) AS {var_name}", f"double(NULL) AS {value_name}"
        )
    return df.unpivot(
        list(keep),
        [quoted_col(name).alias(label) for name, label in labels.items()],
        var_name,
        value_name,
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it only once per row.

    The optimizer inlines an ordinary column's expression into each filter that references it. Wrapping
    the expression in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))
