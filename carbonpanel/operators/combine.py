"""Unions and joins for combining the indicator and emission tables into the panel."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, isnull, struct, when

from carbonpanel.functions.names import quoted
from carbonpanel.operators.skew import (
    SALT,
    build_hot_key_condition,
    salted_join,
    skew_join,
    with_salt,
)
from carbonpanel.vocabulary import EMISSION_SUFFIX, INDICATOR_SUFFIX, KEYS
from carbonpanel.workspace import run_concurrently

_KEY = "join key"
_PARTNER = "join partner"


class CombinedTable(NamedTuple):
    """A combined table, with a mapping from input to output column names for each side."""

    table: DataFrame
    indicator_names: Mapping[str, str]
    emission_names: Mapping[str, str]


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def disambiguate_columns(
    indicators: DataFrame, emissions: DataFrame, keys: Sequence[str] = KEYS
) -> tuple[DataFrame, DataFrame]:
    """Append each side's suffix to the non-key columns present in both DataFrames.

    If the resulting name already exists on either side, the suffix is repeated until the name is unique.
    """
    shared_cols = set(indicators.columns) & set(emissions.columns) - set(keys)
    used_names = {*indicators.columns, *emissions.columns}

    def make_unique_name(name: str, suffix: str) -> str:
        while name in used_names:
            name += suffix
        used_names.add(name)
        return name

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(
                make_unique_name(name, suffix) if name in shared_cols else name
                for name in df.columns
            )
        )

    return add_suffix(indicators, INDICATOR_SUFFIX), add_suffix(
        emissions, EMISSION_SUFFIX
    )


def join_inner(
    indicators: DataFrame, emissions: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Inner join on ``keys``. Null keys never match, and duplicate keys produce one row per matching pair."""
    return skew_join(*disambiguate_columns(indicators, emissions, keys), keys)


def join_range_partitioned(
    indicators: DataFrame, emission_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`join_inner`, but range-partitioned by ``keys``, which must be unique in ``emission_totals``.

    A join followed by a sort would shuffle twice and run the join twice to sample the range bounds. Instead, the
    materialized inputs are unioned and range-partitioned once, and a window copies the totals to the matching rows.
    """
    left, right = (
        df.dropna(subset=list(keys))
        for df in disambiguate_columns(indicators, emission_totals, keys)
    )
    left_cols, right_cols = (
        [quoted(name) for name in df.columns if name not in keys]
        for df in (left, right)
    )
    join_keys = list(keys)
    if (is_hot := build_hot_key_condition(left, keys)) is not None:
        (left, right), join_keys = with_salt(left, right, is_hot), [*keys, SALT]
    right_packed = right.select(*join_keys, struct(*right_cols).alias(_PARTNER))
    partitioned = stack([left, right_packed]).repartitionByRange(*join_keys)
    right_match = when(
        isnull(_PARTNER),
        first(_PARTNER, ignorenulls=True).over(Window.partitionBy(*join_keys)),
    )
    joined = partitioned.withColumn(_PARTNER, right_match).dropna(subset=_PARTNER)
    return joined.select(*sorted(keys), *left_cols, f"{quoted(_PARTNER)}.*")


def join_outer(
    indicators: DataFrame,
    emissions: DataFrame,
    keys: Sequence[str] = KEYS,
    unique_keys: bool = False,
) -> DataFrame:
    """Full outer join on ``keys`` using null-safe equality.

    Spark cannot split skewed partitions in a full outer join. If the indicators have a hot key, the result
    is built as the union of a salted left join and the unmatched emission rows. Set ``unique_keys``
    to skip hot key detection when the keys are known to be unique.
    """
    left, right = (
        _pack_keys(df, keys) for df in disambiguate_columns(indicators, emissions, keys)
    )
    is_hot = None if unique_keys else build_hot_key_condition(left, [_KEY])
    if is_hot is None:
        joined = left.join(right, _KEY, "full")
    else:
        unmatched = right.join(left.select(_KEY).distinct(), _KEY, "left_anti")
        matched = salted_join(left, right, [_KEY], is_hot, "left")
        joined = matched.unionByName(unmatched, allowMissingColumns=True)
    return joined.select(f"{quoted(_KEY)}.*", "*").drop(_KEY)


def combine_outer(
    indicators: DataFrame,
    emissions: DataFrame,
    keys: Sequence[str] = KEYS,
    unique_keys: bool = False,
) -> CombinedTable:
    """Combine two materialized tables with :func:`join_outer`. If one is empty, use the other unchanged."""
    no_indicators, no_emissions = run_concurrently(
        indicators.sparkSession, [indicators.isEmpty, emissions.isEmpty]
    )
    if no_indicators and no_emissions:
        raise ValueError("neither the indicators nor the emissions have any rows")
    if no_emissions:
        return CombinedTable(
            indicators, {name: name for name in indicators.columns}, {}
        )
    if no_indicators:
        return CombinedTable(emissions, {}, {name: name for name in emissions.columns})
    left, right = disambiguate_columns(indicators, emissions, keys)
    column_mappings = dict(zip(indicators.columns, left.columns)), dict(
        zip(emissions.columns, right.columns)
    )
    return CombinedTable(join_outer(left, right, keys, unique_keys), *column_mappings)


def _pack_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the join keys into a single struct so that they compare null-safely."""
    return df.withColumn(_KEY, struct(*keys)).drop(*keys)
