"""Yearly distributions of emissions and indicators across countries.

These statistics require sorting countries within each year. Each year holds a fixed fraction of all rows,
so they use a distributed prefix scan instead of a single window partition per year.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from carbonpanel.functions.literals import sql_list
from carbonpanel.operators.ordering import PrefixScan
from carbonpanel.operators.skew import build_hot_key_condition, skew_join
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds, join_copartitioned
from carbonpanel.vocabulary import INCOME, KEYS, POPULATION
from carbonpanel.workspace import materialize, shuffle_partitions

# A band is a range bucket of one variable's values in one year. The last two columns are its sort keys.
_BAND_KEYS = ["year", "variable", "band", "tied_value"]


def emission_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted Gini and Theil indices of per capita emissions for each year.

    Sorting countries by per capita emissions reduces the Gini's sum over all country pairs
    to running sums of population and emissions.
    """
    feeds = Feeds.read(spark, data_dir)
    # The sort key depends on sums. Materialise them so that a retried task sorts the same values.
    countries_df = materialize(
        join_copartitioned(feeds.figures({"population": POPULATION}), feeds.yearly())
        .where("population > 0 AND total > 0")
        .withColumn("per_head", expr("total / population"))
    )
    ranked_df = PrefixScan(
        ["year"], ["per_head", "country"], sums=["population", "total"]
    ).by_slices(countries_df)
    return ranked_df.groupBy("year").agg(
        expr("count(*) AS n_countries"),
        expr("sum(total) / sum(population) AS world_per_head"),
        expr(
            "sum((total * population_before - population * total_before) / population_all / total_all) AS gini"
        ),
        expr(
            "sum(total / total_all * ln(try_divide(per_head, total_all / population_all))) AS theil"
        ),
    )


def emissions_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly emissions by population-weighted income decile, from the poorest countries to the richest.

    Countries are never split: each is assigned to the decile in which its cumulative population range starts.
    """
    feeds = Feeds.read(spark, data_dir)
    indicators_df = feeds.figures({"population": POPULATION, "income": INCOME}).where(
        "population > 0 AND income > 0"
    )
    ranked_df = PrefixScan(
        ["year"], ["income", "country"], sums=["population"]
    ).by_slices(join_copartitioned(indicators_df, feeds.yearly()))
    decile = expr(
        "int(1 + least(9, floor(10 * population_before / population_all))) AS decile"
    )
    deciles_df = ranked_df.groupBy("year", decile).agg(
        count("*").alias("n_countries"),
        F.sum("population").alias("population"),
        F.sum("total").alias("total"),
    )
    return deciles_df.withColumns(
        {
            "tonnes_per_head": expr("total / population"),
            "emission_share": try_divide(
                "total", F.sum("total").over(Window.partitionBy("year"))
            ),
        }
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly Pearson and Spearman correlations among the indicators and per capita emissions.

    Uses pairwise deletion: each pair is ranked and correlated over only the countries that have both variables.
    """
    feeds = Feeds.read(spark, data_dir)
    variable_exprs = {code: name for name, code in INDICATOR_COLUMNS.items()}
    variable_exprs["tonnes_per_head"] = "IF(sp_pop_totl > 0, total / sp_pop_totl, NULL)"
    names = sorted(variable_exprs)
    panel_df = join_copartitioned(
        feeds.figures(INDICATOR_COLUMNS), feeds.yearly(), "left"
    )
    values_df = materialize(
        panel_df.selectExpr(
            *KEYS,
            f"array({', '.join(variable_exprs[name] for name in names)}) AS values",
        )
    )

    pairs_df = (
        _rank_values(values_df, len(names))
        .selectExpr("year", "variables", "explode(variables) AS a")
        .selectExpr("year", "a", "explode(variables) AS b")
        .where("a.variable < b.variable")
        .selectExpr(
            "year",
            "a.variable AS first",
            "b.variable AS second",
            "a.value AS x",
            "b.value AS y",
            "a.ranks[b.variable] / 2 AS rank_x",
            "b.ranks[a.variable] / 2 AS rank_y",
        )
    )
    correlations_df = pairs_df.groupBy("year", "first", "second").agg(
        expr("count(*) AS n_countries"),
        expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS pearson"),
        expr(
            "try_divide(sum(rank_x * rank_y), sqrt(sum(rank_x * rank_x) * sum(rank_y * rank_y))) AS spearman"
        ),
    )
    return correlations_df.where("n_countries >= 3").selectExpr(
        "year",
        f"array{sql_list(names)}[first] AS var_a",
        f"array{sql_list(names)}[second] AS var_b",
        "n_countries",
        "IF(both_vary, pearson, NULL) AS pearson",
        "IF(both_vary, spearman, NULL) AS spearman",
    )


def _rank_values(values_df: DataFrame, n_variables: int) -> DataFrame:
    """Return each country-year's non-null ``variables`` as an array of ``(variable, value, ranks)`` structs.

    For each other non-null variable ``i``, ``ranks[i]`` is the count of lower values minus the count of higher
    values among the year's countries that also have ``i``. This equals twice the centred rank, using average ranks
    for ties. The prefix scan runs only on per-band counts, which are then joined back so that values can be ranked
    within each band's partition. Ranks are independent of the band boundaries.
    """
    pair_columns = [f"with_{i}" for i in range(n_variables)]
    not_null_flags = (
        f"values[{i}] IS NOT NULL AS {name}" for i, name in enumerate(pair_columns)
    )
    long_df = values_df.selectExpr(
        *KEYS, *not_null_flags, "posexplode(values) AS (variable, value)"
    ).where("value IS NOT NULL")

    # Bucket values on a log scale. Bands get narrower as the number of shuffle partitions per variable grows.
    partitions_per_variable = max(
        1, shuffle_partitions(values_df.sparkSession) // n_variables
    )
    long_df = long_df.withColumn(
        "band",
        expr(f"rint(signum(value) * log1p(abs(value)) * {partitions_per_variable})"),
    )
    # Split any band that is too large for one window partition into one band per distinct value.
    is_hot_key = build_hot_key_condition(long_df, _BAND_KEYS[:3])
    is_tie = lit(False) if is_hot_key is None else is_hot_key
    long_df = long_df.withColumn(
        "tied_value", when(is_tie, col("value")).otherwise(0.0)
    )

    offsets_df = _band_offsets(long_df, pair_columns, is_tie)
    if is_hot_key is None:
        ranked_df = _rank_within_bands(long_df, offsets_df, pair_columns)
    else:
        offsets_df = materialize(offsets_df)
        ties_df = _with_ranks(
            skew_join(long_df.where(is_tie), offsets_df.where(is_tie), _BAND_KEYS),
            dict.fromkeys(pair_columns, 0),
        )
        ranked_df = _rank_within_bands(
            long_df.where(~is_tie), offsets_df.where(~is_tie), pair_columns
        ).union(ties_df)
    by_country_year = ranked_df.repartition(*KEYS).groupBy(*KEYS)
    return by_country_year.agg(
        expr("collect_list(struct(variable, value, ranks)) AS variables")
    )


def _band_offsets(
    long_df: DataFrame, pair_columns: Sequence[str], is_tie: Column
) -> DataFrame:
    """Compute each band's ``offsets`` per paired variable: the rank at its lower bound, or its midrank for ties."""
    band_counts_df = long_df.groupBy(*_BAND_KEYS).agg(
        *(count_if(name).alias(name) for name in pair_columns)
    )
    prefix_sums_df = PrefixScan(
        _BAND_KEYS[:2], _BAND_KEYS[2:], sums=pair_columns
    ).by_slices(band_counts_df)
    offsets = (
        expr(f"2 * {name}_before - {name}_all") + when(is_tie, col(name)).otherwise(0)
        for name in pair_columns
    )
    return prefix_sums_df.select(
        *_BAND_KEYS, array(*offsets).cast("array<int>").alias("offsets")
    )


def _rank_within_bands(
    long_df: DataFrame, offsets_df: DataFrame, pair_columns: Sequence[str]
) -> DataFrame:
    """Rank values within each band by adding two per lower value and one per equal value to the band's offset."""
    band_window = Window.partitionBy(*_BAND_KEYS).orderBy("value")
    cumulative_window = band_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tie_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    increments = {
        name: 2 * count_if(name).over(cumulative_window)
        - count_if(name).over(tie_window)
        for name in pair_columns
    }
    # The number of bands per partition is roughly constant as the data grows, so the offsets fit in a hash table.
    return _with_ranks(
        skew_join(long_df, offsets_df.hint("shuffle_hash"), _BAND_KEYS), increments
    )


def _with_ranks(
    long_df: DataFrame, increments: Mapping[str, Column | int]
) -> DataFrame:
    """Compute ``ranks`` by adding each paired variable's increment to ``offsets``. Unused ranks are null."""
    ranks = (
        when(expr(f"{name} AND variable != {i}"), col("offsets")[i] + increment)
        for i, (name, increment) in enumerate(increments.items())
    )
    return long_df.select(
        *KEYS, "variable", "value", array(*ranks).cast("array<int>").alias("ranks")
    )
