"""Totals and averages by region and income level.

The country dimension is joined after the feeds are aggregated by country and year, which avoids join key skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from carbonpanel.operators.measures import (
    aggregate_into_rows,
    sum_measures,
    with_energy_percent,
)
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds
from carbonpanel.vocabulary import KEYS, MEASURES, POPULATION, UNKNOWN


def region_income_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly emissions by region, by income level, by both and overall.

    A null region or income level marks a rollup over that dimension. Reports with an unmatched or missing
    country are grouped under ``unknown``, so the subtotals add up to the grand total.
    """
    feeds = Feeds.read(spark, data_dir)
    enriched_df = sum_measures(feeds.emission_rows).join(
        feeds.countries, "country", "left"
    )
    grouping_sets = [
        ["year", "region", "income_level"],
        ["year", "region"],
        ["year", "income_level"],
        ["year"],
    ]
    totals_df = (
        enriched_df.fillna(UNKNOWN, ["region", "income_level"])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            count("country").alias("n_countries"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
    )
    return with_energy_percent(totals_df)


def weighted_regional_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's population-weighted mean and population coverage by region and year."""
    indicators_df = (
        Feeds.read(spark, data_dir).regional_figures().where("sp_pop_totl > 0")
    )
    agg_exprs = (
        f"""'{code}' AS metric,
            count({name}) AS n_countries,
            sum({name} * sp_pop_totl) / sum(sp_pop_totl) FILTER (WHERE {name} IS NOT NULL) AS weighted_mean,
            sum(sp_pop_totl) FILTER (WHERE {name} IS NOT NULL) / sum(sp_pop_totl) AS population_covered"""
        for name, code in INDICATOR_COLUMNS.items()
        if code != POPULATION
    )
    return aggregate_into_rows(indicators_df, ["region", "year"], agg_exprs).where(
        "n_countries > 0"
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's year-over-year emissions change into like-for-like and reporting coverage changes.

    A year's ``total`` equals the previous year's, plus ``continuing_change`` and ``joined_total``, minus
    ``left_total``. ``growth_percent`` compares only the countries that have a total in both years. Years in
    which no country has a total are excluded.
    """
    feeds = Feeds.read(spark, data_dir)
    # Emit each total twice: as the current value for its year, and as the previous value for the next year.
    stack_expr = (
        "stack(2, year, total, NULL, year + 1, NULL, total) AS (year, now, previous)"
    )
    enriched_df = (
        feeds.yearly()
        .join(feeds.regions(), "country", "left")
        .fillna(UNKNOWN, ["region"])
    )
    year_pairs_df = (
        enriched_df.selectExpr("region", "country", stack_expr)
        .groupBy("region", *KEYS)
        .agg(F.max("now").alias("now"), F.max("previous").alias("previous"))
    )
    growth_df = year_pairs_df.groupBy("region", "year").agg(
        expr("count(now, previous) AS n_continuing"),
        expr("count_if(previous IS NULL) AS n_joined"),
        expr("count_if(now IS NULL) AS n_left"),
        expr("zeroifnull(sum(now)) AS total"),
        expr("zeroifnull(sum(now - previous)) AS continuing_change"),
        expr("sum(IF(previous IS NULL, now, 0)) AS joined_total"),
        expr("sum(IF(now IS NULL, previous, 0)) AS left_total"),
        expr(
            "try_divide(sum(now - previous), abs(sum(IF(now IS NULL, 0, previous)))) * 100 AS growth_percent"
        ),
    )
    n_reporting = F.sum(expr("n_continuing + n_joined")).over(
        Window.partitionBy("year")
    )
    return (
        growth_df.withColumn("n_reporting", n_reporting)
        .where("n_reporting > 0")
        .drop("n_reporting")
    )
