"""Emission time series by country and rankings of the top emitters.

Time series windows run over one country's yearly totals, so partition size is bounded by the number of years.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    row_number,
)

from carbonpanel.functions.numbers import median_of_sorted
from carbonpanel.operators.bounded import collect_at_most, local_table
from carbonpanel.operators.measures import sum_measures
from carbonpanel.operators.years import MAX_YEARS
from carbonpanel.sources.feeds import Feeds
from carbonpanel.vocabulary import KEYS, MEASURES
from carbonpanel.workspace import materialize

# Slopes between all pairs of years in `series`, sorted ascending. They stay in an array and are never exploded.
_PAIRWISE_SLOPES_SQL = """
    sort_array(flatten(transform(series, (earlier, index) ->
        transform(slice(series, index + 2, size(series)), later ->
            (later.total - earlier.total) / (later.year - earlier.year)))))"""


def emission_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals with their year-over-year change and five-year moving average.

    Windows are based on calendar years; a missing year is never replaced by an earlier one or treated as zero.
    """
    country_window = Window.partitionBy("country").orderBy("year")
    five_year_window = country_window.rangeBetween(-4, 0)
    return (
        Feeds.read(spark, data_dir)
        .yearly()
        .withColumn(
            "previous_total", F.max("total").over(country_window.rangeBetween(-1, -1))
        )
        .withColumn(
            "change_percent",
            expr("try_divide(total - previous_total, abs(previous_total)) * 100"),
        )
        .withColumn("mean_5y", avg("total").over(five_year_window))
        .withColumn("n_years_5y", count("*").over(five_year_window).cast("int"))
    )


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's cumulative emissions and its share of the global cumulative total.

    From a country's first year onwards, its cumulative total is forward-filled across any reporting years
    it missed, so that each year's shares sum to one.
    """
    totals_df = materialize(Feeds.read(spark, data_dir).yearly())
    global_totals = sorted(
        collect_at_most(
            totals_df.groupBy("year").agg(F.sum("total")), MAX_YEARS, "reporting years"
        )
    )
    cumulative_totals = zip(
        (year for year, _ in global_totals),
        accumulate(total for _, total in global_totals),
    )
    calendar_df = broadcast(
        local_table(
            spark,
            ((i, *row) for i, row in enumerate(cumulative_totals)),
            "step int, year int, world double",
        )
    )
    country_window = Window.partitionBy("country").orderBy("step")
    reported_df = totals_df.join(calendar_df, "year").select(
        "country",
        "total",
        col("step").alias("own_step"),
        lead("step", default=len(global_totals))
        .over(country_window)
        .alias("next_step"),
        F.sum("total").over(country_window).alias("cumulative_total"),
    )
    filled_df = reported_df.withColumn(
        "step", explode(expr("sequence(own_step, next_step - 1)"))
    )
    return filled_df.join(calendar_df, "step").selectExpr(
        *KEYS,
        "IF(step = own_step, total, NULL) AS total",
        "cumulative_total",
        "try_divide(cumulative_total, world) AS cumulative_share",
    )


def emission_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's peak emissions year, percentage drop since the peak and longest streak of declines."""
    country_window = Window.partitionBy("country").orderBy("year")
    is_decline = F.max("total").over(country_window.rangeBetween(-1, -1)) > col("total")
    # A streak of declines has no gaps, so its length is the number of years since the last non-declining year.
    last_non_declining_year = F.max(expr("IF(falls, NULL, year)")).over(country_window)
    yearly_df = (
        Feeds.read(spark, data_dir)
        .yearly()
        .withColumn("falls", is_decline)
        .withColumn("run", col("year") - last_non_declining_year)
    )
    maxima_df = yearly_df.groupBy("country").agg(
        expr("max(struct(total, -year AS earliness)) AS peak"),
        expr("max(struct(year, total)) AS latest"),
        expr("max(struct(run, year)) AS decline"),
    )
    return maxima_df.selectExpr(
        "country",
        "-peak.earliness AS peak_year",
        "peak.total AS peak_total",
        "latest.year AS latest_year",
        "latest.total AS latest_total",
        "IF(peak.total > 0, (peak.total - latest.total) / peak.total * 100, NULL) AS below_peak_percent",
        "decline.run AS decline_years",
        "IF(decline.run > 0, decline.year, NULL) AS decline_end_year",
    )


def emission_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's Theil-Sen slope and Mann-Kendall trend statistic, both robust to outliers.

    A country's series has one entry per calendar year, so it is collected into a single array
    to avoid a self-join.
    """
    totals_df = Feeds.read(spark, data_dir).yearly()
    series_df = totals_df.groupBy("country").agg(
        expr("sort_array(collect_list(struct(year, total))) AS series")
    )
    slopes_df = series_df.where("size(series) >= 3").selectExpr(
        "country", "size(series) AS n_years", f"{_PAIRWISE_SLOPES_SQL} AS slopes"
    )
    return slopes_df.withColumn("slope", median_of_sorted("slopes")).selectExpr(
        "country",
        "n_years",
        "slope",
        "aggregate(slopes, 0L, (score, each) -> score + bigint(signum(each))) AS trend_score",
        "trend_score / size(slopes) AS tau",
    )


def top_emitters(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` emitters per measure and year, with their share of the global total.

    Each task keeps only its local top N, so no single task ranks an entire year.
    """
    totals_df = materialize(
        sum_measures(Feeds.read(spark, data_dir).with_country().emission_rows)
    )
    amounts_df = totals_df.unpivot(
        list(KEYS), list(MEASURES), "measure", "amount"
    ).where("amount IS NOT NULL")
    global_totals_df = sum_measures(totals_df, keys=["year"]).unpivot(
        "year", list(MEASURES), "measure", "world"
    )
    rank_window = Window.partitionBy("year", "measure").orderBy(
        desc("amount"), "country"
    )
    top_n_df = amounts_df.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    return (
        top_n_df.withColumn("running", F.sum("amount").over(rank_window))
        .join(global_totals_df, ["year", "measure"])
        .selectExpr(
            "year",
            "measure",
            "place",
            "country",
            "amount",
            "try_divide(amount, world) AS share",
            "try_divide(running, world) AS cumulative_share",
        )
    )
