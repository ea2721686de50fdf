"""Data-quality checks on the typed feeds: restated values, unknown codes, duplicates, coverage and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    median,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from carbonpanel.functions.numbers import finite
from carbonpanel.operators.clean import coerce_measures
from carbonpanel.operators.codes import with_registered_code
from carbonpanel.operators.combine import stack
from carbonpanel.operators.measures import aggregate_into_rows
from carbonpanel.operators.years import distinct_years
from carbonpanel.sources.feeds import (
    INDICATOR_COLUMNS,
    Feeds,
    join_copartitioned,
    filter_valid_observations,
)
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import (
    CO2_PER_CAPITA,
    FIGURE_KEYS,
    KEYS,
    MEASURES,
    POPULATION,
)

# Scale factor and recommended outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_TO_DEVIATION = 0.6745
OUTLIER_SCORE = 3.5

# (measure, upper bound) pairs: the first must not exceed the second.
MEASURE_BOUNDS = (
    ("energy", "total"),
    ("co2", "co2e_100yr"),
    ("co2e_100yr", "co2e_20yr"),
)


def compare_pivot_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with conflicting observations and the value each pivot rule would produce."""
    observations = filter_valid_observations(
        read_table(spark, data_dir, "indicator_obs")
    )
    value_stats = (
        observations.select(*FIGURE_KEYS, "seq", "value")
        .distinct()
        .groupBy(*FIGURE_KEYS)
        .agg(
            count("*").alias("n_obs"),
            min_by("value", "seq").alias("first_value"),
            max_by("value", "seq").alias("last_value"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return value_stats.where("min_value < max_value")


def unmatched_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's codes that are missing from the country register, with row counts and a suggested fix.

    The suggestion is the trimmed, uppercased code, falling back to a unique match on country name.
    """
    feeds = Feeds.read(spark, data_dir)
    feed_dfs = {
        "indicator_obs": feeds.indicator_obs,
        "emission_rows": feeds.emission_rows,
    }
    codes = stack(
        df.select(lit(feed).alias("feed"), "country") for feed, df in feed_dfs.items()
    )
    counts = codes.groupBy("country").agg(
        *(count_if(col("feed") == feed).alias(feed) for feed in feed_dfs)
    )
    return (
        with_registered_code(counts, feeds.countries)
        .where("registered_code IS NULL OR registered_code != country")
        .withColumnRenamed("registered_code", "suggested")
        .unpivot(["country", "suggested"], list(feed_dfs), "feed", "n_rows")
        .where("n_rows > 0")
        .select("feed", "country", "n_rows", "suggested")
    )


def double_counted_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-years with exact duplicate reports, and their totals before and after deduplication."""
    reports = read_table(spark, data_dir, "emission_rows")
    deduplicated = reports.groupBy(*reports.columns).agg(count("*").alias("n_copies"))
    yearly_totals = (
        deduplicated.withColumn("total", finite(col("total")))
        .groupBy(*KEYS)
        .agg(
            expr("sum(n_copies) AS n_rows"),
            expr("sum(n_copies - 1) AS n_extra"),
            expr("sum(total * n_copies) AS total_all"),
            expr("sum(total) AS total_once"),
        )
    )
    return yearly_totals.where("n_extra > 0")


def inconsistent_emission_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in which a measure exceeds its upper bound, per year and rule.

    A report is tested only if both measures are finite and the bound is non-negative, since removals
    invert the inequalities. ``excess`` is the total amount above the bound, in tonnes.
    """
    reports = coerce_measures(
        read_table(spark, data_dir, "emission_rows").select("year", *MEASURES)
    )
    rule_exprs = (
        f"""'{measure} <= {bound}' AS rule,
            count_if({measure} IS NOT NULL AND {bound} >= 0) AS n_tested,
            count_if({measure} > {bound} AND {bound} >= 0) AS n_broken,
            sum(IF({measure} > {bound} AND {bound} >= 0, {measure} - {bound}, 0)) AS excess"""
        for measure, bound in MEASURE_BOUNDS
    )
    return aggregate_into_rows(reports, ["year"], rule_exprs)


def reconcile_co2_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CO2 estimated from population and per-capita CO2 with the CO2 reported in the emission feed."""
    feeds = Feeds.read(spark, data_dir)
    factors = feeds.figures({"population": POPULATION, "per_head": CO2_PER_CAPITA})
    estimates = factors.selectExpr(
        *KEYS, "population * per_head AS estimated_co2"
    ).where("estimated_co2 IS NOT NULL")
    return join_copartitioned(estimates, feeds.yearly("co2"), "full").selectExpr(
        *KEYS,
        "estimated_co2",
        "co2 AS reported_co2",
        "try_divide(co2, estimated_co2) AS ratio",
        "coalesce(co2, estimated_co2) AS best_co2",
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of registered countries with a value, per region, year and configured indicator.

    Combinations with no values are included, since those are the most important gaps.
    """
    feeds = Feeds.read(spark, data_dir)
    non_null_counts = (count(name).alias(name) for name in INDICATOR_COLUMNS)
    reporting = feeds.regional_figures().groupBy("region", "year").agg(*non_null_counts)
    years = explode(lit(distinct_years(feeds.indicator_obs)).cast("array<int>"))
    expected = (
        feeds.regions()
        .groupBy("region")
        .agg(count("*").alias("n_countries"))
        .withColumn("year", years)
    )
    count_cols = [
        zeroifnull(name).alias(code) for name, code in INDICATOR_COLUMNS.items()
    ]
    return (
        expected.join(reporting, ["region", "year"], "left")
        .unpivot(["region", "year", "n_countries"], count_cols, "metric", "n_reporting")
        .selectExpr(
            "region",
            "year",
            "metric",
            "n_countries",
            "n_reporting",
            "n_reporting / n_countries AS coverage",
        )
    )


def emission_outliers(
    spark: SparkSession, data_dir: str, limit: float = OUTLIER_SCORE
) -> DataFrame:
    """Return the yearly totals that are far from their country's median, such as unit errors.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers.
    Countries with fewer than five years of data are skipped.
    """
    country_window = Window.partitionBy("country")
    totals = Feeds.read(spark, data_dir).yearly()
    return (
        totals.withColumns(
            {
                "n_years": count("*").over(country_window),
                "median_total": median("total").over(country_window),
            }
        )
        .where("n_years >= 5")
        .withColumn(
            "mad", median(expr("abs(total - median_total)")).over(country_window)
        )
        .withColumn(
            "score", try_divide(MAD_TO_DEVIATION * expr("total - median_total"), "mad")
        )
        .where(
            when(expr("mad = 0"), expr("total != median_total")).otherwise(
                F.abs("score") > limit
            )
        )
        .drop("n_years")
    )
