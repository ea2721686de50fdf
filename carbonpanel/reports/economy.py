"""Reports relating emissions to population, income and GDP."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, struct

from carbonpanel.operators.measures import with_energy_percent
from carbonpanel.operators.neighbours import nearest_neighbours
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds, latest_year
from carbonpanel.vocabulary import INCOME, KEYS, POPULATION

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)

_DECOUPLING_SQL = """
    CASE WHEN gdp_ratio <= 1 THEN 'no_growth'
         WHEN emission_ratio < 1 THEN 'absolute'
         WHEN emission_ratio < gdp_ratio THEN 'relative'
         ELSE 'coupled'
    END"""

# Use log1p for nearly equal totals: taking their ratio first would lose the precision the logarithmic mean needs.
_LOG_RATIO_SQL = "IF(total > before.total / 2, log1p(change / before.total), ln(total / before.total))"


def panel_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a point-in-time panel from rows fetched before ``as_of``, to reproduce previously published values.

    A naive datetime is interpreted as UTC.
    """
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    feeds = Feeds.read(spark, data_dir).where(col("fetched_at") < as_of)
    return with_energy_percent(feeds.panel(INDICATOR_COLUMNS, ["total", "energy"]))


def emission_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tonnes emitted per capita and per million dollars of GDP, plus the energy and non-CO2 shares."""
    measures = ["co2", "co2e_100yr", "co2e_20yr", "total", "energy"]
    panel_df = Feeds.read(spark, data_dir).panel(
        {"population": POPULATION, "income": INCOME}, measures
    )
    return panel_df.selectExpr(
        *KEYS,
        "population",
        "population * income AS gdp",
        "total",
        "try_divide(total, population) AS tonnes_per_head",
        "try_divide(total, population * income) * 1e6 AS tonnes_per_million",
        "try_divide(energy, total) * 100 AS energy_percent",
        "try_divide(co2e_100yr - co2, co2e_100yr) * 100 AS non_co2_percent",
        "try_divide(co2e_20yr, co2e_100yr) AS warming_ratio",
    )


def decoupling_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify countries by whether GDP grew while emissions fell (``absolute``) or grew more slowly (``relative``).

    Compares the first and last years that have population, income and emissions data.
    """
    growth_df = (
        Feeds.read(spark, data_dir)
        .economies()
        .withColumn("gdp", expr("population * income"))
        .groupBy("country")
        .agg(
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("try_divide(max_by(gdp, year), min_by(gdp, year)) AS gdp_ratio"),
            expr("max_by(total, year) / min_by(total, year) AS emission_ratio"),
        )
    )
    return growth_df.where("first_year < last_year").withColumn(
        "status", expr(_DECOUPLING_SQL)
    )


def emission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year-over-year change in emissions into population, income and intensity effects.

    Uses the logarithmic mean Divisia index (LMDI), whose effects sum to the change with no residual.
    """
    country_window = Window.partitionBy("country").orderBy("year")
    economies_df = Feeds.read(spark, data_dir).economies()
    yearly_df = economies_df.withColumn(
        "intensity", expr("try_divide(total, population * income)")
    )
    factors = ("population", "income", "intensity")
    changes_df = (
        yearly_df.withColumn(
            "before", lag(struct("year", "total", *factors)).over(country_window)
        )
        .where("before.year = year - 1")
        .withColumn("change", expr("total - before.total"))
        .withColumn("log_ratio", expr(_LOG_RATIO_SQL))
        .withColumn("weight", expr("coalesce(try_divide(change, log_ratio), total)"))
    )
    effects = (
        f"weight * ln(try_divide({name}, before.{name})) AS {name}_effect"
        for name in factors
    )
    return changes_df.selectExpr(*KEYS, "change", *effects)


def similar_countries(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find each country's exact nearest neighbours by log population and log income.

    Includes its per capita emissions ratio to each neighbour. Uses each country's latest year with all three metrics.
    """
    points_df = latest_year(Feeds.read(spark, data_dir).economies()).selectExpr(
        "struct(country, total / population AS per_head) AS id",
        "ln(population) AS x",
        "ln(income) AS y",
    )
    return nearest_neighbours(points_df, n_neighbours).selectExpr(
        "id.country",
        "place",
        "neighbour.country AS peer",
        "distance",
        "try_divide(id.per_head, neighbour.per_head) AS per_head_ratio",
    )
