"""Emission efficiency frontier: benchmark countries against those with equal or higher living standards."""

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.operators.dominance import with_min_dominating_value
from carbonpanel.sources.feeds import Feeds
from carbonpanel.vocabulary import KEYS, LIFE_EXPECTANCY


def emission_efficiency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country and year, find the lowest per capita emitter with at least the same income and life expectancy.

    That emitter is the ``benchmark``; ties go to the country itself, then to the lowest country code. ``efficiency`` is
    the benchmark's per capita emissions divided by the country's, and ``attainable_total`` is what the country would
    emit at the benchmark's rate. The search is exact, so an erroneously low value can also become a benchmark.
    """
    economies_df = Feeds.read(spark, data_dir).economies(life=LIFE_EXPECTANCY)
    points_df = economies_df.selectExpr(
        "* EXCEPT (total)", "struct(total / population AS per_head, country) AS own"
    )
    return with_min_dominating_value(
        points_df, ["year"], "income", "life", "own"
    ).selectExpr(
        *KEYS,
        "own.per_head",
        "IF(least.per_head = own.per_head, country, least.country) AS benchmark",
        "least.per_head AS benchmark_per_head",
        "IF(least.per_head = own.per_head, 1D, least.per_head / own.per_head) AS efficiency",
        "population * least.per_head AS attainable_total",
    )
