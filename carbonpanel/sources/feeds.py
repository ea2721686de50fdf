"""The two typed feeds, the country dimension, and the country-year tables that reports are built on.

Each country-year table is partially aggregated map-side, before the first shuffle. After aggregation
a country has at most one row per year, regardless of how many reports it submitted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from carbonpanel.functions.names import normalise_name
from carbonpanel.functions.numbers import finite, is_finite
from carbonpanel.operators.clean import HAS_COUNTRY, with_country
from carbonpanel.operators.measures import finite_sums, sum_measures
from carbonpanel.operators.pivot import AggregationRule, pivot_metrics
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import INCOME, INDICATOR_CODES, KEYS, POPULATION, UNKNOWN

# Maps each configured indicator's wide-table column name to its code.
INDICATOR_COLUMNS = {normalise_name(code): code for code in INDICATOR_CODES}


def filter_valid_observations(
    observations_df: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the observations with a country and a finite value, optionally restricted to ``codes``."""
    valid_df = with_country(observations_df).where(is_finite("value"))
    return (
        valid_df if codes is None else valid_df.where(col("metric").isin(list(codes)))
    )


def join_copartitioned(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two co-partitioned country-year aggregates without a shuffle or broadcast."""
    return left_df.hint("merge").join(right_df, list(KEYS), how)


def latest_year(country_years_df: DataFrame) -> DataFrame:
    """Return the row with the latest year for each country."""
    value_columns = (name for name in country_years_df.columns if name != "country")
    return country_years_df.groupBy("country").agg(
        *(max_by(name, "year").alias(name) for name in value_columns)
    )


@dataclass(frozen=True)
class Feeds:
    """Indicator observations, emission reports and the country dimension.

    ``table`` loads a table by name. It is called lazily, so the files of tables that a job does not use
    are never listed.
    """

    table: Callable[[str], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Return feeds backed by the input tables in ``data_dir``."""
        return cls(cache(partial(read_table, spark, data_dir)))

    @property
    def indicator_obs(self) -> DataFrame:
        return self.table("indicator_obs")

    @property
    def emission_rows(self) -> DataFrame:
        return self.table("emission_rows")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    def where(self, condition: Column | str) -> "Feeds":
        """Filter both feeds by ``condition``. The country dimension is not filtered."""
        return Feeds(
            lambda name: (
                self.countries
                if name == "countries"
                else self.table(name).where(condition)
            )
        )

    def with_country(self) -> "Feeds":
        """Drop feed rows whose country is null or empty."""
        return self.where(HAS_COUNTRY)

    def regions(self) -> DataFrame:
        """Return the ``country`` to ``region`` lookup, with null regions replaced by ``unknown``."""
        return self.countries.select("country", "region").fillna(UNKNOWN, ["region"])

    def figures(self, columns: Mapping[str, str]) -> DataFrame:
        """Pivot the latest finite value of each indicator, for country-years that have at least one.

        ``columns`` maps each output column name to its indicator code.
        """
        return pivot_metrics(
            filter_valid_observations(self.indicator_obs, list(columns.values())),
            columns,
            AggregationRule.LAST,
        )

    def regional_figures(self) -> DataFrame:
        """Return each configured indicator's latest finite value, with ``region``, for countries in the dimension."""
        return self._all_indicator_years(INDICATOR_COLUMNS).join(
            self.regions(), "country"
        )

    def yearly(self, measure: str = "total") -> DataFrame:
        """Sum the finite values of ``measure`` by country and year, omitting country-years that have none."""
        valid_df = with_country(self.emission_rows).where(is_finite(measure))
        return valid_df.groupBy(*KEYS).agg(F.sum(measure).alias(measure))

    def sides(
        self, columns: Mapping[str, str], measures: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest indicators and the summed measures, keeping every key even if it has no valid values."""
        return self._all_indicator_years(columns), sum_measures(
            self.emission_rows, measures
        )

    def panel(self, columns: Mapping[str, str], measures: Sequence[str]) -> DataFrame:
        """Inner join both :meth:`sides` on country and year, excluding null or empty countries."""
        return join_copartitioned(*self.with_country().sides(columns, measures))

    def outer_panel(
        self, columns: Mapping[str, str], measures: Sequence[str]
    ) -> DataFrame:
        """Return the null-safe full outer join of both :meth:`sides`, implemented as a union and one aggregation."""
        observations_df = self.indicator_obs.select(
            *KEYS, "metric", "seq", finite(col("value")).alias("value")
        )
        union_df = observations_df.unionByName(
            self.emission_rows.select(*KEYS, *measures), allowMissingColumns=True
        )
        return union_df.groupBy(*KEYS).agg(
            *AggregationRule.LAST.columns(columns), *finite_sums(measures)
        )

    def economies(self, **extra_indicators: str) -> DataFrame:
        """Return the country-years whose ``population``, ``income`` and ``total`` are all positive.

        Extra indicators, passed as ``name=code``, are added as columns and must also be positive.
        """
        columns = {"population": POPULATION, "income": INCOME, **extra_indicators}
        all_positive = " AND ".join(f"{name} > 0" for name in [*columns, "total"])
        return join_copartitioned(self.figures(columns), self.yearly()).where(
            all_positive
        )

    def _all_indicator_years(self, columns: Mapping[str, str]) -> DataFrame:
        return pivot_metrics(
            self.indicator_obs.withColumn("value", finite(col("value"))),
            columns,
            AggregationRule.LAST,
        )
