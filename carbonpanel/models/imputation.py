"""Multiple imputation of the full panel, and regional totals with confidence intervals.

Spark aggregates each country's time series into one row. A first pass over those rows sums the moments
used to fit the model, and a second samples the imputations. Rubin's rules then convert the
between-imputation variance into a confidence interval.
"""

from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, xxhash64

from carbonpanel.models import panel_model
from carbonpanel.models.panel_model import LogLinearTrends, PanelModel, blocks
from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.measures import aggregate_into_rows, sum_measures
from carbonpanel.operators.years import distinct_years
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds, join_copartitioned
from carbonpanel.vocabulary import MEASURES
from carbonpanel.workspace import materialize, output_folder, shuffle_partitions

# Pickle the model module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(panel_model)

FIGURES = (*INDICATOR_COLUMNS, *MEASURES)
# These range from 0 to 100, and 0 is a valid value. For all other variables, 0 is a placeholder.
PERCENTAGES = ("si_pov_gaps", "si_pov_gini", "sl_uem_totl_zs")
MIN_IMPUTATIONS = 5
# Values that differ from the country median by more than this factor are outliers: kept, but excluded from fitting.
DOUBTFUL_RATIO = 20.0
# Slopes fitted on fewer years than this are too noisy to use in estimating the slope distribution.
MIN_YEARS_FOR_SLOPE = 5

# Measures that can be summed across countries, each defined as a product of panel columns.
_ADDITIVE_MEASURES = {
    "population": ["sp_pop_totl"],
    "gdp": ["sp_pop_totl", "ny_gdp_pcap_cd"],
    **{measure: [measure] for measure in MEASURES},
}
_FLAG_SUFFIXES = ("imputed", "doubtful")
_IMPUTED_SCHEMA = ", ".join(
    ["country string", "region string", "year int", "version int"]
    + [f"{name} double" for name in FIGURES]
    + [f"{name}_{suffix} boolean" for suffix in _FLAG_SUFFIXES for name in FIGURES]
)


def impute_panel(
    feeds: Feeds,
    versions: int,
    seed: int = 0,
    doubtful_ratio: float = DOUBTFUL_RATIO,
    min_years_for_slope: int = MIN_YEARS_FOR_SLOPE,
) -> DataFrame:
    """Return ``versions`` imputed copies of the panel, covering all registered countries and reported years.

    Reported values are preserved, including outliers flagged by ``<figure>_doubtful``. All other values are
    flagged by ``<figure>_imputed``. A variable that no country reports in any year stays null.
    """
    histories = materialize(_build_country_histories(feeds))
    years = np.array(
        distinct_years(histories.select(explode("years").alias("year"))), dtype=np.int32
    )
    if not len(years):
        return local_table(histories.sparkSession, [], _IMPUTED_SCHEMA)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fitted = (
            LogLinearTrends(logs, years, doubtful_ratio)
            for _, _, logs in blocks(batches, years, len(FIGURES))
        )
        sums = sum(
            (trends.moments(min_years_for_slope) for trends in fitted), np.zeros(1)
        )
        yield pa.record_batch([np.arange(len(sums)), sums], ["place", "moment"])

    moments = (
        histories.mapInArrow(sum_partition_moments, "place bigint, moment double")
        .groupBy("place")
        .sum("moment")
    )
    model = PanelModel.fit(
        np.array([moment for _, moment in sorted(moments.collect())]),
        len(FIGURES),
        versions,
        seed,
    )
    upper_bounds = np.array(
        [100 if name in PERCENTAGES else np.inf for name in FIGURES]
    )
    column_names = [column.split()[0] for column in _IMPUTED_SCHEMA.split(", ")]

    def impute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for countries, values, logs in blocks(batches, years, len(FIGURES)):
            trends = LogLinearTrends(logs, years, doubtful_ratio)
            samples = np.expm1(
                np.clip(model.draw(trends, countries["seed"].to_numpy()), 0, 100)
            )
            is_outlier = np.broadcast_to(trends.is_doubtful[:, :, None], samples.shape)
            is_missing = np.broadcast_to(np.isnan(values)[:, :, None], samples.shape)
            imputed = np.where(
                is_missing, np.minimum(samples, upper_bounds), values[:, :, None]
            )
            country, year, version = np.indices(
                samples.shape[:3], dtype=np.int32
            ).reshape(3, -1)
            keys = [
                countries["country"].take(country),
                countries["region"].take(country),
                years[year],
                version + 1,
            ]
            arrays = (imputed, is_missing, is_outlier)
            columns = (
                column
                for array in arrays
                for column in array.reshape(-1, len(FIGURES)).T
            )
            yield pa.record_batch(
                [*keys, *(pa.array(column, from_pandas=True) for column in columns)],
                column_names,
            )

    return histories.withColumn("seed", xxhash64("country", lit(seed))).mapInArrow(
        impute_partition, _IMPUTED_SCHEMA
    )


def estimate_regional_intervals(imputed: DataFrame, versions: int) -> DataFrame:
    """Return the reported total, pooled estimate and 95% confidence interval per region, year and additive measure.

    A total over all countries has no sampling error, so only between-imputation variance contributes.
    The interval treats reported values as exact. ``n_doubtful`` counts suspected unit errors,
    and ``doubtful`` is their contribution to the total.
    """

    def build_aggregate_sql(measure: str, factors: Sequence[str]) -> str:
        amount = " * ".join(factors)
        is_imputed, is_outlier = (
            " OR ".join(f"{name}_{suffix}" for name in factors)
            for suffix in _FLAG_SUFFIXES
        )
        return f"""'{measure}' AS figure, count(*) AS n_countries, count_if({is_imputed}) AS n_imputed,
                   count_if({is_outlier}) AS n_doubtful, sum(IF({is_outlier}, {amount}, 0)) AS doubtful,
                   sum(IF({is_imputed}, 0, {amount})) AS reported, sum({amount}) AS amount"""

    totals = aggregate_into_rows(
        imputed,
        ["version", "region", "year"],
        starmap(build_aggregate_sql, _ADDITIVE_MEASURES.items()),
    )
    pooled = totals.groupBy(
        "region", "year", "figure", "n_countries", "n_imputed", "n_doubtful"
    ).agg(
        expr("max(reported) AS reported"),
        expr("avg(doubtful) AS doubtful"),
        expr("avg(amount) AS estimate"),
        expr(
            f"IF(n_imputed = 0, 0, sqrt((1 + 1 / {versions}) * var_samp(amount))) AS std_error"
        ),
    )
    margin = f"{_t_quantile(versions - 1)}D * std_error"
    # Imputed values are non-negative, so the lower bound cannot fall below the reported total.
    lower_bound = f"estimate - least({margin}, greatest(0, estimate - reported)) AS low"
    return pooled.selectExpr("*", lower_bound, f"estimate + {margin} AS high")


def impute_panel_with_uncertainty(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    versions: int = 10,
    seed: int = 0,
    doubtful_ratio: float = DOUBTFUL_RATIO,
    min_years_for_slope: int = MIN_YEARS_FOR_SLOPE,
) -> DataFrame:
    """Estimate regional population, GDP and emission totals, with confidence intervals reflecting missing data.

    All missing values are imputed jointly, ``versions`` times. The imputed panels are
    saved so that other statistics can be pooled across them in the same way.

    Model fitting excludes values that differ from the country median by more than a factor of ``doubtful_ratio``,
    and slopes from countries with fewer than ``min_years_for_slope`` years of data.
    """
    if versions < MIN_IMPUTATIONS:
        raise ValueError(f"a range needs at least {MIN_IMPUTATIONS} versions")
    output_dir = f"{output_folder(spark, output, 'impute_panel_with_uncertainty')}/completed_panels"
    imputed = impute_panel(
        Feeds.read(spark, data_dir), versions, seed, doubtful_ratio, min_years_for_slope
    )
    return estimate_regional_intervals(write_table(imputed, output_dir), versions)


def _build_country_histories(feeds: Feeds) -> DataFrame:
    """Return one row per registered country with ``years`` and flattened, year-major ``values`` and ``logs``."""
    panel = join_copartitioned(
        feeds.figures(INDICATOR_COLUMNS),
        sum_measures(feeds.with_country().emission_rows),
        "full",
    )
    logs = ", ".join(
        f"IF({name} {'>=' if name in PERCENTAGES else '>'} 0, log1p({name}), NULL)"
        for name in FIGURES
    )
    year_struct = (
        f"struct(year, array({', '.join(FIGURES)}) AS values, array({logs}) AS logs)"
    )
    # Sampling multiplies the row count, so set the partition count to stop AQE coalescing small partitions.
    by_country = panel.repartition(
        shuffle_partitions(panel.sparkSession), "country"
    ).groupBy("country")
    histories = by_country.agg(expr(f"collect_list({year_struct}) AS history"))
    return (
        feeds.regions()
        .hint("merge")
        .join(histories, "country", "left")
        .selectExpr(
            "country",
            "region",
            "history.year AS years",
            "flatten(history.values) AS values",
            "flatten(history.logs) AS logs",
        )
    )


def _t_quantile(degrees_of_freedom: int) -> float:
    """Approximate the 97.5% quantile of Student's t-distribution with a Cornish-Fisher expansion."""
    z = 1.959964
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return sum(term / degrees_of_freedom**power for power, term in enumerate(terms))
