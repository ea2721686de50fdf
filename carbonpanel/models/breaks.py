"""Detect level shifts in a country's emissions, which usually indicate a change in methodology or coverage.

The model is a linear trend in log emissions with a single step. Every year is a candidate break year. By the
Frisch-Waugh theorem, each candidate needs only cumulative sums of the trend-only residuals, so one window over
the country's years evaluates them all.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    least,
    lit,
    log,
    row_number,
    when,
)

from carbonpanel.operators.series import neighbouring_medians
from carbonpanel.sources.feeds import Feeds
from carbonpanel.vocabulary import KEYS

MIN_YEARS_PER_SIDE = 3
# A year that differs from the years on both sides by a factor of about 20 is a spike: a data error, not a shift.
SPIKE_LOG_DEVIATION = 3.0
# Even without a break, the maximum t statistic over a dozen candidates far exceeds the single-test critical value.
BREAK_SCORE = 5.0
# Noise floor on the log scale. It keeps rounding errors from inflating the score of a perfectly smooth series.
MIN_NOISE = 0.001


def find_level_shifts(totals: DataFrame) -> DataFrame:
    """Return the ``year``, log ``step`` and t statistic ``score`` of each country's most likely level shift.

    Countries with too few positive totals are omitted. The trend is fitted to ``n_years`` years after excluding
    ``n_spikes`` outliers. If too few years remain, the shift is null.
    """
    country_window = Window.partitionBy("country")
    suffix_window = country_window.orderBy(desc("year")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    min_deviation = least(
        *(F.abs(col("level") - median) for median in neighbouring_medians("level"))
    )
    series = totals.where("total > 0").select(*KEYS, log("total").alias("level"))
    series = series.withColumn("is_usual", min_deviation <= SPIKE_LOG_DEVIATION)
    t, y = (when(col("is_usual"), col(name)) for name in ("year", "level"))
    centred = series.select(
        *KEYS,
        (t - avg(t).over(country_window)).alias("t"),
        (y - avg(y).over(country_window)).alias("y"),
    )
    sums = centred.select(
        *KEYS,
        "t",
        count("t").over(country_window).alias("n_years"),
        count_if(isnull("t")).over(country_window).alias("n_spikes"),
        *(
            F.sum(col(a) * col(b)).over(country_window).alias(a + b)
            for a, b in ("tt", "ty", "yy")
        ),
        count("t").over(suffix_window).alias("n_after"),
        F.sum("t").over(suffix_window).alias("t_after"),
        F.sum("y").over(suffix_window).alias("y_after"),
    )
    candidates = sums.where(
        f"n_years + n_spikes >= {2 * MIN_YEARS_PER_SIDE}"
    ).selectExpr(
        "*",
        f"t IS NOT NULL AND least(n_after, n_years - n_after) >= {MIN_YEARS_PER_SIDE} AS is_trial",
        "IF(is_trial, n_after * (n_years - n_after) / n_years - t_after * t_after / tt, NULL) AS step_variation",
        "IF(is_trial, (y_after - t_after * ty / tt) / step_variation, NULL) AS step",
        "IF(is_trial, (yy - ty * ty / tt - step * step * step_variation) / (n_years - 3), NULL) AS noise_variance",
        f"step * sqrt(step_variation / greatest(noise_variance, pow({MIN_NOISE}, 2))) AS score",
    )
    score_rank = row_number().over(
        country_window.orderBy(F.abs("score").desc(), "year")
    )
    best = candidates.withColumn("place", score_rank).where("place = 1")
    return best.selectExpr(
        "country",
        "IF(is_trial, year, NULL) AS year",
        "n_years",
        "n_spikes",
        "step",
        "score",
    )


def emission_series_breaks(
    spark: SparkSession, data_dir: str, threshold: float = BREAK_SCORE
) -> DataFrame:
    """Find each country's most likely structural break in emissions. Trends across a break are misleading.

    ``break_year`` is the first year at the new level and ``shift_percent`` is the size of the shift, net of the
    country's trend. ``is_break`` is true if the t statistic, ``score``, exceeds ``threshold`` in absolute value.
    ``n_spikes`` counts the isolated outlier years that were excluded. Countries with fewer than six positive
    totals are omitted.
    """
    shifts = find_level_shifts(Feeds.read(spark, data_dir).yearly()).selectExpr(
        "country",
        "year AS break_year",
        "n_years",
        "n_spikes",
        "expm1(step) * 100 AS shift_percent",
        "score",
    )
    return shifts.withColumn(
        "is_break", coalesce(F.abs("score") > threshold, lit(False))
    )
