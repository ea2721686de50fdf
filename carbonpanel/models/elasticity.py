"""Income elasticity of per capita emissions.

Spark aggregates the panel to a few sums per year, and the coefficients are solved from those aggregates alone.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    covar_pop,
    exp,
    expr,
    lit,
    map_from_arrays,
    size,
)

from carbonpanel.models.common import store_parameters
from carbonpanel.operators.bounded import collect_at_most, local_table
from carbonpanel.operators.skew import lookup_join
from carbonpanel.operators.years import MAX_YEARS, distinct_years
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.feeds import Feeds
from carbonpanel.vocabulary import KEYS
from carbonpanel.workspace import materialize, output_folder

log = logging.getLogger(__name__)

HUBER_THRESHOLD = 0.5
MAX_PASSES = 200
TOLERANCE = 1e-11

# Damping factors interpolate between the Newton step (0), which is exact once the outliers are known, and the
# iteratively reweighted least squares step (1), which is slow but always lowers the loss. Each pass tries them all.
_DAMPINGS = (0.0, 0.0001, 0.003, 0.03, 0.2, 1.0)


def build_log_panel(feeds: Feeds) -> DataFrame:
    """Return ``income``, log income ``x`` and log per capita emissions ``y`` for each country and year."""
    return feeds.economies().selectExpr(
        *KEYS, "income", "ln(income) AS x", "ln(total / population) AS y"
    )


def fit_emission_income_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log per capita emissions as a quadratic in ``ln(income / 10000)`` for each year, and find its peak.

    The fit uses powers of the centred log income for numerical stability when incomes are close together.
    Years with fewer than five distinct incomes are excluded.
    """
    panel = materialize(build_log_panel(Feeds.read(spark, data_dir)).drop("country"))
    year_stats = panel.groupBy("year").agg(
        avg("x").alias("centre"), count_distinct("income").alias("n_incomes")
    )
    centred = lookup_join(
        panel, year_stats.where("n_incomes >= 5"), ["year"]
    ).selectExpr(
        "year", "y", "centre - ln(10000D) AS shift", "x - centre AS u", "u * u AS v"
    )
    moments = centred.groupBy("year", "shift").agg(
        expr("count(*) AS n_countries"),
        expr("min(y) < max(y) AS varies"),
        *(avg(name).alias(name) for name in "uvy"),
        *(
            covar_pop(a, b).alias(a + b)
            for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
        ),
    )
    coefficients = moments.selectExpr(
        "*",
        "IF(varies, try_divide(uy * vv - vy * uv, uu * vv - uv * uv), 0) AS slope",
        "IF(varies, try_divide(vy * uu - uy * uv, uu * vv - uv * uv), 0) AS b2",
    )
    return coefficients.selectExpr(
        "year",
        "n_countries",
        "y - slope * (u + shift) + b2 * (shift * shift - v) AS b0",
        "slope - 2 * b2 * shift AS b1",
        "b2",
        "IF(varies, try_divide(slope * uy + b2 * vy, yy), NULL) AS r_squared",
        "IF(b2 < 0, -b1 / (2 * b2), NULL) AS turning_x",
    )


def two_way_income_elasticity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the income elasticity of per capita emissions with country and year fixed effects.

    Demeaning by country removes the country effects, however many there are. That leaves one equation
    per year, which is solved directly, so an unbalanced panel needs no iteration. The fit counts as
    converged if those equations hold, which is recorded in ``fit_report``.
    """
    country_window = Window.partitionBy("country")
    panel = materialize(
        build_log_panel(Feeds.read(spark, data_dir)).select(
            *KEYS,
            "y",
            (col("x") - avg("x").over(country_window)).alias("dx"),
            (col("y") - avg("y").over(country_window)).alias("dy"),
            collect_list("year").over(country_window).alias("own_years"),
        )
    )
    years = distinct_years(panel)
    elasticity, year_effects, max_residual = _solve_year_equations(panel, years)
    converged = max_residual <= 1e-9
    log.log(
        logging.INFO if converged else logging.WARNING,
        "two-way fit converged: %s",
        converged,
    )
    store_parameters(
        spark,
        [(elasticity, converged, max_residual)],
        "elasticity double, converged boolean, largest_mean_residual double",
        f"{output_folder(spark, output, 'two_way_income_elasticity')}/two_way_elasticity/fit_report",
    )

    effects = map_from_arrays(
        lit(years).cast("array<int>"), lit(year_effects).cast("array<double>")
    )
    mean_year_effect = aggregate(
        "own_years", lit(0.0), lambda acc, year: acc + effects[year]
    ) / size("own_years")
    fitted = (
        expr("y - dy")
        + (elasticity or 0.0) * col("dx")
        + effects[col("year")]
        - mean_year_effect
    )
    return panel.select(
        *KEYS,
        lit(elasticity).cast("double").alias("elasticity"),
        exp(fitted).alias("fitted_per_head"),
    )


def _solve_year_equations(
    panel: DataFrame, years: Sequence[int]
) -> tuple[float | None, list[float], float]:
    """Return the elasticity (None if unidentified), the year effects and the largest absolute yearly mean residual."""
    if not years:
        return None, [], 0.0
    overlaps_sql = ", ".join(
        f"sum(IF(array_contains(own_years, {year}), 1 / size(own_years), 0))"
        for year in years
    )
    sums = panel.groupBy("year").agg(
        expr(
            "array(count(*), sum(dx), sum(dy), sum(dx * dx), sum(dx * dy)) AS moments"
        ),
        expr(f"array({overlaps_sql}) AS overlaps"),
    )
    rows = sorted(collect_at_most(sums, MAX_YEARS, "years"))
    n, x, y, xx, xy = np.array([row.moments for row in rows]).T
    overlap_matrix = np.array([row.overlaps for row in rows])
    gram_matrix = np.diag(overlap_matrix.sum(axis=1)) - overlap_matrix
    inverse = np.linalg.pinv(gram_matrix, rcond=1e-12, hermitian=True)

    residual_variation = xx.sum() - x @ inverse @ x
    is_identified = residual_variation > max(1e-12 * xx.sum(), 1e-24 * n.sum())
    elasticity = (
        float((xy.sum() - x @ inverse @ y) / residual_variation)
        if is_identified
        else None
    )
    partial_residuals = y - (elasticity or 0.0) * x
    effects = inverse @ partial_residuals
    return (
        elasticity,
        effects.tolist(),
        float(np.abs((partial_residuals - gram_matrix @ effects) / n).max()),
    )


def robust_income_elasticity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Huber regression of log per capita emissions on log income for each year.

    The Huber loss limits the influence of unit errors and outlier countries. All years are fitted in
    the same few passes, and ``fit_report`` records which converged. A year needs at least five countries
    and two distinct incomes.
    """
    panel = materialize(build_log_panel(Feeds.read(spark, data_dir)).drop("country"))
    ols_stats = panel.groupBy("year").agg(
        expr("count(*) AS n_countries"),
        expr("min(income) < max(income) AS varies"),
        expr("avg(x) AS centre"),
        expr("coalesce(nullif(stddev_pop(x), 0), 1) AS spread"),
        expr("avg(y) AS level"),
        expr("covar_pop(x, y) AS covariance"),
    )
    eligible_years = ols_stats.where("n_countries >= 5 AND varies")
    fits = _fit_huber_lines(
        panel,
        {row.year: row for row in collect_at_most(eligible_years, MAX_YEARS, "years")},
    )
    folder = f"{output_folder(spark, output, 'robust_income_elasticity')}/robust_elasticity/fit_report"
    write_table(fits, folder, single_file=True)
    return eligible_years.join(broadcast(fits), "year").select(
        "year", "n_countries", "intercept", "elasticity"
    )


def _fit_huber_lines(panel: DataFrame, year_stats: Mapping[int, Row]) -> DataFrame:
    """Return each year's coefficients and convergence flag. Optimises on standardised ``x``, initialised from OLS."""
    trials = {
        year: [np.array([stats.level, stats.covariance / stats.spread])]
        for year, stats in year_stats.items()
    }
    best = {}
    for _ in range(MAX_PASSES):
        if not trials:
            break
        for year, results in _evaluate_trial_lines(panel, year_stats, trials).items():
            best[year] = min(
                results, key=lambda result: (not _has_converged(result), result.loss)
            )
        trials = {
            year: _propose_trial_lines(best[year])
            for year in trials
            if not _has_converged(best[year])
        }
    if trials:
        log.warning("the robust fit did not converge for the years %s", sorted(trials))

    fits = []
    for year, stats in year_stats.items():
        elasticity = best[year].slope / stats.spread
        fits.append(
            (
                year,
                best[year].level - elasticity * stats.centre,
                elasticity,
                year not in trials,
            )
        )
    return local_table(
        panel.sparkSession,
        fits,
        "year int, intercept double, elasticity double, converged boolean",
    )


def _evaluate_trial_lines(
    panel: DataFrame,
    year_stats: Mapping[int, Row],
    trials: Mapping[int, Sequence[np.ndarray]],
) -> dict[int, list[Row]]:
    """Compute the loss, negative gradient and Hessians (exact and IRLS) of each year's trial lines in one pass."""
    trial_rows = [
        (
            year,
            year_stats[year].centre,
            year_stats[year].spread,
            trial,
            float(intercept),
            float(slope),
        )
        for year, candidates in trials.items()
        for trial, (intercept, slope) in enumerate(candidates)
    ]
    schema = (
        "year int, centre double, spread double, trial int, level double, slope double"
    )
    residuals = panel.join(
        broadcast(local_table(panel.sparkSession, trial_rows, schema)), "year"
    ).selectExpr(
        "*",
        "(x - centre) / spread AS u",
        "y - level - slope * u AS r",
        f"{HUBER_THRESHOLD}D / greatest(abs(r), {HUBER_THRESHOLD}D) AS weight",
        "IF(weight = 1, 1D, 0D) AS inside",
    )
    trial_stats = residuals.groupBy("year", "trial", "level", "slope").agg(
        expr("avg(weight * r * (r - weight * r / 2)) AS loss"),
        expr("array(avg(weight * r), avg(weight * r * u)) AS downhill"),
        expr(
            "array(avg(inside), avg(inside * u), avg(inside * u), avg(inside * u * u)) AS exact_curvature"
        ),
        expr(
            "array(avg(weight), avg(weight * u), avg(weight * u), avg(weight * u * u)) AS cautious_curvature"
        ),
    )
    results = defaultdict(list)
    for row in collect_at_most(trial_stats, len(trial_rows), "trial lines"):
        results[row.year].append(row)
    return results


def _has_converged(result: Row) -> bool:
    return max(map(abs, result.downhill)) <= TOLERANCE


def _propose_trial_lines(result: Row) -> list[np.ndarray]:
    hessian, irls_hessian = np.reshape(
        [result.exact_curvature, result.cautious_curvature], (2, 2, 2)
    )
    coefficients = np.array([result.level, result.slope])
    return [
        coefficients
        + np.linalg.pinv(hessian + damping * (irls_hessian - hessian)) @ result.downhill
        for damping in _DAMPINGS
    ]
