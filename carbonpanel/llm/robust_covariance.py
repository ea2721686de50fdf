"""Distributed minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the fixed-size subset with the smallest covariance determinant.
It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the points closest to the
current estimate, then refit on them. Each step runs two aggregations over all points, both with map-side partial
aggregation, so no task has to hold a whole group. Only the small covariance matrices are factorised in NumPy.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log1p,
    min_by,
    percentile,
    posexplode,
    struct,
    when,
)

from carbonpanel.llm.staging import StagedTable, join_lookup, stage

_FIT_KEYS = ["group", "start"]
_ESTIMATE_SCHEMA = "group long, start int, previous double, log_det double, center array<double>, whitening array<double>"


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 99))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class MinimumCovariance:
    """MCD estimator for points stored in the feature columns ``x0``, ``x1``, etc.

    ``noise`` holds one standard deviation per feature, whose square is added to the covariance diagonal. This
    regularization keeps the matrix invertible when most points share a value and sets the scale below which
    differences are negligible. ``support`` is the fraction of points used for the raw estimate. C-steps run from two
    initializations, the medians and the means, until the log-determinant improves by no more than ``tolerance``.
    The better result is then refitted on all points within its ``refit_quantile`` distance cutoff.
    """

    noise: Sequence[float]
    support: float = 0.75
    min_points: int = 30
    tolerance: float = 0.01
    refit_quantile: float = 0.999

    def fit(self, points: DataFrame) -> StagedTable:
        """Fit ``center`` and ``whitening`` for each ``group`` with at least ``min_points`` rows in a materialized table."""
        estimates = self._factorise(self._starts(points))
        converged = []
        size_bytes = self.row_bytes * estimates.rows
        active, n_active = estimates.table, estimates.rows
        while n_active:
            distances = self._measure(points, active, size_bytes)
            # Bin the distances to keep the shuffled percentile histograms small.
            distances = distances.withColumn("level", ceil(log1p("distance") * 1000))
            cutoffs = distances.groupBy(_FIT_KEYS).agg(
                percentile("level", self.support).alias("edge")
            )
            support_points = join_lookup(
                distances, cutoffs, _FIT_KEYS, size_bytes
            ).where("level <= edge")
            estimates = self._factorise(self._moments(support_points, self.support))
            converged.append(estimates.table.where(~self._has_improved()))
            active = estimates.table.where(self._has_improved())
            n_active = estimates.metrics["n_improved"]
        if not converged:
            return estimates
        best = min_by(struct("*"), struct("log_det", "start")).alias("best")
        raw_estimates = (
            reduce(DataFrame.union, converged)
            .groupBy("group")
            .agg(best)
            .select("best.*")
        )
        inlier_cutoff = chi_square_quantile(self.refit_quantile, len(self.noise))
        inliers = self._measure(points, raw_estimates, size_bytes).where(
            col("distance") <= inlier_cutoff
        )
        return self._factorise(self._moments(inliers, self.refit_quantile))

    def squared_distance(self) -> Column:
        """Build the squared Mahalanobis distance expression for points already joined with their estimates."""
        row_terms = [[] for _ in self.noise]
        for flat_idx, (i, j) in enumerate(self._triangle()):
            row_terms[i].append(f"whitening[{flat_idx}] * (x{j} - center[{j}])")
        return expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in row_terms))

    @property
    def row_bytes(self) -> int:
        """Upper bound on the size of one estimate row, in bytes."""
        return 128 + 8 * (len(self.noise) + len(self._triangle()))

    def _triangle(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.noise)) for j in range(i + 1)]

    def _has_improved(self) -> Column:
        return coalesce(col("previous") - col("log_det") > self.tolerance, lit(True))

    def _measure(
        self, points: DataFrame, estimates: DataFrame, size_bytes: int
    ) -> DataFrame:
        return join_lookup(points, estimates, ["group"], size_bytes).withColumn(
            "distance", self.squared_distance()
        )

    def _mean_and_covariance(self, correction: float) -> str:
        means = ", ".join(f"avg(x{i})" for i in range(len(self.noise)))
        covariances = ", ".join(
            f"{correction}D * (avg(x{i} * x{j}) - avg(x{i}) * avg(x{j}))"
            for i, j in self._triangle()
        )
        return f"named_struct('center', array({means}), 'covariance', array({covariances}))"

    def _starts(self, points: DataFrame) -> DataFrame:
        # For a normal distribution, the 0.16 and 0.84 quantiles are one standard deviation from the median.
        quantiles = "array(0.16, 0.5, 0.84)"
        quantile_exprs = (
            f"percentile(rint(x{i} * 200) / 200, {quantiles}) AS q{i}"
            for i in range(len(self.noise))
        )
        agg_exprs = [
            "count(*) AS n",
            f"{self._mean_and_covariance(1)} AS classical",
            *quantile_exprs,
        ]
        group_stats = (
            points.groupBy("group")
            .agg(*map(expr, agg_exprs))
            .where(col("n") >= self.min_points)
        )
        medians = ", ".join(f"q{i}[1]" for i in range(len(self.noise)))
        variances = ", ".join(
            f"pow(least(q{i}[2] - q{i}[1], q{i}[1] - q{i}[0]), 2)" if i == j else "0D"
            for i, j in self._triangle()
        )
        robust = expr(
            f"named_struct('center', array({medians}), 'covariance', array({variances}))"
        )
        initial_moments = group_stats.select(
            "group", posexplode(array(robust, "classical")).alias("start", "moments")
        )
        return initial_moments.select(
            *_FIT_KEYS, lit(None).cast("double").alias("previous"), "moments.*"
        )

    def _moments(self, subset: DataFrame, fraction: float) -> DataFrame:
        """Compute moments of each group's central ``fraction``, with a consistency correction for normal data."""
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, len(self.noise)), len(self.noise) + 2
        )
        # Initial estimates are not fitted on a subset, so the first C-step is not compared against them.
        prev_log_det = F.max(
            when(col("previous").isNull(), math.inf).otherwise(col("log_det"))
        ).alias("previous")
        moments = subset.groupBy(_FIT_KEYS).agg(
            prev_log_det, expr(self._mean_and_covariance(correction)).alias("moments")
        )
        return moments.select(*_FIT_KEYS, "previous", "moments.*")

    def _factorise(self, moments: DataFrame) -> StagedTable:
        estimates = moments.mapInArrow(
            partial(_whiten, tuple(self.noise)), _ESTIMATE_SCHEMA
        )
        return stage(
            estimates, "covariance_estimates", n_improved=count_if(self._has_improved())
        )


def _whiten(
    noise: Sequence[float], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regularize each covariance and replace it with its inverse Cholesky factor. Both are packed lower triangles."""
    row_idx, col_idx = np.tril_indices(len(noise))
    for batch in batches:
        covariances = np.tile(np.diag(np.square(noise)), (len(batch), 1, 1))
        covariances[:, row_idx, col_idx] += (
            batch["covariance"].flatten().to_numpy().reshape(len(batch), len(row_idx))
        )
        factors = np.linalg.cholesky(covariances)
        passthrough_cols = {name: batch[name] for name in (*_FIT_KEYS, "previous")}
        log_det = 2 * np.log(factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
        whitening = pa.array(
            list(np.linalg.inv(factors)[:, row_idx, col_idx]), pa.list_(pa.float64())
        )
        yield pa.record_batch(
            {
                **passthrough_cols,
                "log_det": log_det,
                "center": batch["center"],
                "whitening": whitening,
            }
        )
