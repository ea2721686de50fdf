"""The multiple imputation model, vectorised over one block of countries at a time.

In log space, each value is modelled as a country *level*, plus a country *slope* times the year, plus a
yearly *shock* common to all countries, plus a *residual*. Levels, slopes and residuals are each multivariate
normal across variables, so a country's observed values inform its missing ones, both overall and
within a given year. A block is an array of shape (countries, years, variables), with NaN for missing values.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

COUNTRY_YEARS_PER_BLOCK = 2_000


def blocks(
    batches: Iterable[pa.RecordBatch], years: np.ndarray, n_variables: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a partition's country rows into small batches, yielding each with dense ``values`` and ``logs`` arrays."""
    size = max(1, COUNTRY_YEARS_PER_BLOCK // len(years))
    for countries in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        year_lists = countries["years"]
        indices = year_lists.value_parent_indices().to_numpy(), np.searchsorted(
            years, year_lists.flatten().to_numpy()
        )
        values, logs = np.full((2, len(countries), len(years), n_variables), np.nan)
        for block, name in ((values, "values"), (logs, "logs")):
            block[indices] = (
                countries[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_variables)
            )
        yield countries, values, logs


class LogLinearTrends:
    """Least-squares trends of log values per country and variable, excluding outliers."""

    def __init__(self, block: np.ndarray, years: np.ndarray, doubtful_ratio: float):
        logs = np.ma.masked_invalid(block)
        self.is_doubtful = (
            abs(logs - np.ma.median(logs, axis=1)[:, None]) > np.log(doubtful_ratio)
        ).filled(False)
        logs = np.ma.masked_where(self.is_doubtful, logs)
        observed_years = np.ma.array(
            np.broadcast_to(years[:, None], block.shape), mask=logs.mask
        )
        self.n_years = np.ma.masked_equal(logs.count(axis=1), 0)
        self.level = logs.mean(axis=1)
        self.steps = (
            years[:, None] - observed_years.mean(axis=1).filled(years.mean())[:, None]
        )
        self.spread = np.ma.masked_equal(observed_years.var(axis=1), 0) * self.n_years
        self.slope = (logs * self.steps).sum(axis=1) / self.spread
        # Correct the residuals for the two degrees of freedom used by the fit.
        scale = np.ma.sqrt(self.n_years / (self.n_years - 2))
        self.residual = (
            logs - self.level[:, None] - self.slope[:, None] * self.steps
        ) * scale[:, None]

    def moments(self, min_years_for_slope: int) -> np.ndarray:
        """Return the sufficient statistics for :meth:`PanelModel.fit` as a flat array, additive across blocks."""
        reliable_slope = np.ma.masked_where(
            self.n_years < min_years_for_slope, self.slope
        )
        stats = []
        for values in (
            self.level,
            reliable_slope,
            self.residual.reshape(-1, self.level.shape[1]),
        ):
            augmented = np.hstack([values.filled(0), ~np.ma.getmaskarray(values)])
            stats.append(augmented.T @ augmented)
        stats += [self.residual.filled(0).sum(axis=0), self.residual.count(axis=0)]
        return np.concatenate([stat.ravel() for stat in stats])


class JointNormal(NamedTuple):
    """A multivariate normal over the variables. The mean is sampled per imputation to reflect its uncertainty."""

    means: np.ndarray
    covariance: np.ndarray
    n_values: np.ndarray

    @classmethod
    def fit(
        cls, gram: np.ndarray, versions: int, rng: np.random.Generator
    ) -> "JointNormal":
        """Estimate the means and covariance from pairwise-complete observations."""
        n_vars = len(gram) // 2
        products = gram[:n_vars, :n_vars]
        sums = gram[:n_vars, n_vars:]
        counts = gram[n_vars:, n_vars:]
        means = sums / np.maximum(counts, 1)
        covariance = _make_positive_definite(
            (products - sums * means.T) / np.maximum(counts - 1, 1)
        )
        errors = (
            rng.standard_normal((versions, n_vars)) @ np.linalg.cholesky(covariance).T
        )
        return cls(
            np.diag(means) + errors / np.sqrt(np.maximum(np.diag(counts), 1)),
            covariance,
            np.diag(counts),
        )

    def draw(
        self, observed: np.ma.MaskedArray, noise_var: np.ndarray, normals: np.ndarray
    ) -> np.ndarray:
        """Sample all variables conditional on ``observed`` values with measurement variance ``noise_var``.

        Each sample is drawn from the prior and then adjusted by regression on the observed values.
        """
        is_observed = ~np.ma.getmaskarray(observed)[..., None, :]
        noise_var = np.ma.filled(noise_var, 0)[..., None, :]
        prior = self.means + normals[..., 0] @ np.linalg.cholesky(self.covariance).T
        residuals = (
            observed.filled(0)[..., None, :]
            - prior
            - normals[..., -1] * np.sqrt(noise_var)
        ) * is_observed
        obs_cov = self.covariance * is_observed * is_observed.mT + np.eye(
            len(self.covariance)
        ) * (noise_var + ~is_observed)
        return prior + np.linalg.solve(obs_cov, residuals.mT).mT @ self.covariance


class PanelModel(NamedTuple):
    """The fitted distributions, with expected shocks per year and sampled shocks per year and imputation."""

    level: JointNormal
    slope: JointNormal
    residual: JointNormal
    expected_shocks: np.ndarray
    shocks: np.ndarray

    @classmethod
    def fit(
        cls, moments: np.ndarray, n_variables: int, versions: int, seed: int
    ) -> "PanelModel":
        """Fit the model from :meth:`LogLinearTrends.moments` summed over all countries."""
        rng = np.random.default_rng(seed)
        dim = 2 * n_variables
        grams, yearly_stats = np.split(moments, [3 * dim * dim])
        level, slope, residual = (
            JointNormal.fit(gram, versions, rng) for gram in grams.reshape(3, dim, dim)
        )
        sums, counts = yearly_stats.reshape(2, -1, n_variables)
        means = sums / np.maximum(counts, 1)
        shock_variance = (sums * means).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
        # Shrinkage weights: the fewer countries report in a year, the less certain its shock estimate is.
        weights = (
            counts
            * shock_variance
            / (counts * shock_variance + np.diag(residual.covariance))
        )
        errors = rng.standard_normal((len(means), versions, n_variables))
        shocks = (weights * means)[:, None] + np.sqrt((1 - weights) * shock_variance)[
            :, None
        ] * errors
        return cls(level, slope, residual, weights * means, shocks)

    def draw(self, trends: LogLinearTrends, seeds: np.ndarray) -> np.ndarray:
        """Sample log values by country, year, imputation and variable. Variables with no observations are NaN.

        Each country is seeded independently, so its samples are deterministic across task retries.
        """
        shape = (len(self.shocks) + 2, *self.level.means.shape, 2)
        normals = np.array(
            [
                np.random.default_rng(int(seed) % 2**64).standard_normal(shape)
                for seed in seeds
            ]
        )
        variance = np.diag(self.residual.covariance)
        levels = self.level.draw(trends.level, variance / trends.n_years, normals[:, 0])
        slopes = self.slope.draw(trends.slope, variance / trends.spread, normals[:, 1])
        residuals = self.residual.draw(
            trends.residual - self.expected_shocks, 0 * variance, normals[:, 2:]
        )
        samples = (
            levels[:, None]
            + slopes[:, None] * trends.steps[:, :, None]
            + self.shocks
            + residuals
        )
        return np.where(self.level.n_values > 0, samples, np.nan)


def _make_positive_definite(covariance: np.ndarray) -> np.ndarray:
    """Repair a possibly indefinite pairwise estimate by flooring eigenvalues at the most negative one's magnitude."""
    std_devs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    scale = np.outer(std_devs, std_devs)
    correlation = np.clip(covariance / scale, -1, 1)
    np.fill_diagonal(correlation, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    repaired = (
        eigenvectors * np.maximum(eigenvalues, max(-eigenvalues[0], 1e-6))
    ) @ eigenvectors.T
    return scale * repaired / np.sqrt(np.outer(np.diag(repaired), np.diag(repaired)))
