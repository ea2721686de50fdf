"""Country profiles: a PCA-based development index and k-means clustering."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, desc, expr, lit

from carbonpanel.functions.literals import sql_double
from carbonpanel.models.common import Scaling, store_parameters, weighted_sum_sql
from carbonpanel.operators.ordering import add_row_numbers
from carbonpanel.sources.feeds import Feeds, latest_year
from carbonpanel.vocabulary import (
    ENROLMENT,
    INCOME,
    KEYS,
    LIFE_EXPECTANCY,
    UNEMPLOYMENT,
)
from carbonpanel.workspace import materialize, output_folder

log = logging.getLogger(__name__)

MAX_CLUSTERING_PASSES = 100
# Clustering has converged once another iteration would reassign at most this fraction of the countries.
CONVERGENCE_FRACTION = 0.02

_FEATURE_COLUMNS = ("z_income", "z_life", "z_emissions")
_CENTROID_SCHEMA = "cluster int, z_income double, z_life double, z_emissions double"
_SCALING_SCHEMA = "feature string, mean double, deviation double"


def development_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a development score per country-year from income, life expectancy, enrolment and unemployment.

    The score is 100 plus ten times the first principal component of the standardised features, and
    increases with income. Each feature's mean, standard deviation and weight are saved for scoring later years.
    """
    codes = {
        "income": INCOME,
        "life_expectancy": LIFE_EXPECTANCY,
        "enrolment": ENROLMENT,
        "unemployment": UNEMPLOYMENT,
    }
    indicators = (
        Feeds.read(spark, data_dir)
        .figures(codes)
        .withColumn("log_income", F.log("income"))
    )
    features = ["log_income", "life_expectancy", "enrolment", "unemployment"]
    df = materialize(indicators.select(*KEYS, *features).dropna())

    scaling = Scaling.of(df, features)
    z_scores = [scaling.z_score(name) for name in features]
    correlations = df.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0D)" for a in z_scores for b in z_scores)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(list(correlations), (len(features), -1))
    )
    weights = eigenvectors[:, -1] if eigenvectors[0, -1] >= 0 else -eigenvectors[:, -1]
    explained_variance_ratio = (
        float(eigenvalues[-1] / eigenvalues.sum()) if eigenvalues.sum() > 0 else None
    )

    store_parameters(
        spark,
        [
            (name, scaling.means[name], scaling.deviations[name], weight)
            for name, weight in zip(features, weights)
        ],
        "feature string, mean double, deviation double, weight double",
        f"{output_folder(spark, output, 'development_index')}/development_index/model",
    )
    score = expr(f"100 + 10 * {weighted_sum_sql(weights, z_scores)} AS score")
    return df.select(
        *KEYS,
        score,
        lit(explained_variance_ratio).cast("double").alias("explained_share"),
    )


def cluster_country_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster countries by income, life expectancy and per-capita emissions in each one's latest complete year.

    K-means is initialised from equal-sized income groups, so the clusters are deterministic and at least
    as compact as the income groups alone. The centroids and scaling parameters are saved,
    along with a convergence report.
    """
    latest = latest_year(Feeds.read(spark, data_dir).economies(life=LIFE_EXPECTANCY))
    features = latest.selectExpr(
        *KEYS, "ln(income) AS income", "life", "ln(total / population) AS emissions"
    )
    ranked = add_row_numbers(features, ["income", "country"], "income_rank")
    scaling = Scaling.of(ranked, ["income", "life", "emissions"])
    points = ranked.selectExpr(
        *KEYS,
        *(f"{scaling.z_score(name)} AS z_{name}" for name in scaling.means),
        f"int((income_rank - 1) * {clusters} DIV {max(1, scaling.n_rows)}) AS cluster",
    )
    centroids, n_iter, converged = _fit_centroids(points, clusters, scaling.n_rows)

    output_dir = (
        f"{output_folder(spark, output, 'cluster_country_profiles')}/country_profiles"
    )
    scaling_params = [
        (f"z_{name}", mean, scaling.deviations[name])
        for name, mean in scaling.means.items()
    ]
    store_parameters(spark, scaling_params, _SCALING_SCHEMA, f"{output_dir}/scaling")
    store_parameters(
        spark,
        [(i, *c) for i, c in enumerate(centroids)],
        _CENTROID_SCHEMA,
        f"{output_dir}/centres",
    )
    store_parameters(
        spark,
        [(n_iter, converged)],
        "n_passes int, settled boolean",
        f"{output_dir}/fit_report",
    )
    return (
        points.withColumn("cluster", _nearest_centroid(centroids))
        if centroids
        else points
    )


def _fit_centroids(
    points: DataFrame, n_clusters: int, n_points: int
) -> tuple[list[Sequence[float]], int, bool]:
    """Run Lloyd's algorithm from the ``cluster`` assignments and return ``(centroids, n_iter, converged)``."""
    if not n_points:
        return [], 0, True
    centroids, _ = _group_means(points, col("cluster"), col("cluster"))
    previous = None
    for n_iter in range(1, MAX_CLUSTERING_PASSES + 1):
        while len(centroids) < n_clusters and (
            farthest_point := _find_farthest_point(points, centroids)
        ):
            previous = None
            centroids = [*centroids, farthest_point]
        means, n_reassigned = _group_means(
            points,
            _nearest_centroid(centroids),
            _nearest_centroid(previous or centroids),
        )
        if previous and n_reassigned <= CONVERGENCE_FRACTION * n_points:
            return previous, n_iter, True
        previous, centroids = centroids, means
    log.warning("the clusters had not settled after %d passes", MAX_CLUSTERING_PASSES)
    return centroids, MAX_CLUSTERING_PASSES, False


def _group_means(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[list[Sequence[float]], int]:
    """Return the mean of each non-empty cluster and the number of reassigned points."""
    mean = expr(
        f"array({', '.join(f'avg({name})' for name in _FEATURE_COLUMNS)}) AS mean"
    )
    assignments = points.select(
        *_FEATURE_COLUMNS, cluster.alias("now"), previous_cluster.alias("before")
    )
    stats = sorted(
        assignments.groupBy("now")
        .agg(mean, expr("count_if(now != before) AS n_moved"))
        .collect()
    )
    return [row.mean for row in stats], sum(row.n_moved for row in stats)


def _squared_distances(centroids: Sequence[Sequence[float]]) -> str:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {sql_double(coord)}, 2)"
            for name, coord in zip(_FEATURE_COLUMNS, centroid)
        )

    return f"array({', '.join(map(squared_distance_sql, centroids))})"


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = _squared_distances(centroids)
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _find_farthest_point(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> Row | None:
    """Return the point farthest from its nearest centroid, used to reinitialise an empty cluster."""
    candidates = points.withColumn(
        "gap", array_min(expr(_squared_distances(centroids)))
    ).where("gap > 1e-20")
    return candidates.orderBy(desc("gap"), "country").select(*_FEATURE_COLUMNS).first()
