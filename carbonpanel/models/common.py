"""Shared model utilities: feature standardisation, linear regression and parameter storage."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from carbonpanel.functions.literals import sql_double
from carbonpanel.operators.bounded import local_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation, computed over ``n_rows`` rows."""

    n_rows: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the statistics in one pass. Constant features get a standard deviation of exactly zero."""
        means_sql = ", ".join(f"coalesce(avg({name}), 0D)" for name in features)
        stddevs_sql = ", ".join(
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0D)"
            for name in features
        )
        n_rows, *moments = df.selectExpr(
            "count(*)", f"array({means_sql})", f"array({stddevs_sql})"
        ).first()
        if not np.isfinite(moments).all():
            raise ValueError(
                f"one of {', '.join(features)} has values too large to standardise"
            )
        return cls(n_rows, *(dict(zip(features, values)) for values in moments))

    def z_score(self, name: str) -> str:
        """Build SQL for a feature's z-score, which is 0 if the feature is constant."""
        if not self.deviations[name]:
            return "0D"
        return f"(({name} - {sql_double(self.means[name])}) / {sql_double(self.deviations[name])})"


def clip_sql(expression: str, lower: float, upper: float) -> str:
    """Build SQL that clips an expression to ``[lower, upper]``, treating null as 0."""
    return f"greatest({sql_double(lower)}, least({sql_double(upper)}, coalesce({expression}, 0D)))"


def weighted_sum_sql(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build SQL for the weighted sum of the terms."""
    return f"({' + '.join(f'{sql_double(weight)} * {term}' for weight, term in zip(weights, terms, strict=True))})"


def fit_linear(
    train_df: DataFrame,
    terms: Sequence[str],
    regression: LinearRegression,
    **derived_columns: str,
) -> PipelineModel:
    """Regress the ``label`` column on SQL terms, which may reference ``derived_columns``.

    The derived columns and terms are part of the pipeline, so a saved model can be applied directly to new rows.
    """
    features = {f"term_{index}": term for index, term in enumerate(terms)}
    select_list = ", ".join(
        f"{sql} AS {name}" for name, sql in {**derived_columns, **features}.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(train_df)


def store_parameters(
    spark: SparkSession, rows: Sequence[Sequence], schema: str, folder: str
) -> None:
    """Write model parameters or a fit report as a small Parquet table."""
    local_table(spark, rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def store_report(summary: DataFrame, folder: str) -> None:
    """Log and write a one-row summary of a model's error metrics."""
    row = summary.first()
    log.info("%s: %s", folder, row.asDict())
    store_parameters(summary.sparkSession, [row], summary.schema.toDDL(), folder)
