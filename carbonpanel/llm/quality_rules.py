"""Quality rules: two fixed thresholds, plus outlier detection by robust Mahalanobis distance per language and source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, sqrt, when

from carbonpanel.llm.corpus import null_safe_hash
from carbonpanel.llm.robust_covariance import MinimumCovariance, chi_square_quantile
from carbonpanel.llm.staging import join_lookup, stage
from carbonpanel.llm.text_statistics import count_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature expression, transformed to be approximately normal, to the standard deviation of its noise.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_upper_words / n_words)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def apply_quality_rules(
    docs: DataFrame,
    outlier_probability: float = 1e-5,
    support: float = 0.75,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the :func:`count_text_statistics` columns, ``base_failed``, ``distance`` and ``kept`` for each input row.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty text) or more than
    ``MAX_REPEAT_PERCENT`` percent of its words are in repeated windows. The remaining documents are used to fit a
    normal distribution per language and source, and are rejected if their tail probability is below
    ``outlier_probability``.

    Texts are deduplicated before fitting so that exact duplicates cannot dominate an estimate; distinct texts with
    equal statistics still count separately. A source with fewer than ``min_group_size`` distinct texts in a language
    falls back to the language-level estimate. If the language also has too few, ``distance`` is null and only the
    base rules apply.
    """
    estimator = MinimumCovariance(tuple(FEATURES.values()), support, min_group_size)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    text_stats = stage(
        count_text_statistics(docs).withColumn("base_failed", base_failed),
        "text_statistics",
    ).table

    feature_cols = {
        f"x{i}": when(~col("base_failed"), expr(feature))
        for i, feature in enumerate(FEATURES)
    }
    df = text_stats.withColumns(
        {
            **feature_cols,
            "own": null_safe_hash("lang", "source"),
            "wider": null_safe_hash("lang"),
        }
    )
    group_key = explode(array("own", "wider")).alias("group")
    points = df.where("NOT base_failed").select(group_key, "text_hash", *feature_cols)
    points = stage(points.distinct().drop("text_hash"), "quality_points")
    estimates = estimator.fit(points.table)
    points.discard()

    size_bytes = estimator.row_bytes * estimates.rows
    df = join_lookup(
        df,
        estimates.table.select(col("group").alias("own"), "group"),
        ["own"],
        size_bytes,
        "left",
    )
    df = df.withColumn("group", coalesce("group", "wider"))
    df = join_lookup(df, estimates.table, ["group"], size_bytes, "left")
    is_outlier = col("distance") ** 2 > chi_square_quantile(
        1 - outlier_probability, len(FEATURES)
    )
    scored = df.select(
        *text_stats.columns, sqrt(estimator.squared_distance()).alias("distance")
    )
    return scored.withColumn("kept", ~col("base_failed") & ~is_outlier.eqNullSafe(True))
