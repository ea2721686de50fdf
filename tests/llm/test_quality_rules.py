import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carbonpanel.llm.quality_rules import apply_quality_rules
from carbonpanel.llm.robust_covariance import (
    MinimumCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from carbonpanel.llm.text_statistics import count_text_statistics
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    Doc,
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    make_docs_df,
    word_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import in_order, collect_sorted_rows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark, either_route):
    rng = TextGenerator().random
    fragments = [
        "a ",
        "b ",
        "a ",
        "é😀 ",
        "\n",
        "\n",
        "\r\n",
        " ",
        "#*",
        "<&>",
        "\x0b",
        "\x85",
    ]
    docs = (
        make_docs(
            "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)
        )
        + make_edge_case_docs()
    )
    stats_df = count_text_statistics(with_clashing_columns(make_docs_df(spark, docs)))
    assert collect_sorted_rows(stats_df, "doc_id", *COUNTS) == in_order(
        (doc.doc_id, *reference_counts(doc.text)) for doc in docs
    )


def _fit(
    spark, estimator: MinimumCovariance, groups: dict[int, np.ndarray]
) -> dict[int, tuple]:
    """Fit the estimator and return the center and covariance matrix of each group."""
    rows = [
        (group, *map(float, point))
        for group, points in groups.items()
        for point in points
    ]
    estimates = {}
    for row in estimator.fit(
        local_table(spark, rows, "group long, x0 double, x1 double")
    ).table.collect():
        whitening = np.array([[row.whitening[0], 0], row.whitening[1:]])
        estimates[row.group] = np.array(row.center), np.linalg.inv(
            whitening.T @ whitening
        )
    return estimates


def test_estimates_are_robust_to_20_percent_outliers_per_group(spark, either_route):
    rng = np.random.default_rng(0)
    true_params = {1: ([0, 0], [[1, 0.8], [0.8, 1]]), 2: ([50, -3], [[4, -1], [-1, 1]])}
    groups = {
        group: np.vstack(
            [
                rng.multivariate_normal(center, covariance, 2400),
                rng.normal(np.add(center, [9, -9]), 0.3, (600, 2)),
            ]
        )
        for group, (center, covariance) in true_params.items()
    }
    estimates = _fit(
        spark,
        MinimumCovariance([0.01, 0.01]),
        {**groups, 3: groups[1][:5], 4: np.ones((40, 2))},
    )
    assert estimates.keys() == {1, 2, 4}
    for group, (center, covariance) in true_params.items():
        assert estimates[group][0] == pytest.approx(center, abs=0.1)
        assert estimates[group][1] == pytest.approx(np.array(covariance), rel=0.1)
    assert estimates[4][1] == pytest.approx(np.eye(2) * 0.01**2)


def test_concentration_steps_converge_to_minimum_determinant_subset(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 12),
            rng.normal([4, -4], 1, (4, 2)),
        ]
    )
    best_subset = min(
        (points[list(indices)] for indices in combinations(range(16), 12)),
        key=lambda p: np.linalg.det(np.cov(p.T)),
    )
    center, covariance = _fit(
        spark, MinimumCovariance([1e-6, 1e-6], min_points=5), {1: points}
    )[1]
    assert center == pytest.approx(best_subset.mean(axis=0))
    assert covariance == pytest.approx(np.cov(best_subset.T, bias=True), rel=0.01)


def test_chi_square_matches_known_values():
    assert chi_square_cdf(3.0, 2) == pytest.approx(1 - math.exp(-1.5))
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_detects_outliers_per_language_and_source(spark):
    # Synthetic data: markup is normal in one source and indicates low quality in the other.
    generator = TextGenerator()

    def make_markup_texts(n: int) -> list[str]:
        return [text.replace(" ", "** ") for text in generator.texts(n)]

    inliers = [
        *make_docs(generator.texts(80)),
        *make_docs(make_markup_texts(40), 100, source=None),
    ]
    inliers += [
        Doc(200, generator.text(99), source="tiny"),
        Doc(201, *make_markup_texts(1), lang=None),
    ]
    inliers += make_docs(generator.texts(100), 1000, source="other")
    outliers = [
        *make_docs(make_markup_texts(6), 300),
        Doc(310, generator.text(99).upper()),
        Doc(311, *make_markup_texts(1), source="tiny"),
    ]
    duplicates = make_docs(make_markup_texts(1) * 200, 400)
    base_failures = make_docs(
        [generator.text(9), "again and again and " * 10 + generator.text(100)], 700
    )
    docs = [*inliers, *outliers, *duplicates, *base_failures, *make_edge_case_docs()]
    result_df = apply_quality_rules(with_clashing_columns(make_docs_df(spark, docs)))

    rows = collect_sorted_rows(result_df, "doc_id", "base_failed", "kept")
    assert {
        (doc.doc_id, doc in base_failures, doc in inliers)
        for doc in inliers + outliers + duplicates + base_failures
    } <= set(rows)
    assert len(rows) == len(docs) and (None, True, False) in rows


def test_fit_deduplicates_by_text_not_by_statistics(spark):
    # Synthetic data: the clean texts share five feature vectors, while each distinct junk text has its own.
    generator = TextGenerator()
    words = [word for word in generator.vocabulary if len(word) == 4]
    clean = make_docs(
        " ".join(generator.random.sample(words, 60 + i % 5)) for i in range(300)
    )
    markup_texts = [text.replace(" ", "** ") for text in generator.texts(40)]
    junk = make_docs(markup_texts + markup_texts[:1] * 400, 1000)
    result_df = apply_quality_rules(make_docs_df(spark, clean + junk))
    expected = [(doc.doc_id, False, doc in clean) for doc in clean + junk]
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == expected


def test_fixed_thresholds_are_inclusive_and_empty_input_returns_no_rows(spark):
    unique_words = [f"w{i}" for i in range(40)]
    texts = [
        unique_words[:10],
        unique_words[:9],
        ["a b c d e", *unique_words, "a b c d e"],
        ["a b c d e", *unique_words[1:], "a b c d e"],
    ]
    result_df = apply_quality_rules(
        make_docs_df(spark, make_docs(map(" ".join, texts)))
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == list(
        enumerate([True, False, True, False])
    )
    assert apply_quality_rules(make_docs_df(spark, [])).count() == 0
