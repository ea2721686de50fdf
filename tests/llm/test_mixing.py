from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from carbonpanel.llm.mixing import MixSettings, cyclic_weights, mix_sources, plan_mix
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    Doc,
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    uses_python_udf,
    make_docs_df,
    with_clashing_columns,
    split_words,
)
from tests.support import in_order, collect_sorted_rows


def reference_targets(docs: list[Doc]) -> dict[str | None, tuple[int, float]]:
    """Return each source's actual and target word count for cyclic weights 1, 2, 3, capped at three epochs."""
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = Fraction(sizes.total() - sum(capped_targets.values()))
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source, share in shares.items() if share > 3 * sizes[source]
            ]
        ):
            return {
                source: (sizes[source], float(target))
                for source, target in (shares | capped_targets).items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def _make_corpus() -> list[Doc]:
    generator, docs = TextGenerator(), []
    for source, n in {
        "hot": 400,
        "Z": 60,
        "a": 3,
        "b": 25,
        "é": 50,
        "\uffff": 40,
        "😀": 70,
        "": 9,
        None: 30,
    }.items():
        docs += make_docs(generator.texts(n, 1, 80), len(docs), source=source)
    return [*docs, *make_docs([None, ""], len(docs), source="blank")]


def test_targets_match_weights_and_full_epochs_are_allocated_first(spark, either_route):
    docs = _make_corpus()
    df = with_clashing_columns(make_docs_df(spark, docs))
    plan = {row.doc_id: row for row in plan_mix(df, cyclic_weights(df)).collect()}
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc.doc_id: len(split_words(doc.text)) for doc in docs
    }
    for source, (size, target) in reference_targets(docs).items():
        source_rows = [plan[doc.doc_id] for doc in docs if doc.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(target // size) if size else 0
        assert {row.copies for row in source_rows} <= {epochs, min(3, epochs + 1)}


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def get_copy_counts(n_partitions: int, seed: int) -> list[tuple]:
        df = make_docs_df(spark, _make_corpus(), n_partitions)
        return collect_sorted_rows(
            plan_mix(df, cyclic_weights(df), settings=MixSettings(seed=seed)),
            "doc_id",
            "copies",
        )

    assert get_copy_counts(1, 0) == get_copy_counts(5, 0) != get_copy_counts(5, 1)


def test_sampling_is_weighted_by_quality(spark):
    df = make_docs_df(spark, make_docs(["one word"] * 9000))
    quality = lit([1.0, 4.0, float("nan")])[(col("doc_id") % 3).cast("int")]
    plan_df = plan_mix(df, cyclic_weights(df), quality, MixSettings(budget_share=0.2))
    sample_counts = Counter(
        doc_id % 3
        for doc_id, in collect_sorted_rows(plan_df.where("copies = 1"), "doc_id")
    )
    # Sampling keys are exponentially distributed, so 4x the weight raises the exclusion probability to the fourth power.
    assert sample_counts.total() == 1800 and sample_counts[2] == 0
    assert 1 - sample_counts[1] / 3000 == pytest.approx(
        (1 - sample_counts[0] / 3000) ** 4, abs=0.05
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    df = with_clashing_columns(
        make_docs_df(spark, _make_corpus() + make_edge_case_docs())
    )
    weights = cyclic_weights(df)
    plan_df = plan_mix(df, weights)
    mixed_df = mix_sources(df, weights)
    planned_copies = collect_sorted_rows(plan_df, "doc_id", "copies")
    assert len(planned_copies) == df.count() and mixed_df.dtypes == df.dtypes
    assert collect_sorted_rows(mixed_df, "doc_id") == in_order(
        (doc_id,) for doc_id, copies in planned_copies for _ in range(copies)
    )
    assert (
        mixed_df.subtract(df).isEmpty()
        and not uses_python_udf(mixed_df)
        and not uses_python_udf(plan_df)
    )


def test_excludes_unweighted_sources_and_enforces_epoch_cap(spark):
    df = make_docs_df(
        spark,
        [
            Doc(0, "a b", source="x"),
            Doc(1, "c " * 99, source="y"),
            Doc(2, "d", source="z"),
        ],
    )
    weights = local_table(
        spark, [("x", 1.0), ("z", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    assert collect_sorted_rows(plan_mix(df, weights), "doc_id", "target", "copies") == [
        (0, 6, 3),
        (1, 0, 0),
        (2, 0, 0),
    ]


@pytest.mark.parametrize(
    "docs", [[], make_docs([None, " "])], ids=["no_rows", "no_words"]
)
def test_corpus_without_words_returns_empty_mix(spark, docs):
    df = make_docs_df(spark, docs)
    assert collect_sorted_rows(
        plan_mix(df, cyclic_weights(df)), "target", "copies"
    ) == [(0, 0)] * len(docs)
