from collections import Counter
from itertools import groupby, islice

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carbonpanel.llm.substrings import level_lengths, remove_repeats, repeated_windows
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

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed", "removed")


def reference_removal(docs: list[Doc], window: int) -> list[tuple]:
    counts = Counter(
        ngram for doc in docs for ngram in word_ngrams(split_words(doc.text), window)
    )
    rows = []
    for doc in docs:
        words = split_words(doc.text)
        starts = (
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if counts[ngram] > 1
        )
        removed = {start + offset for start in starts for offset in range(window)}
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        )
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append(
            (
                doc.doc_id,
                deduped_text,
                len(words),
                len(removed),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return in_order(rows)


def reference_longest_repeats(docs: list[Doc], window: int) -> list[tuple]:
    max_lengths, active_indices = [0] * len(docs), range(len(docs))
    while active_indices:
        ngrams_by_doc = {
            i: word_ngrams(split_words(docs[i].text), window) for i in active_indices
        }
        counts = Counter(ngram for i in active_indices for ngram in ngrams_by_doc[i])
        active_indices = [
            i
            for i in active_indices
            if any(counts[ngram] > 1 for ngram in ngrams_by_doc[i])
        ]
        for i in active_indices:
            max_lengths[i] = window
        window *= 2
    return in_order((doc.doc_id, length) for doc, length in zip(docs, max_lengths))


def partition_per_doc(spark, docs: list[Doc]):
    return make_docs_df(spark, docs).repartitionById(
        len(docs), col("doc_id").cast("int")
    )


def test_remove_repeats_matches_reference(spark, either_route):
    generator = TextGenerator()
    passages = [generator.text(n) for n in (8, 17, 34, 35, 36, 69, 70, 150)]

    def make_text_with_passages() -> str:
        sampled = generator.random.sample(passages, generator.random.randint(0, 3))
        return "\n".join(
            part
            for passage in sampled
            for part in (passage, generator.text(generator.random.randrange(40)))
        )

    repeated = generator.text(40)
    special_cases = [
        f"{repeated} and {repeated}",
        "ha " * 35,
        "ho " * 36,
        passages[-1].upper(),
        passages[-1].replace(" ", " \t"),
    ]
    docs = (
        make_docs(
            [
                *(make_text_with_passages() for _ in range(120)),
                *special_cases,
                *generator.texts(20),
            ]
        )
        + make_edge_case_docs()
    )
    deduped_df = remove_repeats(with_clashing_columns(make_docs_df(spark, docs)))
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == reference_removal(
        docs, 35
    )


@pytest.mark.parametrize("window", [1, 7, 16, 19])
def test_custom_window_sizes_match_reference_when_half_windows_repeat(spark, window):
    rng = TextGenerator().random
    docs = make_docs(
        " ".join(rng.choices("ab", k=rng.randrange(120))) + f" end{i}"
        for i in range(40)
    )
    assert collect_sorted_rows(
        remove_repeats(make_docs_df(spark, docs), window, window), *RESULT_COLUMNS
    ) == reference_removal(docs, window)


def test_window_doubles_until_no_repeats_remain(spark):
    generator = TextGenerator()
    passages = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("a", 34), ("b", 69), ("c", 70), ("d", 300))
    ]
    docs = make_docs(
        f"before{copy} {passage} after{copy} {generator.text(20)}"
        for passage in passages
        for copy in range(2)
    )
    longest_repeats = collect_sorted_rows(
        remove_repeats(make_docs_df(spark, docs)), "doc_id", "longest_repeat"
    )
    assert longest_repeats == list(enumerate([0, 0, 35, 35, 70, 70, 280, 280]))


def test_duplicate_passage_is_shuffled_as_runs_and_shards_are_sized_by_window_count(
    spark,
):
    n_words, records_per_shard = 2_000, 500
    passage = " ".join(f"word{i}" for i in range(n_words))
    docs_df = partition_per_doc(
        spark, make_docs([passage, f"a longer start {passage}"])
    )
    levels = [
        (
            level.length,
            level.repeats.agg(F.sum("n_records")).first()[0],
            level.route.n_shards,
        )
        for level in repeated_windows(
            docs_df.selectExpr("doc_id AS doc_key", "text"), 35, 70, records_per_shard
        )
    ]
    assert [length for length, _, _ in levels] == [9, 18, 35, 70]
    for length, n_records, n_shards in levels[1:]:
        n_windows = 2 * (n_words - length + 1)
        assert n_records < n_windows / 20
        assert n_shards >= n_windows / records_per_shard


def test_reordered_passage_is_not_a_full_duplicate(spark):
    a, b, c, d = (" ".join(f"{prefix}{i}" for i in range(8)) for prefix in "abcd")
    docs = make_docs(
        [f"{a} {b} {c} {d}"] * 2 + [f"{a} {c} {b} {d}", f"{a} {c} and {b} {d}"]
    )
    deduped_df = remove_repeats(partition_per_doc(spark, docs), 8)
    assert collect_sorted_rows(deduped_df, "doc_id", "longest_repeat") == list(
        enumerate([32, 32, 16, 16])
    )


def test_overlapping_duplicates_and_edge_cases_match_reference(spark, either_route):
    generator = TextGenerator()
    article = generator.text(300)
    line = generator.text(11)
    excerpts = [
        " ".join(article.split()[start : start + 90]) for start in range(0, 210, 30)
    ]
    texts = [
        article,
        *(generator.edit(article, n) for n in range(1, 9)),
        *excerpts,
        f"{line} " * 20,
        *generator.texts(40),
    ]
    duplicates = [Doc(None, article), Doc(0, article), Doc(0, excerpts[1])]
    docs = make_docs(texts) + duplicates + make_edge_case_docs(long_words=500)
    deduped_df = remove_repeats(make_docs_df(spark, docs))
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == reference_removal(
        docs, 35
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "longest_repeat"
    ) == reference_longest_repeats(docs, 35)


def test_level_lengths_at_most_double_and_include_window_size():
    assert list(islice(level_lengths(35), 5)) == [9, 18, 35, 70, 140]
    assert list(islice(level_lengths(3), 3)) == [3, 6, 12]


def test_handles_empty_input_no_repeats_and_invalid_window(spark):
    assert remove_repeats(make_docs_df(spark, [])).count() == 0
    docs = make_docs([None, "a b", TextGenerator().text(100)])
    assert collect_sorted_rows(
        remove_repeats(make_docs_df(spark, docs)), *RESULT_COLUMNS
    ) == reference_removal(docs, 35)
    with pytest.raises(ValueError, match="window"):
        remove_repeats(make_docs_df(spark, docs), 0)
