import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from carbonpanel.llm import vocabularies
from carbonpanel.llm.token_counts import (
    max_prefix_length,
    count_prefix_tokens,
    tokens_up_to,
    total_tokens,
)
from carbonpanel.llm.vocabularies import tokenizer_file
from tests.llm.corpora import (
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    make_docs_df,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows

PREFIX_TOKENS = "prefix_tokens"


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def count(model_file):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return lambda text: len(tokenizer.encode(text or ""))


def make_random_texts(n: int) -> list[str]:
    """Generate random texts mixing words, whitespace, digits, Unicode scripts and special-token literals."""
    rng = random.Random(5)
    words = "the inter national ization un believ ably über naïve привет 日本 語 <s> </s> <unk> <0x0A> ==== .... '' it's"
    fragments = [
        *words.split(),
        *"      \n\t\r.,;:!?()-_09é😀\x00\N{LOWER ONE EIGHTH BLOCK}\N{NO-BREAK SPACE}\U0010ffff",
        " " * 17,
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(n)]


def test_prefix_counts_match_tokenizing_each_prefix(spark, model_file, count):
    docs = make_docs(
        [
            *make_random_texts(400),
            *TextGenerator().texts(5),
            "a" * 200,
            "=" * 200,
            " " * 100,
        ]
    )
    counts_df = count_prefix_tokens(make_docs_df(spark, docs), model_file)
    expected = [
        (doc.doc_id, [count(doc.text[:end]) for end in range(len(doc.text) + 1)])
        for doc in docs
    ]
    assert collect_sorted_rows(counts_df, "doc_id", PREFIX_TOKENS) == expected
    assert any(
        current < previous
        for _, counts in expected
        for previous, current in zip(counts, counts[1:])
    )


def test_total_counts_match_tokenizer_on_edge_cases(
    spark, model_file, count, either_route
):
    docs = make_edge_case_docs()
    counts_df = count_prefix_tokens(
        with_clashing_columns(make_docs_df(spark, docs)), model_file
    )
    expected = in_order(
        (doc.doc_id, len((doc.text or "").encode()), count(doc.text)) for doc in docs
    )
    assert (
        collect_sorted_rows(
            counts_df.select("doc_id", "n_bytes", total_tokens(col(PREFIX_TOKENS)))
        )
        == expected
    )


def test_stored_counts_support_budget_and_truncation_queries(
    spark, tmp_path, model_file, count
):
    docs = make_docs(["", *make_random_texts(60)])
    budgets = (0, 1, 7, 30, 10_000)
    cutoffs = (0, 5, 10_000)
    count_prefix_tokens(make_docs_df(spark, docs), model_file).write.parquet(
        f"{tmp_path}/counts"
    )
    result_df = spark.read.parquet(f"{tmp_path}/counts").select(
        "doc_id",
        *(max_prefix_length(col(PREFIX_TOKENS), budget) for budget in budgets),
        *(tokens_up_to(col(PREFIX_TOKENS), lit(cutoff)) for cutoff in cutoffs),
    )

    def find_max_length(text: str, budget: int) -> int:
        return max(end for end in range(len(text) + 1) if count(text[:end]) <= budget)

    assert collect_sorted_rows(result_df) == [
        (
            doc.doc_id,
            *(find_max_length(doc.text, budget) for budget in budgets),
            *(count(doc.text[:cutoff]) for cutoff in cutoffs),
        )
        for doc in docs
    ]


def test_empty_input_returns_no_rows(spark, model_file):
    assert count_prefix_tokens(make_docs_df(spark, []), model_file).count() == 0


def test_segment_cache_is_bounded_and_does_not_change_results(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMORY_ENTRIES", 60)
    cache_misses = []

    def encode_segments(segments: list[str]) -> list[bytes]:
        cache_misses.extend(segments)
        return [segment.encode() for segment in segments]

    encoder = vocabularies.StretchEncoder(encode_segments, "uint8", by_stretch=True)
    texts = [*TextGenerator().texts(30), "x" * 99, ""]
    assert [encoder(pa.array([text]))[0].tobytes().decode() for text in texts] == texts
    assert cache_misses.count(" ka") == 1 and len(cache_misses) > len(set(cache_misses))
