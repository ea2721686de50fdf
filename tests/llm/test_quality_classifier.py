import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import avg, col, xxhash64

from carbonpanel.llm import perplexity
from carbonpanel.llm.corpus import read_documents
from carbonpanel.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    GramReader,
    modified_discounts,
    train,
)
from carbonpanel.llm.perplexity import find_hot_ngrams, score
from carbonpanel.llm.quality_classifier import QualitySettings, classify_quality
from carbonpanel.llm.vocabularies import tokenizer_file
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    make_docs_df,
    word_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_close, in_order, collect_sorted_rows, sample_data


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file("piece_bpe_32k.model")


class ReferenceModel:
    """In-memory reference implementation of an n-gram model with modified Kneser-Ney smoothing."""

    def __init__(self, model_file: str, order: int, texts: list[str]):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            n1, n2, n3, n4 = (
                sum(count == k for count in counts.values()) for k in (1, 2, 3, 4)
            )
            self.discounts[n] = (0, *modified_discounts([n1, n2, n3, n4]))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[tuple]:
        _space, _newline, *token_ids = self.pieces.encode("\n" + text)
        return word_ngrams(
            [*["begin"] * (self.order - 1), *token_ids, "end"], self.order
        )

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.pieces) + 1)
        )
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            (
                counts[ngram[-1]]
                - discounts[min(counts[ngram[-1]], 3)]
                + discount_mass * backoff_prob
            )
            / counts.total()
            if counts
            else backoff_prob
        )

    def log_perplexity(self, text: str) -> float:
        return -float(
            np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


@pytest.mark.parametrize("order, route", [(2, None), (3, "in_small_parts"), (4, None)])
def test_sharded_scores_match_reference_model(
    request, spark, vocabulary, monkeypatch, order, route
):
    if route:
        request.getfixturevalue(route)
    monkeypatch.setattr(perplexity, "MAX_HOT_GRAMS", 40)
    generator = TextGenerator()
    trusted_texts = [*generator.texts(50), "", "Ka, lo.\nMi!"]
    texts = [
        *generator.texts(20, 1, 80),
        *trusted_texts[-4:],
        "Never seen: 日本語 😀,  and\tmore",
        *TextGenerator(1, "zu qa").texts(2),
    ]
    reference = ReferenceModel(vocabulary, order, trusted_texts)
    reader = GramReader.of(spark, vocabulary, order)
    docs_df = make_docs_df(spark, make_docs(texts)).selectExpr(
        "doc_id AS doc_key", "text"
    )
    hot_ngrams = find_hot_ngrams(docs_df, reader)
    assert 0 < len(hot_ngrams) <= 40
    scores_df = score(
        docs_df,
        train(make_docs_df(spark, make_docs(trusted_texts)), reader),
        hot_ngrams,
    )
    assert_close(
        collect_sorted_rows(scores_df),
        enumerate(map(reference.log_perplexity, texts)),
        1e-5,
    )


def test_reference_probabilities_sum_to_one(vocabulary):
    reference = ReferenceModel(vocabulary, 3, TextGenerator(0, "ka lo").texts(3))
    context = reference.grams("ka lo")[2][:-1]
    assert sum(
        reference.probability((*context, token)) for token in [*range(32_000), "end"]
    ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert modified_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        modified_discounts([100, 0, 0, 0])
        == modified_discounts([10, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_uses_per_language_thresholds_and_classifies_edge_cases(spark, vocabulary):
    simple_generator = TextGenerator(0, "ka lo mi")
    varied_generator = TextGenerator(1, "sch ung ber keit zu ach ö ie pf ten gr wo")
    # Synthetic low-quality text.
    junk = [text.upper().replace(" ", "!! ") for text in simple_generator.texts(5)]
    docs = [
        *make_docs(simple_generator.texts(120)),
        *make_docs(varied_generator.texts(120), 200, lang=None),
        *make_docs(junk, 500),
    ]
    docs += [*make_docs(junk, 600, lang="untrusted"), *make_edge_case_docs()]
    trusted_ids_df = local_table(
        spark,
        [(doc_id,) for doc_id in [*range(0, 400, 2), 0, None, 10_000]],
        "doc_id long",
    )
    classified_df = classify_quality(
        with_clashing_columns(make_docs_df(spark, docs)),
        trusted_ids_df,
        QualitySettings(vocabulary),
    )
    rows = classified_df.collect()
    by_id = {row.doc_id: row for row in rows}

    expected_blank = in_order((doc.doc_id, not split_words(doc.text)) for doc in docs)
    assert (
        in_order((row.doc_id, row.perplexity is None) for row in rows) == expected_blank
    )
    assert all(
        row.kept
        == (
            row.perplexity is not None and row.perplexity <= (row.threshold or math.inf)
        )
        for row in rows
    )
    assert [
        doc_id for doc_id in range(700) if doc_id in by_id and not by_id[doc_id].kept
    ] == list(range(500, 505))
    assert by_id[0].threshold < by_id[200].threshold
    untrusted_perplexities = [row.perplexity for row in rows if row.lang == "untrusted"]
    assert by_id[600].threshold == pytest.approx(
        3 * np.median(untrusted_perplexities), rel=2e-3
    )
    assert len({row.perplexity for row in rows if row.doc_id == 10_100}) == 1
    assert len({row.perplexity for row in rows if row.doc_id == 10_101}) == 2


@pytest.mark.parametrize(
    "flood", ["copies", "different texts", "copies without trusted texts"]
)
def test_threshold_is_robust_to_one_third_junk_rows(spark, vocabulary, flood):
    generator = TextGenerator(0, "ka lo mi")
    clean = [
        *make_docs(generator.texts(120)),
        *make_docs(generator.texts(61), 200, lang="de"),
    ]
    # Synthetic low-quality text, which makes up most rows of the smaller language.
    junk = [text.upper().replace(" ", "!! ") for text in generator.texts(100)]
    junk = make_docs(
        junk if flood == "different texts" else junk[:5] + junk[:1] * 95, 500, lang="de"
    )
    has_trusted = flood != "copies without trusted texts"
    trusted_ids_df = local_table(
        spark,
        [(doc.doc_id,) for doc in clean if has_trusted or doc.lang == "en"],
        "doc_id long",
    )
    rows = classify_quality(
        make_docs_df(spark, clean + junk), trusted_ids_df, QualitySettings(vocabulary)
    ).collect()

    assert in_order((row.doc_id, row.kept) for row in rows) == [
        (doc.doc_id, doc in clean) for doc in clean + junk
    ]
    calibration_ids = {
        doc.text: doc.doc_id
        for doc in (clean if has_trusted else clean + junk)
        if doc.lang == "de"
    }
    log_perplexities = [
        math.log(row.perplexity)
        for row in rows
        if row.doc_id in calibration_ids.values()
    ]
    (threshold,) = {row.threshold for row in rows if row.lang == "de"}
    assert threshold == pytest.approx(
        3 * math.exp(np.quantile(log_perplexities, 0.98 if has_trusted else 0.5)),
        rel=2e-3,
    )


def test_predicts_held_out_labels(spark, vocabulary):
    labels_df = spark.read.parquet(f"{sample_data('sf0.01')}/labels.parquet")
    is_held_out = xxhash64("doc_id") % 3 == 0
    trusted_ids_df = labels_df.where(~is_held_out & (col("quality") == 1))
    classified_df = classify_quality(
        read_documents(spark, sample_data("sf0.01")),
        trusted_ids_df,
        QualitySettings(vocabulary),
    )
    eval_df = classified_df.where("NOT trusted").join(labels_df, "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            eval_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.3


def test_rejects_invalid_settings(spark, vocabulary):
    with pytest.raises(ValueError, match="two folds"):
        QualitySettings(vocabulary, folds=1)
    with pytest.raises(ValueError, match="order"):
        GramReader.of(spark, vocabulary, 5)
