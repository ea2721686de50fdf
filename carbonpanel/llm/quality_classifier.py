"""Classify quality by perplexity under a Kneser-Ney model of trusted text, using per-language quantile thresholds."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from carbonpanel.llm.corpus import (
    WORD_PATTERN,
    document_key,
    null_safe_hash,
    text_or_empty,
)
from carbonpanel.llm.kneser_ney import GramReader, train
from carbonpanel.llm.perplexity import find_hot_ngrams, score
from carbonpanel.llm.staging import join_lookup, stage, anti_join_keys


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the quality classifier, which models n-grams of up to ``order`` SentencePiece tokens.

    A document is rejected if its perplexity exceeds ``tolerance`` times the ``trusted_quantile`` of its language's
    trusted texts, so low-quality data cannot inflate the threshold. Only languages without trusted texts fall back to
    the ``corpus_quantile`` of all their texts. Both quantiles are computed over deduplicated texts.

    A model underestimates perplexity on its own training data. To avoid this leakage, the corpus is split into
    ``folds`` by text hash, and each fold is scored by a model trained on the trusted documents of the other folds.
    """

    vocabulary_file: str
    order: int = 3
    folds: int = 2
    corpus_quantile: float = 0.5
    trusted_quantile: float = 0.98
    tolerance: float = 3.0

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError(
                "it takes two folds to score documents with a model that has not seen them"
            )


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Classify each document using models trained on the documents whose ``doc_id`` is in ``trusted_ids``.

    Returns one row per input row: ``doc_id``, ``lang``, ``trusted``, ``perplexity``, ``threshold`` and ``kept``.
    Text that is null or has no words gets a null perplexity and is rejected. A language without trusted documents
    derives its threshold from its own texts; the threshold is null if none of them has words. The threshold is
    inclusive, and identical texts in the same language always get the same result. A null ID is never trusted,
    and different texts that share an ID are classified independently.
    """
    return _classify_documents(docs, document_key(docs), trusted_ids, settings).drop(
        "doc_key"
    )


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`classify_quality`, preserving all columns."""
    key = document_key(docs)
    return anti_join_keys(
        docs,
        key,
        _classify_documents(docs, key, trusted_ids, settings)
        .where("NOT kept")
        .select("doc_key"),
    )


def _classify_documents(
    docs: DataFrame, key: Column, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    staged_ids = stage(
        trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct(),
        "trusted_ids",
    )
    corpus = docs.select(
        "doc_id",
        col("lang").cast("string"),
        key.alias("doc_key"),
        text_or_empty().alias("text"),
    )
    scorable = corpus.where(col("text").rlike(WORD_PATTERN))
    scores = _held_out_scores(
        scorable,
        join_lookup(scorable, staged_ids.table, ["doc_id"], 32 * staged_ids.rows),
        settings,
    )

    hashed = corpus.withColumn("text_hash", xxhash64("text")).drop("text")
    labeled = join_lookup(
        hashed, staged_ids.table, ["doc_id"], 32 * staged_ids.rows, "left"
    ).fillna(False, "trusted")
    scored = stage(
        labeled.join(scores, "doc_key", "left").withColumn(
            "lang_key", null_safe_hash("lang")
        ),
        "scored_documents",
    )
    thresholds = stage(_thresholds(scored.table, settings), "perplexity_thresholds")
    return join_lookup(
        scored.table, thresholds.table, ["lang_key"], 32 * thresholds.rows
    ).select(
        "doc_key",
        "doc_id",
        "lang",
        "trusted",
        exp("log_perplexity").alias("perplexity"),
        exp("log_threshold").alias("threshold"),
        expr("coalesce(log_perplexity <= log_threshold, false)").alias("kept"),
    )


def _held_out_scores(
    corpus: DataFrame, trusted_docs: DataFrame, settings: QualitySettings
) -> DataFrame:
    reader = GramReader.of(
        corpus.sparkSession, settings.vocabulary_file, settings.order
    )
    hot_ngrams = find_hot_ngrams(corpus, reader)
    fold = pmod(xxhash64("text"), lit(settings.folds))
    scores = []
    for held_out in range(settings.folds):
        model = train(trusted_docs.where(fold != held_out), reader)
        texts = corpus.where(fold == held_out).select("doc_key", "text")
        scores.append(stage(score(texts, model, hot_ngrams), "perplexities").table)
        model.weights.discard()
    return reduce(DataFrame.union, scores)


def _thresholds(scored: DataFrame, settings: QualitySettings) -> DataFrame:
    """Quantiles over the different texts, rounded up to a thousandth, so that tasks exchange small histograms."""
    distinct_texts = scored.groupBy("lang_key", "text_hash", "log_perplexity").agg(
        bool_or("trusted").alias("trusted")
    )
    rounded_score = ceil(col("log_perplexity") * 1000) / 1000
    corpus_baseline = percentile(rounded_score, settings.corpus_quantile)
    trusted_baseline = percentile(
        when(col("trusted"), rounded_score), settings.trusted_quantile
    )
    log_threshold = coalesce(trusted_baseline, corpus_baseline) + math.log(
        settings.tolerance
    )
    return distinct_texts.groupBy("lang_key").agg(log_threshold.alias("log_threshold"))
