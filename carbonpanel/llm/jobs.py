"""Jobs that run the operators with production settings on a directory of corpus tables.

Each job reports on every document in the ``documents`` table. Large outputs, such as texts and token ids, are
reported as digests; call the operator directly to get the full values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size

from carbonpanel.llm.corpus import read_documents, read_trusted_ids
from carbonpanel.llm.minhash import MinHash
from carbonpanel.llm.mixing import MixSettings, cyclic_weights, plan_mix
from carbonpanel.llm.near_duplicates import group_near_duplicates
from carbonpanel.llm.packing import SequenceLimits, pack_examples
from carbonpanel.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from carbonpanel.llm.quality_classifier import QualitySettings, classify_quality
from carbonpanel.llm.quality_rules import apply_quality_rules
from carbonpanel.llm.secret_scan import KNOWN_SECRET_FINDERS, find_secrets
from carbonpanel.llm.spans import format_spans, filter_spans_by_kind
from carbonpanel.llm.substrings import remove_repeats
from carbonpanel.llm.token_counts import (
    max_prefix_length,
    count_prefix_tokens,
    total_tokens,
)
from carbonpanel.llm.vocabularies import tokenizer_file

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MAX_PADDING = 16


def perplexity_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with a language model trained on the trusted documents, and flag which to keep."""
    settings = QualitySettings(tokenizer_file(PIECE_VOCABULARY, tokenizer_dir))
    return classify_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir), settings
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and report each chunk's placement and token id checksum."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack plain documents without loss masking, and add the CRC-32 of each chunk's token ids."""
    chunks_df = pack_examples(
        docs,
        tokenizer_file(PACKING_VOCABULARY, tokenizer_dir),
        SequenceLimits(),
        max_padding=MAX_PADDING,
    )
    placement_cols = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "example_id",
        "loss_tokens",
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's token count and how many of its characters fit within the token limit."""
    token_counts_df = count_prefix_tokens(
        read_documents(spark, data_dir), tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    )
    prefix_tokens = col("prefix_tokens")
    return token_counts_df.select(
        "doc_id",
        "n_bytes",
        total_tokens(prefix_tokens).alias("n_tokens"),
        (total_tokens(prefix_tokens) > limit).alias("over_limit"),
        max_prefix_length(prefix_tokens, limit).alias("chars_within_limit"),
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove duplicate passages, and report per-document removal statistics and a digest of the remaining text."""
    deduplicated_df = remove_repeats(read_documents(spark, data_dir), window)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def source_mix_report(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2, 3, and report how many words each document contributes."""
    docs = read_documents(spark, data_dir)
    mix_df = plan_mix(docs, cyclic_weights(docs), settings=MixSettings(seed=seed))
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect addresses, card numbers, phone numbers and other PII in each document."""
    return _build_span_report(
        find_personal_data(read_documents(spark, data_dir)),
        [recognizer.kind for recognizer in BASE_RECOGNIZERS],
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = apply_quality_rules(read_documents(spark, data_dir))
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, access keys and other high-entropy strings in each document."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)),
        [finder.kind for finder in KNOWN_SECRET_FINDERS],
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Group documents whose five-word shingle Jaccard similarity reaches ``min_percent``; mark one per group as kept."""
    return group_near_duplicates(read_documents(spark, data_dir), MinHash(min_percent))


def _build_span_report(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
