"""Train an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a table.

Given counts ``c``, three discounts ``D`` per order, and a context's discounted probability mass ``gamma``,

    P(w | h) = (c(h w) - D(c(h w))) / c(h) + gamma(h) * P(w | h without its first token).

The highest order uses raw counts; lower orders use continuation counts (the number of distinct preceding tokens).
The log-probability decomposes into one term for each n-gram ending in ``w`` and one for each of its contexts,
all of which are zero if unseen in training. The counts are therefore combined into one weight per n-gram, and a
text's log-probability is the sum of its n-gram weights: a join and a sum, with no back-off lookups.

Tokens come from a given SentencePiece vocabulary (as in Wenzek et al., 2020), so no word is out of vocabulary.
No n-grams are pruned.
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log1p,
    rint,
    shiftrightunsigned,
    when,
)

from carbonpanel.llm.blocks import PIECES_PER_WORD, blocks, counts_to_offsets
from carbonpanel.llm.corpus import text_or_empty
from carbonpanel.llm.staging import StagedTable, broadcast_if_small, stage
from carbonpanel.llm.vocabularies import StretchEncoder, load, broadcast_vocabulary

# An n-gram is packed into one integer with this many bits per token. Id 0 is unused, so orders cannot collide.
TOKEN_BITS = 16
MAX_ORDER = 64 // TOKEN_BITS
BEGIN, END, FIRST_PIECE = 1, 2, 3

# Weights are fixed-point multiples of 1 / WEIGHT_UNITS, so their sums do not depend on summation order.
WEIGHT_UNITS = 1 << 16
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_ROW_BYTES = 64


class NgramBlock(NamedTuple):
    """The n-grams of each order ending at each token in a block of texts, with the offsets of each text."""

    by_order: Sequence[np.ndarray]
    bounds: np.ndarray


@dataclass(frozen=True)
class GramReader:
    """Tokenizes texts and extracts n-grams of up to ``order`` tokens."""

    vocabulary: Broadcast
    n_pieces: int
    order: int

    @classmethod
    def of(cls, spark: SparkSession, model_file: str, order: int = 3) -> "GramReader":
        n_pieces = len(sentencepiece.SentencePieceProcessor(model_file=model_file))
        if not 2 <= order <= MAX_ORDER or FIRST_PIECE + n_pieces > 1 << TOKEN_BITS:
            raise ValueError(
                f"the order must be 2 to {MAX_ORDER} and the token ids must fit in {TOKEN_BITS} bits"
            )
        return cls(broadcast_vocabulary(spark, model_file), n_pieces, order)

    def read(self, texts: pa.Array) -> NgramBlock:
        """Extract n-grams, wrapping each text in ``BEGIN`` and ``END``. One ``BEGIN`` pads a context of any length."""
        piece_ids, piece_offsets = load(self.vocabulary, _build_encoder)(texts)
        offsets = counts_to_offsets(np.diff(piece_offsets) + 2)
        tokens = np.zeros(offsets[-1], np.int64)
        tokens[offsets[:-1]], tokens[offsets[1:] - 1] = BEGIN, END
        tokens[tokens == 0] = piece_ids + FIRST_PIECE
        by_order = [tokens]
        while len(by_order) < self.order:
            contexts = np.roll(by_order[-1], 1)
            contexts[offsets[:-1]] = by_order[-1][0]
            by_order.append(contexts << TOKEN_BITS | tokens)
        return NgramBlock(by_order, offsets)

    def count(self, texts_df: DataFrame, min_order: int) -> DataFrame:
        """Return ``gram`` and ``count`` for the n-grams in ``texts_df.text`` of order ``min_order`` and above."""
        count_batches = partial(self._tally, min_order)
        partial_counts_df = texts_df.select(text_or_empty().alias("text")).mapInArrow(
            count_batches, "gram long, n long"
        )
        return partial_counts_df.groupBy("gram").agg(F.sum("n").alias("count"))

    def _tally(
        self, min_order: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, PIECES_PER_WORD):
            for ngrams in self.read(block["text"]).by_order[min_order - 1 :]:
                yield pa.record_batch(
                    list(np.unique(ngrams, return_counts=True)), ["gram", "n"]
                )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored as a table of ``gram`` and ``weight`` that grows with the training data.

    Each token's score also includes ``token_weight`` and the weight of the empty n-gram (encoded as 0).
    """

    reader: GramReader
    weights: StagedTable
    token_weight: int


def train(training_df: DataFrame, reader: GramReader) -> LanguageModel:
    """Train on all of ``training_df.text``. Empty input gives a uniform distribution over tokens."""
    # Add one because the END token is also predicted.
    uniform_prob = 1 / (reader.n_pieces + 1)
    counts_by_order = _count_ngrams_by_order(training_df, reader)
    context = shiftrightunsigned("gram", TOKEN_BITS)
    ngram_dfs = [
        counts.table.withColumns({"context": context, "discount": _discount(counts)})
        for counts in counts_by_order
    ]
    agg_exprs = [F.sum("count").alias("total"), F.sum("discount").alias("freed")]
    contexts = stage(
        reduce(DataFrame.union, ngram_dfs).groupBy("context").agg(*agg_exprs),
        "ngram_contexts",
    )

    term_dfs = [
        contexts.table.selectExpr("context AS gram", "ln(freed / total) AS term")
    ]
    temp_tables = [*counts_by_order, contexts]
    for order, ngrams_df in enumerate(ngram_dfs, 1):
        joined_df = ngrams_df.join(_with_join_hint(contexts), "context")
        if order == 1:
            joined_df = joined_df.withColumn("lower", lit(uniform_prob))
        else:
            lower_order_df = _with_join_hint(temp_tables[-1]).selectExpr(
                "gram AS suffix", "probability AS lower"
            )
            joined_df = joined_df.withColumn("suffix", _suffix(order - 1)).join(
                lower_order_df, "suffix"
            )
        discounted_count = col("count") - col("discount")
        backoff_mass = col("freed") * col("lower")
        probability = ((discounted_count + backoff_mass) / col("total")).alias(
            "probability"
        )
        estimates_df = joined_df.select(
            "gram", log1p(discounted_count / backoff_mass).alias("term"), probability
        )
        if order < reader.order:
            temp_tables.append(stage(estimates_df, "ngram_probabilities"))
            estimates_df = temp_tables[-1].table
        term_dfs.append(estimates_df.select("gram", "term"))

    weight = rint(F.sum("term") * WEIGHT_UNITS).cast("long").alias("weight")
    weights = stage(
        reduce(DataFrame.union, term_dfs).groupBy("gram").agg(weight), "ngram_weights"
    )
    for table in temp_tables:
        table.discard()
    return LanguageModel(reader, weights, round(math.log(uniform_prob) * WEIGHT_UNITS))


def modified_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams_by_order(
    texts_df: DataFrame, reader: GramReader
) -> list[StagedTable]:
    """Return a staged ``gram`` and ``count`` table per order, unigrams first, with counts of counts as metrics."""
    ngrams_df = reader.count(texts_df, reader.order).where(_suffix(1) != BEGIN)
    counts_of_counts = {f"n{k}": count_if(col("count") == k) for k in (1, 2, 3, 4)}
    counts_by_order = []
    for order in range(reader.order, 0, -1):
        counts_by_order.append(stage(ngrams_df, "ngram_counts", **counts_of_counts))
        ngrams_df = (
            counts_by_order[-1].table.groupBy(_suffix(order - 1).alias("gram")).count()
        )
    return counts_by_order[::-1]


def _discount(counts: StagedTable) -> Column:
    d1, d2, d3_plus = modified_discounts(
        [counts.metrics[f"n{k}"] for k in (1, 2, 3, 4)]
    )
    return when(col("count") == 1, d1).when(col("count") == 2, d2).otherwise(d3_plus)


def _suffix(n_tokens: int) -> Column:
    return col("gram").bitwiseAND((1 << TOKEN_BITS * n_tokens) - 1)


def _with_join_hint(staged: StagedTable) -> DataFrame:
    """Broadcast the table if small. Skew is bounded: a context or suffix key has at most one row per vocabulary token."""
    return broadcast_if_small(staged.table, _ROW_BYTES * staged.rows)


def _build_encoder(content: bytes) -> StretchEncoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    # SentencePiece prepends a space to every text. Add a leading newline to absorb it, then strip both.
    n_prefix_tokens = len(model.encode("\n"))

    def encode(segments: Sequence[str]) -> list[bytes]:
        encoded = model.encode(["\n" + segment for segment in segments], num_threads=1)
        return [array("H", ids[n_prefix_tokens:]).tobytes() for ids in encoded]

    return StretchEncoder(encode, "uint16", by_stretch=True)
