"""Compute document perplexity under a language model that is too large for a single machine.

The full model is never broadcast. Its weights and the documents' lookup requests are sharded by n-gram; each task
loads one model shard and streams that shard's requests against it. Only unigrams and the most frequent n-grams,
which would otherwise cause shard skew, are looked up map-side.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from carbonpanel.llm.blocks import PIECES_PER_WORD, blocks, run_starts
from carbonpanel.llm.corpus import text_bytes
from carbonpanel.llm.kneser_ney import (
    TOKEN_BITS,
    WEIGHT_UNITS,
    GramReader,
    LanguageModel,
)
from carbonpanel.llm.parcels import (
    MessageFormat,
    ShardRouter,
    count_shards,
    partition_by_shard,
)
from carbonpanel.workspace import shuffle_partitions

# Sample size for detecting hot n-grams. Sampling affects only where a weight is looked up, not its value.
HOT_SAMPLE_BYTES = 16 * 1024 * 1024
HOT_MIN_COUNT = 3
MAX_HOT_GRAMS = 300_000

# A record is a model entry, a document's n-gram lookup request, or a document's map-side partial sums.
_LOOKUP_FORMAT = MessageFormat(
    {"gram": np.int64, "weight": np.int64, "n_tokens": np.uint32}
)
_SUM_FORMAT = MessageFormat({"weight": np.int64, "n_tokens": np.int64})
# Token ID 0 is unused, so this value cannot collide with an n-gram in any model.
_SENTINEL_NGRAM = 1 << TOKEN_BITS
_BATCHES_PER_GROUP = 32


def find_hot_ngrams(texts: DataFrame, reader: GramReader) -> np.ndarray:
    """Return up to ``MAX_HOT_GRAMS`` of the most frequent n-grams in a sample of ``texts.text``, excluding unigrams."""
    sample = texts.select("text").sample(
        min(1.0, HOT_SAMPLE_BYTES / max(text_bytes(texts), 1)), seed=0
    )
    frequent_ngrams = reader.count(sample, 2).where(col("count") >= HOT_MIN_COUNT)
    return (
        frequent_ngrams.orderBy(desc("count"), "gram")
        .limit(MAX_HOT_GRAMS)
        .toArrow()["gram"]
        .to_numpy()
    )


def score(texts: DataFrame, model: LanguageModel, hot_ngrams: np.ndarray) -> DataFrame:
    """Return ``doc_key`` and per-token ``log_perplexity`` for each document, counting the end-of-text token.

    ``doc_key`` and ``text`` must be non-null, and rows with the same key must have the same text. The result does not
    depend on ``hot_ngrams``.
    """
    # Model shards must fit in memory, but the work scales with the number of requests, which is unbounded.
    n_shards = max(
        count_shards(texts.sparkSession, model.weights.rows),
        shuffle_partitions(texts.sparkSession),
    )
    ngram_router = ShardRouter(_LOOKUP_FORMAT, n_shards)
    doc_router = ShardRouter(_SUM_FORMAT, n_shards)
    entries = ngram_router.relay(
        model.weights.table.mapInArrow(
            partial(_route_model_entries, ngram_router), ngram_router.schema
        )
    )
    requests = ngram_router.relay(
        texts.mapInArrow(
            partial(_emit_lookup_requests, _Head.of(model, hot_ngrams), ngram_router),
            ngram_router.schema,
        )
    )
    messages = entries.withColumn("is_request", lit(False)).union(
        requests.withColumn("is_request", lit(True))
    )
    shards = partition_by_shard(messages, n_shards).sortWithinPartitions("is_request")
    responses = doc_router.receive(
        shards.mapInArrow(partial(_resolve_lookups, doc_router), doc_router.schema)
    )
    partial_sums = responses.mapInArrow(
        _sum_document_weights, "doc_key long, weight long, n_tokens long"
    )
    return partial_sums.groupBy("doc_key").agg(
        (-F.sum("weight") / F.sum("n_tokens") / WEIGHT_UNITS).alias("log_perplexity")
    )


@dataclass(frozen=True)
class _Head:
    """The part of a model replicated to every task: the unigram and hot n-gram weights."""

    reader: GramReader
    token_weight: int
    single_weights: np.ndarray
    hot_grams: pd.Index
    hot_weights: np.ndarray

    @classmethod
    def of(cls, model: LanguageModel, hot_ngrams: np.ndarray) -> "_Head":
        n_ids = 1 << TOKEN_BITS
        weights_df = model.weights.table
        lookup_keys = np.concatenate([np.arange(n_ids), hot_ngrams])
        keys_df = weights_df.sparkSession.createDataFrame(
            pa.table({"gram": lookup_keys})
        )
        matched = weights_df.join(broadcast(keys_df), "gram").toArrow()
        # The extra trailing zero is the weight at index -1, which get_indexer returns for n-grams that are not hot.
        weights = np.zeros(len(lookup_keys) + 1, np.int64)
        weights[pd.Index(lookup_keys).get_indexer(matched["gram"].to_numpy())] = (
            matched["weight"].to_numpy()
        )
        token_weight = model.token_weight + int(weights[0])
        return cls(
            model.reader,
            token_weight,
            weights[:n_ids],
            pd.Index(hot_ngrams),
            weights[n_ids:],
        )


def _route_model_entries(
    route: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while group := list(islice(batches, _BATCHES_PER_GROUP)):
        ngrams, weights = (
            column.to_numpy() for column in pa.Table.from_batches(group).columns
        )
        yield route.send(
            ngrams, np.zeros_like(ngrams), ngrams, weights, np.zeros_like(ngrams)
        )


def _emit_lookup_requests(
    head: _Head, route: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each document's map-side partial sums, plus lookup requests for its remaining n-grams."""
    for block in blocks(batches, PIECES_PER_WORD):
        doc_keys, ((tokens, *higher_orders), offsets) = block[
            "doc_key"
        ].to_numpy(), head.reader.read(block["text"])
        n_tokens = np.diff(offsets) - 1
        weights = (
            np.add.reduceat(head.single_weights[tokens], offsets[:-1])
            + head.token_weight * n_tokens
        )
        owner_keys, requests = [doc_keys], [np.full(len(doc_keys), _SENTINEL_NGRAM)]
        for ngrams in higher_orders:
            hot_indices = head.hot_grams.get_indexer(ngrams)
            weights += np.add.reduceat(head.hot_weights[hot_indices], offsets[:-1])
            owner_keys.append(
                np.repeat(doc_keys, np.add.reduceat(hot_indices < 0, offsets[:-1]))
            )
            requests.append(ngrams[hot_indices < 0])
        owner_keys, requests = np.concatenate(owner_keys), np.concatenate(requests)
        partial_sums = (
            np.pad(values, (0, len(requests) - len(doc_keys)))
            for values in (weights, n_tokens.astype(np.uint32))
        )
        yield route.send(
            np.where(requests == _SENTINEL_NGRAM, owner_keys, requests),
            owner_keys,
            requests,
            *partial_sums,
        )


def _resolve_lookups(
    route: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve one shard's requests and emit partial sums per document. Model entries must precede the requests."""
    entries, model_shard = [], None
    for batch in batches:
        n_entries = batch["is_request"].false_count
        if n_entries:
            entries.append(batch.slice(0, n_entries))
        for owner_keys, ngrams, weights, n_tokens in _LOOKUP_FORMAT.stream(
            [batch.slice(n_entries)]
        ):
            if model_shard is None:
                _, model_ngrams, model_weights, _ = _LOOKUP_FORMAT.unpack(entries)
                model_shard = pd.Series(model_weights, model_ngrams)
            doc_keys, *partial_sums = _sum_by_owner(
                owner_keys,
                weights + model_shard.reindex(ngrams, fill_value=0).to_numpy(),
                n_tokens,
            )
            yield route.send(doc_keys, doc_keys, *partial_sums)


def _sum_document_weights(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records in _SUM_FORMAT.stream(batches):
        yield pa.record_batch(
            _sum_by_owner(*records), ["doc_key", "weight", "n_tokens"]
        )


def _sum_by_owner(owner_keys: np.ndarray, *fields: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(owner_keys, kind="stable")
    starts = run_starts(owner_keys[order])
    return [
        owner_keys[order[starts]],
        *(np.add.reduceat(values[order], starts, dtype=np.int64) for values in fields),
    ]
