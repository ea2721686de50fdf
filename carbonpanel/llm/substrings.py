"""Remove duplicate substrings from the corpus using prefix doubling.

A window of words can only be repeated if both its halves are. Only the first level therefore scans every
window; each later level joins two repeated windows of a document into a candidate of up to twice the length,
until no candidates remain (Karp, Miller and Rosenberg, 1972). A window's ID (the ``name`` field) is a 64-bit hash
derived from the IDs of its halves, so texts are read only for the first level and the final removal.

Each level takes two shuffles: candidates are partitioned by window ID, then repeated windows by document. Even a
window that makes up a third of the corpus is sent to its shard only once per block, so it causes no task skew.

Each repeated window gets a canonical ID based on the position of one occurrence. The windows of a duplicated passage
then have consecutive IDs, as do the candidates built from them, and are run-length encoded for the shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carbonpanel.llm.blocks import (
    Words,
    blocks,
    counts_to_offsets,
    combine_hashes,
    range_coverage_mask,
    run_starts,
)
from carbonpanel.llm.corpus import document_key, text_bytes, text_or_empty
from carbonpanel.llm.parcels import MessageFormat, ShardRouter, count_shards
from carbonpanel.llm.staging import stage
from carbonpanel.operators.bounded import local_table

# Shorter windows repeat by chance too often to justify an extra level.
MIN_LEVEL_LENGTH = 8
# Used to estimate the number of windows in the first level.
BYTES_PER_WORD = 6
# Number of consecutive window IDs that share a shard. Longer passages span several shards, however often they repeat.
MAX_RUN_LENGTH = 64

_CANDIDATE_FORMAT = MessageFormat(
    {"n_windows": np.uint8, "start": np.int32, "name": np.uint64, "has_twin": np.bool_}
)
_REPEAT_FORMAT = MessageFormat(
    {"n_windows": np.uint8, "start": np.int32, "name": np.uint64}
)
_START_FORMAT = MessageFormat({"n_windows": np.uint8, "start": np.int32})
_OWNER_FORMAT = MessageFormat({})
_SPANS_SCHEMA = "doc_key long, span_starts array<int>, span_ends array<int>"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Level:
    """All repeated windows of one length, packed into messages addressed to their documents' shards."""

    length: int
    repeats: DataFrame
    route: ShardRouter


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    max_level_length: int | None = None,
    records_per_shard: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and duplicates are detected on the original
    input. Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed``, ``removed`` (half-open ranges of word positions) and ``longest_repeat``, the longest
    level at which the document has a repeat, which distinguishes boilerplate from copied articles. It is 0 if nothing
    was removed. Levels beyond ``window`` only affect that column, and ``max_level_length`` stops the doubling early.
    Each task holds about ``records_per_shard`` windows of roughly 100 bytes each; the default suits small executors.

    Null or empty text has no words, and no words are removed from text shorter than the window. Duplicate rows count
    as repeats of each other; different texts with the same ID, or a null ID, are treated as separate documents.
    """
    if window < 1 or (max_level_length or window) < window:
        raise ValueError(
            "the window must be positive and no longer than the longest level"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key(docs).alias("doc_key"),
        text_or_empty().alias("text"),
    )
    spans = local_table(docs.sparkSession, [], _SPANS_SCHEMA)
    repeat_length_dfs = [
        local_table(docs.sparkSession, [], "doc_key long, length long")
    ]
    for level in repeated_windows(texts, window, max_level_length, records_per_shard):
        repeats_by_doc = level.route.receive(level.repeats).drop("name")
        if level.length == window:
            spans = stage(
                repeats_by_doc.mapInArrow(
                    partial(_merge_windows, window), _SPANS_SCHEMA
                ),
                "repeated_spans",
            ).table
            repeat_length_dfs.append(spans.select("doc_key", lit(window)))
        elif level.length > window:
            doc_keys = stage(
                repeats_by_doc.drop("start").mapInArrow(_list_owners, "doc_key long"),
                "repeating_documents",
            )
            repeat_length_dfs.append(
                doc_keys.table.select("doc_key", lit(level.length))
            )
    longest_repeats = (
        reduce(DataFrame.union, repeat_length_dfs)
        .groupBy("doc_key")
        .agg(F.max("length").alias("longest_repeat"))
    )
    texts_with_spans = texts.join(
        spans.join(longest_repeats, "doc_key").hint("shuffle_hash"), "doc_key", "left"
    )
    return texts_with_spans.fillna(0, "longest_repeat").mapInArrow(
        _remove_spans, f"{_RESULT_SCHEMA}, longest_repeat long"
    )


def level_lengths(window: int) -> Iterator[int]:
    """Yield window lengths that include ``window`` and at most double at each step, e.g. 9, 18, 35, 70, ..."""
    initial_lengths = [window]
    while (initial_lengths[-1] + 1) // 2 >= MIN_LEVEL_LENGTH:
        initial_lengths.append((initial_lengths[-1] + 1) // 2)
    yield from reversed(initial_lengths)
    while True:
        window *= 2
        yield window


def repeated_windows(
    texts: DataFrame,
    window: int,
    max_level_length: int | None = None,
    records_per_shard: int | None = None,
) -> Iterator[Level]:
    """Yield each level with repeats, given ``doc_key`` and ``text``. A level is valid until the iterator advances."""
    n_candidates = text_bytes(texts) // BYTES_PER_WORD
    level = prev_repeats = None
    for length in level_lengths(window):
        if level and (not n_candidates or length > (max_level_length or length)):
            break
        n_shards = count_shards(texts.sparkSession, n_candidates, records_per_shard)
        window_router = ShardRouter(_CANDIDATE_FORMAT, n_shards)
        doc_router = ShardRouter(_REPEAT_FORMAT, n_shards)
        if level is None:
            candidates = texts.mapInArrow(
                partial(_emit_initial_candidates, length, window_router),
                window_router.schema,
            )
        else:
            extend_fn = partial(
                _extend_candidates, length - level.length, window_router
            )
            candidates = level.route.receive(level.repeats).mapInArrow(
                extend_fn, window_router.schema
            )
        filter_fn = partial(_keep_repeated, doc_router)
        repeated_df = window_router.receive(candidates).mapInArrow(
            filter_fn, f"{doc_router.schema}, n_repeated long"
        )
        repeats = stage(repeated_df, "repeated_windows", n_repeated=F.sum("n_repeated"))
        if prev_repeats:
            prev_repeats.discard()
        level = Level(length, repeats.table.drop("n_repeated"), doc_router)
        prev_repeats = repeats
        if n_candidates := repeats.metrics["n_repeated"]:
            yield level
    prev_repeats.discard()


def _emit_initial_candidates(
    length: int, route: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit every window as a run of length 1, using the hash of its words as its ID."""
    for block in blocks(batches):
        words = Words.of(block["text"])
        start_indices, window_ids = words.windows(length)
        doc_keys = block["doc_key"].to_numpy()[words.rows[start_indices]]
        routing_keys, has_duplicate = _compute_routing_keys(doc_keys, window_ids)
        yield route.send(
            routing_keys,
            doc_keys,
            np.ones(len(window_ids), np.uint8),
            words.places()[start_indices],
            window_ids,
            has_duplicate,
        )


def _extend_candidates(
    shift: int, route: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each repeated window with the one starting ``shift`` words later, if that window is also repeated."""
    positions, doc_keys, starts, window_ids = _sort_by_position(
        *_decode_runs(*_REPEAT_FORMAT.unpack(batches))
    )
    right_indices = np.minimum(
        np.searchsorted(positions, positions + shift), len(positions) - 1
    )
    has_match = positions[right_indices] == positions + shift
    doc_keys = doc_keys[has_match]
    starts = starts[has_match]
    window_ids = _combine_window_ids(
        window_ids[has_match], window_ids[right_indices[has_match]], shift
    )
    routing_keys, has_duplicate = _compute_routing_keys(doc_keys, window_ids)
    n_windows, starts, window_ids, doc_keys, routing_keys, has_duplicate = _encode_runs(
        starts, window_ids, doc_keys, routing_keys, has_duplicate
    )
    yield route.send(
        routing_keys, doc_keys, n_windows, starts, window_ids, has_duplicate
    )


def _combine_window_ids(
    left_ids: np.ndarray, right_ids: np.ndarray, shift: int
) -> np.ndarray:
    """Derive window IDs from the IDs of their halves. The results are consecutive wherever both inputs are.

    The hash is seeded per level; otherwise a passage with quarters A B C D would collide with A C B D.
    """
    return left_ids + _seeded_hash(right_ids - left_ids, shift)


def _seeded_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values, spreading them out so that ID ranges starting at different hashes are unlikely to overlap."""
    return pd.util.hash_array(combine_hashes(values.view(np.uint64), np.uint64(seed)))


def _compute_routing_keys(
    doc_keys: np.ndarray, window_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's routing key and whether it has a local duplicate in ``window_ids``.

    Only the first occurrence is routed by window ID. The rest are known duplicates and are routed by document key.
    """
    codes, _ = pd.factorize(window_ids)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return (
        np.where(is_first, window_ids // MAX_RUN_LENGTH, doc_keys.view(np.uint64)),
        np.bincount(codes)[codes] > 1,
    )


def _keep_repeated(
    route: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep repeated windows and route them by document. The first message holds their count, used to size shards."""
    doc_keys, n_windows, starts, window_ids, has_duplicate = _CANDIDATE_FORMAT.unpack(
        batches
    )
    doc_keys, starts, window_ids = _decode_runs(doc_keys, n_windows, starts, window_ids)
    has_duplicate = np.repeat(has_duplicate, n_windows)
    is_repeated = has_duplicate | pd.Index(window_ids).duplicated(keep=False)
    doc_keys, starts, window_ids, has_duplicate = (
        values[is_repeated] for values in (doc_keys, starts, window_ids, has_duplicate)
    )
    window_ids = _canonical_window_ids(doc_keys, starts, window_ids, has_duplicate)
    n_windows, starts, window_ids, doc_keys = _encode_runs(starts, window_ids, doc_keys)
    messages = route.send(doc_keys, doc_keys, n_windows, starts, window_ids)
    yield messages.append_column(
        "n_repeated",
        pa.array(np.where(np.arange(len(messages)) == 0, is_repeated.sum(), 0)),
    )


def _canonical_window_ids(
    doc_keys: np.ndarray,
    starts: np.ndarray,
    window_ids: np.ndarray,
    has_duplicate: np.ndarray,
) -> np.ndarray:
    """Use the minimum position of identical windows as their ID, so all shards pick the same copy of a passage.

    Windows with local duplicates keep their original ID, since those duplicates go to other shards and cannot be updated.
    """
    codes, unique_ids = pd.factorize(window_ids)
    canonical_ids = np.full_like(unique_ids, np.iinfo(np.uint64).max)
    np.minimum.at(
        canonical_ids, codes, _seeded_hash(doc_keys) + starts.astype(np.uint64)
    )
    canonical_ids[codes[has_duplicate]] = window_ids[has_duplicate]
    return canonical_ids[codes]


def _encode_runs(
    starts: np.ndarray, window_ids: np.ndarray, *constant_fields: np.ndarray
) -> list[np.ndarray]:
    """Return each run's length and first window. A run has consecutive starts and IDs and equal ``constant_fields``."""
    is_run_start = window_ids % MAX_RUN_LENGTH == 0
    is_run_start[:1] = True
    is_run_start[1:] |= (np.diff(starts) != 1) | (np.diff(window_ids) != 1)
    for values in constant_fields:
        is_run_start[1:] |= values[1:] != values[:-1]
    n_windows = np.diff(np.flatnonzero(is_run_start), append=len(window_ids)).astype(
        np.uint8
    )
    return [
        n_windows,
        *(values[is_run_start] for values in (starts, window_ids, *constant_fields)),
    ]


def _decode_runs(
    doc_keys: np.ndarray, n_windows: np.ndarray, *initial_values: np.ndarray
) -> list[np.ndarray]:
    """Expand runs into individual windows, repeating ``doc_keys`` and incrementing ``initial_values`` within each run."""
    if np.all(n_windows == 1):
        return [doc_keys, *initial_values]
    offsets = counts_to_offsets(n_windows)
    increments = (np.arange(offsets[-1]) - np.repeat(offsets[:-1], n_windows)).astype(
        np.uint8
    )
    return [
        np.repeat(doc_keys, n_windows),
        *(np.repeat(values, n_windows) + increments for values in initial_values),
    ]


def _sort_by_position(
    doc_keys: np.ndarray, starts: np.ndarray, *fields: np.ndarray
) -> list[np.ndarray]:
    """Sort windows by document and start, prepending a sort key that packs the document index and word offset."""
    positions = (pd.factorize(doc_keys, sort=True)[0] << 32) + starts
    order = np.argsort(positions)
    return [values[order] for values in (positions, doc_keys, starts, *fields)]


def _merge_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    positions, doc_keys, starts = _sort_by_position(
        *_decode_runs(*_START_FORMAT.unpack(batches))
    )
    if len(positions):
        first_indices = np.flatnonzero(np.diff(positions, prepend=-window - 1) > window)
        last_indices = np.append(first_indices[1:], len(positions)) - 1
        offsets = np.append(run_starts(doc_keys[first_indices]), len(first_indices))
        span_bounds = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (starts[first_indices], starts[last_indices] + window)
        )
        yield pa.record_batch(
            [doc_keys[first_indices[offsets[:-1]]], *span_bounds],
            ["doc_key", "span_starts", "span_ends"],
        )


def _list_owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"doc_key": pd.unique(_OWNER_FORMAT.unpack(batches)[0])})


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words.of(block["text"])
        starts = block["span_starts"].flatten()
        ends = block["span_ends"].flatten()
        n_spans = block["span_starts"].value_lengths().fill_null(0).to_numpy()
        doc_offsets = np.repeat(counts_to_offsets(words.counts)[:-1], n_spans)
        is_removed = range_coverage_mask(
            len(words.rows),
            doc_offsets + starts.to_numpy(),
            doc_offsets + ends.to_numpy(),
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": words.joined(~is_removed),
                "n_words": words.counts,
                "n_removed": np.bincount(words.rows[is_removed], minlength=len(block)),
                "removed": pa.ListArray.from_arrays(counts_to_offsets(n_spans), spans),
                "longest_repeat": block["longest_repeat"],
            }
        )
