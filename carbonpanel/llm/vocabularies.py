"""Run a BPE tokenizer once per distinct word instead of once per occurrence.

In common vocabularies, no token spans the start of a word or the punctuation after it. Texts are split into
segments at those boundaries, each distinct segment is encoded once, and Arrow concatenates the results.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Limits of the per-worker segment cache: number of entries and bytes per segment.
MEMORY_ENTRIES = 300_000
MAX_CACHED_SEGMENT_BYTES = 48

Encoder = Callable[[Sequence[str]], Sequence[bytes]]

_SEGMENT_BATCH_SIZE = 4_096
_BYTES = np.arange(256)
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b'!"#$%&()*,.:;?'))
# UTF-8 lead bytes of the two-byte characters from U+00C0 onwards, none of which is whitespace.
_IS_LETTER_LEAD_BYTE = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast({"content": Path(path).read_bytes()})


def load(
    vocabulary: Broadcast, build_encoder: Callable[[bytes], "StretchEncoder"]
) -> "StretchEncoder":
    """Build an encoder once per worker and cache it on the broadcast value, so all tasks of a job reuse it."""
    if "encoder" not in vocabulary.value:
        vocabulary.value["encoder"] = build_encoder(vocabulary.value["content"])
    return vocabulary.value["encoder"]


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments and return it with each text's offsets into that array.

    A segment ends before a space that follows a visible character, and before punctuation that follows a letter.
    """
    offsets, data = _buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_boundary[1:-1] = (is_space[1:] & _IS_VISIBLE[data[:-1]]) | (
        _IS_PUNCTUATION[data[1:]] & _IS_LETTER[data[:-1]]
    )
    is_boundary[2:-1] |= is_space[2:] & _IS_LETTER_LEAD_BYTE[data[:-2]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)


def splitting_preserves_tokens(tokens: Sequence[str]) -> bool:
    """Return whether :func:`split_segments` leaves every token intact."""
    return len(split_segments(pa.array(tokens, pa.string()))[0]) == len(tokens)


class StretchEncoder:
    """Applies ``encode``, which maps strings to serialised arrays of dtype ``kind``, to blocks of texts.

    Set ``by_stretch`` to false to encode texts unsplit, for vocabularies whose tokens can span segments.
    """

    def __init__(self, encode: Encoder, kind: str, by_stretch: bool):
        self._encode = encode
        self._kind = np.dtype(kind)
        self._by_stretch = by_stretch
        self._known = pa.array([], pa.large_string())
        self._values = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all texts and each text's offsets into them."""
        segments, text_offsets = (
            split_segments(texts)
            if self._by_stretch
            else (texts, np.arange(len(texts) + 1))
        )
        dict_array = segments.cast(pa.large_string()).dictionary_encode()
        # Look up cache keys in the block's dictionary, rather than the reverse, to build the smaller hash table.
        indices = pc.index_in(self._known, dict_array.dictionary)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(dict_array.dictionary)), cache_hits)
        new_values = self._encode_all(dict_array.dictionary.take(cache_misses))
        values = pa.concat_arrays([self._values.filter(indices.is_valid()), new_values])
        self._remember(dict_array.dictionary.take(cache_misses), new_values)
        offsets, data = _buffers(
            values.take(np.argsort(np.concatenate([cache_hits, cache_misses]))).take(
                dict_array.indices
            )
        )
        return data.view(self._kind), offsets[text_offsets] // self._kind.itemsize

    def _encode_all(self, segments: pa.Array) -> pa.Array:
        batches = (
            segments.slice(start, _SEGMENT_BATCH_SIZE)
            for start in range(0, len(segments) + 1, _SEGMENT_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(self._encode(batch.to_pylist()), pa.large_binary())
                for batch in batches
            ]
        )

    def _remember(self, segments: pa.Array, values: pa.Array) -> None:
        is_cacheable = pc.less_equal(
            pc.binary_length(segments), MAX_CACHED_SEGMENT_BYTES
        )
        # Frequent segments tend to be cached early, so evict the newest entries.
        n_retained = (
            MEMORY_ENTRIES * 2 // 3
            if len(self._known) > MEMORY_ENTRIES
            else len(self._known)
        )
        self._known = pa.concat_arrays(
            [self._known[:n_retained], segments.filter(is_cacheable)]
        )
        self._values = pa.concat_arrays(
            [self._values[:n_retained], values.filter(is_cacheable)]
        )


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of a string array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
