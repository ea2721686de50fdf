"""Executor-side helpers for splitting Arrow batches into size-bounded blocks and tokenizing them into word arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 * 1024 * 1024
PIECES_PER_WORD = 3

# Per-row overhead added to the text size, which caps the row count of blocks with very short texts.
_ROW_BYTES = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def blocks(
    batches: Iterable[pa.RecordBatch], memory_factor: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized blocks of at most ``BLOCK_BYTES`` of text plus one row.

    The size limit is divided by ``memory_factor``, the caller's memory usage relative to an array of words.
    """
    for batch in batches:
        text_columns = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        row_sizes = (
            sum(
                pc.binary_length(column).fill_null(0).to_numpy()
                for column in text_columns
            )
            + _ROW_BYTES
        )
        total_bytes = int(row_sizes.sum())
        boundaries = np.linspace(
            0, total_bytes, -(-total_bytes * memory_factor // BLOCK_BYTES) + 1
        )
        for start, end in pairwise(
            np.unique(np.searchsorted(np.cumsum(row_sizes), boundaries, side="right"))
        ):
            yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive 64-bit hashes."""
    mixed = first * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


@dataclass(frozen=True)
class Words:
    """A flattened array of the words in a block of texts, with each word's source row index."""

    words: pa.Array
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.greater(pc.binary_length(words), 0)
        row_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
        return cls(
            words.filter(is_word),
            row_indices,
            np.bincount(row_indices, minlength=len(texts)),
        )

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.rows)) - counts_to_offsets(self.counts)[self.rows]

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit hash."""
        encoded = self.words.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words that lies within a single text."""
        hashes = self.hashes()
        n_starts = max(0, len(hashes) - length + 1)
        ngram_hashes = hashes[:n_starts]
        for offset in range(1, length):
            ngram_hashes = combine_hashes(
                ngram_hashes, hashes[offset : offset + n_starts]
            )
        starts = np.flatnonzero(self.rows[:n_starts] == self.rows[length - 1 :])
        return starts, ngram_hashes[starts]

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by the ``keep`` mask, joined by single spaces."""
        offsets = counts_to_offsets(
            np.bincount(self.rows[keep], minlength=len(self.counts))
        )
        word_lists = pa.LargeListArray.from_arrays(offsets, self.words.filter(keep))
        return pc.binary_join(word_lists, pa.scalar(" ", self.words.type))
