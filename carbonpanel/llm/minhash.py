"""Executor-side shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carbonpanel.llm.blocks import Words, counts_to_offsets

# Signatures store one byte per MinHash value, so two different values collide with this probability.
RANDOM_MATCH_PROBABILITY = 1 / 256

_SHINGLE_BATCH_SIZE = 1024
_BIT_WORD_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words) is at least
    ``min_percent``. Candidate pairs agree on all ``band_size`` hashes in one of ``n_bands`` bands; with the defaults,
    the false negative rate is 5e-6 at 80% similarity and 6e-9 at 85%. Candidate signatures are compared
    ``batch_size`` hashes at a time, and a pair is pruned as soon as the posterior probability that it meets the
    threshold falls below its share of ``miss_probability`` (Satuluri and Parthasarathy, 2012).
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_bands: int = 40
    band_size: int = 6
    batch_size: int = 48
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 1 <= self.band_size <= 8):
            raise ValueError(
                "the threshold must be a positive percentage, and a band must have 1 to 8 minima"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        _, shingle_hashes = words.windows(self.shingle_words)
        offsets = counts_to_offsets(
            np.maximum(words.counts - self.shingle_words + 1, 0)
        )
        short_texts = words.joined(
            words.counts[words.rows] < self.shingle_words
        ).to_pylist()
        for shingles, short_text in zip(
            np.split(shingle_hashes, offsets[1:-1]), short_texts
        ):
            sorted_hashes = (
                np.array([xxhash.xxh3_64_intdigest(short_text.encode())], np.uint64)
                if short_text
                else np.sort(shingles)
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each shingle set's signature: one byte per MinHash value, ordered by band."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row_min_hashes, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None]
                    * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row_min_hashes, permuted.min(axis=1), out=row_min_hashes)
        return (min_hashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)

    def met_before(
        self, signatures: np.ndarray, pairs: np.ndarray, band: int
    ) -> np.ndarray:
        """Return a mask of the pairs that already collided in a band before ``band``."""
        earlier_bands = signatures[:, : band * self.band_size].reshape(
            len(signatures), band, self.band_size
        )
        band_keys = earlier_bands @ (
            1 << 8 * np.arange(self.band_size, dtype=np.uint64)
        )
        return (band_keys[pairs[0]] == band_keys[pairs[1]]).any(axis=1)

    def checkpoints(self) -> list[tuple[int, int]]:
        """Return (hashes compared, minimum matches required) for each step of the sequential test.

        With a uniform prior and ``m`` matches out of ``n``, the match rate has the posterior Beta(m + 1, n - m + 1).
        Its tail above ``p`` is the probability of at most ``m`` successes in ``n + 1`` trials with success rate ``p``.
        """
        p = (
            self.min_percent / 100
            + (1 - self.min_percent / 100) * RANDOM_MATCH_PROBABILITY
        )
        sample_sizes = [
            *range(self.batch_size, self.n_hashes, self.batch_size),
            self.n_hashes,
        ]

        def compute_min_matches(n: int) -> int:
            tails = accumulate(
                math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
            )
            return sum(
                tail < self.miss_probability / len(sample_sizes) for tail in tails
            )

        return [(n, compute_min_matches(n)) for n in sample_sizes]

    def are_similar(
        self, shingle_sets: list[np.ndarray], pairs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold.

        Shingles that occur in at least two sets are encoded in bitsets. Within a cluster of near duplicates,
        where most pairs occur, an intersection then needs only a few machine words.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        codes, _ = pd.factorize(np.concatenate(shingle_sets))
        is_shared = np.bincount(codes) > 1
        set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[codes]]
        bit_positions = np.cumsum(is_shared)[codes[is_shared[codes]]]
        bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets,
            (set_indices, bit_positions // 64),
            1 << (bit_positions % 64).astype(np.uint64),
        )
        chunks = np.array_split(
            pairs, pairs.shape[1] * bitsets.shape[1] // _BIT_WORD_BATCH_SIZE + 1, axis=1
        )
        intersection_sizes = np.concatenate(
            [
                np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
                for a, b in chunks
            ]
        )
        return 100 * intersection_sizes >= self.min_percent * (
            sizes[pairs].sum(axis=0) - intersection_sizes
        )


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, checkpoints: list[tuple[int, int]]
) -> np.ndarray:
    """Return the pairs (2 x n indices into ``signatures``) that pass every checkpoint. Failing pairs exit early."""
    matches = np.zeros(pairs.shape[1], np.int64)
    n_compared = 0
    for n, min_matches in checkpoints:
        batch = signatures[:, n_compared:n]
        matches += (batch[pairs[0]] == batch[pairs[1]]).sum(axis=1)
        pairs = pairs[:, matches >= min_matches]
        matches = matches[matches >= min_matches]
        n_compared = n
        if not len(matches):
            break
    return pairs
