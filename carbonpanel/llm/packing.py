"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy, Talwar, Uyeda and Wieder, 2011) fills one sequence at a time, always choosing the piece whose demand
vector has the largest normalized dot product with the remaining capacity. A sequence with little loss-token
capacity left therefore favors long prompts with short responses.

Each task packs its own rows in pools of about 1 MB. There is no shuffle, so there is no risk of key skew.
"""

import json
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from carbonpanel.llm.blocks import PIECES_PER_WORD, blocks
from carbonpanel.llm.corpus import text_or_empty
from carbonpanel.llm.vocabularies import (
    StretchEncoder,
    load,
    broadcast_vocabulary,
    splitting_preserves_tokens,
)

_NUMERIC_COLUMNS = (
    "doc_id",
    "example_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SCHEMA = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
# A sequence ID holds the partition ID in its high bits and a counter in this many low bits.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("all limits must be positive")


class Piece(NamedTuple):
    """A contiguous token span of an example. The example's first ``n_prompt`` tokens are excluded from the loss."""

    example: Any
    n_prompt: int
    start: int
    length: int

    @property
    def loss_tokens(self) -> int:
        return min(self.length, max(0, self.start + self.length - self.n_prompt))

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder. Either may be empty."""
        size = min(
            self.length,
            max_tokens,
            max(0, self.n_prompt - self.start) + max_loss_tokens,
        )
        return self._replace(length=size), self._replace(
            start=self.start + size, length=self.length - size
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    end_id: int = 0,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and assign every token to exactly one sequence.

    For instruction data, ``prompt`` names a column whose tokens are prepended and excluded from the loss. By default,
    an example is split only if it exceeds a limit on its own. With ``max_padding``, intended for plain documents, an
    example is also split to fill a sequence that has more than that many unused tokens when no remaining piece fits.

    Returns one row per piece: ``doc_id``, ``example_id``, ``start`` and ``length`` within the example, ``loss_tokens``
    (counted from the end of the piece), ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as
    little-endian uint32 values. Pieces of the same sequence are in adjacent rows.

    Null or empty text is encoded as just ``end_id``. Every input row gets a unique ``example_id``, including
    duplicates and rows with a null ID. Ties between pieces are broken by example hash, so the output is
    deterministic for a given partitioning.
    """
    texts = examples.select(
        col("doc_id").cast("long"),
        (text_or_empty(prompt) if prompt else lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    sorted_texts = (
        texts.withColumn("order", xxhash64("*"))
        .sortWithinPartitions("order")
        .drop("order")
    )
    pack = partial(
        _pack_blocks,
        broadcast_vocabulary(examples.sparkSession, tokenizer_file),
        limits,
        end_id,
        max_padding,
    )
    return sorted_texts.withColumn(
        "example_id", monotonically_increasing_id()
    ).mapInArrow(pack, _SCHEMA)


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits, max_padding: int | None
) -> Iterator[list[Piece]]:
    """Pack one pool of examples into sequences using the dot-product heuristic."""
    pieces = []
    for tail in examples:
        while tail.length:
            head, tail = tail.cut(limits.tokens, limits.loss_tokens)
            if head.length == limits.tokens:
                yield [head]
            else:
                pieces.append(head)

    capacity = np.array(astuple(limits), float)
    demands = (
        np.array([(piece.length, 1, piece.loss_tokens) for piece in pieces], float)
        .reshape(-1, 3)
        .T.copy()
    )
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while (
            remaining[0]
            and remaining[1]
            and (
                fits := pending
                & (demands[0] <= remaining[0])
                & (demands[2] <= remaining[2])
            ).any()
        ):
            best_idx = np.argmax((remaining / capacity**2) @ demands * fits)
            sequence.append(pieces[best_idx])
            remaining -= demands[:, best_idx]
            pending[best_idx] = False
        if (
            max_padding is not None
            and remaining[0] > max_padding
            and remaining[1]
            and remaining[2]
            and pending.any()
        ):
            shortest_idx = np.argmin(np.where(pending, demands[0], np.inf))
            head, tail = pieces[shortest_idx].cut(int(remaining[0]), int(remaining[2]))
            sequence.append(head)
            pieces[shortest_idx], demands[:, shortest_idx] = tail, (
                tail.length,
                1,
                tail.loss_tokens,
            )
        yield sequence


def _build_encoder(content: bytes) -> StretchEncoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    config = json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    can_split = (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and splitting_preserves_tokens([token["content"] for token in added_tokens])
    )

    def encode(chunks: Sequence[str]) -> list[bytes]:
        return [
            array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
            for chunk in chunks
        ]

    return StretchEncoder(encode, "uint32", can_split)


def _pack_blocks(
    vocabulary: Broadcast,
    limits: SequenceLimits,
    end_id: int,
    max_padding: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
    end_token = np.array([end_id], np.uint32)
    # The last sequence of a pool is rarely full, so carry its pieces over to the next pool.
    carryover = []
    for block in blocks(batches, PIECES_PER_WORD):
        encoded = map(
            load(vocabulary, _build_encoder), (block["prompt"], block["text"])
        )
        prompts, texts = (
            np.split(values, offsets[1:-1]) for values, offsets in encoded
        )
        example_keys = zip(block["doc_id"].to_pylist(), block["example_id"].to_pylist())
        pool = list(carryover)
        for example_key, prompt, text in zip(example_keys, prompts, texts):
            token_ids = np.concatenate([prompt, text, end_token], dtype="<u4")
            pool.append(Piece((example_key, token_ids), len(prompt), 0, len(token_ids)))
        *completed, carryover = fill_sequences(pool, limits, max_padding)
        yield from _to_record_batch(completed, sequence_ids)
    yield from _to_record_batch([carryover], sequence_ids)


def _to_record_batch(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows, payloads = [], []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            example_key, token_ids = piece.example
            rows.append(
                (
                    *example_key,
                    piece.start,
                    piece.length,
                    piece.loss_tokens,
                    len(token_ids),
                    sequence_id,
                    offset,
                )
            )
            payloads.append(
                token_ids[piece.start : piece.start + piece.length].tobytes()
            )
            offset += piece.length
    if rows:
        columns = (pa.array(column, pa.int64()) for column in zip(*rows))
        yield pa.record_batch(
            [*columns, pa.array(payloads)], [*_NUMERIC_COLUMNS, "ids"]
        )
