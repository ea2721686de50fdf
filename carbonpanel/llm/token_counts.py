"""Exact token counts of every prefix of a text, by dynamic programming over a SentencePiece BPE vocabulary.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields
the same two tokens. So of the vocabulary pieces that end at a position, exactly one is compatible with the last
token of the preceding prefix, and the count at that position is that prefix's count plus one. Counts are not
monotonic, since a whole word often takes fewer tokens than its prefix, so they cannot be derived by truncating
the token list of the full text.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    least,
    reverse,
    size,
    transform,
    when,
)

from carbonpanel.llm.blocks import blocks
from carbonpanel.llm.corpus import text_or_empty
from carbonpanel.llm.vocabularies import (
    StretchEncoder,
    load,
    broadcast_vocabulary,
    splitting_preserves_tokens,
)

PAIR_CACHE_SIZE = 400_000

# SentencePiece's whitespace marker, and a sentinel character that no vocabulary merges with anything.
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_BARRIER = "\U0010ffff"


def count_prefix_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each input row.

    ``prefix_tokens[i]`` is the SentencePiece token count, excluding BOS and EOS, of the first ``i`` code points.
    Once it is stored, the functions below can evaluate any token budget without rerunning the tokenizer.
    A null or empty text gives ``[0]``. IDs are passed through, so nulls and duplicates are allowed. The model
    must be a BPE model with byte fallback that does not normalise its input. No shuffle is required.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = "\N{LATIN SMALL LIGATURE FI}  A\t"
    if model.normalize(probe) != f" {probe}".replace(" ", _SPACE) or not model.is_byte(
        model.encode(_BARRIER)[-1]
    ):
        raise ValueError(f"{model_file} normalises its input or has no byte fallback")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    count_fn = partial(
        _count_blocks, broadcast_vocabulary(docs.sparkSession, model_file)
    )
    return texts.mapInArrow(
        count_fn, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_tokens, -1).cast("long")


def tokens_up_to(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    return get(prefix_tokens, least(n_chars.cast("int"), size(prefix_tokens) - 1)).cast(
        "long"
    )


def max_prefix_length(prefix_tokens: Column, budget: int) -> Column:
    """Return the length of the longest prefix that has at most ``budget`` tokens."""
    fits_from_end = transform(reverse(prefix_tokens), lambda count: count <= budget)
    position_from_end = when(total_tokens(prefix_tokens) <= budget, 1).otherwise(
        array_position(fits_from_end, True)
    )
    return size(prefix_tokens) - position_from_end


class _PrefixCounter:
    """Computes the token count delta at each character of a segment by dynamic programming."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        self._endings = ahocorasick.Automaton()
        for piece in self.ids:
            self._endings.add_word(piece, piece)
        self._endings.make_automaton()
        self._can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def __call__(self, segments: Sequence[str]) -> list[bytes]:
        return [self._steps(segment.replace(" ", _SPACE)) for segment in segments]

    def _stay_apart(self, token: str, next_token: str) -> bool:
        return (
            self._model.encode(_BARRIER + token + next_token)[-1]
            == self.ids[next_token]
        )

    def _steps(self, segment: str) -> bytes:
        # The extra trailing entries represent the empty prefix, at index -1.
        last_tokens = [""] * (len(segment) + 1)
        counts = [0] * (len(segment) + 1)
        can_follow, deltas = self._can_follow, array("h")
        for end, piece in self._endings.iter(segment):
            if not last_tokens[end] and can_follow(
                last_tokens[end - len(piece)], piece
            ):
                last_tokens[end] = piece
        for end, character in enumerate(segment):
            token = last_tokens[end]
            counts[end] = (
                counts[end - len(token)] + 1
                if token
                else counts[end - 1] + len(character.encode())
            )
            deltas.append(counts[end] - counts[end - 1])
        return deltas.tobytes()


def _build_encoder(content: bytes) -> StretchEncoder:
    counter = _PrefixCounter(content)
    return StretchEncoder(
        counter,
        "int16",
        splitting_preserves_tokens(
            [piece.replace(_SPACE, " ") for piece in counter.ids]
        ),
    )


def _count_blocks(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        # SentencePiece prepends a space to every text. That position is reused for the empty prefix.
        texts = block["text"]
        deltas, offsets = load(model, _build_encoder)(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        columns = [
            block["doc_id"],
            pc.binary_length(texts).cast(pa.int64()),
            pa.ListArray.from_arrays(offsets, counts),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "prefix_tokens"])
