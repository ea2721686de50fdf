import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from carbonpanel.llm.packing import SequenceLimits, Piece, fill_sequences, pack_examples
from carbonpanel.llm.vocabularies import tokenizer_file
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    make_docs_df,
    with_clashing_columns,
)
from tests.llm.test_token_counts import make_random_texts
from tests.support import in_order


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _group_contiguous_pieces(
    pieces: list, group_col: str, position_col: str
) -> list[list]:
    """Return the ordered pieces of each sequence or example, asserting that they are contiguous from position 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece.length > 0 and piece[position_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return list(groups.values())


def _unpack_examples(pieces: list) -> list[tuple]:
    examples = []
    for example_pieces in _group_contiguous_pieces(pieces, "example_id", "start"):
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in example_pieces), "<u4"
        ).tolist()
        assert {piece.doc_tokens for piece in example_pieces} == {len(token_ids)}
        examples.append(
            (
                example_pieces[0].doc_id,
                token_ids,
                sum(piece.loss_tokens for piece in example_pieces),
            )
        )
    return in_order(examples)


def _assert_within_limits(sequences: list[list], limits: SequenceLimits) -> None:
    for sequence in sequences:
        assert 1 <= len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens


def test_packing_round_trips_documents_with_little_padding(
    spark, vocabulary, encode, either_route
):
    docs = (
        make_docs([*TextGenerator().texts(300, 1, 900), *make_random_texts(400)])
        + make_edge_case_docs()
    )
    pieces = pack_examples(
        with_clashing_columns(make_docs_df(spark, docs)), vocabulary, max_padding=16
    ).collect()
    assert _unpack_examples(pieces) == in_order(
        (doc.doc_id, token_ids := [*encode(doc.text), 0], len(token_ids))
        for doc in docs
    )
    sequences = _group_contiguous_pieces(pieces, "sequence_id", "offset")
    _assert_within_limits(sequences, SequenceLimits())
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(sequences)


def test_instruction_examples_are_not_split_and_respect_all_limits(
    spark, vocabulary, encode
):
    # Synthetic prompts and answers.
    generator = TextGenerator()
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    examples = list(
        zip(
            range(200),
            [None, *generator.texts(199, 1, 50)],
            generator.texts(200, 1, 25),
        )
    )
    df = local_table(spark, examples, "doc_id long, question string, text string")
    pieces = pack_examples(
        df, vocabulary, limits, prompt="question", end_id=50256
    ).collect()
    assert _unpack_examples(pieces) == [
        (i, [*encode(q), *encode(a), 50256], len(encode(a)) + 1) for i, q, a in examples
    ]
    assert len(pieces) == len(examples)
    _assert_within_limits(
        _group_contiguous_pieces(pieces, "sequence_id", "offset"), limits
    )


def test_dot_product_heuristic_pairs_examples_with_complementary_resource_needs():
    long_prompts = [Piece(index, 55, 0, 60) for index in range(10)]
    long_answers = [Piece(index, 0, 0, 40) for index in range(10, 20)]
    sequences = list(
        fill_sequences(long_answers + long_prompts, SequenceLimits(100, 8, 45), None)
    )
    assert [sorted(piece.length for piece in sequence) for sequence in sequences] == [
        [40, 60]
    ] * 10


def test_short_example_with_more_loss_tokens_can_outrank_longer_example():
    examples = [Piece(0, 69, 0, 70), Piece(1, 0, 0, 40)]
    assert next(fill_sequences(examples, SequenceLimits(100, 8, 40), None)) == [
        examples[1]
    ]


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 60)), max_size=25),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 6), st.integers(1, 50)
    ),
    st.none() | st.integers(0, 5),
)
def test_every_token_is_packed_exactly_once_under_any_limits(
    token_counts, limits, max_padding
):
    examples = [
        Piece(index, n_prompt, 0, n_prompt + n_answer)
        for index, (n_prompt, n_answer) in enumerate(token_counts)
    ]
    sequences = list(fill_sequences(examples, limits, max_padding))
    _assert_within_limits(sequences, limits)
    packed_tokens = [
        (piece.example, piece.start + i)
        for pieces in sequences
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(packed_tokens) == [
        (original.example, i) for original in examples for i in range(original.length)
    ]
    assert all(piece.length for sequence in sequences for piece in sequence)


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    docs = make_docs(TextGenerator().texts(60, 50, 52))
    orderings = (docs, random.Random(0).sample(docs, len(docs)))
    first, second = (
        pack_examples(make_docs_df(spark, rows, 1), vocabulary).collect()
        for rows in orderings
    )
    assert first == second


def test_empty_input_returns_no_pieces_and_limits_must_be_positive(spark, vocabulary):
    assert pack_examples(make_docs_df(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(segments=0)
