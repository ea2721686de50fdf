import math
import random
from collections import Counter
from itertools import combinations
from statistics import fmean

import pytest
import xxhash
from pyspark.sql.functions import avg, col, explode, lit

from carbonpanel.llm import simhash
from carbonpanel.llm.simhash import (
    count_neighbours,
    find_neighbours,
    fingerprint,
    hamming_similarity,
    table_masks,
)
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    uses_python_udf,
    make_docs_df,
    word_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import in_order, plan_metrics, collect_sorted_rows

SPARK_SEED = 42


def _to_signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def _term_weights(text: str | None) -> Counter:
    words = split_words((text or "").lower())
    term_counts = Counter(word_ngrams(words, min(5, len(words))))
    return Counter(
        {
            term: n * min(16, math.ceil(len("".join(term).encode()) / 5))
            for term, n in term_counts.items()
        }
    )


def reference_fingerprint(text: str | None) -> int:
    def hash_shingle(shingle: tuple[str, ...]) -> int:
        digest = SPARK_SEED
        for word in shingle:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        return digest

    weighted_hashes = [
        (hash_shingle(term), weight) for term, weight in _term_weights(text).items()
    ]
    return _to_signed(
        sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
        )
    )


def test_fingerprints_match_reference(spark):
    generator = TextGenerator()
    docs = make_docs(
        [*generator.texts(30, 1, 90), "a b c d e " * 9 + generator.text(9)]
    ) + make_edge_case_docs(long_words=15_000)
    fingerprints_df = fingerprint(with_clashing_columns(make_docs_df(spark, docs)))
    assert collect_sorted_rows(fingerprints_df) == in_order(
        {(doc.doc_id, reference_fingerprint(doc.text)) for doc in docs}
    )
    assert not uses_python_udf(fingerprints_df)


def test_hamming_similarity_approximates_angular_similarity(spark):
    def angular_similarity(left: str, right: str) -> float:
        a, b = _term_weights(left), _term_weights(right)
        cosine = (
            sum(a[term] * b[term] for term in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )
        return 1 - math.acos(min(1.0, cosine)) / math.pi

    generator = TextGenerator()
    originals = generator.texts(40, 400, 400)
    rows = [
        (i, n, generator.edit(text, n))
        for i, text in enumerate(originals)
        for n in (0, 2, 30, 400)
    ]
    df = fingerprint(
        local_table(spark, rows, "doc_id long, n_edits int, text string"),
        ["doc_id", "n_edits"],
    )
    pairs_df = df.join(
        df.where("n_edits = 0").selectExpr("doc_id", "fingerprint AS original"),
        "doc_id",
    )
    means_df = pairs_df.groupBy("n_edits").agg(
        avg(hamming_similarity(col("fingerprint"), col("original")))
    )
    for n_edits, mean in collect_sorted_rows(means_df):
        assert mean == pytest.approx(
            fmean(
                angular_similarity(originals[i], text)
                for i, n, text in rows
                if n == n_edits
            ),
            abs=0.03,
        )


def _clustered_fingerprints() -> list[tuple[int, int]]:
    rng = random.Random(6)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    bit_flips = (
        rng.sample(range(0, 64, rng.choice([1, 9])), rng.randrange(4))
        for _ in range(500)
    )
    return list(
        enumerate(
            _to_signed(rng.choice(centers) ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        )
    )


@pytest.mark.parametrize("radius, n_blocks", [(3, 6), (2, 3), (0, 1)])
def test_block_tables_find_each_neighbour_once(spark, monkeypatch, radius, n_blocks):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rows = _clustered_fingerprints()
    neighbours_df = find_neighbours(
        local_table(spark, rows, "doc_id long, fingerprint long"), radius, n_blocks
    )
    fingerprints = {bits for _, bits in rows}
    expected = sorted(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 1 <= _hamming_distance(a, b) <= radius
    )
    assert (
        collect_sorted_rows(
            neighbours_df.select("fingerprint", explode("neighbours.fingerprint"))
        )
        == expected
    )
    assert not uses_python_udf(neighbours_df)


def test_neighbour_counts_include_exact_duplicates(spark, either_route):
    rows = _clustered_fingerprints()
    df = local_table(
        spark, [*rows, (900, None), (901, None)], "doc_id long, fingerprint long"
    )
    counts_df = count_neighbours(
        df.withColumns({"n_near": lit("old"), "key": lit("mine")})
    )
    neighbour_ids = {
        i: [j for j, other in rows if _hamming_distance(bits, other) <= 3]
        for i, bits in rows
    }
    expected = [(i, "mine", len(ids) - 1, min(ids)) for i, ids in neighbour_ids.items()]
    expected_nulls = [(900, "mine", None, None), (901, "mine", None, None)]
    assert (
        collect_sorted_rows(counts_df, "doc_id", "key", "n_near", "first_near_id")
        == expected + expected_nulls
    )


@pytest.mark.parametrize("radius, n_blocks", [(12, 14), (1, 64)])
def test_search_is_exact_at_radius_boundary(
    spark, monkeypatch, either_route, radius, n_blocks
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 2)
    rng = random.Random(7)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randrange(radius + 2)) for _ in range(200))
    fingerprints = {
        _to_signed(rng.choice(centers) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    df = local_table(
        spark, list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )
    pairs_df = find_neighbours(df, radius, n_blocks).select(
        "fingerprint", explode("neighbours.fingerprint")
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 1 <= _hamming_distance(a, b) <= radius
    )


def _count_shuffled_rows(
    spark, fingerprints: list[int], radius: int, n_blocks: int
) -> int:
    df = local_table(
        spark, list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )
    return sum(
        plan_metrics(
            find_neighbours(df, radius, n_blocks).select("fingerprint"),
            "shuffleRecordsWritten",
        )
    )


def test_fingerprints_without_neighbours_are_not_shuffled(spark, monkeypatch, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(simhash, "TILE_SIZE", 2)
    rng = random.Random(8)
    random_fingerprints = [_to_signed(rng.getrandbits(64)) for _ in range(500)]
    assert (
        0
        < _count_shuffled_rows(
            spark, [*random_fingerprints, random_fingerprints[0] ^ 1], 12, 14
        )
        < 10
    )


def test_shuffle_size_scales_linearly_for_skewed_bucket(spark, monkeypatch, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    small_count, large_count = (
        _count_shuffled_rows(spark, [bits << 32 for bits in range(n)], 1, 2)
        for n in (128, 512)
    )
    assert 0 < large_count <= 5 * small_count


def test_any_three_bits_are_excluded_by_at_least_one_mask():
    masks = table_masks(3, 6)
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )
    with pytest.raises(ValueError, match="blocks"):
        table_masks(3, 3)


def test_empty_input_returns_no_rows(spark):
    assert count_neighbours(fingerprint(make_docs_df(spark, []))).count() == 0
