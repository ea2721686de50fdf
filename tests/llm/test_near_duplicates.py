import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carbonpanel.llm import near_duplicates
from carbonpanel.llm.components import connected_components
from carbonpanel.llm.minhash import MinHash, prune_candidate_pairs
from carbonpanel.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    Doc,
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    make_docs_df,
    word_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import in_order, collect_sorted_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def _connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_groups(docs: list[Doc], threshold_pct: int) -> list[tuple]:
    shingle_sets = [(doc.doc_id, _shingles(doc.text)) for doc in docs]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(candidates, 2)
    )
    roots = _connected_components(
        [
            (i, j)
            for i, j, n_shared, total in overlaps
            if 100 * n_shared >= threshold_pct * (total - n_shared)
        ]
    )
    return in_order(
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    )


def _make_corpus() -> list[Doc]:
    generator = TextGenerator()
    texts = generator.texts(30)
    for original in generator.texts(8, 150, 300):
        texts += [
            original,
            original.upper(),
            *(generator.edit(original, n) for n in (1, 2, 3, 4, 5, 6, 8, 20)),
        ]
    edit_chain = [generator.text(200)]
    for _ in range(25):
        edit_chain.append(generator.edit(edit_chain[-1], 2))
    # The variants of this text all have a pairwise similarity close to the threshold.
    base_text = generator.text(250)
    texts += [
        *edit_chain,
        *(generator.edit(base_text, 3) for _ in range(70)),
        "É a b",
        "é a b",
        "a b",
        "A  B",
        "a b c",
    ]
    generator.random.shuffle(texts)
    return make_docs(texts) + make_edge_case_docs()


def test_groups_match_all_pairs_comparison(spark):
    docs = _make_corpus()
    expected = reference_groups(docs, 85)
    assert (
        collect_sorted_rows(
            group_near_duplicates(
                with_clashing_columns(make_docs_df(spark, docs)), MinHash(85)
            )
        )
        == expected
    )
    assert 60 < sum(not is_kept for *_, is_kept in expected) < len(docs) - 60


def test_bucket_tiling_preserves_all_matches(spark, in_small_parts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 6)
    docs = _make_corpus()
    assert collect_sorted_rows(
        group_near_duplicates(make_docs_df(spark, docs))
    ) == reference_groups(docs, 80)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    docs = [
        Doc(5, full_text),
        Doc(3, at_threshold),
        Doc(3, at_threshold),
        Doc(4, below_threshold),
        Doc(None, full_text),
        Doc(8, ""),
        Doc(9, ""),
        Doc(7, None),
    ]
    df = with_clashing_columns(make_docs_df(spark, docs))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, at_threshold),
        (4, below_threshold),
        (7, None),
        (8, ""),
        (9, ""),
        (None, full_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize("percent, least, most", [(85, 1.0, 1.0), (55, 0.0, 0.01)])
def test_sequential_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    percent, least, most
):
    minhash = MinHash(85)
    rng = np.random.default_rng(0)
    n_pairs = 1000
    unions = rng.integers(1 << 63, size=(n_pairs, 200), dtype=np.uint64)
    signatures = minhash.sign(
        [*unions[:, : 100 + percent], *unions[:, 100 - percent :]]
    )
    retained_pairs = prune_candidate_pairs(
        signatures, np.arange(2 * n_pairs).reshape(2, -1), minhash.checkpoints()
    )
    assert least <= retained_pairs.shape[1] / n_pairs <= most
    assert (signatures[:n_pairs] == signatures[n_pairs:]).mean() == pytest.approx(
        percent / 100, abs=0.01
    )


def test_posterior_crosses_miss_probability_at_checkpoints():
    minhash = MinHash(80, miss_probability=0.01)
    similarity = np.linspace(0, 1, 200_001)[1:-1]
    checkpoint_miss_probability = minhash.miss_probability / len(minhash.checkpoints())

    def posterior_above_threshold(matches: int, n: int) -> float:
        density = np.exp(
            matches * np.log(similarity) + (n - matches) * np.log1p(-similarity)
        )
        return density[similarity >= 0.8 + 0.2 / 256].sum() / density.sum()

    for n, min_matches in minhash.checkpoints():
        assert (
            posterior_above_threshold(min_matches - 1, n)
            < checkpoint_miss_probability
            <= posterior_above_threshold(min_matches, n)
        )


def test_shingles_do_not_cross_document_boundaries():
    shingle_sets = MinHash().shingle_sets(
        pa.array(["a b c", "d e f g h", "", "a b c d e a b c d e"])
    )
    assert list(map(len, shingle_sets)) == [1, 1, 0, 5]


def test_connected_components_on_path_star_and_random_graphs(spark, either_route):
    rng = TextGenerator().random
    path = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (7, 7),
    ]
    edges += [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)]
    roots_df = connected_components(local_table(spark, edges, "a long, b long")).table
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root)
        for node, root in _connected_components(edges).items()
        if node != root
    )
