"""Tests for secret scanning. All keys and passwords in these tests are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from carbonpanel.llm.secret_scan import CHARACTER_CLASSES, AllowList, find_secrets
from carbonpanel.llm.spans import format_spans, filter_spans_by_kind
from tests.llm.corpora import (
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    uses_python_udf,
    make_docs_df,
    with_clashing_columns,
)
from tests.support import assert_close, in_order, collect_sorted_rows

# Secret kind -> (regex, capture group to check, minimum length of that group).
PLAIN_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_KEY = "q7Zr2LmX9vKd4TbW1yHs8NcE5gUj3PfA"


def plain_listing(text: str | None) -> str:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(PLAIN_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(entry for *_, entry in sorted(matches))


def _find_high_entropy_strings(spark, texts, **options) -> list[list[str]]:
    rows = collect_sorted_rows(
        find_secrets(make_docs_df(spark, make_docs(texts)), **options)
    )
    return [
        [texts[i][s.start : s.end] for s in spans if s.kind.startswith("entropy")]
        for i, spans in rows
    ]


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(2)
    keywords = [
        "password",
        "PassWd",
        "SECRET",
        "token",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "ApiKey",
    ]
    fragments = [
        *keywords,
        *"=:=: \"'é😀\n",
        "abc",
        "x.y-z",
        "AKIA",
        "AKIAMADEUP0",
        "QWERTY0123",
        "0123456789ab",
        "deadbeef",
    ]
    docs = (
        make_docs(
            "".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(1500)
        )
        + make_edge_case_docs()
    )
    secrets_df = find_secrets(with_clashing_columns(make_docs_df(spark, docs)))
    expected = in_order((doc.doc_id, plain_listing(doc.text)) for doc in docs)
    assert (
        collect_sorted_rows(
            secrets_df.select(
                "doc_id", format_spans(filter_spans_by_kind(col("spans"), *PLAIN_RULES))
            )
        )
        == expected
    )
    assert all(
        sum(kind in entries for _, entries in expected) > 30 for kind in PLAIN_RULES
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    def max_window_entropy(text: str) -> float:
        return max(
            entropy(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        )

    rng = random.Random(3)
    window_size = characters.window
    alphabets = (
        rng.sample(characters.alphabet, rng.randint(1, len(characters.alphabet)))
        for _ in range(150)
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(window_size, 4 * window_size)))
        for alphabet in alphabets
    ]
    entropy_df = make_docs_df(spark, make_docs(texts)).select(
        "doc_id", characters.peak_entropy(col("text"))
    )
    assert_close(
        collect_sorted_rows(entropy_df), enumerate(map(max_window_entropy, texts)), 1e-8
    )


def test_detects_random_keys_and_ignores_prose(spark):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=40))
        for char_class in CHARACTER_CLASSES
        for _ in range(60)
    ]
    non_secrets = [
        "getElementsByTagNameAndNamespaceQuickly",
        "/usr/local/share/python/site-packages/numpy/linalg",
    ]
    matches = _find_high_entropy_strings(
        spark,
        [
            *(f"use {key}, please" for key in keys),
            *TextGenerator().texts(30),
            *non_secrets,
        ],
    )
    assert sum(key in strings for key, strings in zip(keys, matches)) >= 0.97 * len(
        keys
    )
    assert not any(matches[len(keys) :])


def test_detects_key_inside_low_entropy_padding(spark):
    padded_key = "A" * 3000 + FAKE_KEY + "A" * 3000
    assert _find_high_entropy_strings(spark, [f"({padded_key})"]) == [[padded_key]]


def test_allow_list_suppresses_matches_by_value_and_context(spark):
    texts = [
        FAKE_KEY,
        f"{FAKE_KEY}EXAMPLE",
        f"checksum: {FAKE_KEY}",
        f"data:image/png;base64,{FAKE_KEY}",
    ]
    assert list(map(len, _find_high_entropy_strings(spark, texts))) == [1, 0, 0, 0]
    assert list(
        map(
            len,
            _find_high_entropy_strings(spark, texts, allowed=AllowList(["PfA$"], [])),
        )
    ) == [0, 1, 0, 0]


def test_allow_list_does_not_suppress_known_patterns(spark):
    secrets_df = find_secrets(
        make_docs_df(
            spark, make_docs(["commit " + "9f86d081884c7d65" * 2, "token=changeme"])
        )
    )
    assert collect_sorted_rows(
        secrets_df.select("doc_id", format_spans(col("spans")))
    ) == [(0, "hex:7:39"), (1, "assign:0:14")]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf(spark):
    assert find_secrets(make_docs_df(spark, [])).count() == 0
    assert not uses_python_udf(find_secrets(make_docs_df(spark, make_docs(["a"]))))
