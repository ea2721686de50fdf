"""All addresses and numbers in these tests are synthetic or are published examples of their formats."""

import random
import re

from pyspark.sql.functions import col, size

from carbonpanel.llm.personal_data import find_personal_data, redact_personal_data
from carbonpanel.llm.spans import format_spans, filter_spans_by_kind
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_docs,
    make_edge_case_docs,
    uses_python_udf,
    make_docs_df,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PLAIN_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def plain_listing(text: str | None) -> str:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(PLAIN_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(entry for *_, entry in sorted(spans))


def _detect_spans(spark, text: str) -> list[tuple]:
    spans = find_personal_data(make_docs_df(spark, make_docs([text]))).first().spans
    return [(span.kind, text[span.start : span.end], span.score) for span in spans]


def test_basic_pii_types_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"0125.. -+@()a_\né😀",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    texts = ("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500))
    docs = make_docs(
        [
            *texts,
            "00000000000000000001.2.3.4",
            "99999999999.1.1.1 1.1.1.1.1.1.1.1",
            "a@b.c.@d.e_f@g.h",
        ]
    )
    docs += make_edge_case_docs()
    spans_df = find_personal_data(with_clashing_columns(make_docs_df(spark, docs)))
    formatted_df = spans_df.select(
        "doc_id", format_spans(filter_spans_by_kind(col("spans"), *PLAIN_RULES))
    )
    expected = in_order((doc.doc_id, plain_listing(doc.text)) for doc in docs)
    assert collect_sorted_rows(formatted_df) == expected
    assert all(
        sum(kind in entries for _, entries in expected) > 50 for kind in PLAIN_RULES
    )


def test_validators_accept_valid_numbers_and_reject_typos(spark):
    cases = [
        ("card", "paid with {} today", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        (
            "iban",
            "send it to {} today",
            "GB82 WEST 1234 5698 7654 32",
            "GB82 WEST 1234 5698 7654 23",
        ),
        ("iban", "an {}.", "DE89370400440532013000", "DE98370400440532013000"),
        ("routing", "routing number {}", "123456780", "123456789"),
        ("ssn", "SSN: {}", "123-45-6789", "666-45-6789"),
    ]
    text = "\n".join(
        template.format(number) for _, template, *numbers in cases for number in numbers
    )
    assert [span[:2] for span in _detect_spans(spark, text)] == [
        (kind, valid) for kind, _, valid, _ in cases
    ]


def test_detects_adjacent_numbers_without_duplicates(spark):
    card = "4111111111111111"
    phone = "+1 (202) 555-0143"
    ip = "192.0.2.17"
    text = f"{phone} {card}; {ip} {card}; {phone} {ip}; {card}; {phone}"
    assert [value for _, value, _ in _detect_spans(spark, text)] == [
        phone,
        card,
        ip,
        card,
        phone,
        ip,
        card,
        phone,
    ]


def test_context_words_adjust_score(spark):
    filler = " " + "la " * 20
    spans = _detect_spans(
        spark, filler.join(["host 10.0.0.1", "10.0.0.2", "version 10.0.0.3"])
    )
    assert spans == [
        ("ip", "10.0.0.1", 100),
        ("ip", "10.0.0.2", 70),
        ("ip", "10.0.0.3", 50),
    ]


def test_low_confidence_pattern_requires_context_word(spark):
    text = (" " + "la " * 20).join(
        ["call 202-555-0143", "202-555-0144", "recall 202-555-0145"]
    )
    assert _detect_spans(spark, text) == [("local_phone", "202-555-0143", 65)]


def test_context_window_spans_forty_characters_across_other_matches(spark):
    expected_by_text = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "202-555-0143, 202-555-0144 (fax)": "[LOCAL_PHONE], [LOCAL_PHONE] (fax)",
        "routing 123456780, 123456780": "routing [ROUTING], [ROUTING]",
        f"é SSN 123-45-6789 {'😀' * 23} 234-56-7890": f"é SSN [SSN] {'😀' * 23} [SSN]",
        f"é SSN 123-45-6789 {'😀' * 24} 234-56-7890": f"é SSN [SSN] {'😀' * 24} 234-56-7890",
        f"234-56-7890 {'😀' * 23} 123-45-6789 SSN é": f"[SSN] {'😀' * 23} [SSN] SSN é",
        f"234-56-7890 {'😀' * 24} 123-45-6789 SSN é": f"234-56-7890 {'😀' * 24} [SSN] SSN é",
    }
    redacted_df = redact_personal_data(make_docs_df(spark, make_docs(expected_by_text)))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )


def test_redaction_replaces_spans_and_preserves_other_data(spark):
    expected_by_text = {
        "😀 écris à jo@example.org ou 192.0.2.7.": "😀 écris à [EMAIL] ou [IP].",
        "192.0.2.7@example.org overlaps": "[EMAIL] overlaps",
        "\N{BYTE ORDER MARK}a@b.cd\N{BYTE ORDER MARK}": "\N{BYTE ORDER MARK}[EMAIL]\N{BYTE ORDER MARK}",
        "+1 202 555 0143": "[PHONE]",
    }
    docs = make_docs(expected_by_text) + make_edge_case_docs()
    df = with_clashing_columns(make_docs_df(spark, docs))
    redacted_df = redact_personal_data(df)
    expected_docs = (
        doc._replace(text=expected_by_text.get(doc.text, doc.text)) for doc in docs
    )
    passthrough_values = [f"my {name}" for name in CLASHING_NAMES]
    assert redacted_df.dtypes == df.dtypes
    assert collect_sorted_rows(redacted_df) == in_order(
        (*doc, None if doc.text is None else len(doc.text), *passthrough_values)
        for doc in expected_docs
    )


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000,
        "+1" + "(" * 200_000,
    ]
    spans_df = find_personal_data(
        make_docs_df(spark, make_docs([*texts, "é a@b.cd" * 20_000]))
    )
    assert collect_sorted_rows(spans_df.select("doc_id", size("spans"))) == list(
        enumerate([0, 0, 0, 1, 0, 20_000])
    )
    assert spans_df.where("doc_id = 5").first().spans[-1].end == 160_000


def test_operators_handle_empty_input_and_use_no_python_udfs(spark):
    for operator in (find_personal_data, redact_personal_data):
        assert operator(make_docs_df(spark, [])).count() == 0
        assert not uses_python_udf(operator(make_docs_df(spark, make_docs(["a"]))))
