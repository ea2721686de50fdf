"""Detect and redact PII: regexes find candidate spans, validators check them, and context words adjust their scores.

All logic uses built-in row-level expressions, so there is no shuffle and no Python UDF. Patterns use possessive
quantifiers and match only from the start of a character run, so long runs of digits or letters cause neither
quadratic backtracking nor a stack overflow.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    conv,
    forall,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from carbonpanel.llm.corpus import text_or_empty
from carbonpanel.llm.in_row import let
from carbonpanel.llm.spans import Finder, find_spans, mask

# Confidence scores range from 0 to 100.
MIN_SCORE = 50
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
# Context words that suggest a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "isbn",
    "sku",
    "serial",
    "invoice",
    "order",
    "tracking",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type: its regex, the base score of a validated match and its context words.

    Matches from a ``fallback`` recognizer are dropped if the preceding span already covers them.
    """

    kind: str
    pattern: str
    trigger: str
    score: int
    context: Sequence[str]
    confirms: Callable[[Column], Column] | None = None
    fallback: bool = False

    def finder(self, min_score: int) -> Finder:
        def score_match(match: Column) -> Column:
            def has_context(words: Sequence[str]) -> Column:
                context_text = concat_ws(" ", match["before"], match["after"])
                return context_text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast(
                    "int"
                )

            raw_score = (
                self.score
                + CONTEXT_BONUS * has_context(self.context)
                - CONTEXT_PENALTY * has_context(NON_PII_CONTEXT_WORDS)
            )
            score = let(
                least(raw_score, lit(100)),
                lambda capped: when(capped >= min_score, capped),
            )
            return (
                when(self.confirms(match["value"]), score) if self.confirms else score
            )

        return Finder(self.kind, self.pattern, score_match, self.trigger)


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return when(
        _count_digits(value).between(12, 19),
        _digit_sum(reverse(value), luhn_term) % 10 == 0,
    )


def is_iban(value: Column) -> Column:
    """Check an IBAN's length and checksum: with its first four characters moved to the end, it must be 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_routing_number(value: Column) -> Column:
    """Check a US ABA routing number: its digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    return (
        _digit_sum(value, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(value: Column) -> Column:
    return _count_digits(value).between(9, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _count_digits(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]+", ""))


def _digit_sum(value: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    digits = regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")
    return aggregate(transform(digits, term_fn), lit(0), lambda acc, x: acc + x)


_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "fax",
    "call",
    "telefon",
    "téléphone",
    "teléfono",
)
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_IP_WORDS = ("ip", "ipv4", "ipv6", "host", "client", "address")
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# These four base scores are high enough that the context penalty never drops them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=90,
        context=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"\.[0-9]++\.[0-9]",
        score=70,
        context=_IP_WORDS,
        confirms=_is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        trigger="[0-9][ 0-9-]{11}",
        score=70,
        context=_CARD_WORDS,
        confirms=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=70,
        context=_PHONE_WORDS,
        confirms=_is_phone_number,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # The patterns above merge adjacent numbers (e.g. in a table) into a single match, which then fails validation.
    Recognizer(
        "adjoined_card",
        r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{9,15}+|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        trigger="[0-9][ 0-9-]{14}",
        score=60,
        context=_CARD_WORDS,
        confirms=is_card_number,
        fallback=True,
    ),
    Recognizer(
        "adjoined_phone",
        r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?![.-]?[0-9])",
        trigger=r"\+[0-9]",
        score=60,
        context=_PHONE_WORDS,
        fallback=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        trigger="[A-Z][A-Z][0-9]",
        score=80,
        context=("iban", "account", "bank", "konto", "compte", "cuenta"),
        confirms=is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}(?![\w:])",
        trigger=r":\p{XDigit}{1,4}:",
        score=60,
        context=_IP_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="-[0-9][0-9]-",
        score=35,
        context=("ssn", "social security"),
        confirms=_is_valid_ssn,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        trigger="[0-9][0-9]{8}",
        score=25,
        context=("routing", "aba", "rtn"),
        confirms=is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trigger="[0-9][ .-][0-9]{4}",
        score=35,
        context=_PHONE_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the validated spans that score at least ``min_score``. Spans of different PII types may overlap."""
    fallback_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    ]

    def drop_covered_fallbacks(spans: Column) -> Column:
        def is_covered(span: Column, i: Column) -> Column:
            return (
                span["kind"].isin(fallback_kinds)
                & (i > 0)
                & (get(spans, i - 1)["end"] >= span["end"])
            )

        return F.filter(spans, lambda span, i: ~is_covered(span, i))

    return let(
        find_spans(text, [recognizer.finder(min_score) for recognizer in recognizers]),
        drop_covered_fallbacks,
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, with spans sorted by start offset, then recognizer order.

    Null or empty text yields no spans. IDs are passed through unchanged, so null and duplicate IDs are allowed.
    """
    return docs.select(
        "doc_id", find_pii_spans(text_or_empty(), recognizers, min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Null text stays null. If an ``n_chars`` column exists, it is updated to the length of the redacted text.
    """
    spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    redacted = docs.withColumn("text", mask(col("text").cast("string"), spans))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )
