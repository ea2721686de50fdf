"""Find, format and mask text spans using only built-in expressions.

A span is a struct of ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based code point positions, and
``end`` is exclusive. All operations are row-level and roughly linear in text length, regardless of the match count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from carbonpanel.llm.in_row import let, running

CONTEXT_CHARS = 40

_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Finder:
    """A rule that turns the leftmost, non-overlapping matches of a Java regex into candidate spans of one kind.

    ``rate`` is the scoring function. It receives a struct with the matched ``value`` and the ``CONTEXT_CHARS``
    characters ``before`` and ``after`` it, which may include other matches. It returns the span's score, or null to
    drop it. ``trigger`` is a cheap prefilter pattern that every match must contain; texts without it are skipped.
    """

    kind: str
    pattern: str
    rate: Callable[[Column], Column]
    trigger: str | None = None


def find_spans(text: Column, finders: Sequence[Finder]) -> Column:
    """Return the spans from all finders, sorted by start offset and then finder order. ``text`` must not be null."""
    sorted_spans = sort_array(
        concat(
            *(_find_matches(text, finder, rank) for rank, finder in enumerate(finders))
        )
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def mask(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge and use the first span's kind."""

    def replace_spans(
        span_array: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(_slice_utf32(utf32_text, prev_end, span["start"]), placeholder),
            )

        suffix = _slice_utf32(utf32_text, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(span_array, build_segment), ""), suffix)

    def apply_mask(span_array: Column) -> Column:
        max_ends = running(span_array["end"], greatest)
        masked_text = let(
            _encode_utf32(text),
            lambda encoded: let(
                max_ends, lambda ends: replace_spans(span_array, encoded, ends)
            ),
        )
        return when(size(span_array) > 0, masked_text).otherwise(text)

    return let(spans, apply_mask)


def _encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 for constant-time indexing. UTF-8 requires a scan from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    byte_slice = utf32_text.substr(4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_MARK), byte_slice), "UTF-32")


def _find_matches(text: Column, finder: Finder, rank: int) -> Column:
    """Return one finder's spans. Spark does not expose match offsets, so derive them from match and gap lengths."""

    def build_spans(values: Column, gaps: Column, utf32_text: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - length(values[i])
            before = _slice_utf32(
                utf32_text, greatest(start - CONTEXT_CHARS, lit(0)), start
            )
            after = _slice_utf32(utf32_text, end, end + CONTEXT_CHARS)
            match = struct(
                values[i].alias("value"), before.alias("before"), after.alias("after")
            )
            return struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(finder.kind).alias("kind"),
                let(match, finder.rate).cast("double").alias("score"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        candidates = transform(running(segment_lengths, lambda a, b: a + b), build_span)
        return F.filter(candidates, lambda span: span["score"].isNotNull())

    def locate_matches(values: Column) -> Column:
        matched_text = when(size(values) > 0, text)
        return let(
            split(matched_text, finder.pattern),
            lambda gaps: let(
                _encode_utf32(matched_text),
                lambda encoded: build_spans(values, gaps, encoded),
            ),
        )

    search_text = (
        when(text.rlike(finder.trigger), text).otherwise("") if finder.trigger else text
    )
    return let(regexp_extract_all(search_text, lit(finder.pattern), 0), locate_matches)
