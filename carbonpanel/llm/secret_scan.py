"""Detect secrets by matching known credential patterns and high-entropy strings.

Candidates are long runs of characters from one character class. A candidate is flagged if the Shannon entropy of
any sliding window reaches the class threshold, so padding around a key does not hide it. Each window step changes
two character counts and updates the entropy incrementally. All logic uses built-in row-level expressions, so there
are no shuffles or Python UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from carbonpanel.llm.corpus import text_or_empty
from carbonpanel.llm.in_row import let
from carbonpanel.llm.spans import Finder, find_spans

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""

# These patterns are reported with a score of 0, regardless of entropy or the allowlist.
KNOWN_SECRET_FINDERS = (
    Finder(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda m: when(
            length(regexp_extract(m["value"], _ASSIGNMENT_PATTERN, 1)) >= 6, 0
        ),
    ),
    Finder("access", "AKIA[A-Z0-9]{16,}+", lambda _: lit(0)),
    Finder("hex", "[0-9a-f]{24,}+", lambda _: lit(0)),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress false positives by matching a candidate's value or the text immediately before it."""

    values: Sequence[str] = (
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
        r"(?i)example|placeholder|changeme|dummy|xxxxxx",
        r"(?i)abcdefgh|01234567|12345678",  # Sequential characters
        r"^[0-9]++$",
        r"^(?:[A-Z]?[a-z]{3,}+|[a-z]++(?![A-Z0-9])|[A-Z]++(?![a-z0-9])|[0-9]++(?![A-Za-z])|[/_+-])++$",  # Words
    )
    prefixes: Sequence[str] = (
        r"(?i)\b(commit|checksum|digest|etag|md5|sha-?(1|256|384|512))\W{0,3}$",
        r"(?i)\bintegrity=\W?$",
        r"\bdata:[\w/+.-]++;base64,$",
    )

    def covers(self, match: Column) -> Column:
        conditions = [
            *(match["value"].rlike(p) for p in self.values),
            *(match["before"].rlike(p) for p in self.prefixes),
        ]
        return array_contains(array(lit(False), *conditions), True)


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet used to encode secrets, with a window size and an entropy threshold in bits per character."""

    name: str
    alphabet: str
    window: int
    min_entropy: float

    def finder(self, allowed: AllowList) -> Finder:
        def score_match(match: Column) -> Column:
            entropy = let(
                self.peak_entropy(match["value"]),
                lambda bits: when(bits >= self.min_entropy, bits),
            )
            return when(~allowed.covers(match), entropy)

        # A run adjacent to other letters or digits belongs to a broader character class.
        run_pattern = f"[{re.escape(self.alphabet)}]{{{self.window},}}+"
        pattern = (
            f"(?<![A-Za-z0-9{re.escape(self.alphabet)}]){run_pattern}(?![A-Za-z0-9])"
        )
        return Finder(f"entropy_{self.name}", pattern, score_match)

    def peak_entropy(self, value: Column) -> Column:
        """Return the maximum window entropy in bits per character. ``value`` must be at least one window long.

        For character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. The accumulator tracks
        the counts, that sum and its running minimum.
        """
        entropy_terms = lit(
            [count * math.log2(count or 1) for count in range(self.window + 1)]
        )

        def build_state(counts: Column, total: Column, min_total: Column) -> Column:
            return struct(
                counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
            )

        def update_count(state: Column, char_index: Column, delta: int) -> Column:
            counts = state["counts"]
            old_count = state["counts"][char_index]
            new_counts = transform(
                counts, lambda n, i: when(i == char_index, n + delta).otherwise(n)
            )
            return build_state(
                new_counts,
                state["total"]
                + entropy_terms[old_count + delta]
                - entropy_terms[old_count],
                state["lowest"],
            )

        def slide_window(acc: Column, step: Column) -> Column:
            def update_minimum(state: Column) -> Column:
                min_total = least(
                    state["lowest"], when(step["is_full"], state["total"])
                )
                return build_state(state["counts"], state["total"], min_total)

            after_removal = when(step["leaving"].isNull(), acc).otherwise(
                update_count(acc, step["leaving"], -1)
            )
            return let(
                let(
                    after_removal,
                    lambda state: update_count(state, step["entering"], 1),
                ),
                update_minimum,
            )

        def build_steps(char_indices: Column) -> Column:
            def build_step(char_index: Column, i: Column) -> Column:
                leaving = get(char_indices, i - self.window)
                is_full = i >= self.window - 1
                return struct(
                    char_index.alias("entering"),
                    leaving.alias("leaving"),
                    is_full.alias("is_full"),
                )

            return transform(char_indices, build_step)

        char_indices = transform(
            split(value, ""), lambda char: position(char, lit(self.alphabet)) - 1
        )
        initial_state = build_state(
            array_repeat(lit(0), len(self.alphabet)), lit(0.0), lit(math.inf)
        )
        min_total = aggregate(
            let(char_indices, build_steps), initial_state, slide_window
        )["lowest"]
        return F.round(math.log2(self.window) - min_total / self.window, 9)


# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=24, min_entropy=3.0),
    CharacterClass(
        "base32", string.ascii_uppercase + "234567", window=24, min_entropy=3.6
    ),
    CharacterClass(
        "base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_entropy=3.95,
    ),
)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each input row.

    Spans are sorted by start offset, with known patterns before character classes on ties. An ``entropy_<class>``
    span covers the whole candidate and is scored by its peak entropy; the threshold is inclusive. Null or empty text
    has no spans. IDs are passed through unchanged, so null and duplicate IDs are safe. Use
    :func:`carbonpanel.llm.spans.mask` to redact the spans.
    """
    finders = [
        *KNOWN_SECRET_FINDERS,
        *(char_class.finder(allowed) for char_class in char_classes),
    ]
    return docs.select("doc_id", find_spans(text_or_empty(), finders).alias("spans"))
