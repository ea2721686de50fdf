"""Compute the text statistics used by quality rules in a single pass."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from carbonpanel.llm.blocks import Words, blocks, combine_hashes, range_coverage_mask
from carbonpanel.llm.corpus import WORD_PATTERN, text_or_empty

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
)


def count_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, a 64-bit ``text_hash`` and the following counts for each input row.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_upper_words`` (uppercase words);
    * ``n_symbols``: characters matching ``SYMBOLS``;
    * ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those that duplicate an earlier line);
    * ``n_repeat_words``: words covered by five-word windows that occur more than once in the text.

    All counts are 0 for null or empty text.
    """
    group_cols = (col(name).cast("string") for name in ("lang", "source"))
    texts = docs.select(
        col("doc_id").cast("long"), *group_cols, text_or_empty().alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return texts.mapInArrow(
        _compute_batch_statistics,
        f"doc_id long, lang string, source string, text_hash long, {counts_schema}",
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        texts = block["text"]
        words = Words.of(block["text"])
        line_rows, is_duplicate = _flag_duplicate_lines(texts)
        counts = (
            words.counts,
            np.bincount(words.rows, pc.utf8_length(words.words), len(block)),
            pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
            np.bincount(line_rows, minlength=len(block)),
            np.bincount(line_rows[is_duplicate], minlength=len(block)),
            np.bincount(words.rows[_in_repeated_window(words)], minlength=len(block)),
            np.bincount(
                words.rows[np.asarray(pc.utf8_is_upper(words.words))],
                minlength=len(block),
            ),
        )
        columns = {
            name: block[name] for name in ("doc_id", "lang", "source", "text_hash")
        }
        yield pa.record_batch(
            columns
            | {
                name: values.astype(np.int64)
                for name, values in zip(_COUNT_COLUMNS, counts)
            }
        )


def _flag_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each line containing a word, and whether it duplicates an earlier line in that row."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    row_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    return row_indices, pd.Index((row_indices << 32) + line_codes).duplicated()


def _in_repeated_window(words: Words) -> np.ndarray:
    starts, window_hashes = words.windows(REPEAT_WINDOW)
    repeated_starts = starts[
        pd.Index(
            combine_hashes(window_hashes, words.rows[starts].astype(np.uint64))
        ).duplicated(keep=False)
    ]
    return range_coverage_mask(
        len(words.rows), repeated_starts, repeated_starts + REPEAT_WINDOW
    )
