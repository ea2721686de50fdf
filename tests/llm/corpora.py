"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carbonpanel.operators.bounded import local_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key keys size count rank node root weight shard spans kept copies target epochs doc_key source_key last_key "
    "fingerprint term trusted unwanted order example_id start length offset group distance n_words n_tokens"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    rows = [(*doc, None if doc.text is None else len(doc.text)) for doc in docs]
    return local_table(spark, rows, SCHEMA).repartition(n_partitions)


def make_docs(
    texts: Iterable[str | None], first_id: int = 0, **fields: str | None
) -> list[Doc]:
    return [Doc(doc_id, text, **fields) for doc_id, text in enumerate(texts, first_id)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


class TextGenerator:
    """Generates synthetic text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int = 0, syllables: str = "ka lo mi ne su ta ri po an el"):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(parts)
            for n in (1, 2, 3)
            for parts in product(syllables.split(), repeat=n)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )

    def words(self, n: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=n)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def texts(self, n: int, min_words: int = 60, max_words: int = 200) -> list[str]:
        return [self.text(self.random.randint(min_words, max_words)) for _ in range(n)]

    def edit(self, text: str, n_changes: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), n_changes):
            words[index] = f"edit{self.random.randrange(10**9)}"
        return " ".join(words)


def make_edge_case_docs(first_id: int = 10_000, long_words: int = 40_000) -> list[Doc]:
    """Build documents with nulls in every column, blank and very long texts, unusual characters, duplicate rows and ids."""
    generator = TextGenerator(seed=99)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "One",
        "no\N{NO-BREAK SPACE}break\x1cand\x85more\N{EM SPACE}spaces \x00 nul",
        "İstanbul ΣΑΣ straße 日本語のテキスト 😀😀 e\N{COMBINING ACUTE ACCENT} \N{LOWER ONE EIGHTH BLOCK}mark",
        "  lead,  double  spaces\n\n\ttabs it's <|endoftext|> <s> </s> <unk> <0x41> trail  ",
        "x" * 30_000,
        generator.text(long_words),
    ]
    docs = make_docs(texts, first_id)
    duplicate_doc = Doc(first_id + 100, generator.text(50))
    return [
        *docs,
        duplicate_doc,
        duplicate_doc,
        *(Doc(first_id + 101, text) for text in generator.texts(2)),
        *(Doc(None, text) for text in generator.texts(2)),
        Doc(first_id + 102, generator.text(70), None, None),
        Doc(-(2**63), generator.text(70), "", ""),
        Doc(2**63 - 1, generator.text(70)),
        Doc(None, None, None, None),
    ]
