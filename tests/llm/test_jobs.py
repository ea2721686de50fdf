"""Compare job output on the sample corpus with reference implementations of the operators."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from carbonpanel.llm import jobs
from carbonpanel.llm.vocabularies import tokenizer_file
from tests.llm import test_personal_data, test_secret_scan
from tests.llm.corpora import Doc, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_substrings import reference_removal
from tests.support import assert_close, collect_sorted_rows, sample_data


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data("sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir) -> list[Doc]:
    return sorted(
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_packing_report(spark, data_dir, docs):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(jobs.PACKING_VOCABULARY))
    token_ids = {
        doc.doc_id: np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc in docs
    }
    pieces = collect_sorted_rows(jobs.packing_report(spark, data_dir))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))


def test_token_count_report(spark, data_dir, docs):
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(jobs.PIECE_VOCABULARY)
    )
    expected = [
        (doc.doc_id, len(doc.text.encode()), n := len(model.encode(doc.text)), n > 4096)
        for doc in docs
    ]
    assert [
        row[:4] for row in collect_sorted_rows(jobs.token_count_report(spark, data_dir))
    ] == expected


def test_repeated_passage_report(spark, data_dir, docs):
    expected = [
        (doc_id, n_words, n_removed, sha256(deduped_text))
        for doc_id, deduped_text, n_words, n_removed, _ in reference_removal(docs, 35)
    ]
    assert [
        row[:4]
        for row in collect_sorted_rows(jobs.repeated_passage_report(spark, data_dir))
    ] == expected


def test_source_mix_report(spark, data_dir, docs):
    rows = collect_sorted_rows(jobs.source_mix_report(spark, data_dir))
    targets = reference_targets(docs)
    assert_close(
        [row[:4] for row in rows],
        [
            (doc.doc_id, len(split_words(doc.text)), *targets[doc.source])
            for doc in docs
        ],
    )
    assert sum(row[4] for row in rows) == pytest.approx(
        sum(row[1] for row in rows), rel=0.05
    )


@pytest.mark.parametrize(
    "job, plain",
    [
        (jobs.personal_data_report, test_personal_data),
        (jobs.secret_report, test_secret_scan),
    ],
)
def test_span_reports(spark, data_dir, docs, job, plain):
    for doc, (doc_id, *counts, digest, spans) in zip(
        docs, collect_sorted_rows(job(spark, data_dir)), strict=True
    ):
        expected_spans = plain.plain_listing(doc.text)
        assert (doc_id, counts, digest) == (
            doc.doc_id,
            [expected_spans.count(kind) for kind in plain.PLAIN_RULES],
            sha256(expected_spans),
        )
        assert set(expected_spans.split(",")) <= {"", *spans.split(",")}


def test_near_duplicate_report(spark, data_dir, docs):
    assert collect_sorted_rows(
        jobs.near_duplicate_report(spark, data_dir)
    ) == reference_groups(docs, 85)


def test_quality_rule_report(spark, data_dir, docs):
    rows = collect_sorted_rows(jobs.quality_rule_report(spark, data_dir))
    assert [row[:6] for row in rows] == [
        (doc.doc_id, *reference_counts(doc.text)) for doc in docs
    ]
    labels = (
        pq.read_table(f"{data_dir}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")
        .quality
    )
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in rows
                if row[0] in labels.index and not row[6]
            ]
        )
        > 0.95
    )
