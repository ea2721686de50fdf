"""End-to-end pipeline tests on a synthetic corpus with injected low-quality text, duplicates and PII."""

from collections import Counter

import corpus_pipeline
from carbonpanel.operators.bounded import local_table
from tests.llm.corpora import (
    Doc,
    TextGenerator,
    make_docs,
    make_edge_case_docs,
    make_docs_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def _run_pipeline(spark, data_dir, docs: list[Doc], trusted_ids: range):
    docs_df = with_clashing_columns(make_docs_df(spark, docs))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = local_table(
        spark,
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    pieces_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return [
        collect_sorted_rows(stage_df, "doc_id", "text") for stage_df in stage_dfs
    ], pieces_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator()
    clean_docs = [
        *make_docs(generator.texts(100, 150, 250)),
        *make_docs(generator.texts(20), 100, source="books"),
    ]
    low_quality_docs = make_docs(
        (text.upper().replace(" ", "### ") for text in generator.texts(3)), 200
    )
    duplicate_docs = [
        Doc(300, clean_docs[0].text),
        Doc(301, generator.edit(clean_docs[1].text, 1)),
    ]
    pii_doc = Doc(
        400,
        f"{generator.text(150)} jo@example.org {generator.text(150)}",
        source="books",
    )
    (filtered, deduped, redacted, mixed), pieces_df = _run_pipeline(
        spark,
        tmp_path,
        [*clean_docs, *low_quality_docs, *duplicate_docs, pii_doc],
        range(0, 120, 2),
    )

    assert filtered == [doc[:2] for doc in [*clean_docs, *duplicate_docs, pii_doc]]
    assert deduped == [doc[:2] for doc in [*clean_docs, pii_doc]]
    assert redacted == [
        *deduped[:-1],
        (400, pii_doc.text.replace("jo@example.org", "[EMAIL]")),
    ]
    assert set(mixed) < set(redacted) and Counter(mixed)[redacted[-1]] >= 2
    assert collect_sorted_rows(pieces_df.where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    docs = [
        *make_docs(TextGenerator().texts(40)),
        *make_edge_case_docs(),
        *make_docs([None, "x" * 30_000], 500, lang="untrusted"),
    ]
    (filtered, deduped, _, mixed), pieces_df = _run_pipeline(
        spark, tmp_path, docs, range(40)
    )
    assert all(text.split() for _, text in filtered) and (501, "x" * 30_000) in filtered
    assert max(Counter(filtered).values()) == 2 and max(Counter(deduped).values()) == 1
    assert pieces_df.where("start = 0").count() == len(mixed) > 0


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    stage_outputs, pieces_df = _run_pipeline(spark, tmp_path, [], range(0))
    assert stage_outputs == [[]] * 4 and pieces_df.count() == 0
