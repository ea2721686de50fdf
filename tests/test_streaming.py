"""Each streaming job's final output must match its reference SQL, regardless of batch boundaries or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from carbonpanel.crosscheck import duckdb_sql
from carbonpanel.operators.bloom import maybe_among
from carbonpanel.sinks.keyed import KeyedTable
from carbonpanel.sources import tables
from carbonpanel.sources.tables import SCHEMAS
from carbonpanel.streaming import aggregates, landing, redeliveries
from tests.awkward import write_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    expected_rows,
    make_observation,
    make_report,
    response,
    collect_sorted_rows,
    uploads,
)

STREAMS = [
    aggregates.stream_combined_panel,
    aggregates.stream_emission_totals,
    aggregates.stream_failure_rates,
    aggregates.stream_latest_indicators,
    aggregates.stream_revision_alerts,
    landing.stream_decode_responses,
    landing.stream_drop_redeliveries,
    landing.stream_reuploaded_files,
]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> list[dict]:
    """Split the shuffled edge-case tables into two batches. All CSV lines arrive before their upload events."""
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    batches = [{}, {}]
    for name in SCHEMAS:
        rows = [
            tuple(row.values())
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        ]
        random.Random(3).shuffle(rows)
        split_index = len(rows) if name == "csv_lines" else len(rows) // 2
        batches[0][name], batches[1][name] = rows[:split_index], rows[split_index:]
    return batches


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a runner that fails a job after it writes a batch to its sinks but before Spark commits that batch."""
    original_each_batch = landing.StreamRun.each_batch

    def failing_each_batch(run, stream, write):
        def write_then_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            raise InterruptedError

        original_each_batch(run, stream, write_then_fail)

    def run_job(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="InterruptedError"
        ):
            patch.setattr(landing.StreamRun, "each_batch", failing_each_batch)
            job(*args)

    return run_job


@pytest.mark.parametrize("job", STREAMS)
def test_batch_replay_is_idempotent(
    spark, tmp_path, deliveries, stop_after_writing, job
):
    data_dir = add_rows(tmp_path / "data", **deliveries[0])
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir)
    add_rows(tmp_path / "data", **deliveries[1])
    stop_after_writing(job, spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir).toArrow(),
        expected_rows(duckdb_sql(job), data_dir),
    )


def test_file_with_old_mtime_is_ingested(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "data", emission_rows=[make_report("AAA", 2020, 1.0)]
    )
    aggregates.stream_emission_totals(spark, data_dir, str(tmp_path))
    add_rows(tmp_path / "data", emission_rows=[make_report("AAA", 2020, 2.0)])
    os.utime(f"{data_dir}/emission_rows.parquet/1.parquet", (1e9, 1e9))
    assert collect_sorted_rows(
        aggregates.stream_emission_totals(spark, data_dir, str(tmp_path)),
        "n_rows",
        "total",
    ) == [(2, 3)]


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    data_dir = add_rows(tmp_path / "data")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            aggregates.stream_emission_totals,
            spark,
            data_dir,
            str(tmp_path),
            "100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for n_files in (1, 2):
                # Write to a staging directory first so the stream never reads a partially written file.
                staging_dir = add_rows(
                    tmp_path / f"delivery{n_files}",
                    emission_rows=[make_report("AAA", 2020, 5.0)],
                )
                os.link(
                    f"{staging_dir}/emission_rows.parquet/0.parquet",
                    f"{data_dir}/emission_rows.parquet/{n_files}",
                )
                # The first call may return based on a directory listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                table = KeyedTable.open(spark, f"{tmp_path}/emission_totals/table")
                assert collect_sorted_rows(table.read(), "total") == [(5 * n_files,)]
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "total") == [(10,)]


def test_revision_alert_is_raised_then_retracted(spark, tmp_path):
    def ingest_and_collect_alerts(*observations):
        rows = [
            make_observation(seq, "AAA", 2020, "M", value)
            for seq, value in observations
        ]
        data_dir = add_rows(tmp_path / "data", indicator_obs=rows)
        alerts_df = aggregates.stream_revision_alerts(
            spark, data_dir, f"{tmp_path}/out"
        )
        return collect_sorted_rows(
            alerts_df, "first_value", "latest_value", "change_ratio"
        )

    assert ingest_and_collect_alerts((5, 100.0), (9, 150.0)) == [(100, 150, 0.5)]
    assert ingest_and_collect_alerts((1, 145.0)) == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rejected_responses_and_files_are_quarantined(spark, tmp_path):
    failure = response(1, "emissions", "AAA", "busy", status=503)
    data_dir = add_rows(
        tmp_path / "data",
        api_responses=[failure],
        **uploads(("emissions", "e_2020.csv", "co2\n1")),
    )
    landing.stream_decode_responses(spark, data_dir, str(tmp_path))
    landing.stream_reuploaded_files(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/decoded_responses/rejects"), "body", "retryable"
    ) == [("busy", True)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/emission_files/refused_files"), "problem"
    ) == [("no_country",)]


def test_response_batch_is_parsed_in_single_spark_job(spark, tmp_path, monkeypatch):
    context = spark.sparkContext
    original_parse = landing.parse_responses
    job_groups = []

    def record_job_group_and_parse(responses_df):
        job_groups.append(context.getLocalProperty("spark.jobGroup.id"))
        return original_parse(responses_df)

    monkeypatch.setattr(landing, "parse_responses", record_job_group_and_parse)
    rows = [
        response(1, "emissions", "AAA", '[{"emissions": {"co2": 1}}]'),
        response(2, "emissions", "AAA", None),
    ]
    landing.stream_decode_responses(
        spark, add_rows(tmp_path / "data", api_responses=rows), str(tmp_path)
    )
    context._jsc.sc().listenerBus().waitUntilEmpty()
    # One job parses the batch, then each of the two output tables needs one shuffle job and one write job.
    assert [
        len(context.statusTracker().getJobIdsForGroup(group)) for group in job_groups
    ] == [5]


def test_null_empty_and_duplicate_responses_are_routed_to_output_or_rejects(
    spark, tmp_path
):
    # The responses are synthetic.
    duplicate = response(
        1,
        "indicators",
        "M",
        '[{}, [{"value": 1}, {"countryiso3code": "AAA", "value": 2}]]',
    )
    rows = [
        duplicate,
        duplicate,
        response(
            2, "emissions", "AAA", '[{"country": null, "emissions": {"co2": null}}]'
        ),
        response(3, "emissions", "AAA", "[]"),
        response(4, "emissions", "AAA", ""),
        response(5, "emissions", None, "[]"),
        response(6, "emissions", "AAA", None, status=None),
    ]
    decoded_df = landing.stream_decode_responses(
        spark, add_rows(tmp_path / "data", api_responses=rows), str(tmp_path)
    )
    indicator_row = (1, 1, "M", "indicators", 2020, "AAA", 2.0)
    assert collect_sorted_rows(decoded_df) == [
        indicator_row,
        indicator_row,
        (2, 0, "co2", "emissions", 2020, None, None),
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/decoded_responses/rejects")
    assert collect_sorted_rows(rejects_df, "request_seq", "reason") == [
        (4, "bad_json"),
        (5, "bad_request"),
        (6, "no_answer"),
    ]


def test_old_redeliveries_are_deduplicated_with_lookups_bounded_by_batch_size(
    spark, tmp_path, monkeypatch
):
    lookup_counts, rng, delivered_seqs = [], random.Random(5), []

    def spy_maybe_among(*args):
        lookup_counts.append((candidates_df := maybe_among(*args)).count())
        return candidates_df

    monkeypatch.setattr(redeliveries, "maybe_among", spy_maybe_among)
    monkeypatch.setattr(redeliveries, "RUN_BITS", 11)
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    for batch_id in range(20):
        # Mix new sequence numbers with ten redelivered ones and one late arrival that is not a duplicate.
        duplicate_seqs = rng.sample(delivered_seqs, 10) if delivered_seqs else []
        new_seqs = [
            *range(400 * batch_id, 400 * batch_id + 300),
            399 + 400 * (batch_id - 2),
        ]
        rows = [
            make_observation(seq, "AAA", 2020, "M", 1.0)
            for seq in (*new_seqs, *duplicate_seqs, *duplicate_seqs, new_seqs[0])
        ]
        data_dir = add_rows(tmp_path / "data", indicator_obs=rows)
        os.utime(
            f"{data_dir}/indicator_obs.parquet/{batch_id}.parquet",
            (1e9 + batch_id, 1e9 + batch_id),
        )
        delivered_seqs += new_seqs
        if batch_id in (11, 19):
            deduplicated_df = landing.stream_drop_redeliveries(
                spark, data_dir, str(tmp_path / "out")
            )
    assert collect_sorted_rows(deduplicated_df, "seq") == [
        (seq,) for seq in sorted(delivered_seqs)
    ]
    assert lookup_counts == [10] * 19
