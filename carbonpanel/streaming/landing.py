"""Streaming ingestion of API responses, observations and uploaded files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from carbonpanel.operators.measures import sum_measures
from carbonpanel.operators.skew import lookup_join
from carbonpanel.sinks.keyed import KeyedTable
from carbonpanel.sinks.parquet import read_output
from carbonpanel.sources.responses import (
    emission_observations,
    indicator_observations,
    parse_responses,
    select_rejects,
    drop_valid_bodies,
)
from carbonpanel.sources.tables import SCHEMAS, read_for_parsing
from carbonpanel.sources.uploads import FILE_PATH, CsvFiles
from carbonpanel.streaming.redeliveries import SeqIndex
from carbonpanel.streaming.runner import BATCH, StreamRun, append_batch
from carbonpanel.vocabulary import EMISSIONS, KEYS, MEASURES
from carbonpanel.workspace import run_concurrently, materialize

_OBSERVATION_SCHEMA = "request_seq bigint, position int, metric string, source string, year int, country string, value double"
_CURRENT_FILES_SCHEMA = "path string, upload_id bigint, landed_in int"
_FILE_SUMS_SCHEMA = f"path string, country string, year int, {', '.join(f'{name} double' for name in MEASURES)}, {BATCH} int"


def stream_decode_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming responses into a long-format observations table partitioned by source and year.

    Each body is parsed once. Invalid responses are written to a rejects table.
    """
    run = StreamRun.of(spark, data_dir, output, "decoded_responses", interval)

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        parsed_df = drop_valid_bodies(parse_responses(responses_df)).persist()
        observations_df = (
            indicator_observations(parsed_df)
            .union(emission_observations(parsed_df))
            .drop("seq")
        )
        writes = [
            partial(
                append_batch,
                observations_df,
                batch_id,
                f"{run.folder}/observations",
                ["source", "year"],
            ),
            partial(
                append_batch,
                select_rejects(parsed_df),
                batch_id,
                f"{run.folder}/rejects",
            ),
        ]
        try:
            # Populate the cache first. Otherwise each scan launches its own stage to read and parse the batch.
            parsed_df.select().write.format("noop").mode("overwrite").save()
            run_concurrently(responses_df.sparkSession, writes)
        finally:
            parsed_df.unpersist()

    run.each_batch(run.read("api_responses"), process_batch)
    return read_output(spark, f"{run.folder}/observations", _OBSERVATION_SCHEMA)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the observation feed on ``seq`` and write it to a table partitioned by year.

    Duplicates can arrive arbitrarily late, so the state store would have to retain every ``seq`` forever.
    A persisted index is used instead, and is queried only for rows that could be duplicates.
    """
    run = StreamRun.of(spark, data_dir, output, "delivered_observations", interval)
    output_dir = f"{run.folder}/observations"
    schema = SCHEMAS["indicator_obs"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        index = SeqIndex(batch_df.sparkSession, f"{run.folder}/seq_index", batch_id)
        new_df = materialize(index.unseen(batch_df))
        run_concurrently(
            index.spark,
            [
                partial(append_batch, new_df, batch_id, output_dir, ["year"]),
                partial(index.add, new_df),
            ],
        )

    run.each_batch(run.read("indicator_obs"), process_batch)
    return read_output(spark, output_dir, schema)


def stream_reuploaded_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate emission files as uploads arrive. A re-uploaded file replaces its previous totals.

    Each micro-batch writes totals for its own files only. A small manifest table then maps each uploaded
    path to that batch, atomically replacing the file's rows. If the new upload is empty or rejected, the
    path is left with no rows. Uploads older than the path's current upload are ignored.
    """
    run = StreamRun.of(spark, data_dir, output, "emission_files", interval)
    manifest = _open_current_files_table(spark, run.folder)

    def process_batch(uploads_df: DataFrame, batch_id: int) -> None:
        if batch_id <= manifest.last_batch():
            return
        existing_df = manifest.read().selectExpr("path", "upload_id AS held_id")
        new_uploads_df = uploads_df.join(existing_df, "path", "left").where(
            "held_id IS NULL OR upload_id > held_id"
        )
        files = CsvFiles.of(
            new_uploads_df, read_for_parsing(spark, data_dir, "csv_lines")
        )
        emission_files = files.of_source(EMISSIONS)
        emissions_df = (
            emission_files.current()
            .accepted()
            .typed_rows(MEASURES)
            .withColumnRenamed(FILE_PATH, "path")
        )
        run_concurrently(
            spark,
            [
                partial(
                    append_batch,
                    sum_measures(emissions_df, keys=["path", *KEYS]),
                    batch_id,
                    f"{run.folder}/sums",
                ),
                partial(
                    append_batch,
                    emission_files.refused().problems(),
                    batch_id,
                    f"{run.folder}/refused_files",
                ),
            ],
        )
        manifest.commit(
            files.current().catalogue.select(
                "path", "upload_id", lit(batch_id).alias("landed_in")
            ),
            batch_id,
        )

    run.each_batch(run.read("csv_uploads"), process_batch)
    return read_emission_files(spark, run.folder)


def read_emission_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current per-file totals that :func:`stream_reuploaded_files` writes to ``<output>/emission_files``."""
    totals_df = read_output(spark, f"{folder}/sums", _FILE_SUMS_SCHEMA)
    manifest_df = (
        _open_current_files_table(spark, folder)
        .read()
        .withColumnRenamed("landed_in", BATCH)
    )
    return lookup_join(totals_df, manifest_df, ["path", BATCH]).select(
        "path", "country", "upload_id", "year", *MEASURES
    )


def _open_current_files_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/current_files",
        ["path"],
        StructType.fromDDL(_CURRENT_FILES_SCHEMA),
    )
