"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py <data_dir> <output>``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
written to Parquet and read back as the next stage's input. All stages but the last preserve the input schema.
Every stage supports empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.llm.corpus import read_documents, read_trusted_ids
from carbonpanel.llm.jobs import PIECE_VOCABULARY, pack_documents
from carbonpanel.llm.mixing import cyclic_weights, mix_sources
from carbonpanel.llm.near_duplicates import drop_near_duplicates
from carbonpanel.llm.personal_data import redact_personal_data
from carbonpanel.llm.quality_classifier import QualitySettings, filter_by_quality
from carbonpanel.llm.vocabularies import tokenizer_file
from carbonpanel.session import build_session
from carbonpanel.storage import literal_path
from carbonpanel.workspace import output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or a low likelihood under a model trained on the trusted documents."""
    return filter_by_quality(
        docs,
        read_trusted_ids(spark, sf_dir),
        QualitySettings(tokenizer_file(PIECE_VOCABULARY)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on five-word shingles). All empty texts are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 (null source last). Up to three copies of a document share its id."""
    return mix_sources(docs, cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Null text yields only the end-of-text token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each writing a new directory under ``output``, and return the packed pieces."""
    output_dir = output_folder(spark, output, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        transform(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(literal_path(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir, arguments.output)
