"""Helpers for managing working directories and running independent Spark actions concurrently."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="carbonpanel-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/carbonpanel/{prefix}_{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if provided, otherwise a unique scratch path for this job run."""
    output_dir = output.rstrip("/") if output else scratch_folder(spark, job_name)
    log.info("%s writes to %s", job_name, output_dir)
    return output_dir


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory, so it is computed once and survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
