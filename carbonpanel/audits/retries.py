"""Retry statistics for tuning the downloader's retry policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, struct

from carbonpanel.operators.ordering import PrefixScan
from carbonpanel.sources.responses import is_retryable, parse_responses, read_responses
from carbonpanel.workspace import materialize

MAX_ATTEMPTS = 4


def group_into_requests(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per request with ``source``, ``first_status``, ``attempts``, ``succeeded`` and ``exhausted``.

    Responses carry no ID linking retries to their request, so they are sessionized by run and request parameters.
    A non-retryable response ends a session, and each session is split into requests every ``max_attempts`` responses.
    Both running counts are computed in slices, since an outage can make a session arbitrarily long.
    """
    group_key = struct("run_id", "source", "year", "request_key").alias("asked")
    order_by = ["fetched_at", "request_seq"]
    flags = (
        isnull("reason").alias("usable"),
        (~is_retryable()).cast("int").alias("closes"),
        lit(1).alias("one"),
    )
    attempts = materialize(
        parse_responses(responses).select(group_key, *order_by, "status", *flags)
    )
    sessions = PrefixScan(["asked"], order_by, sums=["closes"]).by_slices(attempts)
    numbered = PrefixScan(["asked", "closes_before"], order_by, sums=["one"]).by_slices(
        sessions
    )
    requests = numbered.groupBy(
        "asked", "closes_before", expr(f"one_before DIV {max_attempts}")
    ).agg(
        expr("min_by(status, one_before) AS first_status"),
        expr("int(count(*)) AS attempts"),
        expr("max_by(usable, one_before) AS succeeded"),
        expr(f"count_if(closes = 0) = {max_attempts} AS exhausted"),
    )
    return requests.select(
        "asked.source", "first_status", "attempts", "succeeded", "exhausted"
    )


def retry_outcomes(
    spark: SparkSession, data_dir: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Summarise request attempts, successes and failures per source and first status.

    ``n_ok_<k>`` counts the requests that succeeded on attempt ``k``. ``n_exhausted`` counts those that reached
    ``max_attempts`` while the failure was still retryable.
    """
    requests = group_into_requests(read_responses(spark, data_dir), max_attempts)
    return requests.groupBy("source", "first_status").agg(
        expr("count(*) AS n_requests"),
        expr("sum(attempts) AS n_attempts"),
        expr("max(attempts) AS max_attempts"),
        *(
            expr(f"count_if(succeeded AND attempts = {k}) AS n_ok_{k}")
            for k in range(1, max_attempts + 1)
        ),
        expr("count_if(NOT succeeded) AS n_never_ok"),
        expr("count_if(exhausted) AS n_exhausted"),
    )
