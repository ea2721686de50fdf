"""Validity and completeness checks on API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    row_number,
    when,
)

from carbonpanel.functions.numbers import parse_bounded_int
from carbonpanel.operators.clean import with_country
from carbonpanel.operators.combine import stack
from carbonpanel.operators.ordering import PrefixScan
from carbonpanel.operators.years import MAX_YEARS
from carbonpanel.sinks.parquet import write_table
from carbonpanel.sources.responses import (
    emission_observations,
    listed_countries,
    page_number,
    parse_responses,
    read_responses,
    records,
    select_rejects,
    require_valid_responses,
)
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import (
    EMISSION_COUNTRIES,
    EMISSIONS,
    INDICATOR_COUNTRIES,
    INDICATORS,
    KEYS,
)
from carbonpanel.workspace import materialize, output_folder

COUNTRIES_PER_REQUEST = 20

_DOWNLOAD = ("run_id", "year", "request_key")

# Each block is a 64-page bitmap at offset `skipped`: bit n of `seen` represents page `skipped + n + 1`.
# `place` is the block's row number within its download. Bits beyond the last expected page are masked out.
_EXPECTED_PAGES_SEEN_SQL = """
    CASE WHEN pages_expected - skipped >= 64 THEN bit_count(seen)
         WHEN pages_expected > skipped THEN bit_count(seen & ~shiftleft(-1L, int(pages_expected - skipped)))
    END"""
# Either a whole block is missing before this one, or the gap follows this block's trailing run of ones.
_PAGES_BEFORE_GAP_SQL = """
    CASE WHEN skipped > 64L * (place - 1) THEN 64L * (place - 1)
         WHEN seen != -1 THEN skipped + length(substring_index(bin(seen), '0', -1))
    END"""


def quarantine_responses(
    responses: DataFrame, quarantine_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write invalid responses to ``quarantine_dir``; return the valid (unchanged) and quarantined responses.

    With ``strict``, any rejected response raises an error after the rejects are written for inspection.
    """
    quarantined = write_table(
        select_rejects(parse_responses(responses)).hint("rebalance"), quarantine_dir
    )
    if strict:
        require_valid_responses(quarantined)
    return (
        responses.join(quarantined, "request_seq", "left_anti").select(
            *responses.columns
        ),
        quarantined,
    )


def reject_failed_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid responses and return each one's rejection reason and whether it is retryable."""
    quarantine_dir = f"{output_folder(spark, output, 'reject_failed_responses')}/quarantined_responses"
    _, quarantined = quarantine_responses(
        read_responses(spark, data_dir), quarantine_dir, strict
    )
    return quarantined.select(
        "request_seq", "source", "year", "status", "reason", "retryable"
    )


def list_indicator_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every code in the indicator API's country lists, with its response and position."""
    return listed_countries(
        parse_responses(read_table(spark, data_dir, "api_responses")),
        INDICATOR_COUNTRIES,
    )


def list_emission_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every code in the emission API's country lists, with its response and position."""
    return listed_countries(
        parse_responses(read_table(spark, data_dir, "api_responses")),
        EMISSION_COUNTRIES,
    )


def reconcile_country_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each country code appears in the indicator API, the emission API and the register.

    A country missing from either API's list can never appear in the combined panel.
    """
    responses = read_table(spark, data_dir, "api_responses")
    country_lists = parse_responses(
        responses.where(col("source").isin(INDICATOR_COUNTRIES, EMISSION_COUNTRIES))
    )
    codes_expr = f"coalesce({INDICATOR_COUNTRIES}_records.id, {EMISSION_COUNTRIES}_records.alpha3)"
    api_codes = country_lists.where("reason IS NULL").selectExpr(
        "source", f"explode({codes_expr}) AS country"
    )
    registered_codes = read_table(spark, data_dir, "countries").selectExpr(
        "'register' AS source", "country"
    )
    source_by_flag = {
        "in_indicator_list": INDICATOR_COUNTRIES,
        "in_emission_list": EMISSION_COUNTRIES,
        "in_register": "register",
    }
    flag_cols = (
        expr(f"bool_or(source = '{source}') AS {flag}")
        for flag, source in source_by_flag.items()
    )
    return (
        with_country(api_codes.union(registered_codes))
        .groupBy("country")
        .agg(*flag_cols)
    )


def missing_emission_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested country-years for which no emission value was received.

    ``reason`` is ``request_failed`` if every request failed, so a retry may help, or ``no_data`` if the
    API responded without a numeric value.
    """
    responses = _filter_keyed_responses(read_responses(spark, data_dir), EMISSIONS)
    parsed = materialize(parse_responses(responses).drop("body"))
    requested = parsed.selectExpr(
        "explode(array_distinct(split(request_key, ','))) AS country",
        "year",
        "reason IS NULL AS usable",
    )
    received = emission_observations(parsed).select(*KEYS, "value")
    counts = (
        with_country(stack([requested, received]))
        .groupBy(*KEYS)
        .agg(
            count("usable").alias("n_requests"),
            count_if("usable").alias("n_usable"),
            count("value").alias("n_numbers"),
        )
    )
    return counts.where("n_requests > 0 AND n_numbers = 0").selectExpr(
        *KEYS,
        "n_requests",
        "n_usable",
        "IF(n_usable = 0, 'request_failed', 'no_data') AS reason",
    )


def plan_emission_refetch(
    spark: SparkSession, data_dir: str, batch_size: int = COUNTRIES_PER_REQUEST
) -> DataFrame:
    """Plan the requests needed to refetch emissions for country-years whose requests all failed.

    Each year's countries are sorted by code and batched into requests of ``batch_size``, numbered from 1.
    """
    failed = missing_emission_countries(spark, data_dir).where(
        "reason = 'request_failed'"
    )
    numbered = PrefixScan(["year"], ["country"], sums=["one"]).by_slices(
        failed.selectExpr(*KEYS, "1 AS one")
    )
    return numbered.groupBy(
        "year", expr(f"one_before DIV {batch_size} + 1 AS request_no")
    ).agg(
        expr("array_join(sort_array(collect_list(country)), ',') AS request_key"),
        count("*").alias("n_countries"),
    )


def incomplete_indicator_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator downloads with missing pages, and the first page to refetch for each.

    Received pages are tracked in 64-bit bitmaps, so groups stay small even with many retries or a
    very large page count.
    """
    parsed = parse_responses(
        _filter_keyed_responses(read_responses(spark, data_dir), INDICATORS)
    )
    page = page_number("page")
    page_count = page_number("pages")
    is_valid = col("reason").isNull() & page.isNotNull() & page_count.isNotNull()
    pagination = parsed.select(
        *_DOWNLOAD,
        when(is_valid, page).alias("page"),
        when(is_valid, page_count).alias("pages"),
    )
    bitmaps = pagination.groupBy(
        *_DOWNLOAD, expr("(page - 1) DIV 64 * 64 AS skipped")
    ).agg(
        expr("bit_or(shiftleft(1L, (page - 1) % 64)) AS seen"),
        F.max("pages").alias("pages"),
    )
    download_window = Window.partitionBy(*_DOWNLOAD).orderBy(asc_nulls_last("skipped"))
    full_window = download_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bitmaps = bitmaps.select(
        "*",
        F.max("pages").over(full_window).alias("pages_expected"),
        row_number().over(download_window).alias("place"),
    )
    downloads = bitmaps.groupBy(*_DOWNLOAD, "pages_expected").agg(
        expr(f"int(coalesce(sum({_EXPECTED_PAGES_SEEN_SQL}), 0)) AS pages_seen"),
        expr(
            f"int(coalesce(min({_PAGES_BEFORE_GAP_SQL}), 64 * count(seen)) + 1) AS first_missing_page"
        ),
    )
    return downloads.where("pages_expected IS NULL OR pages_expected > pages_seen")


def audit_response_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicator records whose ``date`` does not match the requested year.

    Extraction assigns every record to the requested year, so these may be stored under the wrong year.
    ``stated_year`` is null if the date is missing or is not a valid year.
    """
    parsed = parse_responses(read_responses(spark, data_dir), further_fields=["date"])
    return (
        records(parsed, INDICATORS)
        .withColumn("stated_year", parse_bounded_int(col("date"), 0, MAX_YEARS - 1))
        .where("NOT date <=> string(year) AND NOT stated_year <=> year")
        .groupBy("year", col("request_key").alias("metric"), "stated_year")
        .agg(
            count("*").alias("n_records"),
            F.min("request_seq").alias("first_request_seq"),
        )
    )


def _filter_keyed_responses(responses: DataFrame, source: str) -> DataFrame:
    return responses.where(
        f"source = '{source}' AND year IS NOT NULL AND request_key IS NOT NULL"
    )
