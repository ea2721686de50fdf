"""Validate and parse stored responses from the indicator and emission APIs.

:func:`parse_responses` parses each body once. The other functions take its output and extract the
rejected responses, observations or country lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carbonpanel.functions.literals import sql_list
from carbonpanel.functions.numbers import to_number, parse_bounded_int
from carbonpanel.operators.clean import with_column_evaluated_once, with_country
from carbonpanel.sources.tables import read_for_parsing
from carbonpanel.vocabulary import (
    EMISSION_COUNTRIES,
    EMISSIONS,
    INDICATOR_COUNTRIES,
    INDICATORS,
    RETRYABLE_STATUSES,
)

# Maps each source to the JSON path of its record array and the schema of the fields to extract.
RECORD_LISTS = {
    INDICATORS: ("[1]", "countryiso3code string, value string"),
    EMISSIONS: ("", "country string, emissions map<string, string>"),
    INDICATOR_COUNTRIES: ("[1]", "id string"),
    EMISSION_COUNTRIES: ("", "alpha3 string"),
}

_VALID_REQUEST_SQL = f"""
    source IN ('{INDICATOR_COUNTRIES}', '{EMISSION_COUNTRIES}')
    OR source IN ('{INDICATORS}', '{EMISSIONS}') AND year IS NOT NULL AND request_key IS NOT NULL"""

# Spark's JSON parsers ignore trailing content after the first value. To detect it, parse the body as
# `[body, checksum]`: it is a single complete JSON document if and only if the checksum is the second element.
_WRAPPED_BODY_SQL = "concat('[', body, ',', string(xxhash64(body)), ']')"
_DOCUMENT_SQL = f"IF(status = 200, try_parse_json({_WRAPPED_BODY_SQL}), NULL)"
_IS_COMPLETE_JSON_SQL = "try_variant_get(document, '$[1]', 'bigint') <=> xxhash64(body)"
# `try_parse_json` also rejects duplicate object keys, which occur in some error messages. `from_json` accepts them.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_IS_COMPLETE_WITH_DUPLICATE_KEYS_SQL = f"get(from_json({_WRAPPED_BODY_SQL}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) <=> string(xxhash64(body))"

# Orders observations by request, then by position in the record array. A struct would give the same
# ordering, but downstream aggregates need a numeric key to use hash aggregation.
_ARRIVAL_SEQ_SQL = "CAST(request_seq AS decimal(19, 0)) * 2147483648 + position AS seq"

_MAX_INT = 2**31 - 1


class InvalidResponseError(ValueError):
    """Raised when a response fails validation in strict mode."""


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored API responses, partitioned for jobs that parse most of the bodies."""
    return read_for_parsing(spark, data_dir, "api_responses")


def parse_responses(
    responses: DataFrame, further_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each response body and add the columns below. Unused columns are never computed.

    * ``reason``: the rejection reason, or null if the response is valid.
    * ``<source>_records``: the record array, set only for the matching source, with ``further_fields`` as strings.
    * ``page`` and ``pages``: the pagination metadata of an indicator response, as strings.
    """
    has_records_cases = " ".join(
        f"WHEN '{source}' THEN try_variant_get(document, '$[0]{path}', 'array<boolean>') IS NOT NULL"
        for source, (path, _) in RECORD_LISTS.items()
    )
    missing_records_sql = f"""
        json_array_length(IF(source IN ('{INDICATORS}', '{INDICATOR_COUNTRIES}'), get_json_object(body, '$[1]'), body))
        IS NULL"""
    reason_sql = f"""
        CASE WHEN ({_VALID_REQUEST_SQL}) IS NOT TRUE THEN 'bad_request'
             WHEN status IS NULL THEN 'no_answer'
             WHEN status != 200 THEN 'http_error'
             WHEN NOT {_IS_COMPLETE_JSON_SQL} THEN IF({_IS_COMPLETE_WITH_DUPLICATE_KEYS_SQL} AND {missing_records_sql}, 'no_record_list', 'bad_json')
             WHEN NOT CASE source {has_records_cases} END THEN 'no_record_list'
        END AS reason"""
    extra_fields_ddl = "".join(f", {name} string" for name in further_fields)
    record_exprs = (
        f"IF(source = '{source}', try_variant_get(document, '$[0]{path}', 'array<struct<{fields}{extra_fields_ddl}>>'), NULL)"
        f" AS {source}_records"
        for source, (path, fields) in RECORD_LISTS.items()
    )
    pagination_exprs = (
        f"try_variant_get(document, '$[0][0].{name}', 'string') AS {name}"
        for name in ("page", "pages")
    )
    parsed_df = with_column_evaluated_once(responses, "document", expr(_DOCUMENT_SQL))
    return parsed_df.selectExpr(
        "* EXCEPT (document)", reason_sql, *record_exprs, *pagination_exprs
    )


def drop_valid_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out the body of valid responses to save space. Only rejected responses still need it."""
    return parsed_df.withColumn("body", expr("IF(reason IS NULL, NULL, body)"))


def page_number(column_name: str) -> Column:
    """Parse the ``page`` or ``pages`` column as a positive integer, returning null if it is invalid."""
    return parse_bounded_int(col(column_name), 1, _MAX_INT)


def is_retryable() -> Column:
    """Return a predicate that is true when the HTTP status is missing or retryable."""
    return expr(f"status IS NULL OR status IN {sql_list(RETRYABLE_STATUSES)}")


def select_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid responses with their body, rejection reason and a ``retryable`` flag."""
    columns = (
        "request_seq",
        "source",
        "year",
        "request_key",
        "status",
        "body",
        "reason",
    )
    return parsed_df.where("reason IS NOT NULL").select(
        *columns, is_retryable().alias("retryable")
    )


def require_valid_responses(parsed_df: DataFrame) -> None:
    """Raise :class:`InvalidResponseError` if any response failed validation."""
    invalid_row = (
        parsed_df.where("reason IS NOT NULL").select("request_seq", "reason").first()
    )
    if invalid_row:
        raise InvalidResponseError(
            f"response {invalid_row.request_seq} is unusable: {invalid_row.reason}"
        )


def records(parsed_df: DataFrame, source: str) -> DataFrame:
    """Explode a source's valid responses into one row per record, with its zero-based ``position``."""
    valid_df = parsed_df.where(f"source = '{source}' AND reason IS NULL")
    request_columns = ("request_seq", "source", "year", "request_key")
    # The outer variant stops the optimizer from re-evaluating the array just to check whether it is empty.
    exploded_df = valid_df.selectExpr(
        *request_columns, f"posexplode_outer({source}_records) AS (position, record)"
    )
    return exploded_df.where("position IS NOT NULL").select(
        *request_columns, "position", "record.*"
    )


def indicator_observations(parsed_df: DataFrame) -> DataFrame:
    """Return indicator records with a country and a numeric value. Year and metric come from the request."""
    records_df = records(parsed_df, INDICATORS).withColumnsRenamed(
        {"countryiso3code": "country", "request_key": "metric"}
    )
    return with_country(_as_observations(records_df)).where("value IS NOT NULL")


def emission_observations(parsed_df: DataFrame) -> DataFrame:
    """Explode each record's emissions map into one row per metric. Country and value may be null."""
    exploded_df = records(parsed_df, EMISSIONS).selectExpr(
        "*", "explode(emissions) AS (metric, value)"
    )
    return _as_observations(exploded_df)


def listed_countries(parsed_df: DataFrame, source: str) -> DataFrame:
    """Return ``request_seq, position, country`` for every record in a source's country lists."""
    country_field = {INDICATOR_COUNTRIES: "id", EMISSION_COUNTRIES: "alpha3"}[source]
    return records(parsed_df, source).selectExpr(
        "request_seq", "position", f"{country_field} AS country"
    )


def _as_observations(records_df: DataFrame) -> DataFrame:
    numeric_df = with_column_evaluated_once(
        records_df, "number", to_number(col("value"))
    )
    return numeric_df.selectExpr(
        "request_seq",
        "position",
        "metric",
        "source",
        "year",
        "country",
        "number AS value",
        _ARRIVAL_SEQ_SQL,
    )
