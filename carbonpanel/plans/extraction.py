"""Extract saved API responses into one wide CSV file per source and year.

All years are processed in a single query plan. Under a job's output folder, ``<source>/`` holds the
CSV files and ``rejects/`` holds the invalid responses.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, format_string

from carbonpanel.functions.literals import sql_list
from carbonpanel.functions.names import normalise_name
from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.clean import with_country
from carbonpanel.operators.combine import stack
from carbonpanel.operators.pivot import AggregationRule, metrics_by_year, pivot_metrics
from carbonpanel.operators.years import (
    Years,
    distinct_years,
    select_years,
    normalise_years,
    year_range,
)
from carbonpanel.sinks.csv import CSV_FILE, CsvLayout, write_csv_files
from carbonpanel.sinks.parquet import (
    clear_years,
    read_output,
    repartition_for_write,
    partition_overwrite_writer,
)
from carbonpanel.sources.csv_folder import scan_cells
from carbonpanel.sources.parquet import list_partition_years
from carbonpanel.sources.responses import (
    emission_observations,
    indicator_observations,
    parse_responses,
    read_responses,
    select_rejects,
    require_valid_responses,
    drop_valid_bodies,
)
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import (
    EMISSIONS,
    INDICATOR_CODES,
    INDICATORS,
    KEYS,
    MEASURES,
)
from carbonpanel.workspace import run_concurrently, materialize, output_folder

REJECTS = "rejects"


@dataclass(frozen=True)
class ExtractionSpec:
    """Configuration for pivoting one source's responses into wide CSV files.

    ``columns`` sets the metric columns of every file. If unset, each file has the metrics present in
    its year. ``codes`` lists the indicators to extract; emissions are not filtered by key.
    """

    source: str
    rule: AggregationRule = AggregationRule.FIRST
    columns: Sequence[str] | None = None
    year_column: bool = True
    codes: Sequence[str] = INDICATOR_CODES

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns, written before the metric columns."""
        return KEYS if self.year_column else ("country",)

    @property
    def file_name(self) -> str:
        """The file name template, with a printf-style placeholder for the year."""
        return f"{self.source}_%04d.csv"

    def requests(self, responses: DataFrame) -> DataFrame:
        """Filter responses by source and indicator code. Null codes are kept so they are reported as rejects."""
        source_df = responses.where(col("source") == self.source)
        code = col("request_key")
        return (
            source_df.where(code.isin(list(self.codes)) | code.isNull())
            if self.source == INDICATORS
            else source_df
        )

    def observations(self, parsed: DataFrame) -> DataFrame:
        """Return the observations to pivot. Emission means exclude nulls, so these add no rows or columns."""
        if self.source == INDICATORS:
            return indicator_observations(parsed)
        emissions_df = with_country(emission_observations(parsed))
        return (
            emissions_df.where("value IS NOT NULL")
            if self.rule is AggregationRule.MEAN
            else emissions_df
        )

    def in_order(self, metrics: Sequence[str]) -> list[str]:
        """Sort a year's metrics into output column order."""
        return (
            [code for code in self.codes if code in metrics]
            if self.source == INDICATORS
            else sorted(metrics)
        )


@dataclass(frozen=True)
class ExtractionResult:
    """The files written by an extraction, with the metric columns and row count for each year."""

    spark: SparkSession
    folder: str
    recipe: ExtractionSpec
    metrics: Mapping[int, Sequence[str]]
    rows_written: Mapping[int, int]

    def read(self) -> DataFrame:
        """Read the files as ``country``, ``year`` and ``figures``, a map from metric name to value."""
        if not self.metrics:
            return local_table(
                self.spark, [], "country string, year int, figures map<string, double>"
            )
        n_keys = len(self.recipe.keys)
        n_columns = n_keys + max(map(len, self.metrics.values()))
        cells_df = scan_cells(
            self.spark, [self.folder], n_columns, multi_line=True, partitions=[CSV_FILE]
        )
        file_headers = [
            (self.recipe.file_name % year, year, metrics)
            for year, metrics in self.metrics.items()
        ]
        headers_df = local_table(
            self.spark,
            file_headers,
            f"{CSV_FILE} string, year int, headings array<string>",
        )
        values_sql = (
            f"CAST(slice(cells, {n_keys + 1}, size(headings)) AS array<double>)"
        )
        return (
            cells_df.where(col(CSV_FILE).isin([name for name, _, _ in file_headers]))
            .join(broadcast(headers_df), CSV_FILE)
            .selectExpr(
                "cells[0] AS country",
                "year",
                f"map_from_arrays(headings, {values_sql}) AS figures",
            )
        )

    def read_columns(self, metrics: Sequence[str]) -> DataFrame:
        """Read the given metrics as columns with normalised names. Missing metrics are null."""
        metric_map = col("figures")
        return self.read().select(
            *KEYS,
            *(metric_map[metric].alias(normalise_name(metric)) for metric in metrics),
        )


def extract(
    responses: DataFrame,
    recipe: ExtractionSpec,
    output: str,
    years: Years = None,
    strict: bool = False,
) -> ExtractionResult:
    """Write one CSV file per selected year, sorted by country, and save invalid responses as rejects.

    Only years that have rows are overwritten. With ``strict``, an invalid response fails the run before
    any CSV file is written.
    """
    spark = responses.sparkSession
    parsed = materialize(
        drop_valid_bodies(
            parse_responses(select_years(recipe.requests(responses), years))
        )
    )
    write_rejects = partial(
        _write_rejects, parsed, f"{output}/{REJECTS}/source={recipe.source}"
    )
    write_files = partial(
        _write_files, recipe.observations(parsed), recipe, f"{output}/{recipe.source}"
    )
    if not strict:
        return run_concurrently(spark, [write_files, write_rejects])[0]
    write_rejects()
    require_valid_responses(parsed)
    return write_files()


def _write_rejects(parsed: DataFrame, folder: str) -> None:
    """Overwrite the reject partitions for the years in ``parsed``, clearing those that no longer have rejects."""
    rejects = select_rejects(parsed).drop("source")
    existing_years = set(list_partition_years(parsed.sparkSession, folder))
    partition_overwrite_writer(repartition_for_write(rejects, "year"), "year").parquet(
        folder
    )
    if existing_years and (
        stale_years := existing_years.intersection(distinct_years(parsed)).difference(
            distinct_years(rejects)
        )
    ):
        clear_years(parsed.sparkSession, folder, stale_years, rejects.schema)


def _write_files(
    observations: DataFrame, recipe: ExtractionSpec, folder: str
) -> ExtractionResult:
    observed_metrics = {} if recipe.columns else metrics_by_year(observations)
    # Metric names are arbitrary text and may differ only in case, so use safe column aliases until the write.
    all_metrics = recipe.columns or sorted(set().union(*observed_metrics.values()))
    aliases = {metric: f"metric_{index}" for index, metric in enumerate(all_metrics)}
    wide_df = pivot_metrics(
        observations, {alias: metric for metric, alias in aliases.items()}, recipe.rule
    )

    def build_layout(metrics: Sequence[str]) -> CsvLayout:
        return CsvLayout(
            (*recipe.keys, *metrics),
            (*recipe.keys, *(aliases[metric] for metric in metrics)),
        )

    ordered_metrics = {
        year: recipe.in_order(metrics) for year, metrics in observed_metrics.items()
    }
    layouts = {
        recipe.file_name % year: build_layout(metrics)
        for year, metrics in ordered_metrics.items()
    }
    output_df = wide_df.withColumn(CSV_FILE, format_string(recipe.file_name, "year"))
    counts = write_csv_files(
        output_df,
        folder,
        build_layout(recipe.columns) if recipe.columns else layouts,
        "country",
    )
    rows_written = {
        int(file.removesuffix(".csv").rpartition("_")[2]): count
        for file, count in counts.items()
    }
    metrics = {year: recipe.columns or ordered_metrics[year] for year in rows_written}
    return ExtractionResult(
        observations.sparkSession, folder, recipe, metrics, rows_written
    )


def extract_indicators_first(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    codes: Sequence[str] = INDICATOR_CODES,
    strict: bool = False,
) -> DataFrame:
    """Write yearly indicator files, keeping the first reported value for each country and indicator.

    Every file has country, year and all ``codes``, so downstream steps see a consistent schema. Returns
    the rows of the written files.
    """
    spec = ExtractionSpec(INDICATORS, AggregationRule.FIRST, columns=codes, codes=codes)
    output = output_folder(spark, output, "extract_indicators_first")
    result = extract(
        read_responses(spark, data_dir),
        spec,
        output,
        year_range(first_year, last_year),
        strict,
    )
    return result.read_columns(codes)


def extract_indicators_last(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    codes: Sequence[str] = INDICATOR_CODES,
) -> DataFrame:
    """Write yearly indicator files, keeping the last reported value for each country and indicator.

    Each file omits the year column and includes only the codes with a value in that year. Returns the
    rows of the written files.
    """
    spec = ExtractionSpec(
        INDICATORS, AggregationRule.LAST, year_column=False, codes=codes
    )
    output = output_folder(spark, output, "extract_indicators_last")
    result = extract(
        read_responses(spark, data_dir), spec, output, year_range(first_year, last_year)
    )
    return result.read_columns(codes)


def extract_emissions_first(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Write yearly emission files, keeping the first numeric value for each country and emission key.

    Each file has a column for every key reported in that year, even if it has no numeric values. Returns
    the seven measures from the written files.
    """
    output = output_folder(spark, output, "extract_emissions_first")
    result = extract(
        read_responses(spark, data_dir),
        ExtractionSpec(EMISSIONS),
        output,
        year_range(first_year, last_year),
    )
    return result.read_columns(MEASURES)


def extract_emissions_mean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Write yearly emission files, averaging the values for each country and emission key.

    Each file omits the year column and includes only the keys with a numeric value in that year. Since
    the keys vary by year, the result is in long format, with one row per non-null value written.
    """
    spec = ExtractionSpec(EMISSIONS, AggregationRule.MEAN, year_column=False)
    output = output_folder(spark, output, "extract_emissions_mean")
    result = extract(
        read_responses(spark, data_dir), spec, output, year_range(first_year, last_year)
    )
    return (
        result.read()
        .selectExpr(*KEYS, "explode(figures) AS (emission_type, value)")
        .where("value IS NOT NULL")
    )


def quarterly_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Stage both sources' yearly files and return a manifest with one row per source and year.

    The manifest counts responses, rejects, and each staged file's rows and non-null values. The sources
    run concurrently, and a failed file write does not block the others; the error is raised at the
    end. Retries are idempotent because files are overwritten rather than appended to.
    """
    output = output_folder(spark, output, "quarterly_extraction")
    requests = read_table(spark, data_dir, "api_responses").where(
        col("source").isin(INDICATORS, EMISSIONS)
    )
    years = distinct_years(requests) if years is None else normalise_years(years)
    specs = [
        ExtractionSpec(INDICATORS, columns=INDICATOR_CODES),
        ExtractionSpec(EMISSIONS),
    ]
    responses = read_responses(spark, data_dir)
    results = run_concurrently(
        spark, (partial(extract, responses, spec, output, years) for spec in specs)
    )
    rejects = read_output(
        spark, f"{output}/{REJECTS}", "source string, year int, request_key string"
    )
    return _build_manifest(requests, rejects, results, years)


def _build_manifest(
    requests: DataFrame,
    rejects: DataFrame,
    results: Sequence[ExtractionResult],
    years: Sequence[int],
) -> DataFrame:
    """Union and sum the counts per source and year. Placeholder rows ensure every combination appears."""
    scope_filter = (
        f"source = '{EMISSIONS}' OR request_key IN {sql_list(INDICATOR_CODES)}"
    )
    source_years = [
        (result.recipe.source, year) for result in results for year in years
    ]
    count_dfs = [
        local_table(requests.sparkSession, source_years, "source string, year int"),
        requests.where(scope_filter).selectExpr("source", "year", "1 AS n_responses"),
        rejects.where(scope_filter).selectExpr("source", "year", "1 AS n_rejected"),
    ]
    n_values_sql = "size(array_compact(map_values(figures))) AS n_values"
    for result in results:
        count_dfs.append(
            result.read().selectExpr(
                f"'{result.recipe.source}' AS source",
                "year",
                "1 AS n_rows",
                n_values_sql,
            )
        )
    agg_exprs = (
        expr(f"coalesce(sum({n}), 0) AS {n}")
        for n in ("n_responses", "n_rejected", "n_rows", "n_values")
    )
    manifest = (
        select_years(stack(count_dfs), years).groupBy("source", "year").agg(*agg_exprs)
    )
    return manifest.withColumn("staged", expr("n_rows > 0"))
