"""Jobs that join the processed indicators and emissions on country and year."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from carbonpanel.functions.numbers import is_finite
from carbonpanel.operators.combine import CombinedTable, combine_outer, join_inner
from carbonpanel.operators.measures import finite_sums
from carbonpanel.operators.ordering import sort_with_skew_handling
from carbonpanel.operators.pivot import AggregationRule
from carbonpanel.plans.processing import (
    EMISSION_METRICS,
    INDICATOR_METRICS,
    store_emissions_as_sent,
    store_indicators_as_sent,
    store_sources,
)
from carbonpanel.sinks.parquet import YearTable, write_table
from carbonpanel.sources.csv_folder import read_yearly_files
from carbonpanel.sources.feeds import Feeds
from carbonpanel.sources.parquet import (
    read_year_partitions,
    stack_parquet,
    list_partition_years,
)
from carbonpanel.sources.uploads import CsvFiles
from carbonpanel.vocabulary import (
    EMISSION_SUFFIX,
    EMISSIONS,
    INDICATOR_SUFFIX,
    INDICATORS,
    KEYS,
    MEASURES,
    POPULATION,
)
from carbonpanel.workspace import run_concurrently, materialize, output_folder

COMBINED = "combined"


def select_standard_columns(combined: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the keys, standard metrics and ``extra_columns``, resolving any join suffixes on the metrics."""
    available_columns = set(combined.columns)

    def build_metric_sql(name: str, suffix: str) -> str:
        return f"coalesce({', '.join(candidate for candidate in (name + suffix, name) if candidate in available_columns)})"

    return combined.selectExpr(
        *KEYS,
        *(
            f"{build_metric_sql(name, INDICATOR_SUFFIX)} AS {name}"
            for name in INDICATOR_METRICS
        ),
        *(
            f"{build_metric_sql(name, EMISSION_SUFFIX)} AS {name}"
            for name in EMISSION_METRICS
        ),
        *extra_columns,
    )


def _side_column_sql(
    column_mapping: Mapping[str, str],
    name: str,
    suffix: str = "",
    dtype: str = "double",
) -> str:
    """Build SQL that selects a column from one side of a join, or a typed null if that side lacks it."""
    return f"{column_mapping.get(name, f'CAST(NULL AS {dtype})')} AS {name}{suffix}"


def write_outer_join(
    indicators: DataFrame, emissions: DataFrame, path: str, single_file: bool = False
) -> CombinedTable:
    """Overwrite ``path`` with the full outer join of two materialized tables, sorted by country and year."""
    combined = combine_outer(indicators, emissions)
    # Materialize first: the sort samples its input, which would otherwise run the join twice.
    sorted_df = sort_with_skew_handling(
        materialize(combined.table), [asc_nulls_last(key) for key in KEYS]
    )
    return combined._replace(table=write_table(sorted_df, path, single_file))


def combine_archives(
    spark: SparkSession,
    indicator_root: str,
    emission_root: str,
    path: str,
    single_file: bool = False,
) -> DataFrame:
    """:func:`store_outer` of two archives of yearly ``data.parquet`` data sets, whatever wrote them."""
    join_inputs = run_concurrently(
        spark,
        (
            partial(stack_parquet, spark, root)
            for root in (indicator_root, emission_root)
        ),
    )
    return write_outer_join(*join_inputs, path, single_file).table


def combine_inner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process both sources' current files and write their inner join on country and year.

    Reads the two processed directories and fully overwrites the combined directory. Returns the
    standard columns of the written panel.
    """
    output_dir = output_folder(spark, output_dir, "combine_inner")
    indicators, emissions = store_sources(
        read_yearly_files(spark, data_dir), output_dir
    )
    panel = join_inner(
        indicators.read(indicators.years), emissions.read(emissions.years)
    )
    return select_standard_columns(write_table(panel, f"{output_dir}/{COMBINED}_inner"))


def combine_all_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all year partitions of each source and full outer join the two on country and year.

    Files are read as delivered, with their original years and measures. The output table contains every
    measure, sorted by country and year. Returns its standard columns and each side's ``coverage``.
    """
    output_dir = output_folder(spark, output_dir, "combine_all_years")
    files = read_yearly_files(spark, data_dir)

    def write_and_read_all_years(
        write_source: Callable[[CsvFiles, str], YearTable], source: str
    ) -> DataFrame:
        table = write_source(files, f"{output_dir}/{source}_as_sent")
        has_other_partitions = (
            list_partition_years(spark, table.root, column=table.column) != table.years
        )
        df = (
            read_year_partitions(spark, table.root, column=table.column)
            if has_other_partitions
            else table.read()
        )
        return df.drop(table.column, "path")

    join_inputs = run_concurrently(
        spark,
        [
            partial(write_and_read_all_years, store_indicators_as_sent, INDICATORS),
            partial(write_and_read_all_years, store_emissions_as_sent, EMISSIONS),
        ],
    )
    panel, indicator_names, emission_names = write_outer_join(
        *join_inputs, f"{output_dir}/{COMBINED}_all_years"
    )
    return panel.selectExpr(
        *KEYS,
        *(_side_column_sql(indicator_names, name) for name in INDICATOR_METRICS),
        _side_column_sql(indicator_names, "coverage", INDICATOR_SUFFIX),
        *(_side_column_sql(emission_names, name) for name in MEASURES),
        _side_column_sql(emission_names, "coverage", EMISSION_SUFFIX),
    )


def outer_join_null_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate both feeds by country and year and write their full outer join.

    The join is null-safe, so population and emissions can also be compared for rows with a null country.
    Each side's latest ``fetched_at`` is disambiguated by a suffix.
    """
    feeds = Feeds.read(spark, data_dir)
    latest_fetched_at = F.max("fetched_at").alias("fetched_at")
    population = AggregationRule.LAST.pick(
        (col("metric") == POPULATION) & is_finite("value")
    ).alias("sp_pop_totl")
    summaries = [
        feeds.indicator_obs.groupBy(*KEYS).agg(population, latest_fetched_at),
        feeds.emission_rows.groupBy(*KEYS).agg(
            *finite_sums(["total"]), latest_fetched_at
        ),
    ]
    join_inputs = run_concurrently(
        spark, (partial(materialize, summary) for summary in summaries)
    )
    joined, indicator_names, emission_names = combine_outer(
        *join_inputs, unique_keys=True
    )
    return write_table(
        joined,
        f"{output_folder(spark, output_dir, 'outer_join_null_keys')}/joined_feeds",
    ).selectExpr(
        *KEYS,
        _side_column_sql(indicator_names, "sp_pop_totl"),
        _side_column_sql(indicator_names, "fetched_at", INDICATOR_SUFFIX, "timestamp"),
        _side_column_sql(emission_names, "total"),
        _side_column_sql(emission_names, "fetched_at", EMISSION_SUFFIX, "timestamp"),
    )
