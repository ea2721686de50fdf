"""Consolidate three sources into one panel: uploaded files, saved responses and feeds.

Sources are merged in wide format, so a task holds one entry per country and year instead of one per metric value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, when

from carbonpanel.operators.clean import melt, with_country
from carbonpanel.operators.combine import stack
from carbonpanel.operators.measures import sum_measures
from carbonpanel.operators.pivot import AggregationRule, pivot_metrics
from carbonpanel.sinks.parquet import clear_years, write_years
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds
from carbonpanel.sources.parquet import list_partition_years
from carbonpanel.sources.responses import (
    emission_observations,
    indicator_observations,
    parse_responses,
    read_responses,
)
from carbonpanel.sources.uploads import CsvFiles, read_uploads
from carbonpanel.vocabulary import (
    EMISSIONS,
    FIGURE_KEYS,
    INDICATOR_CODES,
    INDICATORS,
    KEYS,
    MEASURES,
)
from carbonpanel.workspace import output_folder

_MEASURE_COLUMNS = dict(zip(MEASURES, MEASURES))
_COLUMNS = INDICATOR_COLUMNS | _MEASURE_COLUMNS


def extract_file_candidates(files: CsvFiles) -> DataFrame:
    """Extract each indicator's first non-null value in line order and each measure's sum from the files."""
    indicator_rows = files.of_source(INDICATORS).typed_rows(
        list(INDICATOR_COLUMNS), carry=["line_id"]
    )
    first_values = (
        expr(f"min_by({name}, nvl2({name}, line_id, NULL)) AS {name}")
        for name in INDICATOR_COLUMNS
    )
    return stack(
        [
            indicator_rows.groupBy(*KEYS).agg(*first_values),
            sum_measures(files.of_source(EMISSIONS).typed_rows(MEASURES)),
        ]
    )


def extract_response_candidates(responses: DataFrame) -> DataFrame:
    """Extract the earliest non-null value per country, year and metric from the saved responses."""
    parsed = parse_responses(responses)
    metric = col("metric")
    indicators = indicator_observations(parsed).where(metric.isin(*INDICATOR_CODES))
    emissions = emission_observations(parsed).where(metric.isin(*MEASURES))
    pivot_inputs = ((indicators, INDICATOR_COLUMNS), (emissions, _MEASURE_COLUMNS))
    return stack(
        pivot_metrics(observations, columns, AggregationRule.FIRST)
        for observations, columns in pivot_inputs
    )


def extract_feed_candidates(feeds: Feeds) -> DataFrame:
    """Extract each indicator's latest value and each measure's sum from the feeds."""
    return stack([feeds.figures(INDICATOR_COLUMNS), sum_measures(feeds.emission_rows)])


def coalesce_candidates(**sources: DataFrame) -> DataFrame:
    """Select the first non-null ``value`` per country, year and metric, taking sources in argument order.

    ``origin`` names the selected source and ``n_offers`` counts the non-null candidates. Each source must have
    a column per indicator and measure, with at most one non-null value per country and year.
    """
    ranked = stack(
        source_df.withColumn("rank", lit(rank))
        for rank, source_df in enumerate(sources.values())
    )
    ranks = range(len(sources))

    def build_candidate_array(name: str) -> Column:
        return array(
            *(F.max(when(col("rank") == rank, col(name))) for rank in ranks)
        ).alias(name)

    # Repartition first: a key's candidates are only co-located after the shuffle, so map-side
    # aggregation would hold them all in memory without reducing the data.
    merged = (
        with_country(ranked)
        .repartition(*KEYS)
        .groupBy(*KEYS)
        .agg(*map(build_candidate_array, _COLUMNS))
    )
    candidates = {origin: col("offers")[rank] for rank, origin in enumerate(sources)}
    resolved_values = melt(merged, KEYS, _COLUMNS, "metric", "offers").select(
        *FIGURE_KEYS,
        coalesce(*candidates.values()).alias("value"),
        coalesce(
            *(
                when(candidate.isNotNull(), origin)
                for origin, candidate in candidates.items()
            )
        ).alias("origin"),
        sum(
            candidate.isNotNull().cast("int") for candidate in candidates.values()
        ).alias("n_offers"),
    )
    return resolved_values.where("value IS NOT NULL")


def consolidate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the sources into one panel in order of precedence: files, then responses, then feeds.

    Writes ``consolidated_panel``, with a column per indicator and measure, and ``figure_origins``, with a lineage
    row per value. Both are partitioned by year and fully overwritten. Returns the written ``figure_origins``.
    """
    output_dir = output_folder(spark, output_dir, "consolidate_deliveries")
    resolved_values = coalesce_candidates(
        files=extract_file_candidates(
            read_uploads(spark, data_dir).current().accepted()
        ),
        responses=extract_response_candidates(read_responses(spark, data_dir)),
        feed=extract_feed_candidates(Feeds.read(spark, data_dir)),
    )
    origins = _overwrite_all_years(resolved_values, f"{output_dir}/figure_origins")
    # Rows are unique by country, year and metric, so the choice of aggregation does not matter.
    panel = pivot_metrics(origins, _COLUMNS, AggregationRule.MEAN)
    _overwrite_all_years(panel, f"{output_dir}/consolidated_panel")
    return origins


def _overwrite_all_years(df: DataFrame, root: str) -> DataFrame:
    table = write_years(df, root)
    clear_years(
        table.spark,
        root,
        set(list_partition_years(table.spark, root)) - set(table.years),
        table.schema,
    )
    return table.read()
