"""Serving layer: tables optimised for year or country queries, SQL models and a sorted export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from carbonpanel.operators.measures import sum_measures, with_energy_percent
from carbonpanel.operators.ordering import add_row_numbers
from carbonpanel.operators.pivot import AggregationRule, pivot_metrics
from carbonpanel.operators.quality import require_valid_keys
from carbonpanel.operators.years import select_years, year_range
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.parquet import write_table, write_years
from carbonpanel.sources.feeds import (
    INDICATOR_COLUMNS,
    Feeds,
    join_copartitioned,
    filter_valid_observations,
)
from carbonpanel.sources.tables import read_table
from carbonpanel.vocabulary import (
    DEFAULT_YEAR,
    INCOME,
    INDICATOR_CODES,
    KEYS,
    MEASURES,
    POPULATION,
)
from carbonpanel.workspace import output_folder

# The default model. A model is any SQL query that reads the table `:panel` and returns rows for `:year`.
YEAR_SHARE_MODEL = """
    WITH chosen AS (SELECT * FROM IDENTIFIER(:panel) WHERE year = :year)
    SELECT country, year, sp_pop_totl AS population, total, energy_percent,
           try_divide(total, (SELECT sum(total) FROM chosen)) AS share_of_year
    FROM chosen
"""

_POPULATION_AND_INCOME = {"sp_pop_totl": POPULATION, "ny_gdp_pcap_cd": INCOME}


def materialise_model(
    warehouse: Warehouse,
    panel_table: str,
    name: str,
    sql: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run a SQL model on a table or view, then overwrite and return the ``year`` partition of dataset ``name``."""
    result_df = warehouse.spark.sql(sql, {"panel": panel_table, "year": year})
    output_table = write_years(result_df, warehouse.folder(name), year, compact=False)
    warehouse.publish(name, output_table)
    return output_table.read(year)


def transform_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = YEAR_SHARE_MODEL,
    year: int = DEFAULT_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Publish the panel of first-reported values, then materialise and validate a SQL model for one year.

    The default model computes each country's share of the year's emissions.
    """
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "transform_year"), database
    )
    feeds = Feeds.read(spark, data_dir).with_country()
    observations_df = filter_valid_observations(feeds.indicator_obs, INDICATOR_CODES)
    panel_df = join_copartitioned(
        pivot_metrics(observations_df, INDICATOR_COLUMNS, AggregationRule.FIRST),
        sum_measures(feeds.emission_rows),
    )
    warehouse.publish(
        "panel", write_years(with_energy_percent(panel_df), warehouse.folder("panel"))
    )
    result_df = materialise_model(
        warehouse, warehouse.table_name("panel"), "model_result", sql, year
    )
    require_valid_keys(result_df, f"the model for {year}")
    return result_df


def select_year_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    years: Sequence[int] = range(2018, 2024),
    database: str | None = None,
) -> DataFrame:
    """Publish emission totals for all years and read back the selected years using partition pruning.

    Selects ``first_year`` to ``last_year`` if ``first_year`` is set, otherwise ``years``.
    """
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "select_year_range"), database
    )
    totals_df = sum_measures(read_table(spark, data_dir, "emission_rows"))
    warehouse.publish(
        "emission_sums", write_years(totals_df, warehouse.folder("emission_sums"))
    )
    requested_range = year_range(first_year, last_year)
    return select_years(
        warehouse.table("emission_sums"),
        years if requested_range is None else requested_range,
    ).select(*totals_df.columns)


def cluster_panel_layout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the panel partitioned by year and clustered into sorted files with disjoint country ranges.

    A single-country lookup then reads one file per year. Returns the stored rows, with each row's
    file path in ``file_name``.
    """
    warehouse = Warehouse.at(
        spark, output_folder(spark, output, "cluster_panel_layout"), database
    )
    feeds = Feeds.read(spark, data_dir)
    columns = [*KEYS, "region", *_POPULATION_AND_INCOME, *MEASURES]
    panel_df = (
        feeds.panel(_POPULATION_AND_INCOME, MEASURES)
        .join(feeds.countries, "country", "left")
        .select(*columns)
    )
    output_table = write_years(
        panel_df, warehouse.folder("clustered_panel"), cluster_by=["country", "region"]
    )
    warehouse.publish("clustered_panel", output_table)
    return warehouse.table("clustered_panel").selectExpr(
        *columns, "_metadata.file_path AS file_name"
    )


def export_sorted_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the full outer join of both feeds, sorted by country and year and numbered by ``row_no``.

    Overwrites the previous export. Reading the files in name order preserves the global sort order.
    Set ``single_file`` to write a single file.
    """
    panel_df = Feeds.read(spark, data_dir).outer_panel(
        _POPULATION_AND_INCOME, ["total", "energy"]
    )
    numbered_df = add_row_numbers(
        panel_df, [asc_nulls_last(key) for key in KEYS], "row_no"
    ).select("row_no", *panel_df.columns)
    output = output_folder(spark, output, "export_sorted_panel")
    return write_table(numbered_df, f"{output}/panel_export", single_file)
