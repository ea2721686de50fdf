"""Test the query plan properties that determine whether a job scales to 1000x the data volume."""

import json
import re
import shutil

import pytest

from carbonpanel.cli import find_jobs
from carbonpanel.operators.combine import join_range_partitioned
from carbonpanel.plans.consolidation import (
    extract_feed_candidates,
    coalesce_candidates,
    extract_response_candidates,
)
from carbonpanel.plans.processing import clean_indicators, sum_emissions
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds
from carbonpanel.sources.responses import (
    indicator_observations,
    parse_responses,
    read_responses,
)
from carbonpanel.sources.tables import read_for_parsing
from carbonpanel.sources.uploads import read_uploads
from carbonpanel.vocabulary import MEASURES
from tests.awkward import write_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    add_rows,
    largest_partition_share,
    plan_metrics,
    response,
    collect_sorted_rows,
)

JOBS = find_jobs()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir(settings, tmp_path):
    """Write the edge-case tables and disable automatic broadcast joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return write_edge_case_tables(tmp_path)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("attach_latest_survey", 3),
        ("compare_pivot_rules", 2),
        ("decoupling_status", 3),
        ("emission_intensity", 2),
        ("emission_outliers", 2),
        ("emission_peaks", 2),
        ("emission_series_breaks", 2),
        ("emission_trend_slopes", 2),
        ("emission_yearly_change", 2),
        ("fill_indicator_gaps", 2),
        ("incomplete_indicator_pages", 2),
        ("indicator_revision_bias", 2),
        ("like_for_like_growth", 5),
        ("list_emission_countries", 0),
        ("panel_as_of", 2),
        ("reconcile_co2_estimates", 2),
    ],
)
def test_reports_have_expected_shuffle_count_and_run_in_jvm(
    spark, data_dir, name, shuffles
):
    plan = get_executed_plan(JOBS[name](spark, data_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast|SinglePartition", plan
    )


def test_export_and_published_panel_joins_each_use_one_shuffle(spark, data_dir):
    feeds = Feeds.read(spark, data_dir)
    assert (
        get_executed_plan(feeds.outer_panel(INDICATOR_COLUMNS, ["total"])).count(
            "Exchange "
        )
        == 1
    )
    join_plan = get_executed_plan(
        join_range_partitioned(
            feeds.indicator_obs, feeds.emission_rows, ["year", "country"]
        )
    )
    assert join_plan.count("Exchange ") == join_plan.count("rangepartitioning") == 1


def test_scans_prune_columns_and_push_down_filters(spark, data_dir):
    expected_read_schema = "ReadSchema: struct<country:string,year:int,total:double>"
    assert expected_read_schema in get_executed_plan(
        JOBS["emission_peaks"](spark, data_dir)
    )
    assert (
        get_executed_plan(JOBS["panel_as_of"](spark, data_dir)).count(
            "LessThan(fetched_at"
        )
        == 2
    )


def test_response_body_is_parsed_once_with_source_filter_pushed_down(spark, data_dir):
    plan = get_executed_plan(
        indicator_observations(parse_responses(read_responses(spark, data_dir)))
    )
    assert plan.count("parseJson") == 1
    assert "EqualTo(source,indicators)" in plan


def test_source_files_are_read_in_one_scan_filtered_by_upload_id(spark, data_dir):
    files = read_uploads(spark, data_dir).accepted()
    indicators_plan = get_executed_plan(clean_indicators(files.of_source("indicators")))
    assert indicators_plan.count("FileScan") == 1 and "In(upload_id" in indicators_plan
    assert "hashpartitioning" not in indicators_plan
    assert (
        get_executed_plan(sum_emissions(files.of_source("emissions"))).count(
            "hashpartitioning"
        )
        == 1
    )


def test_text_is_repartitioned_before_parsing_only_when_splits_are_skewed(
    spark, tmp_path
):
    def make_lines_df(subdir, *row_counts):
        for n_rows in row_counts:
            data_dir = add_rows(
                tmp_path / subdir, csv_lines=[(n, 1, "AAA,1") for n in range(n_rows)]
            )
        return read_for_parsing(spark, data_dir, "csv_lines")

    assert "Exchange" not in get_executed_plan(
        make_lines_df("even", 20_000, 20_000, 20_000, 20_000)
    )
    rebalanced_df = make_lines_df("lopsided", 100, 100, 100, 100_000)
    assert (
        rebalanced_df.columns == ["line_id", "upload_id", "line"]
        and rebalanced_df.count() == 100_300
    )
    assert largest_partition_share(rebalanced_df) < 0.4
    assert "EqualTo(upload_id,1)" in get_executed_plan(
        rebalanced_df.where("upload_id = 1")
    )


def test_sources_are_merged_per_country_year_not_per_metric(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": "false"})
    countries = [f"C{i}" for i in range(20)]
    body = json.dumps(
        [
            {"country": country, "emissions": dict.fromkeys(MEASURES, 1)}
            for country in countries
        ]
    )
    reports = [
        (country, 2020, *[2.0] * len(MEASURES), BASE_TIMESTAMP) for country in countries
    ]
    data_dir = add_rows(
        tmp_path,
        api_responses=[response(1, "emissions", "all", body)],
        emission_rows=reports,
    )
    merged_df = coalesce_candidates(
        responses=extract_response_candidates(read_responses(spark, data_dir)),
        feed=extract_feed_candidates(Feeds.read(spark, data_dir)),
    )
    assert (
        0 < max(plan_metrics(merged_df, "shuffleRecordsWritten")) <= 2 * len(countries)
    )
    expected = (
        (country, 2020, measure, 1.0, "responses", 2)
        for country in countries
        for measure in MEASURES
    )
    assert collect_sorted_rows(merged_df) == sorted(expected)


def test_report_does_not_require_unused_tables(spark, data_dir, tmp_path_factory):
    single_table_dir = tmp_path_factory.mktemp("lone")
    shutil.copytree(
        f"{data_dir}/emission_rows.parquet", single_table_dir / "emission_rows.parquet"
    )
    assert not JOBS["top_emitters"](spark, str(single_table_dir)).isEmpty()
