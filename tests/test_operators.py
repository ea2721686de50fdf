import math
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from carbonpanel.operators import neighbours, pivot
from carbonpanel.operators.bounded import collect_at_most, local_table
from carbonpanel.operators.clean import coerce_measures, normalise_columns
from carbonpanel.operators.combine import (
    combine_outer,
    join_range_partitioned,
    join_inner,
    join_outer,
)
from carbonpanel.operators.measures import (
    sum_measures,
    with_energy_percent,
    with_total_emissions,
)
from carbonpanel.operators.ordering import (
    PrefixScan,
    add_row_numbers,
    sort_with_skew_handling,
)
from carbonpanel.operators.pivot import AggregationRule, pivot_metrics
from carbonpanel.operators.quality import KeyCheckError, check_keys, require_valid_keys
from carbonpanel.operators.skew import build_hot_key_condition, skew_join
from carbonpanel.operators.years import year_range
from tests.support import (
    NAN,
    assert_close,
    largest_partition_share,
    collect_sorted_rows,
)

JOIN_SIDE_SCHEMA = "country string, year int, v double"


@pytest.fixture
def sides(spark):
    left_df = local_table(
        spark,
        [("AAA", 2020, 1.0), ("BBB", 2020, 2.0), (None, 2020, 3.0)],
        JOIN_SIDE_SCHEMA,
    )
    right_df = local_table(
        spark,
        [("AAA", 2020, 10.0), ("CCC", 2020, 30.0), (None, 2020, 40.0)],
        JOIN_SIDE_SCHEMA,
    )
    return left_df, right_df


def test_year_ranges():
    assert year_range(None) is None
    assert list(year_range(2020)) == [2020]
    assert list(year_range(2019, 2021)) == [2019, 2020, 2021]
    assert list(year_range(2021, 2019)) == []


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 years"):
        collect_at_most(spark.range(3), 2, "years")


def test_cleaning_keeps_every_row(spark):
    raw_df = local_table(
        spark,
        [("NA", "100", 2.5), ("BBB", "..", NAN)],
        "Country string, a string, b double",
    )
    source_df = raw_df.toDF("Country", "SP.POP.TOTL", "EN_ATM_CO2E_PC")
    cleaned_df = with_total_emissions(coerce_measures(normalise_columns(source_df)))
    assert cleaned_df.columns == [
        "country",
        "sp_pop_totl",
        "en_atm_co2e_pc",
        "total_emissions",
    ]
    assert collect_sorted_rows(cleaned_df) == [
        ("BBB", None, None, None),
        ("NA", 100, 2.5, 250),
    ]
    with pytest.raises(ValueError, match="a_b"):
        normalise_columns(raw_df.toDF("country", "A.B", "a b"))


@pytest.mark.parametrize("conditional_limit", [32, 0])
@pytest.mark.parametrize(
    ("rule", "value"),
    [
        (AggregationRule.FIRST, 100),
        (AggregationRule.LAST, 300),
        (AggregationRule.MEAN, 200),
    ],
)
def test_pivot_rules_ignore_nulls(spark, monkeypatch, conditional_limit, rule, value):
    monkeypatch.setattr(pivot, "MAX_CONDITIONAL_AGGREGATES", conditional_limit)
    rows = [
        ("AAA", "x", 300.0, 3),
        ("AAA", "x", None, 1),
        ("AAA", "x", 100.0, 2),
        ("AAA", "x", None, 4),
    ]
    rows += [("AAA", "X", 0.0, 5), ("BBB", "other", 1.0, 6)]
    observations_df = local_table(
        spark, rows, "country string, metric string, value double, seq bigint"
    )
    wide_df = pivot_metrics(
        observations_df, {"small": "x", "capital": "X"}, rule, ["country"]
    )
    assert collect_sorted_rows(wide_df) == [("AAA", value, 0), ("BBB", None, None)]


def test_sums_keep_null_keys_and_skip_non_finite_values(spark):
    rows = [
        ("AAA", 2020, 60.0, 20.0),
        ("AAA", 2020, 40.0, 5.0),
        ("CCC", 2020, 0.0, NAN),
        (None, 2020, 2.0, 1.0),
    ]
    reports_df = local_table(
        spark, rows, "country string, year int, total double, energy double"
    )
    assert collect_sorted_rows(
        with_energy_percent(sum_measures(reports_df, ["total", "energy"]))
    ) == [
        ("AAA", 2020, 100, 25, 25),
        ("CCC", 2020, 0, None, None),
        (None, 2020, 2, 1, 50),
    ]
    with pytest.raises(ValueError, match="ch4, co2"):
        sum_measures(reports_df)


def test_null_keys_match_only_in_outer_join(sides):
    assert (
        join_inner(*sides).columns
        == join_outer(*sides).columns
        == ["country", "year", "v_wb", "v_ct"]
    )
    assert collect_sorted_rows(join_inner(*sides)) == [("AAA", 2020, 1, 10)]
    assert collect_sorted_rows(join_outer(*sides), "country", "v_wb", "v_ct") == [
        ("AAA", 1, 10),
        ("BBB", 2, None),
        ("CCC", None, 30),
        (None, 3, 40),
    ]


def test_join_repeats_suffix_until_column_name_is_unique(spark):
    indicators_df = local_table(
        spark,
        [("AAA", 2020, 1.0, 2.0)],
        "country string, year int, coverage double, coverage_wb double",
    )
    joined_df = join_outer(
        indicators_df,
        indicators_df.selectExpr("country", "year", "3D AS coverage"),
        unique_keys=True,
    )
    assert collect_sorted_rows(
        joined_df, "coverage_wb_wb", "coverage_wb", "coverage_ct"
    ) == [(1, 2, 3)]


def test_combine_outer_returns_other_side_when_one_is_empty(sides):
    left_df, right_df = sides
    assert combine_outer(left_df, right_df.limit(0)).table is left_df
    assert combine_outer(left_df.limit(0), right_df).table is right_df
    with pytest.raises(ValueError, match="neither"):
        combine_outer(left_df.limit(0), right_df.limit(0))


def test_key_checks_count_null_and_duplicate_keys(sides):
    df = sides[0].union(sides[1])
    assert collect_sorted_rows(check_keys(df)) == [
        ("duplicate_key", 6, 1, False),
        ("null_key", 6, 2, False),
    ]
    with pytest.raises(KeyCheckError, match="null_key: 2"):
        require_valid_keys(df, "the table")


def test_hot_key_condition_matches_only_skewed_keys(spark):
    df = spark.range(3_000_000).selectExpr(
        "id % 50 AS even", "IF(id % 3 = 0, NULL, id % 50) AS skewed"
    )
    assert build_hot_key_condition(df, ["even"]) is None
    assert collect_sorted_rows(
        df.where(build_hot_key_condition(df, ["skewed"])).select("skewed").distinct()
    ) == [(None,)]


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "IF(id % 10 = 0, id, 7) AS key"
    )
    joined_df = skew_join(
        skewed_df,
        spark.range(6000).selectExpr("id AS key", "id + 1 AS partner"),
        ["key"],
    )
    assert joined_df.where("partner = key + 1").count() == joined_df.count() == 6000
    assert largest_partition_share(joined_df) < 0.4
    assert largest_partition_share(sort_with_skew_handling(skewed_df, ["key"])) < 0.4


def test_range_partitioned_join_matches_inner_join_and_splits_hot_key(
    spark, sides, as_if_large
):
    assert collect_sorted_rows(
        join_range_partitioned(*sides, ["year", "country"])
    ) == collect_sorted_rows(join_inner(*sides))
    skewed_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "IF(id % 10 = 0, id, 7) AS key"
    )
    joined_df = join_range_partitioned(
        skewed_df,
        spark.range(3000).selectExpr("id AS key", "id + 1 AS partner"),
        ["key"],
    )
    assert joined_df.where("partner = key + 1").count() == joined_df.count() == 5700
    assert largest_partition_share(joined_df) < 0.4


def test_partitions_and_row_numbers_are_stable_after_shuffle_output_loss(
    spark, as_if_large
):
    skewed_df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    joined_df = skew_join(skewed_df, spark.range(3000).selectExpr("id AS key"), ["key"])
    dfs = [
        joined_df,
        sort_with_skew_handling(joined_df, ["key"]),
        add_row_numbers(skewed_df.distinct(), ["key"], "place"),
    ]
    dfs_with_partition_id = [df.withColumn("task", spark_partition_id()) for df in dfs]
    rows_before = [collect_sorted_rows(df) for df in dfs_with_partition_id]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [collect_sorted_rows(df) for df in dfs_with_partition_id] == rows_before


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = add_row_numbers(
        spark.range(500).repartition(5), [desc("id")], "place"
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (500 - row_number, row_number) for row_number in range(1, 501)
    ]


@pytest.mark.parametrize("route", [PrefixScan.by_window, PrefixScan.by_slices])
def test_prefix_scans_match_sequential_loop(spark, as_if_large, route):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice("aaaaaabcd"), step, rng.randint(-5, 5)) for step in range(300)
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [None, *(row[2] for row in group_rows), None]
        for i, row in enumerate(group_rows, 1):
            expected.append(
                (
                    *row,
                    sum(values[1:i]),
                    sum(values[1:-1]),
                    values[i - 1],
                    values[i + 1],
                )
            )
    scan = PrefixScan(["name"], ["step"], sums=["x"], previous=["x"], following=["x"])
    scanned_df = route(scan, local_table(spark, rows, "name string, step int, x int"))
    assert (
        collect_sorted_rows(
            scanned_df, "name", "step", "x", "x_before", "x_all", "x_previous", "x_next"
        )
        == expected
    )


def _mixed_points() -> list[tuple[float, float]]:
    """Return Gaussian points, a grid with tied distances, duplicates, a very tight cluster and distant outliers."""
    rng = random.Random(2)
    return [
        *((rng.gauss(12, 2), rng.gauss(8, 1)) for _ in range(300)),
        *((float(x), float(y)) for x in range(-3, 4) for y in range(-3, 4)),
        *[(12.0, 8.0)] * 200,
        *((5 + rng.random() * 1e-11, 5 + rng.random() * 1e-11) for _ in range(60)),
        (709.0, -744.0),
        (-744.0, 709.0),
    ]


@pytest.mark.parametrize(
    "places",
    [_mixed_points(), [(0.0, 0.0), (0.0, 0.0), (-700.0, 700.0)]],
    ids=["many", "few"],
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, places):
    monkeypatch.setattr(neighbours, "_SITES_PER_STRETCH", 50)
    points = [(point_id, *coords) for point_id, coords in enumerate(places)]
    expected = []
    for query_id, x, y in points:
        candidates = sorted(
            (math.sqrt((x - a) * (x - a) + (y - b) * (y - b)), n)
            for n, a, b in points
            if n != query_id
        )
        expected += [
            (query_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(candidates[:5], 1)
        ]
    neighbours_df = neighbours.nearest_neighbours(
        local_table(spark, points, "id int, x double, y double"), 5
    )
    assert_close(collect_sorted_rows(neighbours_df), expected)
