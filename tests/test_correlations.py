"""Tests that ranks computed from value-range buckets are independent of the bucketing and keep shuffle volume low."""

import random

import pytest

from carbonpanel.crosscheck import duckdb_sql
from carbonpanel.operators import skew
from carbonpanel.reports.distribution import indicator_correlations
from carbonpanel.vocabulary import GINI, INCOME, LIFE_EXPECTANCY, POPULATION
from tests.support import (
    INF,
    NAN,
    add_rows,
    assert_close,
    assert_same_rows,
    expected_rows,
    make_observation,
    plan_metrics,
    make_report,
    collect_sorted_rows,
)


def make_observations(records) -> list[tuple]:
    return [make_observation(seq, *record) for seq, record in enumerate(records)]


@pytest.mark.parametrize("n_zeros", [0, 200])
def test_ranking_shuffles_each_value_at_most_twice(
    spark, settings, monkeypatch, tmp_path, n_zeros
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    rng = random.Random(1)
    rows = make_observations(
        (
            f"C{i}",
            2020,
            code,
            0.0 if code == GINI and i < n_zeros else 10 ** rng.uniform(1, 6),
        )
        for i in range(500)
        for code in (GINI, INCOME)
    )
    correlations_df = indicator_correlations(
        spark, add_rows(tmp_path, indicator_obs=rows)
    )
    assert sum(plan_metrics(correlations_df, "shuffleRecordsWritten")) < 2.2 * len(rows)


@pytest.mark.parametrize(
    ("partitions", "hot_key_rows"), [(4, 20_000), (24, 20_000), (24, 12), (4, 1)]
)
def test_edge_case_correlations_match_duckdb_regardless_of_bucketing(
    spark, settings, monkeypatch, tmp_path, partitions, hot_key_rows
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 0)
    rng = random.Random(2)
    # Synthetic data covering ties, mixed signs, nulls and non-finite values.
    samplers = {
        GINI: lambda: rng.choice(
            [0.0, 0.0, -0.0, 1e-9, -1e-9, 5.0, -5.0, None, NAN, INF]
        ),
        INCOME: lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 6),
        LIFE_EXPECTANCY: lambda: rng.choice(
            [None, round(rng.uniform(70, 71), 1), rng.uniform(70, 71)]
        ),
        POPULATION: lambda: float(rng.randrange(-2, 30)),
    }
    keys = [
        (country, year)
        for country in (None, "", *(f"C{i}" for i in range(80)))
        for year in (2020, 2021)
    ]
    rows = make_observations(
        (*key, code, sampler()) for key in keys for code, sampler in samplers.items()
    )
    reports = [
        make_report(*key, rng.choice([None, 0.0, float(rng.randrange(-9, 99))]))
        for key in keys
    ]
    data_dir = add_rows(
        tmp_path, indicator_obs=rows + rows[::7], emission_rows=reports + reports[::5]
    )
    expected = expected_rows(duckdb_sql(indicator_correlations), data_dir)
    assert expected.num_rows == 20
    assert_same_rows(indicator_correlations(spark, data_dir).toArrow(), expected)


def test_excludes_null_year_and_ranks_overflowing_ratio(spark, tmp_path):
    populations = {"A": 1e-300, "B": 1.0, "C": 2.0, "D": 4.0}
    keys = [(country, year) for country in populations for year in (2020, None)]
    data_dir = add_rows(
        tmp_path,
        indicator_obs=make_observations(
            (country, year, POPULATION, populations[country]) for country, year in keys
        ),
        emission_rows=[make_report(*key, 1e10) for key in keys],
    )
    assert_close(
        collect_sorted_rows(
            indicator_correlations(spark, data_dir), "year", "n_countries", "spearman"
        ),
        [(2020, 4, -1.0)],
    )
