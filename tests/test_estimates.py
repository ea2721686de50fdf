"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

import numpy as np
import pytest

from carbonpanel.reports.estimates import (
    QUANTILES,
    approx_emission_quantiles,
    approx_reporting_countries,
    approx_source_overlap,
)
from tests.support import (
    INF,
    NAN,
    add_rows,
    make_observation,
    make_report,
    collect_sorted_rows,
)

TOTALS = np.random.default_rng(0).lognormal(5, 3, 60_000).round() - 20


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    observations = [make_observation(i, f"C{i}", 2020, "A", 1.0) for i in range(50_000)]
    observations += [
        make_observation(-i, f"C{i % 3}", 2021, "B", 0.0) for i in range(1, 30)
    ]
    observations += [
        make_observation(-40, None, 2019, "A", 1.0),
        make_observation(-41, "c1", 2021, "C", NAN),
    ]
    reports = [
        make_report(f"C{i}", 2020, total) for i, total in enumerate(TOTALS, 30_000)
    ]
    reports += [make_report("", 2022, total) for total in (NAN, INF, None, 3.0)]
    return add_rows(
        tmp_path_factory.mktemp("many"),
        indicator_obs=observations,
        emission_rows=reports,
    )


def test_estimates_distinct_countries_from_compact_stored_sketches(
    spark, data_dir, tmp_path
):
    approx_count = pytest.approx(50_000, rel=0.03)
    assert collect_sorted_rows(
        approx_reporting_countries(spark, data_dir, str(tmp_path))
    ) == [
        ("A", 2020, approx_count),
        ("A", None, approx_count),
        ("B", 2021, 3),
        ("B", None, 3),
        (None, 2020, approx_count),
        (None, 2021, 3),
        (None, None, approx_count),
    ]
    assert all(
        len(row.sketch) < 20_000
        for row in spark.read.parquet(f"{tmp_path}/reporting_sketches").collect()
    )


def test_estimates_source_overlap(spark, data_dir):
    assert collect_sorted_rows(approx_source_overlap(spark, data_dir)) == [
        pytest.approx((2020, 50_000, 60_000, 90_000, 20_000), rel=0.04),
        (2021, 4, 0, 4, 0),
    ]


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    quantiles_by_year = {
        row.year: row for row in approx_emission_quantiles(spark, data_dir).collect()
    }
    assert quantiles_by_year.keys() == {2020, 2022, None}
    assert tuple(quantiles_by_year[2022]) == ("total", 2022, 1, 3, 3, 3, 3)
    for year, values in ((2020, TOTALS), (None, np.append(TOTALS, 3))):
        assert quantiles_by_year[year].n_values == len(values)
        for name, rank in QUANTILES.items():
            assert (
                (values < quantiles_by_year[year][name]).mean() - 0.002
                <= rank
                <= (values <= quantiles_by_year[year][name]).mean() + 0.002
            )
