"""Tests for emission repairs, structural break detection and like-for-like growth, using injected errors."""

from collections import Counter

import numpy as np
import pytest

from carbonpanel.audits.responses import audit_response_years
from carbonpanel.models.breaks import emission_series_breaks
from carbonpanel.plans.repair import repair_emission_sums
from carbonpanel.reports.regions import like_for_like_growth
from tests.support import (
    NAN,
    add_rows,
    assert_close,
    make_report,
    response,
    collect_sorted_rows,
)

YEARS = np.arange(2010, 2026)


def test_repair_fixes_duplicates_country_codes_and_units(spark, tmp_path):
    # The errors are synthetic; the correct total for AAA is 10 tonnes in every year.
    reports = [
        *(make_report("AAA", year, 10.0) for year in (2018, 2018, 2019)),
        *(make_report(code, 2020, 5.0) for code in ("AAA", " aaa")),
        make_report("Aland", 2021, 10.0),
        make_report("AAA", 2022, 10_000.0, energy=4_000.0),
        make_report("Twin", 2022, 1.0),
        make_report(None, 2022, NAN),
    ]
    countries = [
        ("AAA", "Aland", None, None),
        ("BBB", "Twin", None, None),
        ("CCC", "Twin", None, None),
    ]
    repaired_df = repair_emission_sums(
        spark, add_rows(tmp_path, emission_rows=reports, countries=countries)
    )
    assert collect_sorted_rows(
        repaired_df,
        "country",
        "year",
        "total",
        "energy",
        "n_copies_dropped",
        "n_recoded",
        "rescaled",
    ) == [
        ("AAA", 2018, 10, None, 1, 0, False),
        ("AAA", 2019, 10, None, 0, 0, False),
        ("AAA", 2020, 10, None, 0, 1, False),
        ("AAA", 2021, 10, None, 0, 1, False),
        ("AAA", 2022, 10, 4, 0, 0, True),
        ("Twin", 2022, 1, None, 0, 0, False),
        (None, 2022, None, None, 0, 0, False),
    ]


def test_units_are_detected_per_source_code_and_corrections_reconcile_with_input(
    spark, tmp_path
):
    # Synthetic data: MIX has 100 tonnes a year, UP shifts permanently, and ODD has an outlier rescaling cannot fix.
    reports = [
        *(
            make_report("MIX", year, 100.0)
            for year in (2016, 2017, 2017, 2018, 2020, 2021)
        ),
        *(make_report("MIX", 2019, 60_000.0) for _ in range(2)),
        make_report("mix", 2019, 40.0),
        *(
            make_report("UP", year, 4000.0 if year >= 2022 else 10.0)
            for year in range(2014, 2024)
        ),
        *(
            make_report("ODD", year, 500.0 if year == 2020 else 10.0)
            for year in range(2016, 2024)
        ),
    ]
    data_dir = add_rows(
        tmp_path / "data", emission_rows=reports, countries=[("MIX", None, None, None)]
    )
    repaired = collect_sorted_rows(
        repair_emission_sums(spark, data_dir, str(tmp_path)),
        "country",
        "year",
        "total",
        "rescaled",
    )
    assert {total for country, _, total, _ in repaired if country == "MIX"} == {100}
    assert [(country, year) for country, year, _, rescaled in repaired if rescaled] == [
        ("MIX", 2019)
    ]

    corrections_df = spark.read.parquet(f"{tmp_path}/emission_corrections")
    corrections = collect_sorted_rows(
        corrections_df, "kind", "country", "sent_code", "year", "before", "after"
    )
    assert corrections == [
        ("copies", "MIX", "MIX", 2017, 200, 100),
        ("copies", "MIX", "MIX", 2019, 120_000, 60_000),
        ("kilograms", "MIX", "MIX", 2019, 60_000, 60),
        ("recoded", "MIX", "mix", 2019, 40, 40),
    ]
    restored_totals = Counter(
        {(country, year): total for country, year, total, _ in repaired}
    )
    raw_totals = Counter()
    for _, country, sent_code, year, before, after in corrections:
        restored_totals[country, year] -= after
        restored_totals[sent_code, year] += before
    for country, year, *_, total, _, _ in reports:
        raw_totals[country, year] += total
    assert restored_totals == raw_totals


def _find_best_breakpoint(years: np.ndarray, log_totals: np.ndarray) -> tuple:
    """Fit one regression per candidate break year and return the candidate with the largest absolute t-statistic."""
    candidates = []
    for year in years[3:-2]:
        design = np.column_stack([np.ones(len(years)), years - 2010, years >= year])
        coefs, rss, *_ = np.linalg.lstsq(design, log_totals)
        std_error = np.sqrt(
            rss[0] / (len(years) - 3) * np.linalg.inv(design.T @ design)[2, 2]
        )
        candidates.append(
            (
                int(year),
                len(years),
                float(np.expm1(coefs[2]) * 100),
                float(coefs[2] / std_error),
            )
        )
    return max(candidates, key=lambda candidate: abs(candidate[-1]))


def test_break_detection_matches_brute_force_and_finds_injected_breaks(spark, tmp_path):
    rng = np.random.default_rng(0)
    reports = [make_report("SHORT", 2020, 1.0), make_report(None, 2020, 1.0)]
    expected = []
    injected = []
    for i in range(40):
        country, years = f"C{i:02}", np.sort(rng.choice(YEARS, 14, replace=False))
        log_totals = (
            10 + rng.normal(0, 0.03) * (years - 2010) + rng.normal(0, 0.02, len(years))
        )
        if i % 4 == 0:
            injected.append((country, int(rng.choice(years[3:-2]))))
            log_totals += rng.choice([-0.5, 0.5]) * (years >= injected[-1][1])
        expected.append((country, *_find_best_breakpoint(years, log_totals)))
        reports += [
            make_report(country, int(year), float(total))
            for year, total in zip(years, np.exp(log_totals))
        ]
        reports += [
            make_report(country, 2007, 1e9),
            make_report(country, 2008, -5.0),
            make_report(country, 2009, NAN),
        ]
    breaks_df = emission_series_breaks(spark, add_rows(tmp_path, emission_rows=reports))
    assert_close(
        collect_sorted_rows(
            breaks_df.where("n_spikes = 1").drop("n_spikes", "is_break")
        ),
        expected,
        1e-7,
    )
    detected = set(
        collect_sorted_rows(breaks_df.where("is_break"), "country", "break_year")
    )
    assert detected >= set(injected) and len(detected) <= len(injected) + 1


def test_level_shifts_are_breaks_but_single_year_spikes_are_not(spark, tmp_path):
    shifts = {
        f"{factor} from {year}": (factor, year)
        for factor in (5, 15, 30, 1000, 0.02)
        for year in (2013, 2018, 2023)
    }
    series = {
        name: np.where(YEARS >= year, factor, 1)
        for name, (factor, year) in shifts.items()
    }
    series |= {
        f"lone {year}": np.where(YEARS == year, 1000, 1)
        for year in (2010, 2011, 2018, 2025)
    }
    series["short"] = np.array([1, 1, 1000, 1, 1, 1])
    noise = np.exp(np.random.default_rng(1).normal(0, 0.02, len(YEARS)))
    reports = [
        make_report(name, int(y), float(v * e))
        for name, values in series.items()
        for y, v, e in zip(YEARS, values, noise)
    ]
    breaks = {
        row.country: row
        for row in emission_series_breaks(
            spark, add_rows(tmp_path, emission_rows=reports)
        ).collect()
    }
    for name, (factor, year) in shifts.items():
        assert (
            breaks[name].break_year,
            breaks[name].n_spikes,
            breaks[name].is_break,
        ) == (year, 0, True)
        assert 1 + breaks[name].shift_percent / 100 == pytest.approx(factor, rel=0.1)
    assert [
        (breaks[name].n_spikes, breaks[name].is_break)
        for name in series.keys() - shifts
    ] == [(1, False)] * 5
    assert breaks["short"].break_year is None


def test_like_for_like_growth_excludes_added_and_removed_countries(spark, tmp_path):
    totals = [
        ("AAA", 2020, 100.0),
        ("AAA", 2021, 110.0),
        ("OLD", 2020, 7.0),
        ("NEW", 2021, 500.0),
        ("", 2021, 1.0),
    ]
    growth_df = like_for_like_growth(
        spark, add_rows(tmp_path, emission_rows=[make_report(*row) for row in totals])
    )
    assert collect_sorted_rows(growth_df) == [
        ("unknown", 2020, 0, 2, 0, 107, 0, 107, 0, None),
        ("unknown", 2021, 1, 1, 1, 610, 10, 500, 7, pytest.approx(10)),
    ]


def test_audit_counts_records_with_mismatched_or_missing_year(spark, tmp_path):
    # Synthetic response to a request for 2020.
    body = '[{}, [{"date": "2020"}, {"date": "2020.0"}, {"date": 2019}, {"date": "2019"}, {"date": "FY20"}, {}]]'
    responses = [
        response(1, "indicators", "M", body, status=500),
        response(2, "indicators", "M", body),
    ]
    audit_df = audit_response_years(spark, add_rows(tmp_path, api_responses=responses))
    assert collect_sorted_rows(audit_df) == [
        (2020, "M", 2019, 2, 2),
        (2020, "M", None, 2, 2),
    ]
