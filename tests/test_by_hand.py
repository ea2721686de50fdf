"""Job tests on small synthetic inputs with hand-computed results, covering ties, gaps, zero divisors and null keys."""

import json
import math
from datetime import timedelta

import pytest

from carbonpanel.cli import find_jobs
from carbonpanel.vocabulary import GINI, INCOME, LIFE_EXPECTANCY, POPULATION
from tests.support import (
    EMISSION_HEADER,
    INF,
    BASE_TIMESTAMP,
    NAN,
    add_rows,
    assert_close,
    make_observation,
    make_report,
    response,
    uploads,
)

JOBS = find_jobs()


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(
        job_name: str, tables: dict, *expected_rows: tuple, **options
    ):
        assert_close(
            map(
                tuple,
                JOBS[job_name](
                    spark, add_rows(tmp_path, **tables), **options
                ).collect(),
            ),
            expected_rows,
        )

    return assert_job_output


def figures(*rows: tuple) -> list[tuple]:
    """Build observations from ``(country, year, {metric: value})`` tuples, with sequence numbers in input order."""
    flat_rows = [
        (country, year, *metric_item)
        for country, year, metrics in rows
        for metric_item in metrics.items()
    ]
    return [make_observation(seq, *row) for seq, row in enumerate(flat_rows)]


def make_report_series(country: str | None, totals: dict[int, float]) -> list[tuple]:
    return [make_report(country, year, float(total)) for year, total in totals.items()]


def make_totals_file(path: str, *rows: tuple) -> tuple:
    return (
        "emissions",
        path,
        "\n".join(
            [EMISSION_HEADER, *(f"{country},,,,,,{total}," for country, total in rows)]
        ),
    )


def make_totals_body(**totals: float | None) -> str:
    return json.dumps(
        [
            {"country": country, "emissions": {"total": total}}
            for country, total in totals.items()
        ]
    )


def test_emission_intensity(expect):
    observations = figures(
        ("AAA", 2020, {POPULATION: 999.0, INCOME: 500.0}),
        ("AAA", 2020, {POPULATION: 200.0, INCOME: NAN}),
        ("ZERO", 2020, {POPULATION: 0.0, INCOME: 7.0}),
        ("BARE", 2020, {GINI: None}),
        *((country, 2020, {POPULATION: 1.0}) for country in ("aaa", "", None)),
    )
    half_report = ("AAA", 2020, 30.0, 1.0, 1.0, 40.0, 60.0, 50.0, 10.0, BASE_TIMESTAMP)
    reports = [
        half_report,
        half_report,
        make_report("AAA", 2020, INF),
        make_report("ZERO", 2020, 0.0, energy=1.0),
        make_report("BARE", 2020, None),
    ]
    expect(
        "emission_intensity",
        {
            "indicator_obs": observations,
            "emission_rows": [
                *reports,
                make_report("", 2020, 1.0),
                make_report(None, 2020, 1.0),
            ],
        },
        ("AAA", 2020, 200.0, 100_000.0, 100.0, 0.5, 1000.0, 20.0, 25.0, 1.5),
        ("ZERO", 2020, 0.0, 0.0, 0.0, *[None] * 5),
        ("BARE", 2020, *[None] * 8),
    )


def test_emission_peaks(expect):
    reports = [
        *make_report_series(
            "TIES", {2010: 8, 2011: 6, 2012: 8, 2013: 2, 2014: 2, 2015: NAN}
        ),
        *make_report_series("GAP", {2010: 9, 2011: 8, 2012: 7, 2014: 6, 2015: 4.5}),
        *make_report_series("SINK", {2010: -3, 2011: 0}),
        *make_report_series(None, {2010: 1}),
    ]
    expect(
        "emission_peaks",
        {"emission_rows": reports},
        ("TIES", 2010, 8.0, 2014, 2.0, 75.0, 1, 2013),
        ("GAP", 2010, 9.0, 2015, 4.5, 50.0, 2, 2012),
        ("SINK", 2011, 0.0, 2011, 0.0, None, 0, None),
    )


def test_emission_drivers(expect):
    economies = [
        ("UP", 2020, 1, 1, 10),
        ("UP", 2021, 2, 8, 80),
        ("UP", 2023, 2, 8, 90),
        ("FLAT", 2020, 1, 5, 6),
        ("FLAT", 2021, math.e, 5, 6),
        ("FLAT", 2022, 1, 0, 6),
    ]
    observations = figures(
        *(
            (country, year, {POPULATION: float(population), INCOME: float(income)})
            for country, year, population, income, _ in economies
        )
    )
    reports = [
        make_report(country, year, float(total))
        for country, year, *_, total in economies
    ]
    expect(
        "emission_drivers",
        {"indicator_obs": observations, "emission_rows": reports},
        ("UP", 2021, 70.0, 70 / 3, 70.0, -70 / 3),
        ("FLAT", 2021, 0.0, 6.0, 0.0, -6.0),
    )


def test_emission_trend_slopes(expect):
    # The pairwise slopes for EVEN are -2, 0, 1, 1.25, 2 and 2.5.
    reports = [
        *make_report_series("EVEN", {2010: 0, 2011: 2, 2012: 0, 2014: 5}),
        *make_report_series("ODD", {2000: 9, 2001: 9, 2010: -1, 2011: NAN}),
        *make_report_series("SHORT", {2010: 1, 2011: 2}),
    ]
    expect(
        "emission_trend_slopes",
        {"emission_rows": reports},
        ("EVEN", 4, 1.125, 3, 0.5),
        ("ODD", 3, -1.0, -2, -2 / 3),
    )


def test_indicator_correlations(expect):
    # For incomes 1, 2, 3, 4, the corresponding population ranks are 1.5, 1.5, 3, 4.
    pairs = {
        "A": (1.0, 1.0),
        "B": (2.0, 1.0),
        "C": (3.0, 2.0),
        "D": (4.0, 8.0),
        "E": (9.0, None),
        "": (1.0, 5.0),
    }
    observations = figures(
        *(
            (country, 2020, {INCOME: income, POPULATION: population})
            for country, (income, population) in pairs.items()
        ),
        *((country, 2020, {GINI: 30.0}) for country in "ABE"),
    )
    expect(
        "indicator_correlations",
        {"indicator_obs": observations},
        (2020, INCOME, POPULATION, 4, 11 / math.sqrt(5 * 34), 4.5 / math.sqrt(5 * 4.5)),
        (2020, INCOME, GINI, 3, None, None),
    )


def test_indicator_revision_history(spark, tmp_path):
    updates = [
        (7, 1.0),
        (1, 1.0),
        (2, 1.0),
        (2, 1.0),
        (3, NAN),
        (4, 2.0),
        (5, None),
        (6, 2.0),
    ]
    rows = [
        make_observation(
            seq, "AAA", 2020, "M", value, BASE_TIMESTAMP - timedelta(days=seq)
        )
        for seq, value in updates
    ]
    data_dir = add_rows(
        tmp_path, indicator_obs=[*rows, make_observation(9, None, 2020, "M", 1.0)]
    )
    history = (
        JOBS["indicator_revision_history"](spark, data_dir)
        .orderBy("version")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values())[3:] for row in history] == [
        (1, 1, 1, 4, BASE_TIMESTAMP - timedelta(days=1), 2),
        (2, 2, 4, 7, BASE_TIMESTAMP - timedelta(days=4), 2),
        (3, 1, 7, None, BASE_TIMESTAMP - timedelta(days=7), 1),
    ]


def test_incomplete_indicator_pages(expect):
    # Each tuple is (run, HTTP status, page number, total pages).
    fetches = [
        (1, 500, 1, 2),
        (1, 200, 1, 2),
        (1, 200, 2, 2),
        (2, 200, 1, 2),
        (2, 200, 1, 4),
        (2, 200, 3, 3),
        (2, 200, 9, 3),
    ]
    fetches += [(3, 200, 0, 1), (3, 503, 1, 1)]
    responses = [
        response(
            seq,
            "indicators",
            "M",
            json.dumps([{"page": page, "pages": total_pages}, []]),
            status=status,
            run=run,
        )
        for seq, (run, status, page, total_pages) in enumerate(fetches)
    ]
    responses.append(response(99, "indicators", None, None, run=4))
    expect(
        "incomplete_indicator_pages",
        {"api_responses": responses},
        (2, 2020, "M", 4, 2, 2),
        (3, 2020, "M", None, 0, 1),
    )


def test_diff_reuploads(expect):
    tables = uploads(
        make_totals_file(
            "e_2020.csv",
            ("SAME", 0.1),
            ("SAME", 0.2),
            ("GONE", ""),
            ("LOST", 5),
            ("UP", 1),
            ("NIL", ""),
            ("", 1),
        ),
        ("emissions", "e_2020.csv", "total\n1"),
        make_totals_file(
            "e_2020.csv",
            ("SAME", 0.3),
            ("LOST", ".."),
            ("UP", 1),
            ("UP", 1),
            ("NIL", ""),
            ("up", 0),
            ("", 2),
        ),
        make_totals_file("other_2020.csv", ("UP", 7)),
    )
    expect(
        "diff_reuploads",
        tables,
        (3, "GONE", 2020, "removed", None, None),
        (3, "LOST", 2020, "changed", 5.0, None),
        (3, "UP", 2020, "changed", 1.0, 2.0),
        (3, "up", 2020, "added", None, 0.0),
    )


def test_plan_emission_refetch(expect):
    responses = [
        response(1, "emissions", "E,D,C,B,A,,A", None, status=503),
        response(2, "emissions", "B,D", make_totals_body(B=1, D=None)),
        response(3, "emissions", "B", "cut off [", year=2021),
        response(4, "emissions", "Z", None, year=None),
    ]
    expected_requests = [(2020, 1, "A,C", 2), (2020, 2, "E", 1), (2021, 1, "B", 1)]
    expect(
        "plan_emission_refetch",
        {"api_responses": responses},
        *expected_requests,
        batch_size=2,
    )


def test_inconsistent_emission_reports(expect):
    pairs = [
        (10.0, 12.0),
        (10.0, 12.0),
        (0.0, 1.0),
        (10.0, 10.0),
        (-5.0, 1.0),
        (NAN, 1.0),
        (1.0, INF),
        (1.0, None),
    ]
    expect(
        "inconsistent_emission_reports",
        {
            "emission_rows": [
                make_report(None, 2020, total, energy=energy) for total, energy in pairs
            ]
        },
        (2020, "energy <= total", 4, 3, 5.0),
        (2020, "co2 <= co2e_100yr", 0, 0, 0.0),
        (2020, "co2e_100yr <= co2e_20yr", 0, 0, 0.0),
    )


def test_reconcile_emission_deliveries(expect):
    tables = uploads(
        make_totals_file(
            "e_2020.csv",
            ("FAR", 30),
            ("FAR", 30),
            ("EDGE", 75),
            ("ZERO", 0),
            ("LONE", 5),
            ("", 1),
        )
    )
    bodies = [
        make_totals_body(FAR=None, SIGN=-1),
        make_totals_body(FAR=80),
        make_totals_body(FAR=1),
    ]
    tables["api_responses"] = [
        response(seq, "emissions", "FAR", body) for seq, body in enumerate(bodies)
    ]
    feed_totals = {"FAR": 100.0, "EDGE": 100.0, "ZERO": 0.0, "SIGN": 1.0, "": 9.0}
    tables["emission_rows"] = [
        make_report(country, 2020, total) for country, total in feed_totals.items()
    ]
    expect(
        "reconcile_emission_deliveries",
        tables,
        ("FAR", 2020, 80.0, 60.0, 100.0, 0.4),
        ("SIGN", 2020, -1.0, None, 1.0, 2.0),
    )


def test_indicator_revision_bias(expect):
    releases = {
        "A": (1, 9, 3),
        "B": (3, 2),
        "C": (0, 5),
        "BACK": (4, 7, 4),
        "ZERO": (0, NAN),
        None: (1, 2),
    }
    observations = figures(
        *(
            (country, 2020, {"M": float(v)})
            for country, values in releases.items()
            for v in values
        ),
        ("A", 2021, {"M": 1.0}),
    )
    # The revisions are 100, -40 and 200 percent.
    expect(
        "indicator_revision_bias",
        {"indicator_obs": observations},
        ("M", 2020, 5, 2, 1, 260 / 3, 340 / 3, 1 / math.sqrt(3)),
        ("M", 2021, 1, 0, 0, None, None, None),
    )


def test_retry_outcomes(expect):
    # Ordered by timestamp, the attempts group into these requests: 503 500 null 429 | 503 200 | 200 | 404 | 502.
    statuses = [503, 500, None, 429, 503, 200, 200, 404, 502]
    responses = [
        response(
            -i,
            "ct_countries",
            None,
            "[]" if i == 5 else "{}",
            year=None,
            status=status,
            at=BASE_TIMESTAMP + timedelta(seconds=i),
        )
        for i, status in enumerate(statuses)
    ]
    responses += [
        response(seq, "ct_countries", None, "[]", year=None, status=status, run=2)
        for seq, status in ((1, None), (2, 200))
    ]
    expect(
        "retry_outcomes",
        {"api_responses": responses},
        ("ct_countries", 503, 2, 6, 4, 0, 1, 0, 0, 1, 1),
        ("ct_countries", None, 1, 2, 2, 0, 1, 0, 0, 0, 0),
        *(
            ("ct_countries", status, 1, 1, 1, 0, 0, 0, 0, 1, 0)
            for status in (200, 404, 502)
        ),
    )


def test_emission_efficiency_frontier(expect):
    # Each tuple is (income, life expectancy, tonnes per capita).
    country_metrics = {
        "POOR": (1, 50, 8),
        "RICH": (9, 49, 1),
        "B": (5, 70, 2),
        "A": (5, 70, 2),
        "TIE": (5, 70, 4),
        "OLD": (1, 90, 9),
    }
    observations = figures(
        *(
            (
                country,
                2020,
                {
                    POPULATION: 10.0,
                    INCOME: float(income),
                    LIFE_EXPECTANCY: float(life_expectancy),
                },
            )
            for country, (income, life_expectancy, _) in country_metrics.items()
        )
    )
    expect(
        "emission_efficiency_frontier",
        {
            "indicator_obs": observations,
            "emission_rows": [
                make_report(country, 2020, 10.0 * metrics[2])
                for country, metrics in country_metrics.items()
            ],
        },
        ("POOR", 2020, 8.0, "A", 2.0, 0.25, 20.0),
        ("TIE", 2020, 4.0, "A", 2.0, 0.5, 20.0),
        *(
            (country, 2020, per_capita, country, per_capita, 1.0, 10 * per_capita)
            for country, per_capita in {
                "RICH": 1.0,
                "A": 2.0,
                "B": 2.0,
                "OLD": 9.0,
            }.items()
        ),
    )


def test_consolidate_deliveries(expect, spark, tmp_path):
    population_file = (
        "indicators",
        "i_2020.csv",
        "country,SP.POP.TOTL\nA,..\nA,0\nA,7\n,3",
    )
    tables = uploads(
        population_file, make_totals_file("e_2020.csv", ("A", 1), ("A", 2), ("B", ""))
    )
    tables["api_responses"] = [
        response(1, "emissions", "A,B", make_totals_body(A=5, B=6, C=None))
    ]
    tables["emission_rows"] = [make_report(country, 2020, 9.0) for country in "ACC"]
    tables["indicator_obs"] = figures(("A", 2020, {POPULATION: 4.0, "OTHER": 1.0}))
    expect(
        "consolidate_deliveries",
        tables,
        ("A", 2020, POPULATION, 0.0, "files", 2),
        ("A", 2020, "total", 3.0, "files", 3),
        ("B", 2020, "total", 6.0, "responses", 1),
        ("C", 2020, "total", 18.0, "feed", 1),
        output=f"{tmp_path}/out",
    )
    panel_df = spark.read.parquet(f"{tmp_path}/out/consolidated_panel").select(
        "country", "sp_pop_totl", "total"
    )
    assert sorted(panel_df.collect()) == [("A", 0, 3), ("B", None, 6), ("C", None, 18)]
