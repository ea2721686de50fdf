import json

import pytest

from carbonpanel.audits.responses import quarantine_responses
from carbonpanel.plans.end_to_end import responses_to_published_panel
from carbonpanel.plans.extraction import (
    ExtractionSpec,
    extract,
    extract_emissions_mean,
    extract_indicators_first,
    extract_indicators_last,
    quarterly_extraction,
)
from carbonpanel.plans.publishing import daily_refresh
from carbonpanel.sources.responses import InvalidResponseError, read_responses
from carbonpanel.vocabulary import MEASURES
from tests.support import (
    add_rows,
    csv_text,
    list_file_mtimes,
    response,
    collect_sorted_rows,
)


def indicators(*records) -> str:
    return json.dumps(
        [
            {},
            [
                {"countryiso3code": country, "value": value}
                for country, value in records
            ],
        ]
    )


def emissions(*records) -> str:
    return json.dumps(
        [{"country": country, "emissions": values} for country, values in records]
    )


# Synthetic API responses; responses 2 and 6 are failures.
POPULATIONS = indicators(("BBB", 0), ("AAA", None), ("AAA", 100), ("AAA", 300), ("", 7))
DUPLICATE_REPORTS = emissions(
    ("AAA", {"total": 10, "n2o": None}), ("AAA", {"total": 30, "energy": 2})
)
RESPONSES = [
    response(0, "indicators", "SP.POP.TOTL", POPULATIONS),
    response(1, "indicators", "SI.POV.GINI", indicators(("AAA", 40.5))),
    response(2, "indicators", "SE.SEC.ENRR", '[{"message": []}]'),
    response(3, "indicators", "SP.POP.TOTL", indicators(("AAA", 110)), year=2021),
    response(4, "emissions", "AAA", DUPLICATE_REPORTS),
    response(
        5,
        "emissions",
        "CCC",
        emissions(("CCC", {"PM2.5": None}), ("DDD", {}), (None, {"co2": 5})),
        year=2021,
    ),
    response(6, "emissions", "EEE", "not found", status=404),
]


@pytest.fixture
def data_dir(tmp_path):
    return add_rows(tmp_path / "data", api_responses=RESPONSES)


def test_extract_first_writes_all_codes_and_rerun_overwrites_only_selected_years(
    spark, data_dir, tmp_path
):
    codes = ["SP.POP.TOTL", "SE.SEC.ENRR"]
    extract_indicators_first(spark, data_dir, str(tmp_path), codes=codes)
    output_dir = tmp_path / "indicators"
    assert csv_text(output_dir, "indicators_2020.csv").splitlines() == [
        "country,year,SP.POP.TOTL,SE.SEC.ENRR",
        "AAA,2020,100.0,",
        "BBB,2020,0.0,",
    ]

    mtimes_before = list_file_mtimes(
        output_dir / "csv_file=indicators_2020.csv", "part-*"
    )
    rerun_df = extract_indicators_first(
        spark, data_dir, str(tmp_path), first_year=2021, codes=codes, strict=True
    )
    assert collect_sorted_rows(rerun_df) == [("AAA", 2021, 110, None)]
    assert (
        list_file_mtimes(output_dir / "csv_file=indicators_2020.csv", "part-*")
        == mtimes_before
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejects"), "request_seq", "body"
    ) == [(2, '[{"message": []}]')]


def test_rerun_clears_fixed_rejects_only_for_reprocessed_years(
    spark, data_dir, tmp_path
):
    def extract_and_read_rejects(source_dir, **year_range):
        extract_indicators_first(spark, source_dir, str(tmp_path), **year_range)
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/rejects"), "request_seq"
        )

    fixed_dir = add_rows(
        tmp_path / "mended", api_responses=[row for row in RESPONSES if row[0] != 2]
    )
    assert (
        extract_and_read_rejects(data_dir)
        == extract_and_read_rejects(fixed_dir, first_year=2021)
        == [(2,)]
    )
    assert extract_and_read_rejects(fixed_dir) == []


def test_strict_mode_fails_before_writing_output(spark, data_dir, tmp_path):
    with pytest.raises(
        InvalidResponseError, match="response 2 is unusable: no_record_list"
    ):
        extract_indicators_first(spark, data_dir, str(tmp_path), strict=True)
    assert not (tmp_path / "indicators").exists()


def test_extract_last_writes_only_codes_present_in_each_year(spark, data_dir, tmp_path):
    extract_indicators_last(spark, data_dir, str(tmp_path))
    output_dir = tmp_path / "indicators"
    assert (
        csv_text(output_dir, "indicators_2020.csv")
        == "country,SP.POP.TOTL,SI.POV.GINI\nAAA,300.0,40.5\nBBB,0.0,\n"
    )
    assert (
        csv_text(output_dir, "indicators_2021.csv")
        == "country,SP.POP.TOTL\nAAA,110.0\n"
    )


def test_all_null_measures_get_columns_unless_reports_are_averaged(
    spark, data_dir, tmp_path
):
    result = extract(
        read_responses(spark, data_dir), ExtractionSpec("emissions"), str(tmp_path)
    )
    output_dir = tmp_path / "emissions"
    assert result.rows_written == {2020: 1, 2021: 1}
    assert (
        csv_text(output_dir, "emissions_2020.csv")
        == "country,year,energy,n2o,total\nAAA,2020,2.0,,10.0\n"
    )

    means_df = extract_emissions_mean(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(means_df) == [
        ("AAA", 2020, "energy", 2),
        ("AAA", 2020, "total", 20),
    ]
    assert (
        csv_text(output_dir, "emissions_2020.csv")
        == "country,energy,total\nAAA,2.0,20.0\n"
    )
    assert (
        csv_text(output_dir, "emissions_2021.csv") == "country,year,PM2.5\nCCC,2021,\n"
    )


def test_quarterly_extraction_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        assert collect_sorted_rows(
            quarterly_extraction(spark, data_dir, str(tmp_path), [2020, 2030])
        ) == [
            ("emissions", 2020, 2, 1, 1, 2, True),
            ("emissions", 2030, 0, 0, 0, 0, False),
            ("indicators", 2020, 3, 1, 2, 3, True),
            ("indicators", 2030, 0, 0, 0, 0, False),
        ]


def test_splits_input_into_accepted_and_quarantined_responses(
    spark, data_dir, tmp_path
):
    responses_df = read_responses(spark, data_dir)
    accepted_df, quarantined_df = quarantine_responses(
        responses_df, str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        responses_df.where("request_seq NOT IN (2, 6)")
    )
    assert collect_sorted_rows(quarantined_df, "request_seq", "reason", "body")[1] == (
        6,
        "http_error",
        "not found",
    )
    with pytest.raises(InvalidResponseError):
        quarantine_responses(responses_df, str(tmp_path / "quarantine"), strict=True)


def test_pipeline_resumes_from_stored_stage(spark, data_dir, tmp_path):
    columns = ("country", "year", "sp_pop_totl", "total", "energy_percent")
    expected = [("AAA", 2020, 100, 10, 20)]
    assert (
        collect_sorted_rows(
            responses_to_published_panel(spark, data_dir, str(tmp_path)), *columns
        )
        == expected
    )
    raw_mtimes = list_file_mtimes(tmp_path / "raw", "part-*")
    resumed_df = responses_to_published_panel(
        spark, "no/such/folder", str(tmp_path), start_at="process"
    )
    assert collect_sorted_rows(resumed_df, *columns) == expected
    assert list_file_mtimes(tmp_path / "raw", "part-*") == raw_mtimes


def test_daily_refresh_reads_files_staged_by_extraction(spark, data_dir, tmp_path):
    all_measures_response = response(
        9, "emissions", "ZZZ", emissions(("ZZZ", dict.fromkeys(MEASURES, 1)))
    )
    quarterly_extraction(
        spark,
        add_rows(tmp_path / "data", api_responses=[all_measures_response]),
        f"{tmp_path}/raw",
    )
    panel_df = daily_refresh(
        spark, f"{tmp_path}/raw", f"{tmp_path}/warehouse", year=2020
    )
    assert collect_sorted_rows(panel_df, "country", "year", "sp_pop_totl", "total") == [
        ("AAA", 2020, 100, 10)
    ]
    with pytest.raises(FileNotFoundError):
        daily_refresh(spark, f"{tmp_path}/misspelt", f"{tmp_path}/warehouse", year=2020)


def test_arbitrary_keys_and_country_codes_round_trip_through_csv(spark, tmp_path):
    # Synthetic values chosen to collide with CSV syntax and reserved column names.
    keys = [
        "country",
        "year",
        "csv_file",
        "",
        " ",
        "a,b",
        'q"',
        "x\ny",
        "CO2",
        "co2",
        "`",
    ]
    countries = ["new\nline", "cr\rx", 'q"x', "#hash", "back\\slash", "  "]
    body = emissions(
        *((country, {key: i for i, key in enumerate(keys)}) for country in countries)
    )
    means_df = extract_emissions_mean(
        spark, add_rows(tmp_path, api_responses=[response(1, "emissions", "AAA", body)])
    )
    assert collect_sorted_rows(means_df) == sorted(
        (country, 2020, key, i) for country in countries for i, key in enumerate(keys)
    )


def test_pipeline_preserves_all_requested_years(spark, tmp_path):
    years = [-5, 7, 2020, 20210]
    response_args = [
        ("indicators", "SP.POP.TOTL", POPULATIONS),
        ("emissions", "AAA", DUPLICATE_REPORTS),
    ]
    responses = [
        response(2 * year + i, *args, year=year)
        for year in years
        for i, args in enumerate(response_args)
    ]
    panel_df = responses_to_published_panel(
        spark, add_rows(tmp_path, api_responses=responses)
    )
    assert collect_sorted_rows(panel_df, "country", "year", "total") == [
        ("AAA", year, 10) for year in years
    ]
