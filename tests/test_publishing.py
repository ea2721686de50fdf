from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carbonpanel.audits.uploads import quarantine_csv_rows
from carbonpanel.crosscheck import prepend_source_ctes
from carbonpanel.operators.quality import KeyCheckError
from carbonpanel.plans.combining import (
    combine_all_years,
    combine_archives,
    combine_inner,
)
from carbonpanel.plans.incremental import (
    backfill_remaining_years,
    refresh_reuploaded_years,
)
from carbonpanel.plans.processing import process_emissions, process_indicators_own_year
from carbonpanel.plans.publishing import daily_refresh, historical_backfill
from carbonpanel.plans.raw_area import reload_skipping_empty_files
from carbonpanel.plans.revisions import open_figure_table, merge_by_quarter
from carbonpanel.plans.serving import (
    cluster_panel_layout,
    export_sorted_panel,
    select_year_range,
    transform_year,
)
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.keyed import KeyedTable
from carbonpanel.sinks.ledger import Ledger
from carbonpanel.sources.tables import read_table
from carbonpanel.sources.uploads import read_uploads
from tests.support import (
    EMISSION_HEADER,
    add_rows,
    assert_same_rows,
    csv_text,
    expected_rows,
    list_file_mtimes,
    make_observation,
    make_report,
    collect_sorted_rows,
    sample_data,
    uploads,
)


def make_population_file(year: int, *rows: str) -> tuple:
    return (
        "indicators",
        f"indicators_{year}.csv",
        "\n".join(["country,SP.POP.TOTL", *rows]),
    )


def make_emission_file(year: int, **totals: float) -> tuple:
    rows = (f"{country},,,,,,{total},1" for country, total in totals.items())
    return "emissions", f"emissions_{year}.csv", "\n".join([EMISSION_HEADER, *rows])


def make_source_uploads(*years: int) -> dict:
    return uploads(
        *(
            file
            for year in years
            for file in (
                make_population_file(year, "AAA,1"),
                make_emission_file(year, AAA=10),
            )
        )
    )


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_processing_clears_year_for_empty_file_but_not_rejected_file(spark, data, out):
    process_emissions(
        spark, add_rows(data, **make_source_uploads(2020, 2021)), str(out)
    )
    incomplete_file = (
        "emissions",
        "emissions_2021.csv",
        "country,co2,ch4,n2o,co2e_100yr,total\nAAA,1",
    )
    stored_df = process_emissions(
        spark,
        add_rows(
            data, **uploads(make_emission_file(2020), incomplete_file, first_id=9)
        ),
        str(out),
    )
    assert collect_sorted_rows(stored_df, "country", "year", "total") == [
        ("AAA", 2021, 10)
    ]
    rejected_df = spark.read.parquet(f"{out}/refused_emissions")
    assert collect_sorted_rows(rejected_df, "path", "missing_measures") == [
        ("emissions_2021.csv", ["co2e_20yr", "energy"])
    ]


def test_rows_with_mismatched_year_stay_in_file_year_partition(spark, data, out):
    mismatched_file = (
        "indicators",
        "indicators_2021.csv",
        "country,year\nBBB,1999\nCCC,FY2021",
    )
    data_dir = add_rows(
        data, **uploads(make_population_file(1999, "AAA,1"), mismatched_file)
    )
    process_indicators_own_year(spark, data_dir, str(out), [1999])
    stored_df = process_indicators_own_year(spark, data_dir, str(out), [2021])
    assert collect_sorted_rows(stored_df, "file_year", "year") == [
        (1999, 1999),
        (2021, 1999),
        (2021, None),
    ]


def test_overlapping_columns_are_stored_with_suffixes(spark, data, out):
    files = uploads(
        ("indicators", "indicators_2020.csv", "country,total\nAAA,7"),
        make_emission_file(2020, AAA=10),
    )
    assert collect_sorted_rows(
        combine_inner(spark, add_rows(data, **files), str(out)), "total"
    ) == [(10,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/combined_inner"), "total_wb", "total_ct"
    ) == [(7, 10)]


def test_single_non_empty_source_is_stored_unchanged(spark, data, out):
    files = uploads(
        make_population_file(2020),
        ("emissions", "emissions_2020.csv", "country,coverage\nBBB,2\nAAA,x"),
    )
    combined_df = combine_all_years(spark, add_rows(data, **files), str(out))
    assert collect_sorted_rows(
        combined_df, "country", "coverage_wb", "coverage_ct"
    ) == [("AAA", None, 0), ("BBB", None, 2)]
    stored_columns = pq.read_table(out / "combined_all_years").to_pydict()
    assert stored_columns == {
        "country": ["AAA", "BBB"],
        "year": [2020, 2020],
        "coverage": [0, 2],
    }


def test_external_archives_are_combined_into_one_sorted_file(
    spark, data, out, as_if_large
):
    datasets = {
        "indicators/2021": {
            "country": ["BBB", None],
            "year": [2021, 2021],
            "SP.POP.TOTL": [2, 3],
        },
        "indicators/2020": {"country": ["BBB"], "year": [2020], "SP.POP.TOTL": [1.5]},
        "emissions/2021": {
            "Country": [None, "AAA"],
            "year": [2021.0, 2021.0],
            "total": [7, 8],
        },
    }
    for subdir, columns in datasets.items():
        (data / subdir).mkdir(parents=True)
        pq.write_table(pa.table(columns), data / subdir / "data.parquet")
    combine_archives(
        spark, f"{data}/indicators", f"{data}/emissions", str(out), single_file=True
    )
    (file,) = list_file_mtimes(out)
    assert pq.read_schema(file).field("year").type == pa.int32()
    assert pq.read_table(file).to_pydict() == {
        "country": ["AAA", "BBB", "BBB", None],
        "year": [2021, 2020, 2021, 2021],
        "sp_pop_totl": [None, 1.5, 2, 3],
        "total": [8, None, None, 7],
    }


def test_daily_refresh_overwrites_or_clears_only_target_year(spark, data, out):
    data_dir = add_rows(data, **make_source_uploads(2024, 2025))
    historical_backfill(spark, data_dir, str(out))
    mtimes_before = list_file_mtimes(out, "year=2024/*.parquet")

    add_rows(data, **uploads(make_emission_file(2025, AAA=20), first_id=9))
    assert collect_sorted_rows(
        daily_refresh(spark, data_dir, str(out)), "year", "total"
    ) == [(2024, 10), (2025, 20)]
    assert collect_sorted_rows(
        Warehouse.at(spark, str(out)).table("emissions_2025"), "total"
    ) == [(20,)]

    add_rows(data, **uploads(("emissions", "emissions_2025.csv", None), first_id=10))
    assert collect_sorted_rows(
        daily_refresh(spark, data_dir, str(out)), "year", "total"
    ) == [(2024, 10)]
    assert list_file_mtimes(out, "year=2024/*.parquet") == mtimes_before


def test_backfill_selects_action_per_year_from_available_files(spark, data, out):
    indicator_files = [
        make_population_file(2018, "AAA,1"),
        make_population_file(2019, "AAA,1"),
        make_population_file(2020, "AAA,1", "AAA,2"),
    ]
    files = uploads(
        *indicator_files, make_emission_file(2020, AAA=10), make_emission_file(2021)
    )
    assert collect_sorted_rows(
        historical_backfill(spark, add_rows(data, **files), str(out), range(2019, 2023))
    ) == [
        (2019, True, False, "indicators_only", 1, 0, 0, None),
        (2020, True, True, "combine", 2, 1, 2, 20),
        (2021, False, True, "emissions_only", 0, 0, 0, None),
        (2022, False, False, "no_data", 0, 0, 0, None),
    ]
    assert [
        partition_dir.name for partition_dir in (out / "combined").glob("year=*")
    ] == ["year=2020"]
    assert not (out / "indicators" / "year=2018").exists()


def test_interrupted_backfill_resumes_from_ledger(spark, data, out, monkeypatch):
    files = read_uploads(
        spark, add_rows(data, **make_source_uploads(2019, 2020))
    ).current()
    warehouse = Warehouse.at(spark, str(out))
    original_record = Ledger.record

    def fail_before_recording_2020(ledger, entries):
        if entries.first().year == 2020:
            raise InterruptedError
        original_record(ledger, entries)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "record", fail_before_recording_2020)
        backfill_remaining_years(files, warehouse, years_per_step=1)
    assert list_file_mtimes(out / "combined" / "year=2020")
    assert collect_sorted_rows(warehouse.table("combined"), "year") == [(2019,)]

    mtimes_before = list_file_mtimes(out, "year=2019/*.parquet")
    assert backfill_remaining_years(files, warehouse) == [2020]
    assert backfill_remaining_years(files, warehouse) == []
    assert collect_sorted_rows(warehouse.table("combined"), "year", "run_no") == [
        (2019, 1),
        (2020, 2),
    ]
    assert list_file_mtimes(out, "year=2019/*.parquet") == mtimes_before


def test_only_years_with_new_uploads_are_rebuilt(spark, data, out):
    data_dir = add_rows(data, **make_source_uploads(2019, 2020, 2021))
    refresh_reuploaded_years(spark, data_dir, str(out))
    add_rows(
        data,
        **uploads(
            make_emission_file(2020, BBB=5),
            make_emission_file(2021),
            make_population_file(2019, "AAA,2"),
            first_id=9,
        ),
    )
    refreshed_df = refresh_reuploaded_years(spark, data_dir, str(out))
    assert collect_sorted_rows(refreshed_df, "country", "year", "refreshed") == [
        ("AAA", 2019, False),
        ("BBB", 2020, True),
    ]
    mtimes_before = list_file_mtimes(out)
    assert collect_sorted_rows(
        refresh_reuploaded_years(spark, data_dir, str(out)), "refreshed"
    ) == [(False,), (False,)]
    assert list_file_mtimes(out) == mtimes_before


def test_empty_upload_does_not_overwrite_previous_raw_file(spark, data, out):
    files = uploads(
        make_population_file(2020, "OLD,1"),
        make_population_file(2020, '"BBB","1,5",surplus', "AAA"),
        make_population_file(2020, "  "),
    )
    reload_skipping_empty_files(spark, add_rows(data, **files), str(out))
    assert (
        csv_text(out / "uploads", "indicators_2020.csv")
        == 'country,SP.POP.TOTL\nBBB,"1,5"\nAAA,\n'
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/skipped_uploads"), "upload_id", "reason"
    ) == [(3, "no_rows")]


def test_raw_area_accepts_arbitrary_paths_and_headers(spark, data, out):
    paths = [
        "deep/" * 60 + "a_2020.csv",
        "émissions/a_2020.csv",
        "èmissions/a_2020.csv",
    ]
    files = uploads(
        *(("indicators", path, "country,CSV_File\nAAA,1") for path in paths)
    )
    stored_df = reload_skipping_empty_files(spark, add_rows(data, **files), str(out))
    assert collect_sorted_rows(stored_df, "path", "country", "n_rows") == [
        (path, "AAA", 1) for path in sorted(paths)
    ]


def test_valid_lines_pass_through_and_invalid_lines_are_quarantined(spark, data, out):
    files = read_uploads(
        spark,
        add_rows(data, **uploads(make_population_file(2020, "AAA,1", "", ",..,3"))),
    )
    valid_df, quarantined_df = quarantine_csv_rows(files, str(out))
    assert collect_sorted_rows(valid_df) == [(100_000, 1, "AAA,1")]
    assert collect_sorted_rows(quarantined_df, "line", "path", "reasons") == [
        (",..,3", "indicators_2020.csv", ["too_many_cells", "no_country", "bad_number"])
    ]


def test_quarterly_merge_is_ordered_and_idempotent(spark, data, out):
    march = datetime(2024, 3, 31, 23, 59, tzinfo=UTC)
    april = datetime(2024, 4, 1, tzinfo=UTC)
    rows = [
        (5, "AAA", 1.0, march),
        (6, "BBB", 1.0, march),
        (7, "AAA", 2.0, april),
        (2, "BBB", 2.0, april),
    ]
    data_dir = add_rows(
        data,
        indicator_obs=[
            make_observation(seq, code, 2020, "M", *rest) for seq, code, *rest in rows
        ],
    )
    table = open_figure_table(spark, str(out))
    feed_df = read_table(spark, data_dir, "indicator_obs")
    assert merge_by_quarter(table, feed_df) == {
        "2024-01-01": (2, 0, 0),
        "2024-04-01": (0, 1, 1),
    }
    assert merge_by_quarter(table, feed_df) == {
        "2024-01-01": (0, 0, 2),
        "2024-04-01": (0, 0, 2),
    }
    assert collect_sorted_rows(table.read(), "country", "value", "seq", "n_writes") == [
        ("AAA", 2, 7, 2),
        ("BBB", 1, 6, 1),
    ]


def test_interrupted_merge_keeps_committed_quarters_and_can_be_retried(
    spark, data, out, monkeypatch
):
    updates = [
        (1, "AAA", 1),
        (3, "AAA", 4),
        (2, "AAA", 7),
        (4, "BBB", 7),
        (5, "AAA", 10),
    ]
    rows = [
        make_observation(
            seq, code, 2020, "M", 1.0, datetime(2024, month, 1, tzinfo=UTC)
        )
        for seq, code, month in updates
    ]
    table = open_figure_table(spark, str(out))
    feed_df = read_table(spark, add_rows(data, indicator_obs=rows), "indicator_obs")
    original_commit = KeyedTable.commit

    def fail_on_third_batch(self, changes, batch):
        if batch == 2:
            raise InterruptedError
        original_commit(self, changes, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "commit", fail_on_third_batch)
        merge_by_quarter(table, feed_df)
    assert collect_sorted_rows(table.read(), "country", "seq", "n_writes") == [
        ("AAA", 3, 2)
    ]
    assert list(merge_by_quarter(table, feed_df).values()) == [
        (0, 0, 1),
        (0, 0, 1),
        (1, 0, 1),
        (0, 1, 0),
    ]
    assert collect_sorted_rows(table.read(), "country", "seq", "n_writes") == [
        ("AAA", 5, 3),
        ("BBB", 4, 1),
    ]


def test_sql_model_overwrites_only_target_year_and_validates_keys(spark, data, out):
    keys = [("AAA", 2024), ("AAA", 2025)]
    observations = [
        make_observation(seq, *key, "SP.POP.TOTL", 1.0) for seq, key in enumerate(keys)
    ]
    data_dir = add_rows(
        data,
        indicator_obs=observations,
        emission_rows=[make_report(*key, 5.0) for key in keys],
    )
    assert collect_sorted_rows(
        transform_year(spark, data_dir, str(out), year=2024), "year", "share_of_year"
    ) == [(2024, 1)]
    duplicate_keys_sql = "SELECT country, year, explode(array(1, 2)) AS copy FROM IDENTIFIER(:panel) WHERE year = :year"
    with pytest.raises(KeyCheckError, match="duplicate_key: 1"):
        transform_year(spark, data_dir, str(out), duplicate_keys_sql)
    assert list_file_mtimes(out / "model_result" / "year=2024")


def test_year_filter_prunes_other_partitions(spark, data, out):
    data_dir = add_rows(
        data, emission_rows=[make_report("AAA", year, 1.0) for year in (2019, 2020)]
    )
    filtered_df = select_year_range(spark, data_dir, str(out), first_year=2020)
    for pruned_file in (out / "emission_sums" / "year=2019").glob("*.parquet"):
        pruned_file.write_text("corrupted by the test, so that reading it would fail")
    assert collect_sorted_rows(filtered_df, "year", "total") == [(2020, 1)]


def test_files_in_year_partition_have_disjoint_country_ranges(spark, out, as_if_large):
    data_dir = sample_data("sf0.001")
    stored_df = cluster_panel_layout(spark, data_dir, str(out))
    sql = """
        SELECT country, year, region, population AS sp_pop_totl, income AS ny_gdp_pcap_cd, e.* EXCLUDE (country, year)
        FROM indicator_years JOIN emission_years e USING (country, year) LEFT JOIN countries USING (country)
        WHERE country <> ''"""
    assert_same_rows(
        stored_df.drop("file_name").toArrow(),
        expected_rows(prepend_source_ctes(sql, "feeds"), data_dir),
    )
    files_per_year = [
        sorted(partition_dir.glob("*.parquet"))
        for partition_dir in (out / "clustered_panel").glob("year=*")
    ]
    assert (
        stored_df.select("file_name").distinct().count()
        == sum(map(len, files_per_year))
        > len(files_per_year)
    )
    for files in files_per_year:
        countries = [
            country
            for file in files
            for country in pq.ParquetFile(file).read()["country"].to_pylist()
        ]
        assert all(previous < current for previous, current in pairwise(countries))


def test_export_is_globally_sorted_and_overwrites_previous_export(
    spark, out, as_if_large
):
    for single_file in (False, True):
        n_rows = export_sorted_panel(
            spark, sample_data("sf0.001"), str(out), single_file
        ).count()
        files = sorted(list_file_mtimes(out))
        assert (len(files) == 1) == single_file
        assert [
            n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
        ] == list(range(1, n_rows + 1))
