"""Tests for jobs that ingest a directory of raw files and for pipeline steps that run on stored tables."""

from pathlib import Path

import pytest

from carbonpanel import cli
from carbonpanel.audits.uploads import audit_csv_uploads, quarantine_csv_lines
from carbonpanel.plans import stored
from carbonpanel.plans.incremental import refresh_reuploaded_years
from carbonpanel.plans.processing import process_emissions
from carbonpanel.plans.publishing import daily_refresh, historical_backfill
from carbonpanel.plans.sync import sync_raw_folder
from tests.support import EMISSION_HEADER, list_file_mtimes, collect_sorted_rows


@pytest.fixture
def raw(tmp_path) -> Path:
    return tmp_path / "raw files"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def write_raw_file(raw_dir: Path, relative_path: str, *lines: str) -> None:
    header = (
        EMISSION_HEADER
        if relative_path.startswith("emissions")
        else "country,SP.POP.TOTL"
    )
    (raw_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (raw_dir / relative_path).write_text("\n".join([header, *lines]) if lines else "")


def make_emission_line(total: float) -> str:
    return f"AAA,,,,,,{total},1"


def read_rejected_files(spark, table_dir: Path) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.parquet(str(table_dir)).selectExpr(
            "substring_index(path, '/', -1)", "problem"
        )
    )


def test_rejects_backup_files_and_matches_csv_extension_case_insensitively(
    spark, raw, out
):
    for name in ("e_2020.csv", "e_2020.csv.bak", "e_2020.csv.tmp", "E_2021.CSV"):
        write_raw_file(raw, f"emissions/{name}", make_emission_line(10))
    assert collect_sorted_rows(
        process_emissions(spark, str(raw), str(out)), "year", "total"
    ) == [(2020, 10), (2021, 10)]
    assert read_rejected_files(spark, out / "refused_emissions") == [
        ("e_2020.csv.bak", "not_csv"),
        ("e_2020.csv.tmp", "not_csv"),
    ]


def test_partial_refresh_clears_fixed_rejects_and_preserves_others(spark, raw, out):
    write_raw_file(raw, "emissions/latest.csv", make_emission_line(1))
    write_raw_file(raw, "emissions/e_2019.csv")
    write_raw_file(raw, "emissions/e_2020.csv")
    historical_backfill(spark, str(raw), str(out), [2019, 2020])
    assert [name for name, _ in read_rejected_files(spark, out / "refused_files")] == [
        "e_2019.csv",
        "e_2020.csv",
        "latest.csv",
    ]
    write_raw_file(raw, "emissions/e_2020.csv", make_emission_line(1))
    daily_refresh(spark, str(raw), str(out), 2020)
    assert read_rejected_files(spark, out / "refused_files") == [
        ("e_2019.csv", "no_header"),
        ("latest.csv", "no_year"),
    ]


def test_incremental_refresh_and_audits_accept_raw_directory(spark, raw, out):
    for year in (2020, 2021):
        write_raw_file(
            raw, f"emissions/e_{year}.csv", make_emission_line(10), " ", "BBB,.."
        )
    refresh_reuploaded_years(spark, str(raw), str(out))
    write_raw_file(raw, "emissions/e_2021.csv", make_emission_line(20), " ", "BBB,..")
    refreshed_df = refresh_reuploaded_years(spark, str(raw), str(out)).where(
        "country = 'AAA'"
    )
    assert collect_sorted_rows(refreshed_df, "year", "total", "refreshed") == [
        (2020, 10, False),
        (2021, 20, True),
    ]
    assert collect_sorted_rows(
        audit_csv_uploads(spark, str(raw)), "file_year", "n_rows"
    ) == [(2020, 2), (2021, 2)]
    assert (
        collect_sorted_rows(quarantine_csv_lines(spark, str(raw)), "reason")
        == [("bad_number",)] * 2 + [("too_few_cells",)] * 2
    )


def test_sync_rebuilds_only_year_partitions_with_changed_files(spark, raw, out):
    def run_sync() -> list[tuple]:
        return collect_sorted_rows(sync_raw_folder(spark, str(raw), str(out)))

    write_raw_file(raw, "indicators/i_2020.csv", "AAA,5", "AAA,6,surplus")
    write_raw_file(raw, "emissions/e_2020.csv", make_emission_line(10))
    write_raw_file(raw, "emissions/late/e_2021.csv", make_emission_line(10))
    assert {(change, rebuilt) for _, change, _, _, rebuilt, *_ in run_sync()} == {
        ("new", True)
    }
    mtimes_before = list_file_mtimes(out, "*")
    assert {(change, rebuilt) for _, change, _, _, rebuilt, *_ in run_sync()} == {
        ("unchanged", False)
    }
    assert list_file_mtimes(out, "*") == mtimes_before

    write_raw_file(raw, "emissions/late/e_2021.csv")
    write_raw_file(raw, "emissions/e_2020.csv.tmp", make_emission_line(99))
    write_raw_file(raw, "weather/w_2022.csv", "AAA,1")
    assert run_sync() == [
        ("e_2020.csv", "unchanged", 2020, True, False, 10, 2),
        ("e_2020.csv.tmp", "ignored", 2020, False, False, None, None),
        ("i_2020.csv", "unchanged", 2020, True, False, 11, 2),
        ("late/e_2021.csv", "replaced", 2021, False, True, None, None),
        ("w_2022.csv", "new", 2022, False, True, None, None),
    ]
    assert list_file_mtimes(out, "*").items() >= {
        (name, mtime) for name, mtime in mtimes_before.items() if "year=2020" in name
    }
    assert collect_sorted_rows(spark.read.parquet(f"{out}/emissions"), "year") == [
        (2020,)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/faulty_lines"), "line", "reasons"
    ) == [("AAA,6,surplus", ["too_many_cells"])]
    assert [
        reason for _, reason in read_rejected_files(spark, out / "refused_files")
    ] == ["not_csv", "no_header", "unknown_source"]


def test_steps_run_individually_on_daily_refresh_output(spark, raw, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    write_raw_file(raw, "indicators/i_2020.csv", "AAA,4", "AAA,5")
    write_raw_file(raw, "emissions/e_2020.csv", make_emission_line(10))
    daily_refresh(spark, str(raw), str(out), 2020, database="earlier_session")
    input_mtimes = list_file_mtimes(out)

    cli.main(["run_stored_model", str(out), "--year", "2021"])
    assert collect_sorted_rows(stored.run_stored_model(spark, str(out))) == [
        ("AAA", 2025, 2, 1, 2020, 5, 10, 2)
    ]
    check_results_df = stored.check_stored_tables(
        spark, str(out), ["combined", "latest_figures"]
    )
    assert collect_sorted_rows(
        check_results_df.where("check_name = 'duplicate_key'"),
        "dataset",
        "n_rows",
        "failures",
    ) == [
        ("combined", 2, 1),
        ("latest_figures", 2, 0),
    ]
    schemas_df = stored.describe_stored_tables(spark, str(out))
    assert ("emissions", "energy_percent", "double") in collect_sorted_rows(
        schemas_df, "dataset", "column_name", "data_type"
    )
    assert list_file_mtimes(out).items() >= input_mtimes.items()
    assert collect_sorted_rows(
        stored.combine_stored_tables(spark, str(out)), "sp_pop_totl", "total"
    ) == [(4, 10), (5, 10)]
    with pytest.raises(ValueError, match="plain name"):
        stored.run_stored_model(spark, str(out), name="emissions")


@pytest.mark.parametrize("step", cli.find_jobs(["warehouse_dir"]).values())
def test_step_with_missing_input_fails_without_writing_output(spark, out, step):
    with pytest.raises(FileNotFoundError, match="no stored table"):
        step(spark, str(out))
    assert not out.exists()
