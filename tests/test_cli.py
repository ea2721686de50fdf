from datetime import UTC, datetime

from carbonpanel import cli
from tests.support import add_rows, make_report, collect_sorted_rows


def test_job_parameters_are_exposed_as_cli_options():
    def parse_args(*argv):
        return cli.build_parser().parse_args(argv)

    args = parse_args(
        "extract_indicators_first",
        "data",
        "--first-year",
        "2020",
        "--codes",
        "A",
        "B",
        "--strict",
    )
    assert (args.first_year, args.last_year) == (2020, None)
    assert args.codes == ["A", "B"] and args.strict
    assert parse_args(
        "historical_backfill", "data", "--years", "2019", "2021"
    ).years == [2019, 2021]
    assert parse_args(
        "panel_as_of", "data", "--moment", "2024-06-01T00:00Z"
    ).moment == datetime(2024, 6, 1, tzinfo=UTC)


def test_cli_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = add_rows(
        tmp_path / "data",
        emission_rows=[make_report("AAA", 2020, 1.0), make_report("BBB", 2020, 3.0)],
    )
    cli.main(
        [
            "top_emitters",
            data_dir,
            "--places",
            "1",
            "--save-result",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "country", "share"
    ) == [("BBB", 0.75)]
