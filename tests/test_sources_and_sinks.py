import gzip
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from carbonpanel.operators.bounded import local_table
from carbonpanel.plans.processing import clean_indicators
from carbonpanel.sinks import keyed
from carbonpanel.sinks.catalog import Warehouse
from carbonpanel.sinks.csv import CsvWriteError, CsvLayout, write_csv_files
from carbonpanel.sinks.keyed import KeyedTable
from carbonpanel.sinks.parquet import write_years
from carbonpanel.sources.csv_folder import read_csv_folders
from carbonpanel.sources.parquet import read_year_partitions, stack_parquet
from carbonpanel.sources.responses import parse_responses
from carbonpanel.sources.tables import SCHEMAS
from carbonpanel.workspace import scratch_folder, shared_folder
from tests.support import csv_text, list_file_mtimes, response, collect_sorted_rows

PANEL_SCHEMA = "country string, year int, v double"


def panel(spark, *rows):
    return local_table(spark, rows, PANEL_SCHEMA)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parse_responses_requires_single_strict_json_document(spark):
    # These bodies are intentionally malformed.
    expected_reasons = {
        '[{"country": "AAA", "emissions": {"co2": NaN}}]': "bad_json",
        '[{"country": "AAA"},]': "bad_json",
        '[{"emissions": {"co2": 01}}]': "bad_json",
        "[] /* comment */": "bad_json",
        "[],[]": "bad_json",
        "{'error': 'a', 'error': 'b'}": "bad_json",
        '{"error": "a", "error": "b"': "bad_json",
        '{"error": "a", "error": "b"}': "no_record_list",
        "null": "no_record_list",
        '"[]"': "no_record_list",
        '[1, "two", null]': None,
        " []\n": None,
    }
    rows = [
        response(seq, "emissions", "AAA", body)
        for seq, body in enumerate(expected_reasons)
    ]
    parsed_df = parse_responses(local_table(spark, rows, SCHEMAS["api_responses"]))
    assert dict(parsed_df.select("body", "reason").collect()) == expected_reasons


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    spreadsheet_export = (
        '\ufeffcountry,SP.POP.TOTL, Gini Index \r\n"A, The",100,40.5\r\nBBB,..,1e1\r\n'
    )
    (tmp_path / "a b_2020.csv").write_bytes(spreadsheet_export.encode())
    (tmp_path / "a_2021.csv.gz").write_bytes(
        gzip.compress(b"SP.POP.TOTL,year,country\n110,1999,AAA\n")
    )
    (tmp_path / "a_2022.csv").mkdir()
    for part, row in enumerate(["CCC,1", "DDD"]):
        (tmp_path / "a_2022.csv" / f"part-{part}.csv").write_text(
            f"country,sp_pop_totl\n{row}\n"
        )
    (tmp_path / "a_2023.csv").write_text("")
    (tmp_path / "notes.txt").write_text("not a table")

    files = read_csv_folders(spark, {"indicators": str(tmp_path)})
    assert collect_sorted_rows(files.refused().problems(), "file_year", "problem") == [
        (2023, "no_header"),
        (None, "not_csv"),
    ]
    assert collect_sorted_rows(
        clean_indicators(files.accepted()),
        "country",
        "year",
        "sp_pop_totl",
        "gini_index",
    ) == [
        ("A, The", 2020, 100, 40.5),
        ("AAA", 2021, 110, None),
        ("BBB", 2020, None, 10),
        ("CCC", 2022, 1, None),
        ("DDD", 2022, None, None),
    ]
    single_file = read_csv_folders(spark, {"indicators": f"{tmp_path}/a_2021.csv.gz"})
    assert collect_sorted_rows(
        clean_indicators(single_file, trust_year_column=True), "year"
    ) == [(1999,)]


def test_stack_parquet_unions_by_name_and_widens_numeric_types(spark, tmp_path):
    datasets = {
        "2020/data.parquet": {
            "country": ["AAA"],
            "year": [2020],
            "total": [2**40],
            "PM2.5": [0.5],
        },
        "deep/er [x]/old_data.parquet/part-0.parquet": {
            "total": [1.5],
            "year": [2021],
            "country": ["BBB"],
        },
        "2020/summary.parquet": {"country": ["ignored"]},
    }
    for path, columns in datasets.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / path)
    combined_df = stack_parquet(spark, str(tmp_path))
    assert dict(combined_df.dtypes)["total"] == "double"
    assert collect_sorted_rows(combined_df) == [
        ("AAA", 2020, 2**40, 0.5),
        ("BBB", 2021, 1.5, None),
    ]
    assert combined_df.columns == ["country", "year", "total", "pm2_5"]
    assert stack_parquet(spark, str(tmp_path / "nowhere")).collect() == []


def test_write_years_overwrites_only_target_partitions(spark, tmp_path):
    root = str(tmp_path)
    write_years(
        panel(spark, ("AAA", 2019, 1.0), ("AAA", 2020, 2.0), ("AAA", 2021, 3.0)), root
    )
    mtimes_before = list_file_mtimes(tmp_path / "year=2019")
    write_years(panel(spark), root)
    dataset = write_years(
        panel(spark, ("BBB", 2020, 5.0)).withColumn("w", lit(6.0)), root, [2020, 2021]
    )
    assert dataset.locations == {2020: f"{root}/year=2020", 2021: f"{root}/year=2021"}
    assert collect_sorted_rows(
        read_year_partitions(spark, root), "country", "year", "w"
    ) == [("AAA", 2019, None), ("BBB", 2020, 6)]
    assert list_file_mtimes(tmp_path / "year=2019") == mtimes_before


def test_write_years_fails_on_unexpected_year_without_overwriting(spark, tmp_path):
    dataset = write_years(
        panel(spark, ("AAA", 1999, 1.0), ("AAA", 2021, 2.0)), str(tmp_path)
    )
    with pytest.raises(PySparkException, match="1999 is outside"):
        write_years(
            panel(spark, ("BBB", 1999, 3.0), ("BBB", 2021, 4.0)), str(tmp_path), 2021
        )
    assert collect_sorted_rows(dataset.read()) == [("AAA", 1999, 1), ("AAA", 2021, 2)]


def test_publish_registers_new_partitions_and_columns(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path / "it's a folder"))
    warehouse.publish(
        "panel",
        write_years(panel(spark, ("AAA", 2020, 1.0)), warehouse.folder("panel")),
    )
    evolved_df = panel(spark, ("BBB", 2021, 2.0)).withColumn("w", lit(3.0))
    warehouse.publish("panel", write_years(evolved_df, warehouse.folder("panel")))
    warehouse.name_years("panel", [2021])
    assert collect_sorted_rows(warehouse.table("panel"), "country", "year", "w") == [
        ("AAA", 2020, None),
        ("BBB", 2021, 3),
    ]
    assert collect_sorted_rows(warehouse.table("panel_2021"), "country") == [("BBB",)]
    assert spark.catalog.getTable(warehouse.table_name("panel")).tableType == "EXTERNAL"
    with pytest.raises(ValueError, match="already exists"):
        warehouse.publish(
            "panel", write_years(evolved_df, warehouse.folder("elsewhere"))
        )


def test_csv_files_have_their_own_headers_and_minimal_quoting(spark, tmp_path):
    rows = [
        ("a_2020.csv", " b ", None),
        ("a_2020.csv", 'A "x", The', 1.5),
        ("a_2021.csv", None, 2.0),
    ]
    layouts = {
        "a_2020.csv": CsvLayout(("country", "CO2", "co2"), ("country", "v", "v")),
        "a_2021.csv": CsvLayout(("country",), ("country",)),
    }
    df = local_table(spark, rows, "csv_file string, country string, v double")
    row_counts = write_csv_files(df, str(tmp_path), layouts, "country")
    assert row_counts == {"a_2020.csv": 2, "a_2021.csv": 1}
    assert (
        csv_text(tmp_path, "a_2020.csv")
        == 'country,CO2,co2\n b ,,\n"A ""x"", The",1.5,1.5\n'
    )
    assert csv_text(tmp_path, "a_2021.csv") == '"country"\n""\n'


def test_large_csv_is_written_in_parallel_as_ordered_part_files(
    spark, as_if_large, tmp_path
):
    df = spark.range(700).repartition(3).withColumn("csv_file", lit("a_2020.csv"))
    write_csv_files(
        df, str(tmp_path), CsvLayout(("id", "twice"), ("id", "2 * id")), "id"
    )
    lines = csv_text(tmp_path, "a_2020.csv").splitlines()
    assert lines.count("id,twice") == 7
    assert [line for line in lines if line != "id,twice"] == [
        f"{n},{2 * n}" for n in range(700)
    ]


def test_csv_write_failure_does_not_block_other_files(spark, tmp_path):
    def write_rows(*rows):
        df = local_table(spark, rows, "csv_file string, v double")
        return write_csv_files(
            df, str(tmp_path), CsvLayout(("v", "inverse"), ("v", "1 / v")), "v"
        )

    write_rows(("a_2020.csv", 1.0), ("a_2021.csv", 1.0))
    with pytest.raises(CsvWriteError, match="a_2020.csv"):
        write_rows(("a_2020.csv", 0.0), ("a_2021.csv", 2.0))
    assert csv_text(tmp_path, "a_2020.csv") == "v,inverse\n1.0,1.0\n"
    assert csv_text(tmp_path, "a_2021.csv") == "v,inverse\n2.0,0.5\n"


def test_keyed_table_reads_only_committed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(
        spark, str(tmp_path), ["country"], StructType.fromDDL(PANEL_SCHEMA)
    )
    table.commit(
        panel(spark, ("AAA", 2020, 1.0), (None, 2020, 1.0), ("GONE", 2020, 1.0)), 0
    )
    panel(spark, ("HALF", 2020, 0.0)).write.parquet(
        f"{tmp_path}/data/batch=1/kind=changes"
    )
    assert table.read().count() == 3

    table.commit(panel(spark, (None, 2020, 2.0)), 1)
    table.commit(
        panel(spark, ("GONE", 2020, 1.0)).withColumn(keyed.TOMBSTONE, lit(True)), 2
    )
    table.commit(panel(spark, ("BBB", 2020, 3.0)), 10)
    current_df = KeyedTable.open(spark, str(tmp_path)).read()
    assert collect_sorted_rows(current_df, "country", "v") == [
        ("AAA", 1),
        ("BBB", 3),
        (None, 2),
    ]
    assert all(
        "batch=2/kind=snapshot" in file or "batch=10/" in file
        for file in current_df.inputFiles()
    )
    with pytest.raises(ValueError, match="does not follow"):
        table.commit(panel(spark), 10)
