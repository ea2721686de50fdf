import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbonpanel.functions.cells import split_cells
from carbonpanel.functions.names import file_year, normalise_name, normalised_name
from carbonpanel.functions.numbers import finite, to_number, parse_bounded_int
from carbonpanel.operators.bounded import local_table
from tests.support import INF, NAN


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = local_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_to_number_parses_only_decimal_notation(spark):
    valid_cases = {
        "1": 1,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1E2": 100,
        "0": 0,
        "1e-999": 0,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "..",
        "NaN",
        "inf",
        "1d",
        "2f",
        "0x1p3",
        "1e999",
        "1,234.5",
        "\t1",
        "1\n",
        "1e",
        "１",
    ]
    assert evaluate(spark, to_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_parse_bounded_int_accepts_only_integers_in_range(spark):
    inputs = ["2021", "2021.0", "2.021e3", "2021.5", "-1", "10000", "1e30", "FY2021"]
    assert (
        evaluate(spark, lambda col: parse_bounded_int(col, 0, 9999), inputs)
        == [2021] * 3 + [None] * 5
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert evaluate(spark, finite, [0.0, -1.5, NAN, INF, -INF, None], "double") == [
        0.0,
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_file_year_parses_filename_suffix_before_first_dot(spark):
    with_year = ["a_2020.csv", "raw.v1/a_2020.csv.gz", "2020.csv", "a_2020"]
    without_year = [
        "data2020.csv",
        "a.v2_2020.csv",
        "x_2020/a.csv",
        "a_20201.csv",
        "a_+202.csv",
        "a_２０２０.csv",
        "",
    ]
    assert evaluate(spark, file_year, with_year + without_year) == [2020] * len(
        with_year
    ) + [None] * len(without_year)


def test_name_normalisation_matches_in_spark_and_python(spark):
    names = {
        "SP.POP.TOTL": "sp_pop_totl",
        " Gini Index\t": "gini_index",
        "a  b..c": "a__b__c",
        "ÉCART": "écart",
    }
    assert (
        evaluate(spark, normalised_name, names)
        == list(map(normalise_name, names))
        == list(names.values())
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a1 ,"\\é', max_size=6), min_size=1, max_size=5),
        min_size=1,
        max_size=30,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate(spark, split_cells, buffer.getvalue().splitlines()) == rows


def test_split_cells_parses_long_quoted_field_without_truncation(spark):
    long_field = 'said "so", ' * 50_000
    assert evaluate(
        spark, split_cells, ['AAA,"' + long_field.replace('"', '""') + '",1']
    ) == [["AAA", long_field, "1"]]
