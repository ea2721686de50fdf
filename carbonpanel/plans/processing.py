"""Convert yearly CSV files to typed Parquet partitioned by year.

Files are read in one of two modes. Standard mode takes each row's year from the file name and
requires all seven emission measures. "As sent" mode trusts the file's year column and keeps all
measures present; its output is partitioned by *file* year, so a row with a mismatched year cannot
overwrite another year's partition.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carbonpanel.functions.names import normalise_name
from carbonpanel.operators.clean import drop_null_keys, melt
from carbonpanel.operators.measures import (
    sum_measures,
    with_energy_percent,
    with_total_emissions,
)
from carbonpanel.operators.years import Years, normalise_years
from carbonpanel.sinks.parquet import YearTable, read_output, write_table, write_years
from carbonpanel.sources.csv_folder import read_yearly_files
from carbonpanel.sources.uploads import FILE_PATH, FILE_YEAR, CsvFiles
from carbonpanel.storage import Storage
from carbonpanel.vocabulary import (
    CO2_PER_CAPITA,
    EMISSIONS,
    INDICATOR_CODES,
    INDICATORS,
    KEYS,
    MEASURES,
)
from carbonpanel.workspace import run_concurrently, materialize, output_folder

STANDARD_INDICATORS = tuple(map(normalise_name, (*INDICATOR_CODES, CO2_PER_CAPITA)))
INDICATOR_METRICS = (*STANDARD_INDICATORS, "total_emissions")
EMISSION_METRICS = (*MEASURES, "energy_percent")

# Output names for measures that would collide with the file metadata columns.
_RESERVED_COLUMN_RENAMES = {"path": "path_measure", "file_year": "file_year_measure"}


def clean_indicators(files: CsvFiles, trust_year_column: bool = False) -> DataFrame:
    """Return all data rows with the standard indicators, any extra measures, and ``total_emissions``."""
    extra_cols = [
        name for name in files.measure_columns() if name not in INDICATOR_METRICS
    ]
    return with_total_emissions(
        files.typed_rows(
            [*STANDARD_INDICATORS, *extra_cols], trust_year_column=trust_year_column
        )
    )


def sum_emissions(files: CsvFiles) -> DataFrame:
    """Sum the seven measures by country and file year, and add ``energy_percent``."""
    return with_energy_percent(sum_measures(files.typed_rows(MEASURES)))


def store_indicators(files: CsvFiles, root: str, years: Years = None) -> YearTable:
    """Write the accepted indicator files' rows, overwriting ``years`` (default: the years that have a file)."""
    files = files.of_source(INDICATORS).accepted().of_years(years)
    indicators_df = clean_indicators(files).drop(FILE_PATH, FILE_YEAR)
    return write_years(
        indicators_df, root, files.years() if years is None else years, compact=False
    )


def store_emissions(files: CsvFiles, root: str, years: Years = None) -> YearTable:
    """Write the accepted emission files' sums, overwriting ``years`` (default: the years that have a file)."""
    files = files.of_source(EMISSIONS).accepted().of_years(years)
    return write_years(
        sum_emissions(files), root, files.years() if years is None else years
    )


def store_sources(files: CsvFiles, output: str, years: Years = None) -> list[YearTable]:
    """Write indicators and emissions concurrently, each to its own folder under ``output``."""
    writers = {INDICATORS: store_indicators, EMISSIONS: store_emissions}
    actions = (
        partial(writer, files, f"{output}/{source}", years)
        for source, writer in writers.items()
    )
    return run_concurrently(files.spark, actions)


def store_indicators_as_sent(files: CsvFiles, root: str) -> YearTable:
    """Write the readable indicator files partitioned by file year, preserving each row's reported year."""
    files = files.of_source(INDICATORS).readable()
    indicators_df = _rename_file_columns(
        clean_indicators(files, trust_year_column=True).drop(FILE_PATH)
    )
    return write_years(
        indicators_df, root, files.years(), column="file_year", compact=False
    )


def store_emissions_as_sent(files: CsvFiles, root: str) -> YearTable:
    """Write each readable emission file's sums, partitioned by file year and sorted by path, country and year.

    A measure with no numeric values sums to 0; a measure missing from the file is null.
    """
    files = files.of_source(EMISSIONS).readable()
    measures = files.measure_columns()
    valid_df = drop_null_keys(
        files.typed_rows(measures, trust_year_column=True, blank=0.0)
    )
    sums_df = _rename_file_columns(
        sum_measures(valid_df, measures, [FILE_PATH, FILE_YEAR, *KEYS])
    )
    return write_years(
        sums_df, root, files.years(), column="file_year", cluster_by=["path", *KEYS]
    )


def report_refused(files: CsvFiles, folder: str) -> DataFrame:
    """Write a report of each file's rejection reason and missing measures.

    If ``files`` is restricted to selected years, existing report rows for other years are preserved.
    """
    report_df = files.problems()
    if files.chosen_years is not None and Storage(files.spark).find(folder):
        existing_df = read_output(files.spark, folder, report_df.schema).dropna(
            subset="file_year"
        )
        report_df = materialize(
            report_df.union(
                existing_df.where(
                    ~col("file_year").isin(normalise_years(files.chosen_years))
                )
            )
        )
    return write_table(report_df, folder, single_file=files.small)


def _rename_file_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {**_RESERVED_COLUMN_RENAMES, FILE_PATH: "path", FILE_YEAR: "file_year"}
    )


def _process_dataset(
    writer: Callable[[CsvFiles, str], YearTable],
    files: CsvFiles,
    output: str,
    dataset: str,
    rejected_files: CsvFiles,
) -> DataFrame:
    """Write a dataset and its rejected-files report concurrently, and return the stored rows."""
    actions = [
        partial(writer, files, f"{output}/{dataset}"),
        partial(report_refused, rejected_files, f"{output}/refused_{dataset}"),
    ]
    return run_concurrently(files.spark, actions)[0].read()


def process_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Load the current indicator files into a typed table partitioned by year, and return the stored rows.

    Non-numeric values become null and no rows are dropped. Any extra measures in a file are also
    written, but not returned.
    """
    files = read_yearly_files(spark, data_dir, years).of_source(INDICATORS)
    output = output_folder(spark, output, "process_indicators")
    stored_df = _process_dataset(
        store_indicators, files, output, INDICATORS, files.refused()
    )
    return stored_df.select(*KEYS, *INDICATOR_METRICS)


def process_emissions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Sum the current emission files by country and year, write year partitions and return the stored rows.

    A file missing any of the seven measures is rejected entirely, since its totals would be misleading.
    """
    files = read_yearly_files(spark, data_dir, years).of_source(EMISSIONS)
    output = output_folder(spark, output, "process_emissions")
    return _process_dataset(store_emissions, files, output, EMISSIONS, files.refused())


def process_indicators_own_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Load the current indicator files using each row's reported year, and return the stored rows."""
    files = read_yearly_files(spark, data_dir, years).of_source(INDICATORS)
    output = output_folder(spark, output, "process_indicators_own_year")
    stored_df = _process_dataset(
        store_indicators_as_sent,
        files,
        output,
        f"{INDICATORS}_as_sent",
        files.unreadable(),
    )
    return stored_df.select("file_year", *KEYS, *INDICATOR_METRICS)


def process_emissions_all_measures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Sum all measures present in each current emission file, and write the sums as wide Parquet.

    Since the measures vary by file, the result is unpivoted to one row per non-null value.
    """
    files = read_yearly_files(spark, data_dir, years).of_source(EMISSIONS)
    output = output_folder(spark, output, "process_emissions_all_measures")
    stored_df = _process_dataset(
        store_emissions_as_sent,
        files,
        output,
        f"{EMISSIONS}_as_sent",
        files.unreadable(),
    )
    measure_by_column = {
        _RESERVED_COLUMN_RENAMES.get(name, name): name
        for name in files.readable().measure_columns()
    }
    return melt(
        stored_df, ["path", *KEYS], measure_by_column, "measure", "amount"
    ).where(col("amount").isNotNull())
