"""Read yearly CSV files with differing headers in one scan, resolving columns from each file's own header.

A plain multi-file CSV scan maps cells by position and silently misaligns columns under schema drift.
Here a catalogue with one row per file records the column positions, and the lines are joined to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    trim,
    when,
)

from carbonpanel.functions.cells import cell_at, split_cells
from carbonpanel.functions.literals import sql_list
from carbonpanel.functions.names import FOUR_DIGITS, file_year, normalised_name, quoted
from carbonpanel.functions.numbers import to_number, parse_bounded_int
from carbonpanel.operators.bounded import MAX_FILES, collect_at_most, collect_if_small
from carbonpanel.operators.clean import with_column_evaluated_once
from carbonpanel.operators.skew import skew_join
from carbonpanel.operators.years import MAX_YEARS, Years, normalise_years
from carbonpanel.sources.tables import read_for_parsing, read_table
from carbonpanel.vocabulary import EMISSIONS, KEYS, MEASURES

# Source file metadata columns. Normalised column names never contain spaces, so no measure can collide with these.
FILE_PATH = "file path"
FILE_YEAR = "file year"

_PROBLEM_SQL = """
    CASE WHEN file_year IS NULL THEN 'no_year'
         WHEN columns IS NULL THEN 'no_header'
         WHEN NOT array_contains(columns, 'country') THEN 'no_country'
         WHEN array_contains(columns, '') OR size(array_distinct(columns)) < size(columns) THEN 'bad_names'
         WHEN size(missing_measures) > 0 THEN 'missing_measures'
    END"""


def add_upload_metadata(
    uploads: DataFrame, year_pattern: str = FOUR_DIGITS
) -> DataFrame:
    """Add metadata derived from each upload's path and header.

    ``headings`` are the raw header cells and ``columns`` their normalised names. ``is_current`` marks
    the latest upload for each path. ``problem`` is the first failed validation check;
    a file that only lacks some emission measures is still ``readable``.
    """
    header = col("header")
    missing_measures_sql = f"IF(source = '{EMISSIONS}', array_except(array{sql_list(MEASURES)}, columns), array())"
    return (
        uploads.select(
            "*",
            file_year(col("path"), year_pattern).alias("file_year"),
            (
                F.max("upload_id").over(Window.partitionBy("path")) == col("upload_id")
            ).alias("is_current"),
            when(trim(header) != "", split_cells(header)).alias("headings"),
        )
        .withColumn("columns", transform("headings", normalised_name))
        .selectExpr(
            "*",
            f"{missing_measures_sql} AS missing_measures",
            f"{_PROBLEM_SQL} AS problem",
            "problem IS NULL OR problem = 'missing_measures' AS readable",
        )
    )


def column_index(name: Column | str) -> Column:
    """Return a column's zero-based index for a catalogue row, or -1 if the file lacks it."""
    return (array_position("columns", name) - 1).cast("int")


@dataclass(frozen=True)
class CsvFiles:
    """A selection of CSV files.

    ``catalogue`` is the result of :func:`add_upload_metadata`. ``lines`` has ``upload_id`` and either
    the raw ``line`` or its ``cells``. ``small`` indicates that the catalogue is small enough to
    broadcast, and ``chosen_years`` records the most recently applied year filter.
    """

    catalogue: DataFrame
    lines: DataFrame
    small: bool
    chosen_years: Years = None

    @classmethod
    def of(cls, uploads: DataFrame, lines: DataFrame) -> "CsvFiles":
        """Create a selection from all uploads, including superseded ones."""
        return cls.catalogued(add_upload_metadata(uploads), lines)

    @classmethod
    def catalogued(cls, catalogue: DataFrame, lines: DataFrame) -> "CsvFiles":
        """Create a selection from a catalogue, materialising the catalogue if it is small."""
        local_catalogue = collect_if_small(catalogue)
        return (
            cls(catalogue, lines, False)
            if local_catalogue is None
            else cls(local_catalogue, lines, True)
        )

    @property
    def spark(self) -> SparkSession:
        return self.catalogue.sparkSession

    def where(self, condition: Column | str) -> "CsvFiles":
        """Select the files whose catalogue row matches a condition."""
        return replace(self, catalogue=self.catalogue.where(condition))

    def with_details(self, **metadata_columns: Column) -> "CsvFiles":
        """Return the same files with additional catalogue columns."""
        return self.catalogued(self.catalogue.withColumns(metadata_columns), self.lines)

    def of_source(self, source: str) -> "CsvFiles":
        """Select the files from one source."""
        return self.where(col("source") == source)

    def of_years(self, years: Years) -> "CsvFiles":
        """Filter by file year, keeping files without a year because every run must report them as rejected."""
        if years is None:
            return self
        filtered = self.where(
            f"file_year IS NULL OR file_year IN {sql_list(normalise_years(years))}"
        )
        return replace(filtered, chosen_years=years)

    def current(self) -> "CsvFiles":
        """Select the latest upload for each path, whether or not it is valid."""
        return self.where("is_current")

    def readable(self) -> "CsvFiles":
        """Select the files with a year, a country column and unique, non-empty column names."""
        return self.where("readable")

    def accepted(self) -> "CsvFiles":
        """Select the readable files, excluding emission files with missing measures."""
        return self.where("problem IS NULL")

    def unreadable(self) -> "CsvFiles":
        """Select the files that no job can read."""
        return self.where("NOT readable")

    def refused(self) -> "CsvFiles":
        """Select the files that failed validation."""
        return self.where("problem IS NOT NULL")

    def problems(self) -> DataFrame:
        """Return each file's validation error and missing measures."""
        return self.catalogue.select(
            "upload_id", "source", "path", "file_year", "problem", "missing_measures"
        )

    def years(self) -> list[int]:
        """Return the distinct file years in ascending order."""
        return sorted(set(self._values("file_year")))

    def measure_columns(self) -> list[str]:
        """Return the non-key column names across all files, in code point order."""
        return sorted(
            {name for columns in self._values("columns") for name in columns}
            - set(KEYS)
        )

    def data_lines(self, *metadata_columns: Column | str) -> DataFrame:
        """Return the non-blank lines joined to the given catalogue columns."""
        file_metadata = self.catalogue.select("upload_id", *metadata_columns)
        lines = (
            self.lines.where("trim(line) != ''")
            if "line" in self.lines.columns
            else self.lines
        )
        if not self.small:
            return skew_join(lines, file_metadata, ["upload_id"])
        # Filter on upload ids so that predicate pushdown can skip the row groups of other uploads.
        return lines.where(f"upload_id IN {sql_list(self._values('upload_id'))}").join(
            broadcast(file_metadata), "upload_id"
        )

    def data_rows(self, *metadata_columns: Column | str) -> DataFrame:
        """Return :meth:`data_lines` with each line split into ``cells``."""
        lines = self.data_lines(*metadata_columns)
        return (
            lines
            if "cells" in lines.columns
            else with_column_evaluated_once(lines, "cells", split_cells(col("line")))
        )

    def typed_rows(
        self,
        measures: Sequence[str],
        *,
        trust_year_column: bool = False,
        blank: float | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Parse each data row into ``FILE_PATH``, ``FILE_YEAR``, ``country``, ``year`` and a double per measure.

        ``year`` defaults to the file year. With ``trust_year_column``, files with a year column use its value
        instead, or null if it is not a valid year. Non-numeric measure values become ``blank``, and measures
        missing from the file are null. ``carry`` lists columns to pass through from the lines.
        """
        lines = self.data_lines(
            col("path").alias(FILE_PATH),
            col("file_year").alias(FILE_YEAR),
            column_index("country").alias("country_at"),
            column_index("year").alias("year_at"),
            transform(lit(list(measures)).cast("array<string>"), column_index).alias(
                "measures_at"
            ),
        )
        measure_exprs = (
            f"get(amounts, {index}) AS {quoted(name)}"
            for index, name in enumerate(measures)
        )
        parsed_row = _parse_row("cells" in lines.columns, trust_year_column, blank)
        rows = lines.select(FILE_PATH, FILE_YEAR, *carry, parsed_row)
        return rows.selectExpr("* EXCEPT (amounts)", *measure_exprs)

    def _values(self, column: str) -> list:
        values = self.catalogue.select(column).dropna()
        rows = collect_at_most(
            values if self.small else values.distinct(),
            MAX_FILES,
            f"values of {column}",
        )
        return [row[0] for row in rows]


def read_uploads(
    spark: SparkSession, data_dir: str, for_parsing: bool = True
) -> CsvFiles:
    """Read the ``csv_uploads`` and ``csv_lines`` tables. With ``for_parsing``, distribute lines evenly across tasks."""
    lines = (read_for_parsing if for_parsing else read_table)(
        spark, data_dir, "csv_lines"
    )
    return CsvFiles.of(read_table(spark, data_dir, "csv_uploads"), lines)


@cache
def _parse_row(is_split: bool, trust_year_column: bool, blank: float | None) -> Column:
    """Build an expression that parses a line's ``country``, ``year`` and ``amounts`` using its file's column indices.

    A single ``transform`` parses all measures. For wide files, one expression per measure would generate a method
    that exceeds the JVM's method size limit.
    """

    def parse_cells(cells: Column) -> Column:
        def parse_measure(index: Column) -> Column:
            number = to_number(get(cells, index))
            return (
                number
                if blank is None
                else when(index >= 0, coalesce(number, lit(blank)))
            )

        year = col(FILE_YEAR)
        if trust_year_column:
            row_year = parse_bounded_int(get(cells, "year_at"), 0, MAX_YEARS - 1)
            year = when(col("year_at") < 0, year).otherwise(row_year)
        amounts = transform("measures_at", parse_measure)
        return struct(
            cell_at(cells, "country_at").alias("country"),
            year.alias("year"),
            amounts.alias("amounts"),
        )

    return inline(
        transform(
            array(col("cells") if is_split else split_cells(col("line"))), parse_cells
        )
    )
