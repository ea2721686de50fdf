"""Column expressions for parsing CSV lines into cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Matches one cell and its trailing comma. Possessive quantifiers prevent a stack overflow on long cells.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted, untrimmed cells.

    ``from_csv`` requires a fixed schema and cannot distinguish missing cells from empty ones.
    """
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def cell_at(cells: Column | str, index: Column | str) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or the index is out of bounds."""
    return nullif(get(cells, index), lit(""))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
