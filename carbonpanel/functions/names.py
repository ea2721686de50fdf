"""Helpers for column names and file names."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    right,
    sha2,
    substring_index,
    translate,
    when,
)

# Year patterns in file names: four digits for delivered files, any integer for files staged for a requested year.
FOUR_DIGITS = "[0-9]{4}"
ANY_INTEGER = "-?[0-9]+"

# Stays within the file system's 255-character limit even if every character is escaped to three.
_MAX_FILE_NAME_LENGTH = 80


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, treating special characters literally."""
    return col(quoted(name))


def normalise_name(name: str) -> str:
    """Normalise a column header: trim it, lowercase it, and replace each space and dot with ``_``."""
    return re.sub("[ .]", "_", name.strip().lower())


def normalised_name(heading: Column) -> Column:
    """Normalise a column of header names using the same rules as :func:`normalise_name`."""
    name = regexp_replace(regexp_replace(heading, r"(?U)\A\s+|\s+\z", ""), "[ .]", "_")
    # ASCII fast path: the first call to `lower` in a JVM spends seconds loading Unicode tables.
    is_ascii = octet_length(name) == length(name)
    return when(is_ascii, translate(name, ascii_uppercase, ascii_lowercase)).otherwise(
        lower(name)
    )


def file_year(path: Column, year_pattern: str = FOUR_DIGITS) -> Column:
    """The year that ends a file's name, as in ``raw/emissions_2020.csv.gz``; null if there is none."""
    stem = substring_index(substring_index(path, "/", -1), ".", 1)
    suffix = substring_index(stem, "_", -1)
    return when(suffix.rlike(rf"\A{year_pattern}\z"), suffix.try_cast("int"))


def safe_file_name(path: Column) -> Column:
    """Return a portable file name: ``path`` if it is short printable ASCII, else its hash plus a sanitised suffix."""
    suffix = right(
        regexp_replace(path, "[^A-Za-z0-9._-]", "_"), lit(_MAX_FILE_NAME_LENGTH)
    )
    is_safe = path.rlike(rf"\A[ -~]{{1,{_MAX_FILE_NAME_LENGTH}}}\z")
    return when(is_safe, path).otherwise(concat_ws("_", sha2(path, 256), suffix))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)
