"""Format Python values as SQL literals, for expressions that read better in SQL than as method chains."""

from collections.abc import Iterable


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal without loss of precision."""
    return f"({float(value)!r}D)"


def sql_list(values: Iterable[str | int]) -> str:
    """Format strings or integers as a list for ``IN`` or ``array``.

    Empty input produces ``(NULL)``, which matches nothing in an ``IN`` clause.
    """
    literals = (
        sql_string_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return f"({', '.join(literals) or 'NULL'})"
