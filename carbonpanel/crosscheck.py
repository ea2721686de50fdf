"""A second, independent statement of each job's result, as SQL for DuckDB over the input tables.

A job's SQL is the file ``sql/<job>.sql`` beside its module. The tests compare the two.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"
_USES_DIRECTIVE = "-- uses: "


def duckdb_sql(job: Callable) -> str | None:
    """The SQL that gives a job's result; None for the estimates and models that SQL cannot state.

    A file's line ``-- uses: uploads`` puts the common table expressions of that source in front of it.
    """
    file = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not file.exists():
        return None
    query = file.read_text(encoding="utf-8")
    return prepend_source_ctes(
        query,
        *(
            line.removeprefix(_USES_DIRECTIVE)
            for line in query.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ),
    )


def prepend_source_ctes(query: str, *sources: str) -> str:
    """``query`` behind the common table expressions of ``responses``, ``uploads`` or ``feeds``."""
    shared = ",\n".join(
        (_SHARED_SQL_DIR / f"{source}.sql").read_text(encoding="utf-8")
        for source in sources
    )
    return f"WITH\n{shared}SELECT * FROM (\n{query})" if sources else query
