"""Reference DuckDB SQL for the queries, used to cross-check the Spark jobs against a second engine.

A query's SQL is in ``sql/<query name>.sql`` in the query's package. It reads the source tables as views with
the same names, and ``{{name}}`` includes the common table expressions in ``playmart/sql/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_crosscheck_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_includes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        return expand_includes(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8").strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, sql)
