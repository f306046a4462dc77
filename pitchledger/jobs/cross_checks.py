"""DuckDB reference queries for job results, written independently of the Spark plans.

``sql/<job>.sql`` computes a job's expected result from views named after a data folder's tables.
Within a query, ``$name`` inlines ``sql/name.sql`` or ``sql/parts/name.sql`` in parentheses, and
``$name(a, b)`` inlines it with ``$1`` and ``$2`` replaced by ``a`` and ``b``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__).joinpath("sql")
_INCLUDE = re.compile(r"\$([a-z_]+)(?:\(([^()]*)\))?")


def cross_check_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def cross_check_sql(name: str, arguments: str | None = None) -> str:
    """Return a job's reference query with all includes expanded."""
    file = _SQL_FOLDER.joinpath(f"{name}.sql")
    if not file.is_file():
        file = _SQL_FOLDER.joinpath("parts").joinpath(f"{name}.sql")
    sql = file.read_text(encoding="utf-8")
    for position, argument in enumerate(
        arguments.split(", ") if arguments else [], start=1
    ):
        sql = sql.replace(f"${position}", argument)
    stripped_sql = re.sub(r"^--.*\n", "", sql, flags=re.MULTILINE)
    return _INCLUDE.sub(
        lambda match: f"({cross_check_sql(*match.groups())})", stripped_sql
    )
