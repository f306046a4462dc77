"""Helpers that render Python values and column names as Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def literal(value: str | int | date) -> str:
    """Render a value as a SQL literal. Integers become BIGINT."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"{value:d}L"


def literal_list(values: Iterable[str | int | date]) -> str:
    """Render values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct. Structs compare field by field, with null-safe equality."""
    return f"struct({', '.join(map(identifier, columns))})"
