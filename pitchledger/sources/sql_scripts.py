"""Run SQL scripts statement by statement and save their results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.literals import identifier
from pitchledger.sources.store import TableStore

_COMMENT_MARK = re.compile(r"/\*|\*/|\Z")
# Matches quoted text, a line comment, a block comment opener, or any non-whitespace character.
_TOKEN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\r\n]*|/\*|\S""",
    re.DOTALL,
)


@dataclass(frozen=True)
class SavedResult:
    """The ``table`` that stores a statement's result, with the original names in ``columns``."""

    statement_no: int
    table: str
    columns: Sequence[str]


def split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside comments and quotes, skipping empty statements."""
    start, offset, has_code = 0, 0, False
    while token := _TOKEN.search(script, offset):
        offset = token.end()
        if token[0] == "/*":
            offset = _end_of_comment(script, token.start())
        elif token[0] == ";":
            if has_code:
                yield script[start : token.start()].strip()
            start, has_code = offset, False
        elif not token[0].startswith("--"):
            has_code = True
    if has_code:
        yield script[start:].strip()


def run_scripts(
    session: SparkSession, scripts: Mapping[str, str], result_store: TableStore
) -> list[SavedResult]:
    """Run named scripts in order and save all their results in one commit.

    Each result table is named after its script, sanitized with underscores and suffixed with the
    statement number if the script has several. Statements that return no columns save nothing.
    """
    saved: list[SavedResult] = []
    with result_store.transaction() as txn:
        for name, script in scripts.items():
            statements = list(split_statements(script.removeprefix("\ufeff")))
            base_name = re.sub(r"\W+|^(?=\d)", "_", name)
            for statement_no, statement in enumerate(statements, start=1):
                result_df = session.sql(statement)
                if result_df.columns:
                    candidate = (
                        f"{base_name}_{statement_no}" if statements[1:] else base_name
                    )
                    table = _make_names_unique(
                        [*(result.table for result in saved), candidate]
                    )[-1]
                    txn.replace(table, _make_parquet_compatible(result_df)).result()
                    saved.append(SavedResult(statement_no, table, result_df.columns))
    return saved


def _end_of_comment(script: str, start: int) -> int:
    """Return the end offset of the block comment at ``start``, allowing for nested comments."""
    depth = 0
    for delimiter in _COMMENT_MARK.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth and delimiter[0]:
            return delimiter.end()
    raise ValueError("The script ends inside a comment")


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast void columns to string, as Parquet supports neither."""
    renamed = df.toDF(*_make_names_unique(df.columns))
    void_cols = [col for col, dtype in renamed.dtypes if dtype == "void"]
    return renamed.withColumns(
        {col: renamed[identifier(col)].cast("string") for col in void_cols}
    )


def _make_names_unique(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names with _2, _3 and so on, comparing case-insensitively."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_name = next(c for c in candidates if c.lower() not in used_names)
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
