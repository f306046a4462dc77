"""Parse CSV lines into records, mapping fields to columns by name using each file's header."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.csv_syntax import split_fields, unescape_quotes
from pitchledger.functions.fields import is_unreadable
from pitchledger.functions.literals import literal, literal_list
from pitchledger.operators.skew import skew_aware_join
from pitchledger.schema import TABLES, Table
from pitchledger.workspace import materialize

_FILE = ["folder", "file_name"]
_IS_RECORD = "kind = 'record'"


@dataclass(frozen=True)
class CsvScan:
    """Parsed CSV files: ``headers`` has one row per file, ``lines`` one row per non-header line.

    A line's ``kind`` is 'empty' if it has no characters; 'broken' if it or its header is
    malformed, or if it has more fields than its header; and otherwise 'record'.
    """

    tables: Sequence[Table]
    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame, tables: Sequence[Table] = TABLES) -> CsvScan:
        """Parse (line_id, folder, file_name, line_text) rows, ignoring files not in ``tables``."""
        filtered_df = lines_df.filter(
            f"file_name IN ({literal_list(t.file_name for t in tables)})"
        )
        headers_df = materialize(
            _read_headers(filtered_df, tables).hint("rebalance"), "csv-headers"
        )
        return cls(tables, headers_df, _parse_lines(filtered_df, headers_df, tables))

    def materialized(self) -> CsvScan:
        """Return a copy with ``lines`` materialized, so repeated reads do not parse them again."""
        return replace(self, lines=materialize(self.lines, "csv-lines", ["file_name"]))

    def records(self, table: Table) -> DataFrame:
        """Return the table's records as feed lines, with ``folder`` and ``line_id``."""
        records_df = self.lines.filter(
            f"file_name = {literal(table.file_name)} AND {_IS_RECORD}"
        )
        field_exprs = (
            f"{unescape_quotes(f'field_{index}')} AS {field.feed_name}"
            for index, field in enumerate(table.fields)
        )
        return records_df.selectExpr("folder", "line_id", *field_exprs)

    def broken_lines(self) -> DataFrame:
        malformed_df = self.lines.filter("kind = 'broken'")
        return malformed_df.selectExpr("line_id", *_FILE, "broken_text AS line_text")

    def file_check(self) -> DataFrame:
        """Report each file's missing and extra columns, line counts and parse error count."""
        count_exprs = {
            "records": f"count_if({_IS_RECORD})",
            "empty_lines": "count_if(kind = 'empty')",
            "broken_lines": "count_if(kind = 'broken')",
            "short_records": "count_if(is_short)",
            "unreadable_fields": "sum(faults)",
        }
        errors_expr = f"if({_IS_RECORD}, {_count_unreadable(self.tables)}, 0) AS faults"
        counts_df = (
            self.lines.selectExpr("*", errors_expr)
            .groupBy(*_FILE)
            .agg(*named_columns(**count_exprs))
        )
        return self.headers.join(counts_df, _FILE, "left").selectExpr(
            *_FILE,
            "array_join(array_except(expected, names), ',') AS missing_columns",
            "size(names) - size(array_intersect(expected, names)) AS extra_columns",
            *(f"nvl({name}, 0) AS {name}" for name in count_exprs),
        )


def _read_headers(lines_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse each file's header into ``names`` and each expected column's index (-1 if missing)."""
    header_ids_df = materialize(
        lines_df.groupBy(*_FILE).agg(*named_columns(line_id="min(line_id)")),
        "csv-firsts",
    )
    headers_df = lines_df.join(
        header_ids_df, header_ids_df.columns, "left_semi"
    ).selectExpr(
        *_FILE,
        "line_id AS header_id",
        f"coalesce({split_fields('line_text')}, array()) AS names",
        f"{_by_file_name(tables, lambda table: f'array({literal_list(table.headers)})')} AS expected",
    )
    return headers_df.selectExpr(
        "*",
        "size(names) AS width",
        "transform(expected, name -> int(array_position(names, name)) - 1) AS positions",
    )


def _parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Classify each line and extract its fields in schema order as field_0, field_1, ..."""
    layouts_df = headers_df.select(*_FILE, "header_id", "width", "positions")
    body_df = skew_aware_join(lines_df, layouts_df, _FILE, spread_by="line_id").filter(
        "line_id > header_id"
    )
    # explode() blocks predicate pushdown, which would split each line again in downstream filters.
    split_df = body_df.selectExpr(
        "*", f"explode(array({split_fields('line_text')})) AS fields"
    )
    classified_df = split_df.selectExpr(
        "*",
        """CASE WHEN line_text = '' THEN 'empty'
                WHEN array_size(fields) <= width THEN 'record'
                ELSE 'broken' END AS kind""",
    )
    return classified_df.selectExpr(
        *_FILE,
        "line_id",
        "kind",
        f"{_IS_RECORD} AND array_size(fields) < width AS is_short",
        "if(kind = 'broken', line_text, NULL) AS broken_text",
        *(
            f"get(fields, get(positions, {index})) AS field_{index}"
            for index in _field_indices(tables)
        ),
    )


def _count_unreadable(tables: Sequence[Table]) -> str:
    """Build a SQL expression that counts a record's unparseable fields.

    It loops over an array because separate per-field checks generate too much code to JIT-compile.
    """
    types = sorted({field.type for table in tables for field in table.fields})
    checks = " ".join(
        f"WHEN '{dtype}' THEN {is_unreadable('text', dtype)}" for dtype in types
    )
    field_columns = ", ".join(f"field_{index}" for index in _field_indices(tables))
    field_types = _by_file_name(
        tables, lambda t: f"array({literal_list(f.type for f in t.fields)})"
    )
    error_flags = f"zip_with(array({field_columns}), {field_types}, (text, type) -> CASE type {checks} END)"
    return f"size(filter({error_flags}, is_fault -> is_fault))"


def _field_indices(tables: Sequence[Table]) -> range:
    return range(max(len(table.fields) for table in tables))


def _by_file_name(tables: Sequence[Table], build_expr: Callable[[Table], str]) -> str:
    branches = " ".join(
        f"WHEN {literal(t.file_name)} THEN {build_expr(t)}" for t in tables
    )
    return f"CASE file_name {branches} END"
