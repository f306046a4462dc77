"""Pure-Python reference parser that reads each delivered CSV file sequentially from the start."""

from __future__ import annotations

import re

from pitchledger.schema import Table
from tests.support.model import parse_value

_FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
_RECORD = re.compile(rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\Z)")
_ANY_LINE = re.compile(r"([^\n]*?)(?:\r?\n|\Z)")


def split_lines(content: str) -> list[str]:
    content = content.removeprefix("\ufeff")
    offset = 0
    lines = []
    while offset < len(content):
        match = _RECORD.match(content, offset) or _ANY_LINE.match(content, offset)
        lines.append(match[1])
        offset = match.end()
    return lines


def split_line(line: str) -> list[str] | None:
    if not _RECORD.fullmatch(line):
        return None
    fields = re.findall(f"({_FIELD}),", f"{line},")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    ]


def parse_typed_records(content: str, table: Table) -> list[tuple]:
    header, *lines = split_lines(content) or [""]
    columns, records = split_line(header) or [], []
    for fields in filter(None, map(split_line, filter(None, lines))):
        if len(fields) <= len(columns):
            padded = [*fields, *[None] * len(columns)]
            raw_values = (
                padded[columns.index(h)] if h in columns else None
                for h in table.headers
            )
            records.append(
                tuple(
                    parse_value(raw, f.type) for raw, f in zip(raw_values, table.fields)
                )
            )
    return records
