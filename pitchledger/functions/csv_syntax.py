"""Regular expressions for strict CSV parsing.

A field is either unquoted, with no comma, quote or line break, or double-quoted with embedded
quotes doubled. Spark's CSV parser tolerates unescaped quotes, so it cannot distinguish a malformed
line from a valid record. All quantifiers here are possessive, so matching runs in linear time and
cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pitchledger.functions.literals import literal

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|[^",\r\n]*+)'

_COMPLETE_RECORD_PATTERN = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_OPENING_LINE_PATTERN = literal(rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')
_CLOSING_LINE_PATTERN = literal(rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z')
_CONTINUATION_LINE_PATTERN = literal(
    rf'\A{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*+"{_QUOTED_CONTENT})?+\z'
)
# Group 2 captures the field without its enclosing quotes.
_FIELD_AND_COMMA_PATTERN = literal(rf'\G("?+)((?<="){_QUOTED_CONTENT}|[^",]*+)\1,')


def is_well_formed(line: str) -> str:
    return f"{line} RLIKE {_COMPLETE_RECORD_PATTERN}"


def split_fields(line: str) -> str:
    """Split a line into fields, leaving embedded quotes escaped. Malformed lines yield null."""
    needs_regex = " OR ".join(f"contains({line}, chr({ord(char)}))" for char in '"\r\n')
    return f"""CASE
        WHEN NOT ({needs_regex}) THEN split({line}, ',')
        WHEN {is_well_formed(line)} THEN regexp_extract_all({line} || ',', {_FIELD_AND_COMMA_PATTERN}, 2)
    END"""


def unescape_quotes(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def opens_quoted_field(line: str) -> str:
    """Check whether the line starts a record and ends inside a quoted field."""
    return f"{line} RLIKE {_OPENING_LINE_PATTERN}"


def stays_in_quoted_field(line: str) -> str:
    """Check whether a line starting inside a quoted field ends inside that field or a later one."""
    return f"{line} RLIKE {_CONTINUATION_LINE_PATTERN}"


def closes_quoted_field(line: str) -> str:
    """Check whether a line starting inside a quoted field closes it and ends the record."""
    return f"{line} RLIKE {_CLOSING_LINE_PATTERN}"
