"""Expressions that cast CSV fields to typed values and detect missing or unparseable ones."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pitchledger.functions.literals import literal, literal_list

# Strings treated as null in a column of any type.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Date formats used in the source extracts.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy")

_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def is_missing(text: str) -> str:
    return f"({text} IS NULL OR {text} IN ({literal_list(NULL_TOKENS)}))"


def is_unreadable(text: str, sql_type: str) -> str:
    """Check whether the field has a value that cannot be cast to ``sql_type``."""
    if sql_type == "string":
        return "false"
    return f"({cast_field(text, sql_type)} IS NULL AND NOT {is_missing(text)})"


def cast_field(text: str, sql_type: str) -> str:
    """Cast the field to ``sql_type``, returning null if it is missing or unparseable.

    Numeric casts must be lossless: ``3.0`` is a valid INT, but ``1.5`` is not. A plain cast would
    round such values, and would accept exponents and signs that are never valid in an extract.
    """
    if sql_type == "string":
        return f"CASE WHEN NOT {is_missing(text)} THEN {text} END"
    if sql_type == "date":
        return parse_date(text)
    if sql_type in ("int", "bigint"):
        is_valid = _matches_pattern(text, r"-?[0-9]++(?:\.0++)?")
        integer_part = f"substring_index({text}, '.', 1)"
        return f"CASE WHEN {is_valid} THEN try_cast({integer_part} AS {sql_type}) END"
    if decimal := re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type):
        is_valid = _matches_pattern(
            text, rf"-?[0-9]++(?:\.(?=[0-9])[0-9]{{0,{decimal[1]}}}0*+)?"
        )
        return f"CASE WHEN {is_valid} THEN try_cast({text} AS {sql_type}) END"
    raise ValueError(f"CSV fields cannot be read as {sql_type}")


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse ``text`` as a valid date in years 0001 to 9999, using the first matching format."""
    return (
        f"coalesce({', '.join(_parse_date_with_format(text, fmt) for fmt in formats)})"
    )


def detect_date_format(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Return the first date format that parses ``text``, otherwise 'missing' or 'unreadable'."""
    branches = " ".join(
        f"WHEN {_parse_date_with_format(text, fmt)} IS NOT NULL THEN {literal(fmt)}"
        for fmt in formats
    )
    return (
        f"CASE WHEN {is_missing(text)} THEN 'missing' {branches} ELSE 'unreadable' END"
    )


def _parse_date_with_format(text: str, fmt: str) -> str:
    """Reorder the date parts to ISO format and cast, unaffected by time zone or parser settings."""
    if any(fmt.count(part) != 1 for part in _DATE_PART_PATTERNS):
        raise ValueError(f"A date form needs yyyy, MM and dd once each: {fmt!r}")
    pattern = re.sub(
        "|".join(_DATE_PART_PATTERNS),
        lambda m: _DATE_PART_PATTERNS[m[0]],
        re.escape(fmt),
    )
    parts = (
        f"substr(trim({text}), {fmt.index(part) + 1}, {len(part)})"
        for part in _DATE_PART_PATTERNS
    )
    iso_date = text if fmt == "yyyy-MM-dd" else f"concat_ws('-', {', '.join(parts)})"
    return f"CASE WHEN {_matches_pattern(text, pattern)} THEN try_cast({iso_date} AS date) END"


def _matches_pattern(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A *+{pattern} *+\z")
    return f"{text} RLIKE {anchored_pattern}"
