"""Age, season and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pitchledger.functions.literals import literal
from pitchledger.functions.numbers import flag

SEASON_START_MONTH = 7


def age_years(birthdate: str, as_of: date) -> str:
    """Return the age in completed calendar years on ``as_of``, negative for later birthdates.

    Dates are compared as yyyymmdd integers, because ``months_between`` increments the age a day
    early for someone born on 29 February.
    """
    return (
        f"int(({_date_to_int(literal(as_of))} - {_date_to_int(birthdate)}) div 10000)"
    )


def age_range_flag(
    birthdate: str, as_of: date, lowest: int = 25, highest: int = 30
) -> str:
    """Return 1 if the age in 365-day years is within the inclusive bounds, otherwise 0."""
    return flag(
        f"datediff({literal(as_of)}, {birthdate}) BETWEEN {lowest * 365} AND {highest * 365}"
    )


def season_start_year(date_expr: str) -> str:
    """Return the start year of the season that contains the date."""
    return f"(year({date_expr}) - int(month({date_expr}) < {SEASON_START_MONTH}))"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds.

    ``date_format`` would shift a wall-clock time that falls in a DST gap of the session time zone.
    """
    return f"substring_index(string({timestamp}), '.', 1)"


def _date_to_int(date_expr: str) -> str:
    return f"(year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr}))"
