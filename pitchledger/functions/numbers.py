"""Expressions for 0/1 flags, integer division and exact ratios."""

from __future__ import annotations

MATCH_MINUTES = 90


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def div_mod(dividend: str, divisor: int = MATCH_MINUTES) -> tuple[str, str]:
    """Return the floor quotient and the non-negative remainder, using integer arithmetic."""
    remainder = f"pmod({dividend}, {divisor})"
    return f"((({dividend}) - {remainder}) div {divisor})", remainder


def format_playing_time(minutes: str) -> str:
    """Playing time in words: 300 minutes are '3 match 30 mins'."""
    matches, remainder = div_mod(minutes)
    return f"concat(string({matches}), ' match ', string({remainder}), ' mins')"


def rounded_ratio(numerator: str, denominator: str, scale: int, factor: int = 1) -> str:
    """Return ``factor * numerator / denominator`` for integers, or null if the denominator is 0.

    Uses decimal division, so ties are represented exactly and round away from zero.
    """
    scaled = f"CAST({numerator} AS decimal(19,0)) * {factor}"
    return f"double(round(try_divide({scaled}, {denominator}), {scale}))"
