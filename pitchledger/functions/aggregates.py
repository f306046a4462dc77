"""Aggregate expressions that default to zero for empty or all-null groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier
from pitchledger.functions.numbers import MATCH_MINUTES, div_mod, flag


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns: ``agg(*named_columns(goals="sum(goals)"))``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def total(expr: str) -> str:
    """Return the sum of the non-null values, or 0 if there are none."""
    return f"coalesce(sum({expr}), 0)"


def sum_exceeds(expr: str, threshold: int) -> str:
    """Return 1 if the group's sum is strictly greater than the threshold, otherwise 0."""
    return flag(f"{total(expr)} > {threshold}")


def any_at_least(expr: str, threshold: int) -> str:
    """Return 1 if any value in the group is at least the threshold, otherwise 0."""
    return flag(f"max({expr}) >= {threshold}")


def sum_in_units(expr: str, unit: int = MATCH_MINUTES) -> str:
    """Return the group's sum floor-divided by ``unit``."""
    return div_mod(total(expr), unit)[0]
