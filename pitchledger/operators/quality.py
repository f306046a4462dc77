"""Data-quality checks and repairs: referential integrity, group sizes and row-level rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, literal
from pitchledger.operators.skew import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    fits_broadcast,
    skew_aware_join,
)
from pitchledger.operators.sparse import MAX_BROADCAST_ROWS


@dataclass(frozen=True)
class Rule:
    """A row-level rule, violated when the SQL condition ``broken_if`` is true. Null passes."""

    broken_if: str
    reason: str


@dataclass(frozen=True)
class Repair:
    """Set ``column`` to the SQL expression ``value`` in rows matching the ``where`` condition."""

    column: str
    value: str
    where: str


def mark_orphans(
    child: DataFrame, parent: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Add an ``is_orphan`` flag, true when the row's ``key`` is null or missing from ``parent``.

    ``key`` must be unique in ``parent``.
    """
    parent_keys_df = parent.selectExpr(identifier(key), "true AS _known")
    joined_df = skew_aware_join(child, parent_keys_df, key, "left", spread_by=spread_by)
    return joined_df.selectExpr(
        *map(identifier, child.columns), "_known IS NULL AS is_orphan"
    )


def find_broadcastable_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame | None:
    """Return the non-null orphan keys of ``child``, to broadcast instead of ``parent``.

    Only distinct keys are shuffled, which avoids shuffling the child rows. Returns None if the
    parent keys can be broadcast directly, or if there are too many orphan keys to broadcast.
    """
    parent_keys_df = parent.select(key)
    if fits_broadcast(parent_keys_df):
        return None

    def find_orphan_keys(keys: DataFrame) -> DataFrame:
        return keys.distinct().join(parent_keys_df, key, "left_anti")

    # A key is at least as likely to be sampled as a row, so this tends to overestimate.
    child_keys_df = child.select(key).dropna()
    estimated_count = (
        find_orphan_keys(child_keys_df.sample(SAMPLE_FRACTION, SAMPLE_SEED)).count()
        / SAMPLE_FRACTION
    )
    return (
        F.broadcast(find_orphan_keys(child_keys_df))
        if estimated_count <= MAX_BROADCAST_ROWS
        else None
    )


def quarantine_orphans(
    child: DataFrame, parent: DataFrame, key: str, reason: str, *, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows with a matching parent and orphan rows tagged with ``reason``."""
    flagged_df = mark_orphans(child, parent, key, spread_by=spread_by)
    valid_df = flagged_df.filter("NOT is_orphan").drop("is_orphan")
    orphans_df = (
        flagged_df.filter("is_orphan")
        .drop("is_orphan")
        .withColumn("reason", F.lit(reason))
    )
    return valid_df, orphans_df


def group_count_above(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the non-null keys with more than ``limit`` rows, and their ``row_count``."""
    counts_df = rows.groupBy(*keys).agg(F.expr("count(*) AS row_count"))
    not_null_condition = " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)
    return counts_df.filter(f"{not_null_condition} AND row_count > {limit:d}")


def oversized_groups(
    parent: DataFrame, child: DataFrame, keys: Sequence[str], limit: int, reason: str
) -> DataFrame:
    """Return the parent rows with more than ``limit`` child rows, tagged with ``reason``."""
    oversized_df = parent.join(
        group_count_above(child, keys, limit), list(keys), "left_semi"
    )
    return oversized_df.selectExpr(
        *map(identifier, parent.columns), f"{literal(reason)} AS reason"
    )


def any_violation_condition(rules: Sequence[Rule]) -> str:
    return " OR ".join(f"({rule.broken_if})" for rule in rules)


def rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, with that rule's ``reason``, in a single scan."""
    reason_exprs = ", ".join(
        f"if({rule.broken_if}, {literal(rule.reason)}, NULL)" for rule in rules
    )
    invalid_df = rows.filter(any_violation_condition(rules))
    exploded_df = invalid_df.selectExpr(
        "*", f"explode(array({reason_exprs})) AS reason"
    )
    return exploded_df.filter("reason IS NOT NULL")


def repair_values(rows: DataFrame, repairs: Sequence[Repair]) -> DataFrame:
    """Apply the repairs in order, each to the output of the previous one."""
    for repair in repairs:
        repair_expr = f"if({repair.where}, {repair.value}, {identifier(repair.column)})"
        rows = rows.withColumn(repair.column, F.expr(repair_expr))
    return rows
