"""Deduplication, upserts and change detection for keyed tables.

Key comparisons are null-safe, so rows with a null key overwrite one another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, literal, struct_of

UPDATED = "Updated"
DELETED = "Deleted"


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by ``order_by``.

    Spark also applies the row number limit within each task before the shuffle, so a hot key
    sends only one row per task to its reducer.
    """
    order_clause = ", ".join(f"{identifier(name)} DESC NULLS LAST" for name in order_by)
    window = f"PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {order_clause}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS _recency")
    return ranked_df.filter("_recency = 1").drop("_recency")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(right_aliases[key])}" for key in keys
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys, replace matched rows in full, and keep unmatched target rows.

    ``order_by`` names the columns used to deduplicate ``source_df``; omit it if the keys are
    unique. Only the source keys are joined, so a small batch never triggers a shuffle of the
    target table.
    """
    deduplicated_df = (
        deduplicate_keep_last(source_df, keys, order_by) if order_by else source_df
    )
    unmatched_df = null_safe_join(
        target_df, source_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_df.unionByName(deduplicated_df.select(*target_df.columns))


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full-outer-join two versions into ``old`` and ``new`` structs, null where a key is missing.

    Keys must be unique on each side. Only the columns of ``old_df`` are compared.
    """
    row_struct = struct_of(old_df.columns)
    join_condition = " AND ".join(
        f"old.{identifier(key)} <=> new.{identifier(key)}" for key in keys
    )
    return old_df.selectExpr(f"{row_struct} AS old").join(
        new_df.selectExpr(f"{row_struct} AS new"), F.expr(join_condition), "full"
    )


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the old version of each row that exists on both sides and differs in any column."""
    return compare_versions(old_df, new_df, keys).filter("old != new").select("old.*")


def change_history(
    target_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str], timestamp: str
) -> DataFrame:
    """Return the target rows updated or deleted by a full snapshot, with operation and timestamp."""
    changes_df = compare_versions(target_df, snapshot_df, keys).filter(
        "old IS NOT NULL AND NOT old <=> new"
    )
    return changes_df.selectExpr(
        "old.*",
        f"if(new IS NULL, '{DELETED}', '{UPDATED}') AS operation",
        f"{literal(timestamp)} AS Time",
    )


def common_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present in both DataFrames."""
    return left_df.select(*keys).distinct().intersect(right_df.select(*keys).distinct())
