"""Data quality checks and repairs for the current state of the league tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.operators.quality import (
    Rule,
    find_broadcastable_orphan_keys,
    mark_orphans,
    oversized_groups,
    repair_values,
    rule_violations,
)
from pitchledger.operators.skew import HotKeys, skew_aware_join
from pitchledger.plans.rules import (
    CARD_REPAIRS,
    CARD_RULES,
    ORPHAN_REASON,
    SQUAD_LIMIT,
    SQUAD_REASON,
)
from pitchledger.schema import PLAYER_CHILDREN, PLAYERS, STATS, TRANSFERS, Table

_ORPHAN_RULE = Rule("is_orphan", ORPHAN_REASON)

# These rules require an ``is_orphan`` column. Orphans are reported only under the orphan rule.
ROW_RULES = {
    TRANSFERS: (_ORPHAN_RULE,),
    STATS: (
        _ORPHAN_RULE,
        *(
            Rule(f"NOT is_orphan AND ({rule.broken_if})", rule.reason)
            for rule in CARD_RULES
        ),
    ),
}


def filter_known_players(
    rows: DataFrame, players: DataFrame, table: Table, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Keep the stats or transfers whose player exists in ``players``.

    If ``hot_keys`` is not given, look for orphan keys first, which usually avoids a shuffle.
    """
    player_ids = players.select("player_id")
    orphan_keys = (
        find_broadcastable_orphan_keys(rows, player_ids, "player_id")
        if hot_keys is None
        else None
    )
    if orphan_keys is None:
        valid_rows = skew_aware_join(
            rows,
            player_ids,
            "player_id",
            "left_semi",
            spread_by=table.key,
            hot=hot_keys,
        )
    else:
        valid_rows = rows.filter("player_id IS NOT NULL").join(
            orphan_keys, "player_id", "left_anti"
        )
    return valid_rows.selectExpr(*rows.columns)


def repair_cards(stats: DataFrame) -> DataFrame:
    """Cap red cards at 1 and yellow cards at 2, then assign a red card for two yellows."""
    return repair_values(stats, CARD_REPAIRS)


def row_errors(rows: DataFrame, players: DataFrame, table: Table) -> DataFrame:
    """Return one row per violation in stats or transfers, with the reason and original values."""
    flagged = mark_orphans(rows, players, "player_id", spread_by=table.key)
    return rule_violations(flagged, ROW_RULES[table]).drop("is_orphan")


def oversized_teams(
    teams: DataFrame, players: DataFrame, limit: int = SQUAD_LIMIT
) -> DataFrame:
    """Return teams with more than ``limit`` players, along with the error reason."""
    return oversized_groups(
        teams, players, ["team_id"], limit, SQUAD_REASON.format(limit=limit)
    )


def cleaning_log(errors: Mapping[Table, DataFrame], *leading_columns: str) -> DataFrame:
    """Union the error DataFrames into one log of row key, table name and reason."""
    return union_all(
        rows.selectExpr(
            *leading_columns,
            f"{table.key} AS row_id",
            f"{literal(table.label)} AS table_name",
            "reason",
        )
        for table, rows in errors.items()
    )


def row_counts(
    stored: Mapping[Table, DataFrame], cleaned: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's rows before and after cleaning."""
    return union_all(
        rows.selectExpr("false AS is_cleaned")
        .union(cleaned[table.cleaned_name].selectExpr("true"))
        .selectExpr(
            f"{literal(table.label)} AS table_name",
            "count_if(NOT is_cleaned) AS old_count",
            "count_if(is_cleaned) AS new_count",
        )
        for table, rows in stored.items()
    )


def apply_repairs(rows: DataFrame, table: Table) -> DataFrame:
    """Apply repairs to a raw table that has no orphans. Only stats need repairs."""
    return repair_cards(rows) if table is STATS else rows


def cleaned_table(read: Callable[[Table], DataFrame], table: Table) -> DataFrame:
    """Read a stored table, drop orphans and repair card counts."""
    rows = read(table)
    if table in PLAYER_CHILDREN:
        rows = filter_known_players(rows, read(PLAYERS), table)
    return apply_repairs(rows, table)


def cleaned_tables(stored: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    """Clean each stored table and return the results keyed by cleaned table name."""
    return {table.cleaned_name: cleaned_table(stored.get, table) for table in stored}
