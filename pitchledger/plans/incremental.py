"""Player totals, updated incrementally from the stats changed by each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.literals import struct_of
from pitchledger.operators.timeline import row_transitions
from pitchledger.schema import STATS
from pitchledger.sources.feeds import LINE_ORDER

# Maps each total's column name to the per-row expression to sum.
TOTALS = {
    "stat_rows": "1",
    "goals": "goals",
    "assists": "assists",
    "minutes": "mins_played",
}
CHANGED_TOTALS_SCHEMA = ", ".join(
    f"{n} bigint" for n in ("delivery_id", "player_id", *TOTALS)
)


def opening_totals(stats: DataFrame) -> DataFrame:
    return _signed_totals(stats.selectExpr("*", "1L AS sign"), ["player_id"])


def stat_changes(stored: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Return inserted and updated stats with their ``delivery_id`` and ``previous`` row.

    ``stored`` only needs to contain the stats whose keys appear in ``typed_lines``.
    """
    transitions = row_transitions(stored, typed_lines, STATS.key, LINE_ORDER)
    return transitions.withColumnRenamed("valid_from", "delivery_id").filter(
        f"delivery_id IS NOT NULL AND NOT previous <=> {struct_of(STATS.columns)}"
    )


def changed_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return running totals after each delivery for the players whose totals it changed.

    Each change adds the new row and retracts the previous one, which may belong to another player.
    """
    additions = changes.selectExpr("delivery_id", *STATS.columns, "1L AS sign")
    retractions = changes.selectExpr("delivery_id", "previous.*", "-1L AS sign")
    deltas = _signed_totals(
        additions.union(retractions), ["delivery_id", "player_id"]
    ).filter(" OR ".join(f"{name} != 0" for name in TOTALS))
    window = "OVER (PARTITION BY player_id ORDER BY delivery_id NULLS FIRST)"
    return (
        deltas.unionByName(totals, allowMissingColumns=True)
        .selectExpr(
            "delivery_id", "player_id", *(f"sum({n}) {window} AS {n}" for n in TOTALS)
        )
        .filter("delivery_id IS NOT NULL")
    )


def _signed_totals(stats: DataFrame, group_keys: list[str]) -> DataFrame:
    sum_exprs = {name: total(f"sign * {value}") for name, value in TOTALS.items()}
    return (
        stats.filter("player_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*named_columns(**sum_exprs))
    )
