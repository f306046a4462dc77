"""Change history of player records across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import literal
from pitchledger.operators.timeline import row_transitions, row_versions
from pitchledger.schema import PLAYERS

_CHANGES = {
    "filled": "previous.{0} IS NULL AND {0} IS NOT NULL",
    "cleared": "previous.{0} IS NOT NULL AND {0} IS NULL",
    "altered": "previous.{0} != {0}",
}


def player_versions(players: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Return every version of each player with its validity interval in delivery ids (SCD Type 2)."""
    return row_versions(players, feed_lines, PLAYERS.key, ["line_id"])


def field_changes(
    players: DataFrame, feed_lines: DataFrame, markers: DataFrame
) -> DataFrame:
    """Count the player values filled, cleared or altered, per delivery and column."""
    columns = PLAYERS.columns[1:]
    count_exprs = {
        f"{column}_{change}": f"count_if({condition.format(column)})"
        for column in columns
        for change, condition in _CHANGES.items()
    }
    counts = (
        row_transitions(players, feed_lines, PLAYERS.key, ["line_id"])
        .filter("previous IS NOT NULL")
        .withColumnRenamed("valid_from", "delivery_id")
        .groupBy("delivery_id")
        .agg(*named_columns(**count_exprs))
    )
    stack_args = ", ".join(
        ", ".join(
            [literal(column), *(f"nvl({column}_{change}, 0)" for change in _CHANGES)]
        )
        for column in columns
    )
    all_deliveries = (
        markers.select("delivery_id").distinct().join(counts, "delivery_id", "left")
    )
    return all_deliveries.selectExpr(
        "delivery_id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, {', '.join(_CHANGES)})",
    )
