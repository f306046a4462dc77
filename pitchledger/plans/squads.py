"""Squad size and market value aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.schema import MONEY_TOTAL


def value_subtotals(players: DataFrame, teams: DataFrame, as_of: date) -> DataFrame:
    """Roll up player count, market value and expiring contracts by team, by country and overall.

    A contract counts as expiring if it ends within a year of ``as_of``.
    """
    as_of_sql = literal(as_of)
    squads = (
        players.groupBy("team_id")
        .agg(
            *named_columns(
                player_count="count(*)",
                total_value="sum(market_value)",
                expiring=f"count_if(contract_until BETWEEN {as_of_sql} AND add_months({as_of_sql}, 12) - 1)",
            )
        )
        .join(teams.select("team_id", "country"), "team_id")
    )
    rollup_rows = squads.selectExpr(
        """stack(3,
            'team', country, team_id,
            'country', country, NULL,
            'all', NULL, NULL) AS (level, country, team_id)""",
        "player_count",
        "total_value",
        "expiring",
    )
    # ROLLUP would omit the grand total row when there are no players.
    grand_total_row = players.sparkSession.sql("SELECT 'all' AS level")
    return (
        union_all([rollup_rows, grand_total_row])
        .groupBy("level", "country", "team_id")
        .agg(
            *named_columns(
                player_count=total("player_count"),
                total_value=f"CAST({total('total_value')} AS {MONEY_TOTAL})",
                expiring=total("expiring"),
            )
        )
    )
