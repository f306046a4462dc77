"""Data quality checks on the stored tables, beyond the rules enforced by the refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.literals import literal
from pitchledger.operators.frequent import find_frequent_values
from pitchledger.operators.joins import union_all
from pitchledger.operators.near_duplicates import one_edit_pairs
from pitchledger.operators.skew import skew_aware_join
from pitchledger.plans.cleaning import filter_known_players
from pitchledger.schema import MATCHES, PLAYERS, STATS, TEAMS, TRANSFERS, Table

# Foreign key columns that the refresh does not validate, grouped by parent table.
UNCHECKED_REFERENCES = {
    TEAMS: {
        PLAYERS: ["team_id"],
        MATCHES: ["home_team_id", "away_team_id"],
        TRANSFERS: ["from_team_id", "to_team_id"],
    },
    MATCHES: {STATS: ["match_id"]},
}

# Two player records are duplicate candidates only if they match on these columns.
DUPLICATE_BLOCKING_KEYS = ("birthdate", "nationality")

# Columns where a data provider might use one placeholder id for all unidentified entities.
DOMINANT_ID_COLUMNS = {
    STATS: ["player_id", "match_id"],
    PLAYERS: ["team_id"],
    TRANSFERS: ["player_id", "from_team_id", "to_team_id"],
}


def dangling_references(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per non-null team or match reference that has no matching parent row."""

    def unpivot_foreign_keys(child: Table, columns: list[str]) -> DataFrame:
        child_df = tables[child].selectExpr(
            f"{literal(child.name)} AS table_name", f"{child.key} AS row_id", *columns
        )
        return child_df.unpivot(
            ["table_name", "row_id"], columns, "column_name", "missing_id"
        )

    def find_violations(parent: Table) -> DataFrame:
        children = UNCHECKED_REFERENCES[parent].items()
        foreign_keys = union_all(
            unpivot_foreign_keys(*child) for child in children
        ).filter("missing_id IS NOT NULL")
        parent_keys = tables[parent].selectExpr(f"{parent.key} AS missing_id")
        return skew_aware_join(
            foreign_keys, parent_keys, "missing_id", "left_anti", spread_by="row_id"
        )

    violations = union_all(map(find_violations, UNCHECKED_REFERENCES))
    return violations.select("table_name", "row_id", "column_name", "missing_id")


def duplicate_appearances(stats: DataFrame) -> DataFrame:
    """Find duplicate stats per player and match, summing goals and minutes of all but the last row."""

    def surplus_expr(column: str) -> str:
        return f"{total(column)} - max_by(nvl({column}, 0), stat_id)"

    return (
        stats.filter("player_id IS NOT NULL AND match_id IS NOT NULL")
        .groupBy("player_id", "match_id")
        .agg(
            *named_columns(
                stat_rows="count(*)",
                last_stat_id="max(stat_id)",
                surplus_goals=surplus_expr("goals"),
                surplus_minutes=surplus_expr("mins_played"),
            )
        )
        .filter("stat_rows > 1")
    )


def score_reconciliation(
    matches: DataFrame, stats: DataFrame, players: DataFrame
) -> DataFrame:
    """Return matches whose total score differs from the goals credited to known players."""
    stat_totals = (
        filter_known_players(stats, players, STATS)
        .groupBy("match_id")
        .agg(*named_columns(stat_rows="count(*)", stat_goals="sum(goals)"))
    )
    scores = matches.selectExpr(
        "match_id", "bigint(home_team_score) + away_team_score AS score_total"
    )
    comparison = scores.join(stat_totals, "match_id", "left").selectExpr(
        "match_id",
        "score_total",
        "nvl(stat_rows, 0) AS stat_rows",
        "nvl(stat_goals, 0) AS stat_goals",
        "nvl(stat_goals, 0) - score_total AS difference",
    )
    return comparison.filter("difference != 0")


def normalise_player_names(players: DataFrame) -> DataFrame:
    """Trim and lowercase player names into ``name``, dropping rows where it is null or empty."""
    normalised = players.selectExpr(
        "player_id", *DUPLICATE_BLOCKING_KEYS, "lower(trim(player_name)) AS name"
    )
    return normalised.filter("name != ''")


def duplicate_players(players: DataFrame) -> DataFrame:
    """Find player pairs with the same birthdate and nationality, and names within edit distance 1."""
    pairs = one_edit_pairs(
        normalise_player_names(players),
        "player_id",
        "name",
        within=DUPLICATE_BLOCKING_KEYS,
    )
    return pairs.toDF("player_id_a", "player_id_b", "name_distance")


def find_dominant_ids(
    tables: Mapping[Table, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find ids that make up roughly ``min_share`` or more of a foreign key's non-null values."""
    return union_all(
        find_frequent_values(tables[table], columns, min_share).selectExpr(
            f"{literal(table.name)} AS table_name",
            "column_name",
            "value AS id_value",
            "count AS estimated_rows",
        )
        for table, columns in DOMINANT_ID_COLUMNS.items()
    )
