"""Queries over players and squads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.dates import age_range_flag, age_years
from pitchledger.operators.joins import with_exists_flag
from pitchledger.operators.quality import group_count_above
from pitchledger.operators.ranking import top_with_ties
from pitchledger.operators.skew import skew_aware_join
from pitchledger.plans.rules import DEFAULT_AS_OF, SQUAD_LIMIT
from pitchledger.sources.deliveries import DataFolder


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shareable player list that excludes birthdates and commercial terms."""
    players = DataFolder(spark, data_dir).players
    return players.selectExpr(
        "player_id", "player_name AS name", "position", "nationality"
    )


def squad_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with their team name, excluding those with no matching team."""
    data = DataFolder(spark, data_dir)
    squads = skew_aware_join(data.players, data.teams, "team_id", spread_by="player_id")
    return squads.select("team_id", "team_name", "player_id", "player_name")


def crowded_squads(
    spark: SparkSession, data_dir: str, limit: int = SQUAD_LIMIT
) -> DataFrame:
    """Return player counts above ``limit`` by team id, including ids not in the teams table."""
    return group_count_above(DataFolder(spark, data_dir).players, ["team_id"], limit)


def players_without_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players who have no stat rows."""
    data = DataFolder(spark, data_dir)
    return data.players.join(
        data.stats.select("player_id").distinct(), "player_id", "left_anti"
    )


def lapsed_registrations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return players still on a team after contract expiry, with the reason and check date."""
    players = DataFolder(spark, data_dir).players.filter("team_id IS NOT NULL")
    expired = players.filter(F.col("contract_until") < as_of)
    return expired.withColumns(
        {"reason": F.lit("Term has ended"), "checked_on": F.lit(as_of)}
    )


def players_ever_transferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player, with ``has_transfers`` set to 1 if they have at least one transfer."""
    data = DataFolder(spark, data_dir)
    players = data.players.select("player_id", "player_name")
    return with_exists_flag(players, data.transfers, "player_id", "has_transfers")


def players_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players sorted by market value descending, nulls first."""
    players = DataFolder(spark, data_dir).players.select(
        "player_id", "player_name", "market_value"
    )
    return players.orderBy(
        F.desc_nulls_first("market_value"), F.asc_nulls_last("player_name"), "player_id"
    )


def most_valuable_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players tied for the highest market value."""
    return top_with_ties(DataFolder(spark, data_dir).players, "market_value")


def player_ages(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each player's age in completed years on ``as_of``."""
    age = age_years("birthdate", as_of)
    return DataFolder(spark, data_dir).players.selectExpr(
        "player_id", "birthdate", f"{age} AS age"
    )


def youth_eligibility(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every player, with ``is_youth`` set to 1 for ages 16 through 21 (365-day years)."""
    is_youth = age_range_flag("birthdate", as_of, lowest=16, highest=21)
    return DataFolder(spark, data_dir).players.selectExpr(
        "player_id", f"{is_youth} AS is_youth"
    )
