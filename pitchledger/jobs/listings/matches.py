"""Queries over matches and stadiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.operators.joins import join_on_any_key, role_join
from pitchledger.operators.quality import (
    Repair,
    Rule,
    oversized_groups,
    repair_values,
    rule_violations,
)
from pitchledger.plans.rules import SQUAD_LIMIT
from pitchledger.sources.deliveries import DataFolder

MOST_PLAYERS_IN_A_MATCH = 2 * SQUAD_LIMIT

MATCH_RULES = (
    Rule("home_team_id = away_team_id", "Team plays itself"),
    Rule("home_team_score < 0 OR away_team_score < 0", "Score is negative"),
    Rule(
        "(home_team_score IS NULL) != (away_team_score IS NULL)",
        "Only one score is given",
    ),
)

SCORE_REPAIRS = (
    Repair("home_team_score", "NULL", where="home_team_score < 0"),
    Repair(
        "away_team_score",
        "NULL",
        where="away_team_score < 0 OR home_team_score IS NULL",
    ),
    Repair("home_team_score", "NULL", where="away_team_score IS NULL"),
)

_RESULT_COUNTS = {
    "home_wins": "count_if(home_team_score > away_team_score)",
    "draws": "count_if(home_team_score = away_team_score)",
    "away_wins": "count_if(home_team_score < away_team_score)",
}


def named_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with its home and away team names, where available."""
    data = DataFolder(spark, data_dir)
    teams = data.teams.select("team_id", "team_name")
    fixtures = role_join(
        data.matches, teams, "team_id", ["home", "away"], spread_by="match_id"
    )
    return fixtures.select("match_id", "match_date", "home_team_name", "away_team_name")


def team_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and away matches of each team in the teams table."""
    data = DataFolder(spark, data_dir)
    join_keys = ["home_team_id", "away_team_id"]
    teams = data.teams.select("team_id", "team_name")
    fixtures = join_on_any_key(
        data.matches, teams, join_keys, "team_id", spread_by="match_id"
    )
    return fixtures.select("team_id", "team_name", "match_id", "match_date")


def match_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each match 'Played' if both scores are non-null, and 'Open' otherwise."""
    status = "if(home_team_score IS NULL OR away_team_score IS NULL, 'Open', 'Played') AS status"
    return DataFolder(spark, data_dir).matches.selectExpr(
        "match_id", "match_date", status
    )


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the counts of home wins, draws and away wins."""
    return DataFolder(spark, data_dir).matches.agg(*named_columns(**_RESULT_COUNTS))


def results_by_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins, draws and away wins per referee, to reveal any home bias."""
    return (
        DataFolder(spark, data_dir)
        .matches.groupBy("referee")
        .agg(*named_columns(**_RESULT_COUNTS))
    )


def impossible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid matches, with one row per violation of ``MATCH_RULES``."""
    return rule_violations(DataFolder(spark, data_dir).matches, MATCH_RULES)


def matches_with_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches, with both scores set to null if either is negative or null."""
    return repair_values(DataFolder(spark, data_dir).matches, SCORE_REPAIRS)


def overfull_matches(
    spark: SparkSession, data_dir: str, limit: int = MOST_PLAYERS_IN_A_MATCH
) -> DataFrame:
    """Return matches that have more than ``limit`` stat rows, with the error reason."""
    data = DataFolder(spark, data_dir)
    reason = f"Match has more than {limit} appearances"
    return oversized_groups(data.matches, data.stats, ["match_id"], limit, reason)


def largest_stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all teams tied for the highest stadium capacity."""
    teams = DataFolder(spark, data_dir).teams
    max_capacity = teams.selectExpr("max(stadium_capacity) AS stadium_capacity")
    largest = teams.join(F.broadcast(max_capacity), "stadium_capacity")
    return largest.select("team_id", "team_name", "stadium_name", "stadium_capacity")
