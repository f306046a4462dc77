"""Jobs that build player summaries from the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans import summary
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.refresh.publish import publish_summary
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.store import TableStore


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals, assists, playing time and flags for each player who has stats."""
    data = DataFolder(spark, data_dir)
    return summary.player_totals(data.stats, data.players)


def complete_roster(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every player's totals and age flag, with zero totals for those who never played."""
    data = DataFolder(spark, data_dir)
    return summary.enrich_players(data.players, data.stats, as_of).selectExpr(
        "player_id",
        "has_stats",
        "TotalGoals",
        "TotalAssists",
        "TotalMinutesPlayed",
        "AverageMinutesPlayed",
        "AgeBetween25And30",
    )


def country_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each player has been at a French or an Italian club, and since when."""
    data = DataFolder(spark, data_dir)
    players = data.players.select("player_id", "team_id")
    experience = summary.country_experience(players, data.transfers, data.teams)
    return experience.drop("team_id", "team_name")


def player_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish ``final_view`` as a table and as CSV with a header, and return it."""
    data = DataFolder(spark, data_dir)
    output = TableStore(spark, out_dir)
    summary_df = summary.player_summary(
        data.players, data.stats, data.transfers, data.teams, as_of
    )
    with output.transaction() as txn:
        publish_summary(txn, summary_df)
    return output.read("final_view")


def export_player_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export player totals as CSV with a header for spreadsheets, and read the export back."""
    output = TableStore(spark, out_dir)
    with output.transaction() as txn:
        txn.export_csv("player_totals_csv", player_totals(spark, data_dir))
    return output.read("player_totals_csv")
