"""Queries over transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.aggregates import named_columns
from pitchledger.operators.skew import skew_aware_join
from pitchledger.plans.cleaning import filter_known_players
from pitchledger.schema import TRANSFERS
from pitchledger.sources.deliveries import DataFolder


def valid_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose player exists in the players table."""
    data = DataFolder(spark, data_dir)
    return filter_known_players(data.transfers, data.players, TRANSFERS)


def named_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transfer with its player name, which is null for unmatched players."""
    data = DataFolder(spark, data_dir)
    players = data.players.select("player_id", "player_name")
    transfers = skew_aware_join(
        data.transfers, players, "player_id", "left", spread_by="trans_id"
    )
    return transfers.select("trans_id", "player_name", "trans_date", "trans_fee")


def booked_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's fee, with null fees defaulted to 0 and flagged as undisclosed."""
    return DataFolder(spark, data_dir).transfers.selectExpr(
        "trans_id",
        "nvl(trans_fee, 0) AS booked_fee",
        "int(trans_fee IS NULL) AS is_undisclosed",
    )


def record_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the highest fee paid for any player in the players table."""
    data = DataFolder(spark, data_dir)
    max_fees = data.transfers.groupBy("player_id").agg(
        *named_columns(top_fee="max(trans_fee)")
    )
    matched_fees = max_fees.join(data.players, "player_id")
    return matched_fees.selectExpr("max(top_fee) AS record_fee")


def first_signings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buying club's earliest signing date, the start of its recorded history."""
    signings = DataFolder(spark, data_dir).transfers.filter("to_team_id IS NOT NULL")
    return signings.groupBy("to_team_id").agg(
        *named_columns(first_signing="min(trans_date)")
    )


def latest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest transfer date, or null if they have no dated transfer."""
    data = DataFolder(spark, data_dir)
    latest = data.transfers.groupBy("player_id").agg(
        *named_columns(last_moved="max(trans_date)")
    )
    return data.players.select("player_id", "player_name").join(
        latest, "player_id", "left"
    )


def big_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clubs whose total spend exceeds the average among clubs that have paid a fee."""
    return spark.sql(
        """
        WITH spending AS (
            SELECT to_team_id AS team_id, sum(trans_fee) AS spent
            FROM {transfers}
            WHERE to_team_id IS NOT NULL AND trans_fee > 0
            GROUP BY to_team_id
        ),
        typical AS (SELECT avg(spent) AS spent FROM spending)
        SELECT * FROM spending WHERE spent > (SELECT spent FROM typical)
        """,
        transfers=DataFolder(spark, data_dir).transfers,
    )
