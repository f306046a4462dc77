"""Queries over player match stats. Per-player aggregates exclude ids not in the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.aggregates import (
    any_at_least,
    named_columns,
    sum_exceeds,
    sum_in_units,
    total,
)
from pitchledger.functions.numbers import div_mod, format_playing_time, rounded_ratio
from pitchledger.operators.quality import Repair, quarantine_orphans, repair_values
from pitchledger.plans.rules import (
    HAT_TRICK_GOALS,
    ORPHAN_REASON,
    REGULAR_PLAYER_MINUTES,
)
from pitchledger.sources.deliveries import DataFolder

# Upper bound on match duration, including extra time and stoppage time.
LONGEST_MATCH_MINUTES = 150


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appearances with three or more goals."""
    return DataFolder(spark, data_dir).stats.filter(f"goals >= {HAT_TRICK_GOALS}")


def straight_red_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appearances with a red card that is not recorded as a second yellow."""
    stats = DataFolder(spark, data_dir).stats
    return stats.filter("red_cards > 0 AND yellow_cards IS DISTINCT FROM 2")


def orphan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats whose ``player_id`` is null or unmatched, with the error reason."""
    data = DataFolder(spark, data_dir)
    _, errors = quarantine_orphans(
        data.stats, data.players, "player_id", ORPHAN_REASON, spread_by="stat_id"
    )
    return errors


def stats_with_possible_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stats, with out-of-range minutes set to null so they do not distort averages."""
    out_of_range = f"mins_played NOT BETWEEN 0 AND {LONGEST_MATCH_MINUTES}"
    stats = DataFolder(spark, data_dir).stats
    return repair_values(stats, [Repair("mins_played", "NULL", where=out_of_range)])


def cards_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's raw yellow and red card counts; a total is null if all its inputs are."""
    return _aggregate_per_player(
        spark, data_dir, yellows="sum(yellow_cards)", reds="sum(red_cards)"
    )


def goals_per_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean goals per appearance, ignoring nulls."""
    return _aggregate_per_player(spark, data_dir, mean_goals="avg(goals)")


def goal_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's goals plus assists; null if either is null in all their rows."""
    return _aggregate_per_player(
        spark, data_dir, contributions="sum(goals) + sum(assists)"
    )


def regular_player_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flag per player, set to 1 if total minutes played exceed 300."""
    is_regular = sum_exceeds("mins_played", REGULAR_PLAYER_MINUTES)
    return _aggregate_per_player(spark, data_dir, is_regular=is_regular)


def hat_trick_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flag per player, set to 1 if any appearance has three or more goals."""
    return _aggregate_per_player(
        spark, data_dir, has_hat_trick=any_at_least("goals", HAT_TRICK_GOALS)
    )


def full_matches_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's playing time in whole 90-minute matches."""
    return _aggregate_per_player(
        spark, data_dir, full_matches=sum_in_units("mins_played")
    )


def hours_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's playing time in hours and remaining minutes."""
    hours, minutes = div_mod(total("mins_played"), 60)
    return _aggregate_per_player(spark, data_dir, hours=hours, minutes=minutes)


def playing_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's playing time, formatted as in the player summary."""
    return _aggregate_per_player(
        spark, data_dir, playing_time=format_playing_time(total("mins_played"))
    )


def scoring_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's percentage of appearances with a goal, rounded to two decimals."""
    percentage = rounded_ratio("count_if(goals > 0)", "count(*)", scale=2, factor=100)
    return _aggregate_per_player(spark, data_dir, scoring_percentage=percentage)


def _aggregate_per_player(
    spark: SparkSession, data_dir: str, **agg_exprs: str
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    aggregated = data.stats.groupBy("player_id").agg(*named_columns(**agg_exprs))
    return aggregated.join(data.players, "player_id", "left_semi")
