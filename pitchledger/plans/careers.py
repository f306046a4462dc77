"""Player career statistics and club history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.dates import season_start_year
from pitchledger.functions.literals import literal
from pitchledger.functions.numbers import flag
from pitchledger.operators.as_of import as_of_join
from pitchledger.operators.ordered import OrderedGroups
from pitchledger.operators.skew import (
    HotKeys,
    find_hot_keys_by_column,
    find_hot_keys,
    skew_aware_join,
)
from pitchledger.plans.cleaning import filter_known_players
from pitchledger.schema import STATS, TRANSFERS

FORM_APPEARANCES = 5
# 2^14 registers give a standard error of 0.8% at 16 KiB per sketch.
SKETCH_PRECISION = 14


def with_match_date(
    stats: DataFrame, matches: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``match_date`` to stats, dropping rows whose match is unknown or has no date."""
    match_dates = matches.select("match_id", "match_date").filter(
        "match_date IS NOT NULL"
    )
    return skew_aware_join(
        stats, match_dates, "match_id", spread_by="stat_id", hot=hot_keys
    )


def running_totals(
    stats: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute cumulative goals and minutes per appearance, and rolling five-appearance goals."""
    hot_player_keys, hot_match_keys = find_hot_keys_by_column(
        stats, "player_id", "match_id"
    ).values()
    dated_stats = with_match_date(stats, matches, hot_match_keys)
    appearances = filter_known_players(
        dated_stats, players, STATS, hot_player_keys
    ).select("stat_id", "player_id", "match_date", "goals", "mins_played")
    recent_goals = F.expr("sum(nvl(goals, 0))")
    return (
        OrderedGroups.of(
            appearances, ["player_id"], ["match_date", "stat_id"], hot_player_keys
        )
        .with_running_sums(
            appearance_no="1", career_goals="goals", career_minutes="mins_played"
        )
        .with_nearby(
            FORM_APPEARANCES - 1,
            lambda window: {
                "last5_goals": recent_goals.over(
                    window.rowsBetween(1 - FORM_APPEARANCES, 0)
                )
            },
        )
        .rows.drop("goals", "mins_played")
    )


def season_top_scorers(
    stats: DataFrame, players: DataFrame, matches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top scorers for each season. Tied players share a rank and are all included."""
    totals = (
        with_match_date(stats.filter("goals != 0"), matches)
        .groupBy(F.expr(f"{season_start_year('match_date')} AS season"), "player_id")
        .agg(*named_columns(goals="sum(goals)"))
        .filter("goals > 0")
        .join(players.select("player_id", "player_name"), "player_id")
    )
    # Rank only distinct goal totals; a season has fewer than sqrt(2 * season goals) of them.
    num_higher_ranked = (
        "sum(count) OVER (PARTITION BY season ORDER BY goals DESC) - count"
    )
    top_ranks = (
        totals.groupBy("season", "goals")
        .count()
        .selectExpr("season", "goals", f"{num_higher_ranked} + 1 AS place")
        .filter(f"place <= {top_n:d}")
    )
    # Safe to broadcast: at most ``top_n`` rows per calendar year.
    return totals.join(F.broadcast(top_ranks), ["season", "goals"]).selectExpr(
        "season", "player_id", "player_name", "goals", "int(place) AS place"
    )


def club_spells(transfers: DataFrame, players: DataFrame, as_of: date) -> DataFrame:
    """Convert each dated transfer to a spell at the buying club, ending at the next transfer.

    ``chain_break`` is 1 when the next transfer lists a different club as the seller.
    """
    dated_transfers = transfers.filter("trans_date IS NOT NULL").drop(
        "trans_fee", "contract_duration"
    )
    hot_keys = find_hot_keys(dated_transfers, ["player_id"])
    valid_transfers = filter_known_players(
        dated_transfers, players, TRANSFERS, hot_keys
    )
    spells = OrderedGroups.of(
        valid_transfers, ["player_id"], ["trans_date", "trans_id"], hot_keys
    ).with_nearby(
        1,
        lambda window: {
            "left_on": F.lead("trans_date").over(window),
            "next_seller": F.lead("from_team_id").over(window),
        },
    )
    return spells.rows.selectExpr(
        "trans_id",
        "player_id",
        "to_team_id AS team_id",
        "trans_date AS joined_on",
        "left_on",
        f"greatest(datediff(nvl(left_on, {literal(as_of)}), trans_date), 0) AS days",
        f"{flag('next_seller != to_team_id')} AS chain_break",
    )


def totals_by_club_at_match(
    stats: DataFrame, players: DataFrame, matches: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Aggregate stats by player and the player's club as of the match date.

    The club is the buyer in the latest transfer on or before that date. Matches before the first
    transfer use its seller, and players with no dated transfers fall back to their current club.
    """
    daily_transfers = transfers.groupBy("player_id", "trans_date").agg(
        *named_columns(
            seller="min_by(from_team_id, trans_id)",
            buyer="max_by(to_team_id, trans_id)",
        )
    )
    hot_keys = find_hot_keys_by_column(stats, "player_id", "match_id")
    appearances = as_of_join(
        with_match_date(stats, matches, hot_keys["match_id"]),
        daily_transfers,
        "player_id",
        row_day="match_date",
        event_day="trans_date",
        spread_by="stat_id",
        hot=hot_keys["player_id"],
    )
    club_columns = named_columns(
        has_moved="nvl(latest, next) IS NOT NULL",
        club="if(latest IS NULL, next.seller, latest.buyer)",
    )
    sum_exprs = {
        "goals": total("goals"),
        "assists": total("assists"),
        "minutes": total("mins_played"),
    }
    return (
        appearances.groupBy("player_id", *club_columns)
        .agg(*named_columns(appearances="count(*)", **sum_exprs))
        .join(players.select("player_id", "team_id"), "player_id")
        .selectExpr(
            "player_id",
            "if(has_moved, club, team_id) AS team_id",
            "appearances",
            *sum_exprs,
        )
    )


def active_players(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct player counts per month and over the trailing twelve months.

    One pass over the stats builds a HyperLogLog sketch per month; yearly counts merge twelve.
    """
    monthly_sketches = (
        with_match_date(stats.filter("player_id IS NOT NULL"), matches)
        .groupBy(F.expr("trunc(match_date, 'month') AS month_start"))
        .agg(
            *named_columns(
                stat_rows="count(*)",
                seen=f"hll_sketch_agg(player_id, {SKETCH_PRECISION})",
            )
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS months_ago")
        .groupBy(F.expr("add_months(month_start, months_ago) AS month_start"))
        .agg(
            *named_columns(
                stat_rows="max(stat_rows) FILTER (WHERE months_ago = 0)",
                month_players="max(hll_sketch_estimate(seen)) FILTER (WHERE months_ago = 0)",
                year_players="hll_sketch_estimate(hll_union_agg(seen))",
            )
        )
        .filter("stat_rows IS NOT NULL")
    )
