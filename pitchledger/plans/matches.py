"""League standings, streaks, Elo ratings and referee statistics derived from match results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.dates import season_start_year
from pitchledger.operators.ordered import OrderedGroups
from pitchledger.operators.ranking import rank_descending
from pitchledger.operators.skew import HotKeys, find_hot_keys_by_column, skew_aware_join
from pitchledger.plans.cleaning import filter_known_players, repair_cards
from pitchledger.schema import STATS
from pitchledger.workspace import LoopState, materialize

POINTS_PER_WIN = 3
FORM_MATCHES = 5

ELO_START = 1500
ELO_K_FACTOR = 20
ELO_SCALE = 400

IS_PLAYED = "match_date IS NOT NULL AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL"

_STREAKS = {
    "longest_wins": "scored > conceded",
    "longest_unbeaten": "scored >= conceded",
    "longest_clean_sheets": "conceded = 0",
}


def unpivot_matches(matches: DataFrame) -> DataFrame:
    """Unpivot each played match into one row per team with ``team_id``, ``scored`` and ``conceded``.

    Matches with a missing date or score, or with the same home and away team, are excluded.
    """
    played = matches.filter(
        f"{IS_PLAYED} AND (home_team_id = away_team_id) IS NOT TRUE"
    )
    unpivot_expr = """stack(2,
        home_team_id, home_team_score, away_team_score,
        away_team_id, away_team_score, home_team_score) AS (team_id, scored, conceded)"""
    return played.selectExpr("match_id", "match_date", unpivot_expr).filter(
        "team_id IS NOT NULL"
    )


def season_standings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank teams within each season and country by points, goal difference and goals scored."""
    season_totals = (
        unpivot_matches(matches)
        .groupBy(F.expr(f"{season_start_year('match_date')} AS season"), "team_id")
        .agg(
            *named_columns(
                played="count(*)",
                wins="count_if(scored > conceded)",
                draws="count_if(scored = conceded)",
                losses="count_if(scored < conceded)",
                goals_for="sum(scored)",
                goals_against="sum(conceded)",
            )
        )
    )
    standings = season_totals.join(
        teams.select("team_id", "country"), "team_id"
    ).selectExpr(
        "season",
        "team_id",
        "country",
        *season_totals.columns[2:],
        f"{POINTS_PER_WIN} * wins + draws AS points",
    )
    sort_keys = ["points", "goals_for - goals_against", "goals_for"]
    return rank_descending(
        standings, ["season", "country"], sort_keys, "place", spread_by="team_id"
    )


def team_streaks(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and clean-sheet streaks, and its recent form.

    Uses gaps and islands: the running count of streak-breaking matches is constant within a
    streak, so it serves as the grouping key.
    """
    team_matches = unpivot_matches(matches)
    break_flags = {
        f"{name}_breaks": f"int(NOT {condition})"
        for name, condition in _STREAKS.items()
    }
    ordered_matches = OrderedGroups.of(
        team_matches, ["team_id"], ["match_date", "match_id"]
    )
    stack_args = ", ".join(
        f"'{name}', {name}_breaks, {condition}" for name, condition in _STREAKS.items()
    )
    longest_streaks = (
        ordered_matches.with_running_sums(**break_flags)
        .rows.selectExpr(
            "team_id",
            f"stack({len(_STREAKS)}, {stack_args}) AS (streak, breaks, holds)",
        )
        .groupBy("team_id", "streak", "breaks")
        .agg(*named_columns(length="count_if(holds)"))
        .groupBy("team_id")
        .agg(
            *named_columns(
                **{name: f"max(if(streak = '{name}', length, 0))" for name in _STREAKS}
            )
        )
    )
    return longest_streaks.join(_recent_form(team_matches), "team_id").join(
        teams, "team_id", "left_semi"
    )


def referee_discipline(
    matches: DataFrame, stats: DataFrame, players: DataFrame
) -> DataFrame:
    """Count matches and cards per referee, using the repaired card counts of known players."""
    cards = (
        repair_cards(filter_known_players(stats, players, STATS))
        .filter("yellow_cards != 0 OR red_cards != 0")
        .groupBy("match_id")
        .agg(*named_columns(yellow="sum(yellow_cards)", red="sum(red_cards)"))
    )
    return (
        matches.filter("referee IS NOT NULL")
        .join(cards, "match_id", "left")
        .groupBy("referee")
        .agg(
            *named_columns(
                match_count="count(*)",
                yellow_cards=total("yellow"),
                red_cards=total("red"),
            )
        )
        .selectExpr("*", "(yellow_cards + red_cards) / match_count AS cards_per_match")
    )


def elo_ratings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's match count and Elo rating, updating ratings once per calendar month.

    All matches in a month use the start-of-month ratings, so each month needs one join step and
    one aggregation. Fixtures are partitioned by month, so each iteration reads a single partition.
    """
    home_result = "(1 + signum(bigint(home_team_score) - away_team_score)) / 2"
    fixtures = matches.filter(
        f"{IS_PLAYED} AND home_team_id != away_team_id"
    ).selectExpr(
        "home_team_id",
        "away_team_id",
        "match_id",
        f"{home_result} AS home_result",
        "year(match_date) * 12 + month(match_date) AS month",
    )
    fixtures = materialize(
        fixtures.hint("rebalance", "month"), "fixtures", partition_by=["month"]
    )
    months = sorted(row.month for row in fixtures.select("month").distinct().collect())
    hot_keys = find_hot_keys_by_column(fixtures, "home_team_id", "away_team_id")

    state = LoopState("elo-ratings")
    ratings = teams.selectExpr(
        "team_id", f"{ELO_START}D AS rating", "0L AS match_count"
    )
    for month in months:
        ratings = state.advance(
            _update_monthly_ratings(
                ratings, fixtures.filter(f"month = {month}"), hot_keys
            )
        )
    return ratings


def _update_monthly_ratings(
    ratings: DataFrame, fixtures: DataFrame, hot_keys: Mapping[str, HotKeys]
) -> DataFrame:
    for side in ("home", "away"):
        join_key = f"{side}_team_id"
        side_ratings = ratings.selectExpr(
            f"team_id AS {join_key}", f"rating AS {side}_rating"
        )
        fixtures = skew_aware_join(
            fixtures,
            side_ratings,
            join_key,
            spread_by="match_id",
            hot=hot_keys[join_key],
        )
    expected_score = f"1 / (1 + pow(10, (away_rating - home_rating) / {ELO_SCALE}))"
    home_delta = f"{ELO_K_FACTOR} * (home_result - {expected_score})"
    deltas = fixtures.selectExpr(
        f"stack(2, home_team_id, {home_delta}, 1L, away_team_id, -{home_delta}, 1L)"
    )
    return (
        ratings.union(deltas)
        .groupBy("team_id")
        .agg(*named_columns(rating="sum(rating)", match_count="sum(match_count)"))
    )


def _recent_form(team_matches: DataFrame) -> DataFrame:
    """Return each team's latest results as a W/D/L string, oldest first.

    Spark also applies the row-number limit before the shuffle, which avoids skewed partitions.
    """
    recency = "row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC)"
    result_code = "CASE WHEN scored > conceded THEN 'W' WHEN scored = conceded THEN 'D' ELSE 'L' END"
    oldest_first = "sort_array(collect_list(struct(recency, letter)), false).letter"
    return (
        team_matches.selectExpr(
            "team_id", f"{recency} AS recency", f"{result_code} AS letter"
        )
        .filter(f"recency <= {FORM_MATCHES}")
        .groupBy("team_id")
        .agg(*named_columns(recent_form=f"array_join({oldest_first}, '')"))
    )
