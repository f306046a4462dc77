"""Transformations that build the per-player summary, published as ``final_view``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.dates import age_range_flag
from pitchledger.functions.literals import literal, literal_list
from pitchledger.functions.numbers import flag, format_playing_time
from pitchledger.operators.skew import skew_aware_join
from pitchledger.plans.rules import HAT_TRICK_GOALS, REGULAR_PLAYER_MINUTES


@dataclass(frozen=True)
class TrackedCountry:
    """A country and the names of its played-in flag and first transfer date columns."""

    name: str
    flag_column: str
    date_column: str


TRACKED_COUNTRIES = (
    TrackedCountry("France", "PlayedInFrance", "DateJoinedFrenchTeam"),
    TrackedCountry("Italy", "PlayedInItaly", "DateJoinedItalianTeam"),
)

# The columns of final_view, in their published order.
SUMMARY_COLUMNS = (
    "player_id",
    "player_name",
    "team_name",
    "TotalGoals",
    "TotalAssists",
    "AverageMinutesPlayed",
    "PlayedOver300Min",
    "AgeBetween25And30",
    "Scored3PlusGoalsInMatch",
    "EstimatedMatchesPlayed",
    "PlayedInFrance",
    "DateJoinedFrenchTeam",
    "PlayedInItaly",
    "DateJoinedItalianTeam",
)

# Each stat row's contribution to its player's sums. All can be retracted by subtraction.
_SUMS = {
    "stat_rows": "1",
    "goals": "goals",
    "assists": "assists",
    "minutes": "mins_played",
    "timed_rows": flag("mins_played IS NOT NULL"),
    "hat_tricks": flag(f"goals >= {HAT_TRICK_GOALS}"),
}
_TOTALS = {
    "TotalGoals": "goals",
    "TotalAssists": "assists",
    "TotalMinutesPlayed": "minutes",
    "AverageMinutesPlayed": "try_divide(minutes, timed_rows)",
    "PlayedOver300Min": flag(f"minutes > {REGULAR_PLAYER_MINUTES}"),
    "Scored3PlusGoalsInMatch": flag("hat_tricks > 0"),
    "EstimatedMatchesPlayed": format_playing_time("minutes"),
}
_DEFAULT_TOTALS = dict.fromkeys(_TOTALS, "0") | {"EstimatedMatchesPlayed": "'0'"}


def stat_sums(stats: DataFrame) -> DataFrame:
    """Aggregate stats into the per-player sums used to derive totals and flags."""
    sum_exprs = {name: total(expr) for name, expr in _SUMS.items()}
    return stats.groupBy("player_id").agg(*named_columns(**sum_exprs))


def apply_stat_deltas(sums: DataFrame, signed_stats: DataFrame) -> DataFrame:
    """Incrementally update ``stat_sums``, adding rows with ``sign`` 1 and retracting those with -1."""
    deltas = named_columns(**{name: f"sign * {expr}" for name, expr in _SUMS.items()})
    grouped = sums.unionByName(signed_stats.select("player_id", *deltas)).groupBy(
        "player_id"
    )
    return grouped.agg(*named_columns(**{name: total(name) for name in _SUMS})).filter(
        "stat_rows > 0"
    )


def player_totals(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Return goals, assists, playing time and flags for each known player with stats."""
    return _totals_from_sums(stat_sums(stats)).join(players, "player_id", "left_semi")


def enrich_players(players: DataFrame, stats: DataFrame, as_of: date) -> DataFrame:
    """Add ``has_stats``, the totals and the age flag to every player.

    Players without stats get zeros. A player whose minutes are all null keeps a null mean.
    """
    return _enrich_players_from_sums(players, stat_sums(stats), as_of)


def country_experience(
    players: DataFrame,
    transfers: DataFrame,
    teams: DataFrame,
    countries: Sequence[TrackedCountry] = TRACKED_COUNTRIES,
) -> DataFrame:
    """Add ``team_name`` and a played-in flag and join date per country to every player.

    The flag is set if the current club or any buying club is in the country; selling clubs are
    ignored. The date is that of the earliest transfer to a club in the country, so it is null if
    only the current club qualifies.
    """
    in_country = {
        country: f"country = {literal(country.name)}" for country in countries
    }
    tracked_teams = teams.filter(
        f"country IN ({literal_list(country.name for country in countries)})"
    )
    buyers = tracked_teams.selectExpr("team_id AS to_team_id", "country")
    country_history = (
        skew_aware_join(transfers, buyers, "to_team_id", spread_by="trans_id")
        .groupBy("player_id")
        .agg(
            *named_columns(
                **{c.flag_column: f"bool_or({in_country[c]})" for c in countries}
            ),
            *named_columns(
                **{
                    c.date_column: f"min(if({in_country[c]}, trans_date, NULL))"
                    for c in countries
                }
            ),
        )
    )
    team_lookup = teams.select("team_id", "team_name", "country")
    players_with_teams = skew_aware_join(
        players, team_lookup, "team_id", "left", spread_by="player_id"
    )
    country_exprs = []
    for country in countries:
        played_in_country = flag(f"{country.flag_column} OR {in_country[country]}")
        country_exprs += [
            f"{played_in_country} AS {country.flag_column}",
            country.date_column,
        ]
    return players_with_teams.join(country_history, "player_id", "left").selectExpr(
        *players.columns, "team_name", *country_exprs
    )


def player_summary(
    players: DataFrame,
    stats: DataFrame,
    transfers: DataFrame,
    teams: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the 14-column ``final_view``, with one row per player.

    Stats and transfers are aggregated to one row per player before the join to players, so a
    player with many rows does not cause join skew.
    """
    return summary_from_sums(players, stat_sums(stats), transfers, teams, as_of)


def summary_from_sums(
    players: DataFrame,
    sums: DataFrame,
    transfers: DataFrame,
    teams: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build ``player_summary`` from precomputed ``stat_sums``."""
    players_with_countries = country_experience(players, transfers, teams)
    return _enrich_players_from_sums(players_with_countries, sums, as_of).selectExpr(
        *SUMMARY_COLUMNS
    )


def _enrich_players_from_sums(
    players: DataFrame, sums: DataFrame, as_of: date
) -> DataFrame:
    totals = _totals_from_sums(sums).selectExpr("*", "true AS has_stats")
    return players.join(totals, "player_id", "left").selectExpr(
        *players.columns,
        f"{flag('has_stats')} AS has_stats",
        *(
            f"if(has_stats, {name}, {default}) AS {name}"
            for name, default in _DEFAULT_TOTALS.items()
        ),
        f"{age_range_flag('birthdate', as_of)} AS AgeBetween25And30",
    )


def _totals_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("player_id", *named_columns(**_TOTALS))
