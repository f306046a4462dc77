"""Jobs that analyse careers, matches, squads and the transfer market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans import careers, matches, squads, transfers
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.sources.deliveries import DataFolder


def player_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running totals per appearance, for progress charts and milestones.

    Includes appearances of known players in dated matches, ordered by date, then stat id.
    ``last5_goals`` covers the current appearance and the four preceding ones.
    """
    data = DataFolder(spark, data_dir)
    return careers.running_totals(data.stats, data.players, data.matches)


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goalscorers ranked in the top ten for each season.

    Seasons start on 1 July. Tied players share a rank, so a season can have more than
    ten rows.
    """
    data = DataFolder(spark, data_dir)
    return careers.season_top_scorers(data.stats, data.players, data.matches)


def club_spells(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the player's spell at the buying club for each transfer.

    The latest spell is open-ended and is measured up to ``as_of``. ``chain_break`` flags a
    missing transfer: the next one has a different club as the seller.
    """
    data = DataFolder(spark, data_dir)
    return careers.club_spells(data.transfers, data.players, as_of)


def totals_by_club_at_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's stats by their club as of the match date.

    The summary attributes a whole career to the current club. This job instead attributes each
    appearance using a point-in-time lookup in the transfer history.
    """
    data = DataFolder(spark, data_dir)
    return careers.totals_by_club_at_match(
        data.stats, data.players, data.matches, data.transfers
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active players per month and per rolling year.

    Player counts are approximate, typically within 1%; ``stat_rows`` is exact. Unknown player
    ids are included.
    """
    data = DataFolder(spark, data_dir)
    return careers.active_players(data.stats, data.matches)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings per country and season, with three points for a win and one for a draw.

    Only matches with a date and both scores are included. Teams tied on points, goal difference
    and goals scored share a rank.
    """
    data = DataFolder(spark, data_dir)
    return matches.season_standings(data.matches, data.teams)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and clean-sheet streaks.

    Streaks can span seasons. ``recent_form`` lists the last five results, oldest first, e.g.
    'WDLWW'.
    """
    data = DataFolder(spark, data_dir)
    return matches.team_streaks(data.matches, data.teams)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating, which, unlike points, accounts for opponent strength.

    Teams start at 1500, and a team with no eligible matches keeps that rating.
    """
    data = DataFolder(spark, data_dir)
    return matches.elo_ratings(data.matches, data.teams)


def referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referee's match count, cards shown and cards per match.

    Cards are counted from the cleaned stats of known players. Matches without stats are included.
    """
    data = DataFolder(spark, data_dir)
    return matches.referee_discipline(data.matches, data.stats, data.players)


def squad_value_subtotals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up squad values at the 'team', 'country' and 'all' levels, for squad planning.

    ``expiring`` counts the players whose contract ends within a year of ``as_of``.
    """
    data = DataFolder(spark, data_dir)
    return squads.value_subtotals(data.players, data.teams, as_of)


def team_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's transfer balance: signings, departures, fees paid and fees received.

    Undisclosed fees add to transfer counts but not fee totals. Unknown players are excluded.
    """
    data = DataFolder(spark, data_dir)
    return transfers.team_balance(data.transfers, data.players, data.teams)


def country_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers by country pair and year.

    Includes domestic transfers. Country is null for unknown clubs, and year for undated transfers.
    """
    data = DataFolder(spark, data_dir)
    return transfers.country_flows(data.transfers, data.players, data.teams)


def record_fee_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that set a new record fee, each with the previous record.

    Equalling an earlier record does not count, but transfers tied on the same day are all included.
    """
    data = DataFolder(spark, data_dir)
    return transfers.record_progression(data.transfers, data.players)


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fee per buying country and year.

    Free, undisclosed and undated transfers are excluded. Percentiles for large groups are
    approximate, with a rank error of up to about 0.1%.
    """
    data = DataFolder(spark, data_dir)
    return transfers.fee_quantiles(data.transfers, data.teams)


def transfer_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clubs into markets, the connected components of the transfer graph.

    Each paid transfer is an edge between its two clubs. A market is identified by its lowest
    team id.
    """
    data = DataFolder(spark, data_dir)
    return transfers.transfer_markets(data.transfers, data.teams)


def club_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's PageRank score in the transfer graph.

    Signings from highly ranked clubs carry more weight. The scores sum to 1.
    """
    data = DataFolder(spark, data_dir)
    return transfers.club_rank(data.transfers, data.teams)
