"""Jobs that backfill the live tables by replaying stored feeds through their streaming queries.

Each feed lands as several batches of files, and the query is stopped and resumed between batches.
To consume a real landing folder instead, pass its stream to ``streaming.runner.start_live_table``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.numbers import flag
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.refresh import Refresh
from pitchledger.schema import MARKERS_SCHEMA, MATCHES, PLAYERS, STATS, Table
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.store import TableStore
from pitchledger.streaming.club_changes import ClubChanges
from pitchledger.streaming.landing import LandingZone, replay
from pitchledger.streaming.markers import refresh_on_markers
from pitchledger.streaming.progress import DeliveryProgress
from pitchledger.streaming.runner import LiveTable, start_live_table
from pitchledger.streaming.stat_lines import StatErrors, StatsWithMatches
from pitchledger.streaming.totals import OversizedTeams, PlayerTotals, TeamResults
from pitchledger.streaming.upserts import LatestRows

FEED_WAVES = 3
MARKER_WAVES = 2


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh all outputs once per delivery when its marker arrives, and return player totals."""
    data = DataFolder(spark, data_dir)
    output = TableStore(spark, out_dir)
    refresh = Refresh(data, TableStore(spark, store_dir), output, as_of)

    def start_query(markers: DataFrame) -> StreamingQuery:
        return refresh_on_markers(refresh, markers, poll_seconds=None)

    landing_zone = LandingZone(
        spark, refresh.store.folder.path("landing"), MARKERS_SCHEMA
    )
    replay({landing_zone: data.markers()}, "delivery_id", MARKER_WAVES, start_query)
    return output.read("final_view").selectExpr(
        "player_id",
        "player_name",
        "team_name",
        "TotalGoals",
        "TotalAssists",
        "PlayedInFrance",
        "PlayedInItaly",
    )


def stream_upsert_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert streaming stat records into the stats table and return it.

    A record from a later delivery always takes precedence, regardless of arrival order. Records
    are not validated or repaired.
    """
    data = DataFolder(spark, data_dir)
    live_table = LatestRows(STATS, data.opening_table(STATS))
    return _backfill(live_table, data, [STATS], store_dir).selectExpr(*STATS.columns)


def stream_upsert_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert results and corrections from a CSV stream into the matches table and return it."""
    data = DataFolder(spark, data_dir)
    live_table = LatestRows(MATCHES, data.opening_table(MATCHES))
    matches = _backfill(live_table, data, [MATCHES], store_dir, file_format="csv")
    return matches.selectExpr(*MATCHES.columns)


def stream_stat_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return orphans and card violations in the stats stream; store valid records separately."""
    data = DataFolder(spark, data_dir)
    return _backfill(StatErrors(data.players), data, [STATS], store_dir)


def stream_player_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute running totals per player from the stats feed only.

    Only the latest version of each stat counts, so a correction can lower a total, retract a
    hat-trick or reassign the stat to another player.
    """
    totals = _backfill(PlayerTotals(), DataFolder(spark, data_dir), [STATS], store_dir)
    return totals.selectExpr(
        "player_id",
        "row_count AS stat_rows",
        "goals AS TotalGoals",
        "assists AS TotalAssists",
        "minutes AS TotalMinutesPlayed",
        f"{flag('hat_tricks > 0')} AS Scored3PlusGoalsInMatch",
    )


def stream_team_results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute running wins and clean sheets per known team, starting from the stored matches.

    A corrected result retracts the contribution of its previous version.
    """
    data = DataFolder(spark, data_dir)
    live_table = TeamResults(data.teams, data.opening_table(MATCHES))
    return _backfill(live_table, data, [MATCHES], store_dir).drop("row_count")


def stream_oversized_teams(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the known teams with more than 11 players as player records arrive.

    A team is removed from the result once its squad is back within the limit.
    """
    data = DataFolder(spark, data_dir)
    live_table = OversizedTeams(data.teams, data.opening_table(PLAYERS))
    return _backfill(live_table, data, [PLAYERS], store_dir)


def stream_club_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect club changes between consecutive snapshots of each player.

    Snapshots are compared in delivery order, even if they arrive out of order. A player's first
    snapshot does not count as a change.
    """
    return _backfill(ClubChanges(), DataFolder(spark, data_dir), [PLAYERS], store_dir)


def stream_stats_with_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join stat records to match records from the same delivery, regardless of arrival order."""
    data = DataFolder(spark, data_dir)
    live_table = StatsWithMatches()
    return _backfill(live_table, data, [STATS, MATCHES], store_dir, live_table.combine)


def stream_delivery_progress(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count received and invalid records per feed and delivery.

    This allows an office to be alerted to a bad extract while its delivery is still in progress.
    """
    live_table = DeliveryProgress()
    data = DataFolder(spark, data_dir)
    return _backfill(live_table, data, live_table.tables, store_dir, live_table.combine)


def _backfill(
    live_table: LiveTable,
    data: DataFolder,
    feeds: Sequence[Table],
    store_dir: str | None,
    combine: Callable[..., DataFrame] = lambda stream: stream,
    file_format: str = "parquet",
) -> DataFrame:
    store = TableStore(data.spark, store_dir)

    def create_zone(table: Table) -> LandingZone:
        location = store.folder.path(f"landing/{table.feed_name}")
        return LandingZone(data.spark, location, table.feed_schema, file_format)

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return start_live_table(live_table, combine(*streams), store, poll_seconds=None)

    replay(
        {create_zone(t): data.feed(t) for t in feeds},
        "line_id",
        FEED_WAVES,
        start_query,
    )
    return store.read(live_table.name)
