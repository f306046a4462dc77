"""Jobs that load deliveries into individual tables and track the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.literals import literal
from pitchledger.operators.keyed import upsert
from pitchledger.plans import incremental, player_changes
from pitchledger.plans.cleaning import oversized_teams
from pitchledger.plans.runs import DeliveryRun
from pitchledger.refresh import Audit, Refresh
from pitchledger.schema import MATCHES, PLAYERS, STATS, TEAMS, TRANSFERS, Table
from pitchledger.sources.applied import record_applied, unapplied_markers
from pitchledger.sources.deliveries import DataFolder, DeliverySource
from pitchledger.sources.feeds import ARRIVAL_ORDER, cast_feed_lines
from pitchledger.sources.replay import ReplayPlanner
from pitchledger.sources.store import TableStore
from pitchledger.workspace import materialize, scratch_scope


def upsert_players(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all player records, with or without a delivery marker; return the players table.

    Each player's latest record replaces the entire row, and no rows are deleted. The old table
    stays readable until the new one is committed.
    """
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, store_dir)
    with store.transaction() as txn:
        txn.declare(PLAYERS.name, PLAYERS.schema, data.opening_table(PLAYERS))
    updates = data.typed_feed(PLAYERS)
    merged = upsert(store.read(PLAYERS.name), updates, [PLAYERS.key], ARRIVAL_ORDER)
    return store.replace(players=merged).read(PLAYERS.name)


def upsert_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert new, late and corrected results from complete deliveries; return the matches."""
    _, output = _sync_tables(spark, data_dir, store_dir, out_dir, [MATCHES])
    return output.read(MATCHES.cleaned_name)


def sync_cleaned_teams(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert teams and players; return the teams, with an error reason for oversized squads."""
    store, output = _sync_tables(spark, data_dir, store_dir, out_dir, [TEAMS, PLAYERS])
    if store.latest().position is None:
        # No delivery is complete yet, so no run has validated the squad sizes.
        teams = store.read(TEAMS.name)
        players = store.read(PLAYERS.name)
        store.replace(teams_errors=oversized_teams(teams, players))
    error_reasons = store.read(TEAMS.errors_name).select("team_id", "reason")
    return output.read(TEAMS.cleaned_name).join(error_reasons, "team_id", "left")


def sync_cleaned_transfers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert transfers and quarantine those without a player; return the cleaned table."""
    _, output = _sync_tables(spark, data_dir, store_dir, out_dir, [PLAYERS, TRANSFERS])
    return output.read(TRANSFERS.cleaned_name)


def sync_cleaned_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert stats, quarantine orphans and repair card counts; return the cleaned table.

    The raw table keeps the original card counts, and its error table lists both error types.
    """
    _, output = _sync_tables(spark, data_dir, store_dir, out_dir, [PLAYERS, STATS])
    return output.read(STATS.cleaned_name)


def players_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive the previous row of each player a new delivery changes or omits; return the history."""
    store = TableStore(spark, store_dir)
    Refresh(
        DataFolder(spark, data_dir), store, tables=[PLAYERS], audit=Audit.HISTORY
    ).catch_up()
    return store.read("players_history")


def archive_transfer_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append typed transfer records from new complete deliveries to an archive, and return it.

    The raw table keeps only a transfer's latest version; the archive keeps every version received.
    Delivery markers may arrive in any order, and each delivery is appended exactly once.
    """
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, store_dir)
    with store.transaction() as txn:
        txn.declare(
            "transfer_lines", f"line_id bigint, delivery_id bigint, {TRANSFERS.schema}"
        )
    for run in DeliveryRun.waiting(
        unapplied_markers(data.markers(), store), position=None
    ):
        with store.transaction() as txn:
            record_applied(txn, run)
            txn.append(
                "transfer_lines", _read_typed_lines(data, run, TRANSFERS).drop("folder")
            )
    return store.read("transfer_lines")


def player_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of players for point-in-time lookups by delivery.

    A version is valid from ``valid_from`` (null for the stored row) until ``valid_to`` (null for
    the current one). Omitting a player from a delivery does not close the current version.
    """
    data = DataFolder(spark, data_dir)
    return player_changes.player_versions(data.players, data.delivered(PLAYERS))


def player_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values populated, cleared or overwritten per delivery and player column.

    A spike in ``cleared`` usually indicates a corrupt snapshot.
    """
    data = DataFolder(spark, data_dir)
    return player_changes.field_changes(
        data.players, data.delivered(PLAYERS), data.markers()
    )


def incremental_player_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each new delivery into ``player_totals``; return the totals that each one changed.

    If a delivery's marker arrives out of order, all deliveries from that point on are replayed in
    order, in a single commit.
    """
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, store_dir)
    job = ReplayPlanner("update of the totals", data, store, [STATS])
    with scratch_scope():
        if replay := job.replay_for(data.markers()):
            with store.revising(replay.start):
                _update_totals(job, replay.markers)
    _update_totals(job, data.markers())
    return store.read("player_total_changes")


def _read_typed_lines(
    source: DeliverySource, run: DeliveryRun, table: Table
) -> DataFrame:
    return cast_feed_lines(
        source.extracts(run.delivery_ids, [table]).lines[table], table
    )


def _update_totals(job: ReplayPlanner, markers: DataFrame) -> None:
    if not job.store.latest().version:
        with job.store.transaction() as txn:
            job.declare(txn)
            txn.declare("player_total_changes", incremental.CHANGED_TOTALS_SCHEMA)
            stats = txn.read(STATS.name)
            totals = incremental.opening_totals(stats)
            txn.replace_in_ranges(STATS.name, stats, [STATS.key])
            txn.replace_in_ranges("player_totals", totals, ["player_id"])
    for run in DeliveryRun.waiting(markers, job.store.latest().position):
        _merge_totals(job, run)


@scratch_scope()
def _merge_totals(job: ReplayPlanner, run: DeliveryRun) -> None:
    """Compute the run's changes in one pass, then commit one transaction per delivery."""
    store = job.store
    updates = _read_typed_lines(job.source, run, STATS)
    existing = store.read(STATS.name, only=updates.select(STATS.key))
    stats = materialize(
        incremental.stat_changes(existing, updates), "stat-changes", ["delivery_id"]
    )
    affected_ids = stats.selectExpr(
        "explode(array(player_id, previous.player_id)) AS player_id"
    )
    totals = incremental.changed_totals(
        store.read("player_totals", only=affected_ids), stats
    )
    totals = materialize(totals, "changed-totals", ["delivery_id"])
    for delivery in run.one_by_one():
        delivery_filter = f"delivery_id = {literal(delivery.last)}"
        with store.transaction(delivery.last) as txn:
            job.declare(txn)
            record_applied(txn, delivery)
            txn.merge(
                STATS.name, stats.filter(delivery_filter).drop("previous"), [STATS.key]
            )
            txn.merge("player_totals", totals.filter(delivery_filter), ["player_id"])
            txn.append("player_total_changes", totals.filter(delivery_filter))


def _sync_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    out_dir: str | None,
    tables: Sequence[Table],
) -> tuple[TableStore, TableStore]:
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, store_dir)
    output = TableStore(spark, out_dir)
    Refresh(data, store, output, tables=tables, audit=Audit.ERRORS).catch_up()
    return store, output
