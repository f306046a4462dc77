"""Jobs that run the refresh over all tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.operators.keyed import DELETED, UPDATED, null_safe_join
from pitchledger.plans import audit_trail
from pitchledger.plans.cleaning import cleaning_log
from pitchledger.plans.rules import DEFAULT_AS_OF, SQUAD_LIMIT
from pitchledger.plans.runs import MARKERS_PER_PAGE, DeliveryRun
from pitchledger.plans.timelines import RunTimelines
from pitchledger.refresh import AUDIT_TABLES, Audit, Refresh, StrictRefresh
from pitchledger.schema import CHECKED_TABLES, PLAYERS, STATS, TABLES, TRANSFERS, Table
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.store import TableStore
from pitchledger.sources.table_files import empty_frame
from pitchledger.workspace import materialize


class SimulatedFailure(Exception):
    """Injected failure that aborts a refresh during the crash recovery check."""


def league_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the full pipeline: apply new complete deliveries, publish, and return ``final_view``.

    Writes the raw tables, player history, error tables, cleaning log, record counts and
    unparseable fields to ``store_dir``. Writes the cleaned tables and ``final_view`` (also
    exported as CSV) to ``out_dir``.
    """
    output = TableStore(spark, out_dir)
    Refresh(
        DataFolder(spark, data_dir), TableStore(spark, store_dir), output, as_of
    ).catch_up()
    return output.read("final_view")


def refresh_record_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``record_counts``, the counts of input lines and stored rows per delivery and table.

    Deliveries are replayed using only their key columns, and no raw table is written.
    """
    counts = [
        audit_trail.record_counts(timelines.whole, timelines.lines, timelines.run)
        for timelines in _replay_deliveries(DataFolder(spark, data_dir), TABLES)
    ]
    return _save_audit(TableStore(spark, out_dir), Audit.COUNTS, counts)


def refresh_cleaning_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``cleaning_log``, the rule violations and their reasons per delivery.

    Deliveries are replayed using only the columns the rules need, and no raw table is written.
    """
    logs = []
    for timelines in _replay_deliveries(
        DataFolder(spark, data_dir), [PLAYERS, *CHECKED_TABLES]
    ):
        errors = {
            table: audit_trail.errors(
                table, timelines.whole, timelines.run, SQUAD_LIMIT
            )
            for table in CHECKED_TABLES
        }
        logs.append(cleaning_log(errors, "delivery_id"))
    return _save_audit(TableStore(spark, out_dir), Audit.LOG, logs)


def refresh_strict_types(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply only deliveries with no unparseable fields; return every delivery's check result."""
    store = TableStore(spark, store_dir)
    StrictRefresh(DataFolder(spark, data_dir), store, audit=Audit.NONE).catch_up()
    return store.read(StrictRefresh.VERDICTS)


def refresh_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Verify that a store on this file system recovers from a failed run.

    Injects a failure into the last delivery, after the players table is written and before the
    other tables are. Then restarts the refresh and replays that delivery's marker to check
    idempotency. The returned per-player row counts must match those of an uninterrupted refresh.
    """
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, store_dir)
    refresh = Refresh(data, store, audit=Audit.HISTORY)
    last_id = literal(data.markers().selectExpr("nvl(max(delivery_id), 0)").first()[0])
    refresh.catch_up(data.markers().filter(f"delivery_id < {last_id}"))

    def fail_after_players(table_name: str) -> None:
        if table_name == PLAYERS.name:
            raise SimulatedFailure

    commit_before_failure = store.latest()
    failing_store = TableStore(
        spark,
        store.folder.location,
        concurrent_writes=1,
        after_write=fail_after_players,
    )
    with suppress(SimulatedFailure):
        replace(refresh, store=failing_store).catch_up()
    if store.latest() != commit_before_failure:
        raise RuntimeError("Readers can see a run that did not finish")

    restarted = replace(refresh, store=TableStore(spark, store.folder.location))
    restarted.catch_up()
    if restarted.catch_up(data.markers().filter(f"delivery_id = {last_id}")):
        raise RuntimeError("A finished delivery was applied again")
    return _count_rows_per_player(store)


def _replay_deliveries(
    data: DataFolder, tables: Sequence[Table]
) -> Iterator[RunTimelines]:
    """Replay all complete deliveries over the initial tables, yielding each run's timelines."""
    stored = {table: data.stored(table) for table in tables}
    for run in DeliveryRun.waiting(data.markers(), None, MARKERS_PER_PAGE):
        timelines = RunTimelines(
            run, stored, data.extracts(run.delivery_ids, tables).lines
        )
        yield timelines
        if len(run.delivery_ids) == MARKERS_PER_PAGE:
            stored = {
                table: materialize(timelines.result(table), "replay")
                for table in tables
            }


def _save_audit(
    output: TableStore, audit_type: Audit, run_dfs: list[DataFrame]
) -> DataFrame:
    """Overwrite an audit table, partitioned by ``delivery_id``, and return it."""
    name, schema = AUDIT_TABLES[audit_type]
    df = union_all([empty_frame(output.spark, schema), *run_dfs])
    with output.transaction() as txn:
        txn.replace(name, df, partition_by="delivery_id")
    return output.read(name).selectExpr(*df.columns)


def _count_rows_per_player(store: TableStore) -> DataFrame:
    table_names = [PLAYERS.name, STATS.name, TRANSFERS.name, "players_history"]
    players, stats, transfers, history = store.read_all(table_names).values()
    tagged = union_all(
        [
            stats.selectExpr("player_id", "'stat' AS kind"),
            transfers.selectExpr("player_id", "'transfer' AS kind"),
            history.selectExpr("player_id", "operation AS kind"),
        ]
    )
    kinds = {
        "stat_rows": "stat",
        "transfer_rows": "transfer",
        "updated_rows": UPDATED,
        "deleted_rows": DELETED,
    }
    counts = tagged.groupBy("player_id").agg(
        *named_columns(
            **{name: f"count_if(kind = '{kind}')" for name, kind in kinds.items()}
        )
    )
    return null_safe_join(players, counts, ["player_id"], "left").selectExpr(
        "player_id",
        "team_id",
        "market_value",
        *(f"nvl({name}, 0) AS {name}" for name in kinds),
    )
