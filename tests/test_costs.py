"""Test how much data jobs read and shuffle when tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from pitchledger.jobs import adhoc, reports
from pitchledger.jobs.listings.transfers import record_fee
from pitchledger.schema import PLAYERS, STATS
from pitchledger.sources import store as store_module
from pitchledger.sources.store import TableStore
from pitchledger.streaming.club_changes import ClubChanges
from pitchledger.streaming.totals import PlayerTotals
from pitchledger.streaming.upserts import LatestRows
from tests.support.frames import (
    row_multiset,
    make_df,
    physical_plan,
    watching_writes,
    write_folder,
)
from tests.support.stages import stages_run_by

pytestmark = pytest.mark.usefixtures("as_if_large")


def rows_read_by(spark, action) -> int:
    """Return the number of rows that tasks read from files while the action runs."""
    return sum(stage.inputRecords() for stage in stages_run_by(spark, action))


def prepare_store(spark, live_table) -> TableStore:
    store = TableStore(spark)
    with store.transaction() as txn:
        live_table.prepare(txn)
    return store


def rows_read_by_batch(store: TableStore, live_table, batch_df) -> int:
    def apply_batch() -> None:
        with store.transaction() as txn:
            live_table.apply(txn, batch_df)

    return rows_read_by(store.spark, apply_batch)


@pytest.mark.parametrize("keeps_totals", [False, True])
def test_rows_read_per_batch_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch, keeps_totals
):
    monkeypatch.setattr(store_module, "ROWS_PER_RANGE", 1000)
    batch_df = make_df(
        spark, STATS.feed_schema, [(1, 1, 5, 2, 1, "4"), (2, 1, 10**9, 2, 1, "2")]
    )
    rows_read = []
    for size in (4_000, 40_000):
        initial_path = str(tmp_path / str(size))
        stats = spark.range(size).selectExpr(
            "id AS stat_id", "id div 2 AS player_id", "1 AS goals"
        )
        stats.repartition(2).write.parquet(initial_path)
        live_table = (
            PlayerTotals(initial_path)
            if keeps_totals
            else LatestRows(STATS, initial_path)
        )
        store = prepare_store(spark, live_table)
        rows_read.append(rows_read_by_batch(store, live_table, batch_df))
        goals = (
            store.read(live_table.name).filter("player_id = 2").groupBy().sum("goals")
        )
        assert row_multiset(goals) == row_multiset([(7,)])
    assert rows_read[1] <= rows_read[0] < (4_000 if keeps_totals else 1)


def test_in_order_snapshots_are_not_reread(spark):
    live_table, input_files = ClubChanges(), []
    store = prepare_store(spark, live_table)
    rows_read_by_batch(
        store, live_table, make_df(spark, PLAYERS.feed_schema, [(1, 1, 7, 10)])
    )
    [archive_path] = store.latest().tables[live_table.snapshots_name].folders
    with watching_writes(lambda df: input_files.extend(df.inputFiles())):
        rows_read_by_batch(
            store, live_table, make_df(spark, PLAYERS.feed_schema, [(2, 2, 7, 11)])
        )
    assert input_files and not any(
        archive_path.rpartition("/")[2] in file for file in input_files
    )
    assert row_multiset(store.read(live_table.name)) == row_multiset([(7, 2, 10, 11)])


def test_facts_are_partially_aggregated_before_shuffle(spark, dirty_folder):
    plans = [physical_plan(record_fee(spark, dirty_folder))]
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        names = ["top_scorers", "top_contributors", "most_minutes", "minutes_split"]
        reports.league_reports(spark, dirty_folder, names=names)
    assert len(plans) == 5
    for plan in plans:
        plan_above_scan = re.split(
            r"FileScan parquet \[[^\]]*(?:goals|mins_played|trans_fee)", plan
        )[0]
        assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


def test_query_requires_only_referenced_tables(spark, tmp_path):
    write_folder(tmp_path / "all", teams=[(1,)])
    (tmp_path / "teams.parquet").write_bytes(
        (tmp_path / "all/teams.parquet").read_bytes()
    )
    teams = adhoc.query_cleaned_tables(
        spark, str(tmp_path), "SELECT team_id FROM Cleaned_Teams"
    )
    assert row_multiset(teams) == row_multiset([(1,)])
    assert not spark.catalog.tableExists("cleaned_teams")
