"""Test the refresh against a reference model that applies deliveries sequentially."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from pitchledger.jobs import refreshes
from pitchledger.plans import runs
from pitchledger.schema import TABLES
from pitchledger.sources.store import TableStore
from tests.support.frames import row_multiset, write_folder
from tests.support.model import ReferenceLeague


class SimulatedCrash(Exception):
    pass


def make_store_crashing_after(store: TableStore, table_name: str) -> TableStore:
    def crash_after_write(name: str) -> None:
        if name == table_name:
            raise SimulatedCrash

    return TableStore(store.spark, store.folder.location, after_write=crash_after_write)


def assert_store_equals(store: TableStore, league: ReferenceLeague) -> None:
    for table in TABLES:
        assert row_multiset(store.read(table.name)) == row_multiset(
            league.tables[table].values()
        )
    for table, errors in league.errors.items():
        assert row_multiset(store.read(table.errors_name)) == row_multiset(errors)
        all_errors = [
            row for source_table, *row in league.error_history if source_table is table
        ]
        assert row_multiset(store.read(table.error_history_name)) == row_multiset(
            all_errors
        )
    assert row_multiset(store.read("players_history")) == row_multiset(league.history)
    assert row_multiset(store.read("cleaning_log")) == row_multiset(league.log)
    assert row_multiset(store.read("record_counts")) == row_multiset(league.counts)


def test_refresh_handles_multiple_pages_of_delivery_markers(
    spark, dirty_folder, dirty_tables, monkeypatch
):
    for module in (runs, refreshes):
        monkeypatch.setattr(module, "MARKERS_PER_PAGE", 3)
    counts = refreshes.refresh_record_counts(spark, dirty_folder)
    assert row_multiset(counts) == row_multiset(
        ReferenceLeague.after_all_deliveries(dirty_tables).counts
    )


def test_new_as_of_date_updates_ages_without_new_delivery(spark, tmp_path):
    folder = write_folder(
        tmp_path / "data", players=[(1, 1, "Ana", None, date(2003, 1, 1))]
    )
    store = str(tmp_path / "store")
    output = TableStore(spark, str(tmp_path / "out"))
    for year, expected_flag in ((2025, 0), (2030, 1), (2030, 1)):
        refreshes.league_refresh(
            spark, folder, store, output.folder.location, date(year, 1, 1)
        )
        for name in ("final_view", "final_view_csv"):
            assert output.read(name).first().AgeBetween25And30 == expected_flag
    first_commit = output.commit_at(1)
    last_commit = output.latest()
    assert (
        last_commit.version == 2
        and last_commit.tables["cleaned_players"]
        == first_commit.tables["cleaned_players"]
    )
