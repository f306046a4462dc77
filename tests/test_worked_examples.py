"""Tests of job output against hand-calculated results for a small synthetic league."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pitchledger.jobs import cleaning, streams
from pitchledger.jobs.catalog import all_jobs
from pitchledger.sources.store import TableStore
from tests.support.frames import row_multiset, collect_rows, write_folder

NULL_FIELDS = (None, None, None)
LEAGUE = {
    "teams": [
        (1, "Lions", *NULL_FIELDS, None, None, "France"),
        (2, "Wolves", *NULL_FIELDS, None, None, "Italy"),
        (3, "Owls"),
    ],
    "players": [
        (1, 1, "Ana", *NULL_FIELDS, date(2025, 12, 31), 100),
        (2, 1, "Ben", *NULL_FIELDS, date(2026, 1, 1), None),
        (3, 3, "Cal", *NULL_FIELDS, date(2025, 1, 1), 50),
        (4, 404, "Dev", *NULL_FIELDS, None, 999),
    ],
    "league_matches": [
        (1, date(2024, 6, 30), 1, 2, 2, 0, None, "Ida"),
        (2, date(2024, 7, 1), 2, 3, 1, 1, None, "Ida"),
        (3, None, 3, 1, 0, 3, None, "ida"),
        (4, date(2024, 8, 1), 1, 3, None, 0),
    ],
    "player_stats": [
        (1, 1, 1, 2, 0, 3, 0),
        (2, 1, 2, 1, 0, 1, None),
        (3, 2, 2, 1, 0, None, 2),
        (4, 3, 2, 1),
        (5, 99, 1, 5, 0, 1, 1),
        (6, 3, 3),
        (7, 2, 2, 1),
    ],
    "transfer_history": [
        (1, 1, 2, 1, date(2020, 1, 1), 10),
        (2, 1, 2, 1, date(2020, 6, 1), 30),
        (3, 2, 1, 1, date(2021, 1, 1), 5),
        (4, 3, None, 3),
        (5, 99, 1, 2, date(2020, 1, 1), 1000),
    ],
    "deliveries": [(1, datetime(2025, 1, 1)), (2, datetime(2025, 1, 2))],
    "players_feed": [
        (1, 1, 1, 1, "Ana", *NULL_FIELDS, "12/31/2025", "100.0"),
        (2, 1, 2, 2, "Ben", *NULL_FIELDS, "2026-01-01", "7"),
        (3, 2, 2, 1, "Ben", *NULL_FIELDS, "2026-01-01", "oops"),
        (4, 2, 5, 1, "Eli"),
        (5, 3, 3, 1, "Cal"),
        (6, 2, 4, 404, "DEV", *NULL_FIELDS, None, "999"),
    ],
    "stats_feed": [(1, 1, 8, 5), (2, 2, 9, 5), (3, 2, None, 77), (4, 1, 10, None)],
    "matches_feed": [(1, 2, 1, None, 1, 2, "0", "1"), (2, 1, 1, None, 1, 2, "5", "0")],
    "csv_lines": [
        (line_number, "north", "teams.csv", text)
        for line_number, text in enumerate(
            [
                "Country,TeamID,Notes,TeamName,HomeCity,ManagerName,StadiumName",
                "France,1,x,Lions,Lyon,M1,S1",
                "Italy,two",
                "",
                'Spain,3,"cut',
            ]
        )
    ],
}
EXPECTED_RESULTS = {
    "season_top_scorers": [
        (2023, 1, "Ana", 2, 1),
        (2024, 2, "Ben", 2, 1),
        (2024, 1, "Ana", 1, 2),
        (2024, 3, "Cal", 1, 2),
    ],
    "referee_discipline": [("Ida", 2, 3, 2, 2.5), ("ida", 1, 0, 0, 0.0)],
    "score_reconciliation": [(2, 2, 4, 4, 2), (3, 3, 1, 0, -3)],
    "squad_value_subtotals": [
        ("team", "France", 1, 2, 100, 1),
        ("team", None, 3, 1, 50, 1),
        ("country", "France", None, 2, 100, 1),
        ("country", None, None, 1, 50, 1),
        ("all", None, None, 3, 150, 2),
    ],
    "team_transfer_balance": [
        (1, "Lions", 3, 1, 45, 5, 40),
        (2, "Wolves", 0, 2, 0, 40, -40),
        (3, "Owls", 1, 0, 0, 0, 0),
    ],
    "country_transfer_flows": [
        (2020, "Italy", "France", 2, 1, 40, 30),
        (2021, "France", "France", 1, 1, 5, 5),
        (None, None, None, 1, 1, None, None),
    ],
    "upsert_preview": [
        ("teams", 0, 0, 0, 3),
        ("players", 1, 1, 2, 1),
        ("league_matches", 0, 1, 0, 3),
        ("player_stats", 4, 0, 0, 7),
        ("transfer_history", 0, 0, 0, 5),
    ],
    "late_player_readmission": [(1, 1, 8, 5, 2), (3, 2, None, 77, None)],
    "player_field_changes": [
        (1, "team_id", 0, 0, 1),
        (1, "player_name", 0, 0, 0),
        (1, "market_value", 1, 0, 0),
        (2, "team_id", 0, 0, 1),
        (2, "player_name", 0, 0, 1),
        (2, "market_value", 0, 1, 0),
        *(
            (delivery_id, column, 0, 0, 0)
            for delivery_id in (1, 2)
            for column in ("position", "birthdate", "nationality", "contract_until")
        ),
    ],
    "csv_file_check": [
        ("north", "teams.csv", "FoundedYear,StadiumCapacity", 1, 2, 1, 1, 1, 1)
    ],
    "stream_team_results": [(1, 0, 1, 2), (2, 0, 1, 1), (3, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("league"), **LEAGUE)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, league, name):
    assert row_multiset(all_jobs()[name](spark, league)) == row_multiset(
        EXPECTED_RESULTS[name]
    )


def test_quarantines_orphan_transfers_and_writes_valid_transfers(
    spark, league, tmp_path
):
    errors_df = cleaning.quarantine_orphan_transfers(spark, league, str(tmp_path))
    valid_df = TableStore(spark, str(tmp_path)).read("cleaned_transfer_history")
    assert collect_rows(errors_df[["trans_id"]]) == [(5,)]
    assert row_multiset(valid_df["trans_id", "trans_fee"]) == row_multiset(
        [(1, 10), (2, 30), (3, 5), (4, None)]
    )


def test_oversized_team_is_flagged_but_kept_in_cleaned_table(spark, league, tmp_path):
    errors_df = cleaning.oversized_teams(spark, league, str(tmp_path), limit=1)
    cleaned_df = TableStore(spark, str(tmp_path)).read("cleaned_teams")
    assert collect_rows(errors_df[["team_id"]]) == [(1,)]
    assert row_multiset(cleaned_df[["team_id"]]) == row_multiset([(1,), (2,), (3,)])


def test_club_change_updates_oversized_status_of_both_teams(spark, tmp_path):
    players = [(player_id, 1 if player_id < 12 else 2) for player_id in range(23)]
    feed_rows = [(1, 2, 0, 2), (2, 1, 0, 1)]
    folder = write_folder(
        tmp_path, teams=LEAGUE["teams"], players=players, players_feed=feed_rows
    )
    assert collect_rows(streams.stream_oversized_teams(spark, folder)) == [
        (2, "Wolves", 12)
    ]


def test_fuzzy_player_deduplication_is_transitive_and_idempotent(spark, tmp_path):
    names_by_id = {7: "Anna", 3: " ana ", 9: "Annah", 8: "ANNA", 1: "Bo"}
    tables = {
        "players": [
            (n, n, name, None, date(2000, 1, 1), "FR")
            for n, name in names_by_id.items()
        ],
        "player_stats": [(1, 9, 1, 2), (2, 3, 1, 1), (3, 404, 1, 5), (4, None)],
        "transfer_history": [(1, 8), (2, 404)],
    }
    output_stores = [TableStore(spark), TableStore(spark)]
    folder = write_folder(tmp_path / "first", **tables)
    deduplicated_df = cleaning.merge_duplicate_players(
        spark, folder, output_stores[0].folder.location
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        [(3, " ana ", 3, 4, 2, 1, 3), (1, "Bo", 1, 1, 0, 0, 0)]
    )
    assert row_multiset(output_stores[0].read("merged_ids")) == row_multiset(
        [(7, 3), (8, 3), (9, 3)]
    )
    merged_tables = {name: collect_rows(output_stores[0].read(name)) for name in tables}
    assert dict(row[:2] for row in merged_tables["player_stats"]) == {
        1: 3,
        2: 3,
        3: 404,
        4: None,
    }

    folder = write_folder(tmp_path / "second", **merged_tables)
    cleaning.merge_duplicate_players(spark, folder, output_stores[1].folder.location)
    assert all(
        row_multiset(output_stores[1].read(name)) == row_multiset(merged_tables[name])
        for name in tables
    )
