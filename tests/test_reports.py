from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchledger.jobs import adhoc, reports
from pitchledger.jobs.cross_checks import cross_check_sql
from pitchledger.jobs.listings.players import players_by_value
from pitchledger.sources.sql_scripts import split_statements
from pitchledger.sources.store import TableStore
from tests.support.frames import (
    row_multiset,
    duckdb_query,
    collect_rows,
    physical_plan,
    settings,
    write_folder,
)

SORT_COLUMNS = {
    "team_average_age": ["average_age"],
    "team_wins": ["totalhomewins", "totalawaywins"],
    "record_transfers": ["player_name"],
    "team_clean_sheets": ["clean_sheets"],
}


def get_expected_order(folder: str, name: str, columns: list[str]) -> list[tuple]:
    result = duckdb_query(folder, cross_check_sql(name))
    column_indices = [list(result.columns).index(column) for column in columns]
    return [tuple(row[index] for index in column_indices) for row in result.fetchall()]


@pytest.mark.parametrize(("name", "columns"), SORT_COLUMNS.items())
def test_report_is_returned_and_saved_in_sort_order(
    spark, dirty_folder, tmp_path, name, columns
):
    expected = get_expected_order(dirty_folder, name, columns)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_rows(getattr(reports, name)(spark, dirty_folder).select(*columns))
            == expected
        )
        reports.league_reports(spark, dirty_folder, str(tmp_path), names=[name])

    [location] = TableStore(spark, str(tmp_path)).latest().tables[name].folders
    part_files = sorted(Path(location.removeprefix("file:")).glob("*.parquet"))
    saved_rows = [
        row
        for file in part_files
        for row in pq.read_table(file, columns=columns).to_pylist()
    ]
    assert [tuple(row.values()) for row in saved_rows] == expected


def test_null_sorts_as_largest_value(spark, dirty_folder):
    columns = ["market_value", "player_name"]
    actual = collect_rows(players_by_value(spark, dirty_folder).select(*columns))
    assert actual == get_expected_order(dirty_folder, "players_by_value", columns)


def test_reports_handle_empty_league(spark, tmp_path):
    folder = write_folder(tmp_path)
    assert collect_rows(reports.minutes_split(spark, folder)) == [(0, 0, None, None)]
    expected = duckdb_query(folder, cross_check_sql("league_reports")).fetchall()
    assert row_multiset(reports.league_reports(spark, folder)) == row_multiset(expected)


def test_report_prunes_unused_columns(spark, dirty_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(reports.top_scorers(spark, dirty_folder))
    assert "ReadSchema: struct<player_id:bigint,goals:int>" in plan


def test_unknown_report_is_rejected(spark, dirty_folder):
    with pytest.raises(ValueError, match="Unknown report"):
        reports.league_reports(spark, dirty_folder, names=["top_goalkeepers"])


def test_split_statements_ignores_semicolons_in_comments_and_quotes():
    statements = [
        "-- it's; a comment\nSELECT ';', 'it''s;', 'a\\';', r'\\'",
        'SELECT /* one; /* two; */ still; */ 1 AS "a;b", 2 AS `c;`',
    ]
    script = ";\n".join(["", statements[0], "/* only a comment */", statements[1]])
    for suffix in ("", "; -- the end"):
        assert list(split_statements(script + suffix)) == statements


def test_split_statements_parses_double_quotes_like_spark(spark):
    statements = [r'SELECT "a\";b"', r'SELECT r"c\"', 'SELECT "d;"']
    assert [spark.sql(statement).first()[0] for statement in statements] == [
        'a";b',
        "c\\",
        "d;",
    ]
    assert list(split_statements(";".join(statements))) == statements


def test_sql_script_saves_results_with_duplicate_or_special_column_names(
    spark, tmp_path
):
    script = tmp_path / "2025 league report.sql"
    script.write_text("""
        CREATE TEMPORARY VIEW ids AS SELECT team_id FROM cleaned_teams;
        SELECT team_id, -team_id AS Team_Id, 0 AS team_id_2, NULL AS "a. b" FROM ids;
        SELECT count(*) FROM ids WHERE false
        """)
    folder = write_folder(tmp_path / "data", teams=[(1,), (2,)])
    output_store = TableStore(spark)
    profile_df = adhoc.sql_script_results(
        spark, folder, script, output_store.folder.location
    )
    assert sorted(collect_rows(profile_df)) == [
        (2, 1, "team_id", 2, 2, 2),
        (2, 2, "Team_Id", 2, 2, 2),
        (2, 3, "team_id_2", 2, 2, 1),
        (2, 4, "a. b", 2, 0, 0),
        (3, 1, "count(1)", 1, 1, 1),
    ]
    assert row_multiset(output_store.read("_2025_league_report_2")) == row_multiset(
        [(1, -1, 0, None), (2, -2, 0, None)]
    )
