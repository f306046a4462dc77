"""Test reading and writing CSV files on disk. Malformed lines and edge cases are synthetic."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path
from random import Random

from pitchledger.functions.fields import NULL_TOKENS
from pitchledger.jobs import csv_loads
from pitchledger.schema import TEAMS
from pitchledger.sources.csv_export import write_csv
from pitchledger.sources.csv_files import read_csv_lines
from pitchledger.sources.store import TableStore
from tests.support.frames import row_multiset, collect_rows, settings, write_folder
from tests.support.small_league import FIRST_DELIVERY, write_files

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


def random_edge_case_text(rng: Random) -> str:
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "é",
        "😀",
    ]
    return "".join(rng.choices([*tokens, "\ufeff", "\u2028", "NA"], k=rng.randrange(5)))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "players.csv": "\ufeffName,PlayerID\r\nAna,1\r\n\r\nNA,3.0\r\n",
        "a b+c%20/é/players.csv": 'Notes,PlayerID,Name,Name\nx,2," B\r\n""n"" ",other\nx,2.5',
        "ignored/teams.txt": "TeamID\n1",
    }
    players = csv_loads.csv_scan_players(spark, write_files(tmp_path / "in put", files))
    assert row_multiset(
        players.select("folder", "player_id", "player_name")
    ) == row_multiset(
        [
            ("", 1, "Ana"),
            ("", 3, None),
            ("a b+c%20/é", 2, ' B\r\n"n" '),
            ("a b+c%20/é", None, None),
        ]
    )


def test_unmatched_quote_rejects_only_its_own_line(spark, tmp_path):
    text = 'PlayerID,Name\n1,"cut\n2,Bo\n3,"two\nlines"\n4,"cut\n5,"Eli"\n6,end"\n7,too,many\n8,Hal'
    folder = write_files(tmp_path / "in", {"players.csv": text})
    output = str(tmp_path / "out")
    players = csv_loads.csv_scan_players(spark, folder, output)
    assert row_multiset(players.select("player_id", "player_name")) == row_multiset(
        [(2, "Bo"), (3, "two\nlines"), (5, "Eli"), (8, "Hal")]
    )
    malformed_df = TableStore(spark, output).read("broken_lines")
    assert row_multiset(malformed_df.select("line_id", "line_text")) == row_multiset(
        [(2, '1,"cut'), (6, '4,"cut'), (8, '6,end"'), (9, "7,too,many")]
    )


def test_record_order_and_line_breaks_are_preserved_across_splits(
    spark, tmp_path, as_if_large
):
    rng = Random(4)
    quoted = (
        '"' + random_edge_case_text(rng).replace('"', '""') + '"' for _ in range(6000)
    )
    records = [",".join(fields) for fields in zip(quoted, quoted, quoted)]
    folder = write_files(tmp_path, {"teams.csv": "\n".join(records)})
    with settings(spark, TINY_SPLITS):
        lines = read_csv_lines(spark, folder).orderBy("line_id").select("line_text")
        assert [text for (text,) in collect_rows(lines)] == records


def test_long_field_is_not_truncated(spark, tmp_path):
    name = 'a",' * 200_000
    text = 'PlayerID,Name\n1,"' + name.replace('"', '""') + '"'
    players = csv_loads.csv_scan_players(
        spark, write_files(tmp_path, {"players.csv": text})
    )
    assert collect_rows(players.select("player_name")) == [(name,)]


def test_initial_load_reconciles_record_counts(spark, tmp_path):
    files = FIRST_DELIVERY | {"late/teams.csv": 'TeamID,TeamName\n1,Tigers\n2,"cut'}
    store = str(tmp_path / "store")
    output = str(tmp_path / "out")
    folder = write_files(tmp_path / "in", files)
    counts = csv_loads.first_load_from_csv(spark, folder, store, output)
    assert row_multiset(counts) == row_multiset(
        [
            ("Teams", 5, 4, 1, 0, 0),
            ("Players", 6, 6, 0, 0, 0),
            ("Matches", 4, 4, 0, 0, 0),
            ("Player Stats", 9, 6, 0, 2, 4),
            ("Player Transfers", 5, 4, 0, 1, 0),
        ]
    )
    assert (
        TableStore(spark, output)
        .read("final_view")
        .filter("team_name = 'Tigers'")
        .count()
        == 3
    )


def test_csv_export_round_trips(spark, tmp_path):
    rng = Random(5)
    teams = [
        (
            n,
            random_edge_case_text(rng),
            n,
            random_edge_case_text(rng),
            None,
            random_edge_case_text(rng),
            None,
            random_edge_case_text(rng),
        )
        for n in range(1500)
    ]
    teams.append((-1, "long\n" * 50_000, *[None] * 6))
    expected = row_multiset(
        [[None if v in NULL_TOKENS else v for v in team] for team in teams]
    )

    output = str(tmp_path / "out")
    csv_loads.csv_export_teams(
        spark, write_folder(tmp_path / "old", teams=[(9999,)]), output
    )
    folder = write_folder(tmp_path / "data", teams=teams)
    assert row_multiset(csv_loads.csv_export_teams(spark, folder, output)) == expected

    [location] = TableStore(spark, output).latest().tables["teams_csv"].folders
    parts = Path(location.removeprefix("file:")).glob("*.csv")
    files = {
        f"{n}/teams.csv": part.read_bytes().decode() for n, part in enumerate(parts)
    }
    assert all(
        text.startswith(",".join(TEAMS.headers) + "\n") for text in files.values()
    )
    reloaded_df = csv_loads.scan_csv(
        spark, write_files(tmp_path / "again", files), TEAMS, None
    )
    assert row_multiset(reloaded_df.drop("folder")) == expected


def test_single_file_export_writes_one_part_file(spark, tmp_path):
    write_csv(
        spark.range(20).selectExpr("id", "'a\"b' AS text"),
        f"{tmp_path}/x",
        single_file=True,
    )
    [part] = (tmp_path / "x").glob("*.csv")
    assert Counter(row["text"] for row in csv.DictReader(part.open())) == {'a"b': 20}
