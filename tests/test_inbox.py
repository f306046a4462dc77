"""Test inbox ingestion from disk against a Python reference. Malformed files are synthetic."""

from __future__ import annotations
from random import Random

import pyarrow.parquet as pq
import pytest

from pitchledger.jobs import csv_loads
from pitchledger.sources import csv_files
from pitchledger.sources.store import TableStore
from tests.support.csv_model import split_lines, parse_typed_records
from tests.support.frames import row_multiset, collect_rows
from tests.support.small_league import FIRST_DELIVERY, SECOND_DELIVERY, write_files


def read_parquet_rows(folder, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def delivered(files: list[tuple], delivery_id: int, table) -> list[tuple]:
    contents = (
        file[3] for file in sorted(files) if file[1:3] == (delivery_id, table.file_name)
    )
    return [
        record for content in contents for record in parse_typed_records(content, table)
    ]


def test_record_splitting_matches_sequential_parser_on_random_quotes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "BLOCK_LINES", 2)
    tokens = ['"', '"', '""', ",", ',"', '",', "a", "\n", "\n", "\r\n", "\r"]
    text = (
        "".join(Random(8).choices(tokens, k=30_000))
        + '\n\n1,"x"y\n1,"'
        + "2,Bo\n" * 50
        + '"'
    )
    lines = csv_files.read_csv_lines(spark, write_files(tmp_path, {"teams.csv": text}))
    assert [
        line for (line,) in collect_rows(lines.orderBy("line_id")[["line_text"]])
    ] == split_lines(text)


def test_trailing_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    endings = ["a\r", "a\r\n", "a", '"a\nb"\r', '"a\nb"', "a\n\r"]
    texts = [bom + ending for bom in ("", "\ufeff") for ending in endings]
    files = {f"{number}.csv": text for number, text in enumerate(texts)}
    lines = csv_files.read_csv_lines(spark, write_files(tmp_path, files))
    expected = [
        (name, line) for name, text in files.items() for line in split_lines(text)
    ]
    assert row_multiset(lines["file_name", "line_text"]) == row_multiset(expected)


def test_refresh_recovers_from_failure_between_commits(spark, tmp_path, monkeypatch):
    store, output = (
        TableStore(spark, str(tmp_path / name)) for name in ("store", "out")
    )
    original_add = TableStore._add

    def refresh(files: dict[str, str], **options):
        folders = (
            write_files(tmp_path / "in", files),
            store.folder.location,
            output.folder.location,
        )
        return csv_loads.refresh_from_csv(spark, *folders, **options)

    def fail_on_output_commit(self, commit) -> None:
        if self.folder.location == output.folder.location:
            raise OSError("stopped for the test")
        original_add(self, commit)

    refresh(FIRST_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "_add", fail_on_output_commit)
        refresh(SECOND_DELIVERY)
    commit_at_failure = store.latest()
    assert (
        refresh(SECOND_DELIVERY).count()
        == refresh(SECOND_DELIVERY, delivery_id=2).count()
        == 7
    )
    assert (
        store.latest() == commit_at_failure
        and store.read("players_history").count() == 2
    )
