"""Test shuffle volume when reading large CSV files. The input files are synthetic."""

from __future__ import annotations

from pitchledger.sources.csv_files import read_csv_lines
from tests.support.csv_model import split_lines
from tests.support.frames import collect_rows, settings
from tests.support.small_league import write_files
from tests.support.stages import rows_shuffled_by

LINE_COUNT = 200_000


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    text = "".join(
        f"{n},plain\n" if n % 500 else f'{n},"two\nlines"\n' for n in range(LINE_COUNT)
    )
    folder = write_files(tmp_path, {"teams.csv": text})
    actual = []

    def collect_lines() -> None:
        actual.extend(
            collect_rows(read_csv_lines(spark, folder)["line_id", "line_text"])
        )

    # High enough to broadcast the list of file splits, but not the list of quoted line breaks.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        shuffled_count = rows_shuffled_by(spark, collect_lines)
    assert [line for _, line in sorted(actual)] == split_lines(text)
    assert shuffled_count < LINE_COUNT / 5
