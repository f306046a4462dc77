from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pitchledger.schema import PLAYERS, STATS
from pitchledger.sources.store import TableStore
from pitchledger.streaming.club_changes import ClubChanges
from pitchledger.streaming.landing import LandingZone
from pitchledger.streaming.runner import start_live_table
from pitchledger.streaming.stat_lines import StatErrors
from pitchledger.streaming.totals import PlayerTotals
from tests.support.frames import row_multiset, make_df


class MicroBatchFeeder:
    """Sends rows to a live table, one micro-batch per call, starting a new streaming query each time."""

    def __init__(self, spark, folder, table, live_table):
        self.landing = LandingZone(spark, str(folder), table.feed_schema)
        self.store = TableStore(spark)
        self.live = live_table

    def send(self, *rows):
        if rows:
            self.landing.add(make_df(self.landing.spark, self.landing.schema, rows))
        start_live_table(
            self.live, self.landing.stream(), self.store, None
        ).awaitTermination()
        return row_multiset(self.store.read(self.live.name))


def fail(*_):
    raise RuntimeError("stopped for the test")


def test_totals_use_latest_correction_regardless_of_arrival_order(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, STATS, PlayerTotals())
    assert feeder.send((1, 2, 100, 7, 1, "3")) == row_multiset([(7, 1, 3, 0, 0, 1)])
    assert feeder.send((2, 1, 100, 7, 1, "9")) == row_multiset([(7, 1, 3, 0, 0, 1)])
    assert feeder.send((3, 3, 100, 7, 1, "1")) == row_multiset([(7, 1, 1, 0, 0, 0)])
    assert feeder.send((4, 3, 100, 8, 1, "1")) == row_multiset([(8, 1, 1, 0, 0, 0)])


def test_late_snapshots_update_and_retract_club_change(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, PLAYERS, ClubChanges())
    assert feeder.send((1, 1, 7, 10), (2, 3, 7, None)) == row_multiset(
        [(7, 3, 10, None)]
    )
    assert feeder.send((3, 2, 7, None)) == row_multiset([(7, 2, 10, None)])
    assert feeder.send((4, 1, 7, None)) == row_multiset([])


@pytest.mark.parametrize(
    "step",
    ["after_write", "_remove_expired"],
    ids=["before the commit", "after the commit"],
)
def test_retried_batch_appends_exactly_once(spark, tmp_path, monkeypatch, step):
    feeder = MicroBatchFeeder(
        spark, tmp_path, STATS, StatErrors(make_df(spark, PLAYERS.schema, [(7,)]))
    )
    feeder.send((1, 1, 100, 404))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feeder.store, step, fail)
        feeder.send((2, 1, 101, 7, 1, "0", "0", "3"))

    assert sorted(error[0] for error in feeder.send().elements()) == [1, 2]
    cleaned_df = feeder.store.read(StatErrors.clean_name)
    assert row_multiset(
        cleaned_df.select("line_id", "yellow_cards", "red_cards")
    ) == row_multiset([(2, 2, 1)])
