"""Test that the orphan check on stats shuffles distinct player IDs rather than stat rows."""

from __future__ import annotations

import pytest

from pitchledger.operators import quality
from pitchledger.plans.cleaning import filter_known_players
from pitchledger.plans.runs import DeliveryRun
from pitchledger.plans.timelines import RunTimelines
from pitchledger.schema import PLAYERS, STATS
from pitchledger.sources.deliveries import DataFolder
from tests.support.frames import row_multiset, collect_rows, write_folder
from tests.support.stages import rows_shuffled_by

pytestmark = pytest.mark.usefixtures("as_if_large")

STORED_STATS = [(n, n % 10 or None) for n in range(6_000)]


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Create a dataset with players 1-6 stored, 7 and 8 in deliveries 1 and 2, and 9 missing."""
    players = [(n,) for n in range(1, 7)]
    feed_rows = [(1, 1, 7), (2, 1, None), (3, 2, 8)]
    folder = write_folder(
        tmp_path, players=players, players_feed=feed_rows, player_stats=STORED_STATS
    )
    return DataFolder(spark, folder)


def cleaned(data: DataFolder):
    return filter_known_players(data.stats, data.players, STATS)


def refreshed(data: DataFolder):
    lines = data.extracts([1, 2], [PLAYERS, STATS]).lines
    return RunTimelines(DeliveryRun((1, 2), ("", "")), data.all_stored(), lines).result(
        STATS
    )


def get_expected_stats_up_to(max_player_id: int):
    return row_multiset(
        [row for row in STORED_STATS if row[1] and row[1] <= max_player_id]
    )


@pytest.mark.parametrize(("checked", "last_player"), [(cleaned, 6), (refreshed, 7)])
def test_orphan_check_does_not_shuffle_stored_stats(spark, data, checked, last_player):
    valid_rows = []
    shuffled_count = rows_shuffled_by(
        spark, lambda: valid_rows.extend(collect_rows(checked(data)))
    )
    assert row_multiset([row[:2] for row in valid_rows]) == get_expected_stats_up_to(
        last_player
    )
    assert shuffled_count < len(STORED_STATS) / 10


@pytest.mark.parametrize(("checked", "last_player"), [(cleaned, 6), (refreshed, 7)])
def test_orphan_keys_are_not_broadcast_above_row_limit(
    data, monkeypatch, checked, last_player
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_ROWS", 1)
    assert (
        quality.find_broadcastable_orphan_keys(data.stats, data.players, "player_id")
        is None
    )
    assert row_multiset(
        checked(data)["stat_id", "player_id"]
    ) == get_expected_stats_up_to(last_player)
