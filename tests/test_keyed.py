from __future__ import annotations

import pytest

from pitchledger.operators.keyed import (
    change_history,
    changed_rows,
    common_keys,
    deduplicate_keep_last,
    upsert,
)
from pitchledger.operators.timeline import row_versions
from tests.support.frames import row_multiset, make_df, physical_plan


@pytest.fixture
def stored(spark):
    return make_df(
        spark, "id bigint, value string", [(1, "a"), (2, None), (3, "c"), (None, "n")]
    )


@pytest.fixture
def incoming(spark):
    rows = [
        (1, "x", 1),
        (1, None, 2),
        (2, None, 3),
        (4, "d", 4),
        (None, "p", 6),
        (None, "q", 5),
    ]
    return make_df(spark, "id bigint, value string, line bigint", rows)


def test_upsert_replaces_entire_row_with_latest_record(stored, incoming):
    merged_df = upsert(stored, incoming, ["id"], ["line"])
    assert row_multiset(merged_df) == row_multiset(
        [(1, None), (2, None), (3, "c"), (4, "d"), (None, "p")]
    )
    assert row_multiset(upsert(merged_df, incoming, ["id"], ["line"])) == row_multiset(
        merged_df
    )


def test_rows_are_partially_deduplicated_before_shuffle(incoming):
    plan = physical_plan(deduplicate_keep_last(incoming, ["id"], ["line"]))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_change_history_records_old_rows_using_null_safe_equality(stored, incoming):
    snapshot = deduplicate_keep_last(incoming, ["id"], ["line"])
    assert row_multiset(
        change_history(stored, snapshot, ["id"], "noon")
    ) == row_multiset(
        [
            (1, "a", "Updated", "noon"),
            (None, "n", "Updated", "noon"),
            (3, "c", "Deleted", "noon"),
        ]
    )
    assert row_multiset(changed_rows(stored, snapshot, ["id"])) == row_multiset(
        [(1, "a"), (None, "n")]
    )
    assert change_history(stored, stored, ["id"], "noon").isEmpty()


def test_common_keys_are_distinct(stored, incoming):
    assert row_multiset(common_keys(stored, incoming, ["id"])) == row_multiset(
        [(1,), (2,), (None,)]
    )


def test_reverting_to_previous_values_creates_new_version(spark, stored):
    updates = [(1, "a", 10, 1), (1, "b", 20, 2), (1, "b", 30, 3), (1, "a", 50, 4)]
    updates_df = make_df(
        spark, "id bigint, value string, delivery_id bigint, line bigint", updates
    )
    versions = row_versions(stored.filter("id = 1"), updates_df, "id", ["line"])
    assert row_multiset(versions) == row_multiset(
        [(1, "a", 1, None, 20), (1, "b", 2, 20, 50), (1, "a", 3, 50, None)]
    )
