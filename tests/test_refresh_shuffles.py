"""Tests that a refresh shuffles only the delivered rows, not the rest of the stored table."""

from __future__ import annotations

import pytest

from pitchledger.operators import sparse
from pitchledger.operators.timeline import snapshot_spans, stored_spans
from pitchledger.sources.key_spans import KeySpans
from pitchledger.sources.store import TableStore
from tests.support.frames import row_multiset, make_df, collect_rows
from tests.support.stages import rows_shuffled_by

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 6_000
SPARSE_IDS = [None, *range(1, ROW_COUNT, 500)]


def make_stored_df(spark):
    return spark.range(ROW_COUNT).selectExpr("nullif(id, 0) AS id", "0L AS value")


@pytest.mark.parametrize("max_words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sparse, "MAX_BROADCAST_ROWS", max_words)
    df = make_stored_df(spark).select("id")
    keys_df = df.filter("nvl(id, 0) % 7 = 0")
    bloom_filter = sparse.KeyBloomFilter.of(keys_df.union(keys_df))
    candidates = row_multiset(bloom_filter.candidates(df))
    assert (
        row_multiset(keys_df) <= candidates and bloom_filter.words.count() <= max_words
    )
    assert candidates + row_multiset(bloom_filter.others(df)) == row_multiset(df)


def test_read_by_sparse_keys_avoids_full_table_shuffle(spark):
    store = TableStore(spark).replace(rows=make_stored_df(spark))
    actual = []
    keys_df = make_df(spark, "id bigint", [(key,) for key in SPARSE_IDS])
    shuffled_count = rows_shuffled_by(
        spark, lambda: actual.extend(collect_rows(store.read("rows", keys_df)))
    )
    assert row_multiset(actual) == row_multiset([(key, 0) for key in SPARSE_IDS])
    assert row_multiset(
        store.read("rows", keys_df.selectExpr("int(id) AS id"))
    ) == row_multiset(actual)
    assert shuffled_count < ROW_COUNT / 10


def test_range_predicate_merges_spans_with_narrow_gaps():
    spans = KeySpans(((0, 4000), (4100, 8000), (10**6, 10**6)), has_null=False)
    assert spans.condition("id", 8).count(">=") == 2


def test_undelivered_rows_are_not_shuffled(spark):
    feed_df = make_df(
        spark, "id bigint, delivery_id bigint", [(k, 4) for k in SPARSE_IDS]
    )
    spans = []
    shuffled_count = rows_shuffled_by(
        spark,
        lambda: spans.extend(
            collect_rows(stored_spans(make_stored_df(spark), feed_df, "id"))
        ),
    )
    keys = [None, *range(1, ROW_COUNT)]
    assert row_multiset(spans) == row_multiset(
        [(key, 0, None, 4 if key in SPARSE_IDS else None) for key in keys]
    )
    assert shuffled_count < ROW_COUNT / 10


def test_snapshot_is_shuffled_once(spark):
    stored_df = make_stored_df(spark)
    feed_df = stored_df.selectExpr("*", "1L AS delivery_id", "nvl(id, 0) AS line_id")
    spans_df = snapshot_spans(stored_df, feed_df, "id", ["line_id"])
    assert rows_shuffled_by(spark, spans_df.collect) == 2 * ROW_COUNT


def test_hot_key_rows_are_not_shuffled_to_one_task(spark):
    feed_df = spark.range(0, ROW_COUNT, 1, 4).selectExpr(
        "if(id < 10, id + 1, NULL) AS id",
        "id AS value",
        "id % 2 AS delivery_id",
        "id AS line_id",
    )
    spans_df = snapshot_spans(
        feed_df["id", "value"].limit(0), feed_df, "id", ["line_id"]
    )
    actual = []
    assert (
        rows_shuffled_by(spark, lambda: actual.extend(collect_rows(spans_df)))
        < ROW_COUNT / 10
    )
    expected = [
        (None, ROW_COUNT - 2, 0, 1, False),
        (None, ROW_COUNT - 1, 1, None, False),
    ]
    assert row_multiset([row for row in actual if row[0] is None]) == row_multiset(
        expected
    )
