"""Test operator results and partition balance when one hot key holds a third of the rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchledger.operators import pairs
from pitchledger.operators.as_of import as_of_join
from pitchledger.operators.frequent import find_frequent_values
from pitchledger.operators.near_duplicates import one_edit_pairs
from pitchledger.operators.ordered import OrderedGroups
from pitchledger.operators.ranking import rank_descending, top_with_ties
from pitchledger.operators.skew import find_hot_keys, skew_aware_join
from pitchledger.plans.reports import run_report_over
from pitchledger.schema import PLAYERS, TEAMS, TRANSFERS
from tests.support.frames import row_multiset, make_df, physical_plan, settings

ROW_COUNT = 12_000


@pytest.fixture
def shuffled_joins(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        yield


def make_skewed_df(spark, hot_key: str = "7", rows: int = ROW_COUNT):
    return spark.range(rows).selectExpr(
        "id",
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key",
        "DATE'0001-01-01' + int(id % 2) AS day",
        "if(id % 11 = 0, NULL, pmod(hash(id), 9) - 2) AS value",
    )


def get_largest_partition_share(rows) -> float:
    sizes = [
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not find_hot_keys(make_skewed_df(spark), ["id"])
    assert not find_hot_keys(make_skewed_df(spark, rows=0), ["key"])
    assert len(find_hot_keys(make_skewed_df(spark), ["key"]).hashes) == 1


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", "7"), ("left_semi", "7"), ("left", "NULL"), ("left_anti", "-1")],
)
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS found")
    joined_df = skew_aware_join(df, lookup_df, "key", how, spread_by="id")
    assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))
    assert (
        get_largest_partition_share(joined_df)
        < 0.25
        < get_largest_partition_share(df.join(lookup_df, "key", how))
    )


def test_small_table_is_broadcast_without_salting(spark):
    plan = physical_plan(
        skew_aware_join(
            make_skewed_df(spark), spark.range(9).toDF("key"), "key", spread_by="id"
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.usefixtures("shuffled_joins")
def test_salting_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            make_skewed_df(spark),
            spark.range(9).selectExpr("int(id) AS key"),
            "key",
            spread_by="id",
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("hot_key", "size"), [("7", ROW_COUNT), ("NULL", ROW_COUNT), ("7", 60)]
)
def test_skew_aware_windows_match_native_windows(spark, hot_key, size):
    def build_window_columns(window):
        return {
            "next": F.lead("value").over(window),
            "around": F.sum("value").over(window.rowsBetween(-3, 2)),
        }

    df = make_skewed_df(spark, hot_key, size)
    window = Window.partitionBy("key").orderBy("day", "id")
    groups = OrderedGroups.of(df, ["key"], ["day", "id"])
    expected = df.withColumns({"so_far": F.expr("sum(nvl(value, 0))").over(window)})
    assert groups.hot
    assert row_multiset(
        groups.with_running_sums(so_far="value")
        .with_nearby(3, build_window_columns)
        .rows
    ) == row_multiset(expected.withColumns(build_window_columns(window)))


@pytest.mark.usefixtures("shuffled_joins")
def test_running_sum_distributes_hot_group_across_partitions(spark):
    groups = OrderedGroups.of(make_skewed_df(spark), ["key"], ["day", "id"])
    assert (
        get_largest_partition_share(
            groups.with_running_sums(n="1").rows.filter("n > 0")
        )
        < 0.25
    )


@pytest.mark.usefixtures("as_if_large")
def test_rank_descending_matches_sql_rank(spark):
    df = make_skewed_df(spark, "NULL").fillna({"value": 0})
    ranked_df = rank_descending(
        df, ["key"], ["value", "id % 400"], "place", spread_by="id"
    )
    rank_expr = "rank() OVER (PARTITION BY key ORDER BY value DESC, id % 400 DESC)"
    assert row_multiset(ranked_df) == row_multiset(df.selectExpr("*", rank_expr))


def test_top_with_ties_keeps_all_ties_and_excludes_nulls(spark):
    df = make_skewed_df(spark)
    assert row_multiset(top_with_ties(df, "value")) == row_multiset(
        df.filter("value = 6")
    )
    assert top_with_ties(df.filter("value IS NULL"), "value").isEmpty()


def test_frequency_threshold_is_inclusive_and_ignores_nulls(spark):
    value_expr = "CASE WHEN id < 1000 THEN -1 WHEN id < 1499 THEN -2 WHEN id < 100000 THEN id END AS x"
    df = spark.range(500_000).repartition(5).selectExpr("id", value_expr)
    [(column, frequent_value, count)] = find_frequent_values(
        df, ["id", "x"], 0.01
    ).collect()
    assert (column, frequent_value) == ("x", -1) and 1000 <= count <= 1200


@pytest.mark.usefixtures("shuffled_joins")
def test_as_of_join_returns_latest_and_next_events(spark):
    df = make_skewed_df(spark).selectExpr("id", "key", "int(id div 3) AS day")
    events = spark.range(5, 3000, 5).selectExpr("7L AS key", "int(id) AS since")
    joined_df = as_of_join(
        df, events, "key", row_day="day", event_day="since", spread_by="id"
    )
    expected = df.selectExpr(
        "id",
        "if(key = 7 AND day >= 5, least(day - day % 5, 2995), NULL)",
        "if(key = 7 AND day < 2995, day - day % 5 + 5, NULL)",
    )
    assert row_multiset(
        joined_df.selectExpr("id", "latest.since AS a", "next.since AS b")
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(300, 300), (3, 3000), (3000, 3)]
)
def test_many_to_many_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, as_if_large, left_rows, right_rows
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 10)
    left = make_skewed_df(spark, rows=left_rows).select("key", "id")
    right = make_skewed_df(spark, rows=right_rows).selectExpr("key", "id AS other")
    joined_df = pairs.many_to_many_join(left, right, ["key"], spread_by=("id", "other"))
    assert row_multiset(joined_df) == row_multiset(left.join(right, "key"))
    assert get_largest_partition_share(joined_df) < 0.25


def test_one_edit_pairs_distributes_hot_name_and_variants(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 10)
    name_expr = "if(id < 60, 'ana' || chr(id + 40), 'ana') AS name"
    people = spark.range(160).selectExpr("id", name_expr, "2000 AS born")
    pairs_df = one_edit_pairs(people, "id", "name", within=["born"])
    assert pairs_df.distinct().count() == pairs_df.count() == 160 * 159 // 2
    assert get_largest_partition_share(pairs_df) < 0.25


@pytest.mark.usefixtures("shuffled_joins")
def test_tied_record_transfers_use_aqe_skew_joins_for_hot_player_and_clubs(spark):
    def get_skewed_id(n: int, remainder: int) -> int:
        return 7 if n % 3 == remainder else n % 1000

    rows = {
        TEAMS: [(n, f"club {n}") for n in range(1000)],
        PLAYERS: [(n, n, f"player {n}") for n in range(1000)],
        TRANSFERS: [
            (
                n,
                get_skewed_id(n, 0),
                get_skewed_id(n, 1),
                get_skewed_id(n, 2),
                None,
                Decimal(5),
            )
            for n in range(ROW_COUNT)
        ],
    }

    def read_table(table):
        return make_df(spark, table.schema, rows.get(table, [])).repartition(4)

    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        report_df = run_report_over(read_table, "record_transfers")
        assert len(report_df.collect()) == ROW_COUNT
    assert physical_plan(report_df).count("skew=true") == 3
