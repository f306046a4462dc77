"""Entity resolution: map duplicate player records to one canonical player id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.operators.joins import union_all
from pitchledger.operators.near_duplicates import one_edit_groups
from pitchledger.operators.skew import skew_aware_join
from pitchledger.plans.table_audits import (
    DUPLICATE_BLOCKING_KEYS,
    normalise_player_names,
)
from pitchledger.schema import Table


def merged_ids(players: DataFrame) -> DataFrame:
    """Map transitively linked duplicates to their lowest player id, as (dropped_id, kept_id)."""
    groups = one_edit_groups(
        normalise_player_names(players),
        "player_id",
        "name",
        within=DUPLICATE_BLOCKING_KEYS,
    )
    return groups.filter("id != lowest_id").toDF("dropped_id", "kept_id")


def with_canonical_ids(df: DataFrame, id_mapping: DataFrame, table: Table) -> DataFrame:
    """Replace duplicate player ids in stats or transfers with canonical ids, keeping all rows."""
    lookup = id_mapping.withColumnRenamed("dropped_id", "player_id")
    joined = skew_aware_join(df, lookup, "player_id", "left", spread_by=table.key)
    return joined.withColumn("player_id", F.coalesce("kept_id", "player_id")).select(
        *df.columns
    )


def summarise_merged_players(
    players: DataFrame, id_mapping: DataFrame, stats: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each player's id, stat row, transfer and goal counts after merging duplicates."""
    combined = union_all(
        [
            id_mapping.selectExpr("kept_id AS player_id", "1 AS other_ids"),
            stats.selectExpr("player_id", "1 AS stat_rows", "goals"),
            transfers.selectExpr("player_id", "1 AS transfer_rows"),
        ]
    )
    totals = combined.groupBy("player_id").agg(
        *named_columns(**{c: f"sum({c})" for c in combined.columns[1:]})
    )
    return players.join(totals, "player_id", "left").selectExpr(
        "player_id",
        "player_name",
        "team_id",
        "nvl(other_ids, 0) + 1 AS id_count",
        *(
            f"nvl({name}, 0) AS {name}"
            for name in ("stat_rows", "transfer_rows", "goals")
        ),
    )
