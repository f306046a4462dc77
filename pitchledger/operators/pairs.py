"""A many-to-many join that balances partitions by output size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import identifier
from pitchledger.operators.skew import skew_aware_join, partition_count
from pitchledger.workspace import materialize

# Approximate number of rows from each side of the join in one tile.
TILE_ROWS = 512


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner-join on keys that may be skewed on either or both sides.

    A key with a few thousand rows per side is not a hot key, but still produces millions of pairs.
    These high-fanout keys are salted into tiles by hashing each side's ``spread_by`` column. The
    partition count is fixed so that Spark cannot coalesce partitions based on their small input.
    """
    join_keys = list(on)
    tagged_keys_df = left_df.selectExpr(*join_keys, "true AS is_left").union(
        right_df.selectExpr(*join_keys, "false")
    )
    bucket_counts = named_columns(
        _rows=f"ceil(count_if(is_left) / {TILE_ROWS})",
        _columns=f"ceil(count_if(NOT is_left) / {TILE_ROWS})",
    )
    high_fanout_df = (
        tagged_keys_df.groupBy(*join_keys)
        .agg(*bucket_counts)
        .filter("greatest(_rows, _columns) > 1")
    )
    high_fanout_df = materialize(high_fanout_df, "crowded-keys")
    if high_fanout_df.isEmpty():
        return left_df.join(right_df, join_keys)

    def salt_and_replicate(
        df: DataFrame, hash_col: str, own_buckets_col: str, other_buckets_col: str
    ) -> DataFrame:
        """Hash each row to one salt bucket and replicate it across the other side's buckets."""
        with_counts_df = skew_aware_join(
            df, high_fanout_df, join_keys, "left", spread_by=hash_col
        ).fillna(1, [own_buckets_col, other_buckets_col])
        salted_df = with_counts_df.filter(f"{other_buckets_col} > 0").selectExpr(
            *map(identifier, df.columns),
            f"pmod(xxhash64({identifier(hash_col)}), {own_buckets_col}) AS {own_buckets_col}_band",
            f"explode(sequence(0, {other_buckets_col} - 1)) AS {other_buckets_col}_band",
        )
        return salted_df.repartition(
            partition_count(df.sparkSession), *join_keys, *salt_cols
        )

    salt_cols = ["_rows_band", "_columns_band"]
    left_df = salt_and_replicate(left_df, spread_by[0], "_rows", "_columns")
    right_df = salt_and_replicate(right_df, spread_by[1], "_columns", "_rows")
    return left_df.join(right_df, [*join_keys, *salt_cols]).drop(*salt_cols)
