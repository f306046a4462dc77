"""Helpers for common join and union patterns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier
from pitchledger.operators.skew import (
    HotKeys,
    find_hot_keys_by_column,
    fits_broadcast,
    skew_aware_join,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_exists_flag(
    df: DataFrame, other_df: DataFrame, on: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: 1 if the row's unique key exists in ``other_df``, otherwise 0."""
    lookup_df = other_df.select(on).distinct().withColumn(output_col, F.lit(1))
    flagged_df = df.join(lookup_df, on, "left")
    return flagged_df.select(
        *df.columns, F.coalesce(output_col, F.lit(0)).alias(output_col)
    )


def role_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    roles: Sequence[str],
    *,
    spread_by: str,
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Left-join a role-playing dimension once per role, such as a team as seller and as buyer.

    For the role 'from' and the key 'team_id', ``fact_df`` must have ``from_team_id``, and gains the
    dimension's other columns with the prefix ``from_``. Unless ``hot`` is provided or the dimension
    can be broadcast, ``fact_df`` is sampled once to detect hot keys for all roles.
    """
    foreign_keys = [f"{role}_{key}" for role in roles]
    hot = hot or (
        {}
        if fits_broadcast(dim_df)
        else find_hot_keys_by_column(fact_df, *foreign_keys)
    )
    for role, foreign_key in zip(roles, foreign_keys):
        role_dim_df = dim_df.toDF(*(f"{role}_{name}" for name in dim_df.columns))
        fact_df = skew_aware_join(
            fact_df,
            role_dim_df,
            foreign_key,
            "left",
            spread_by=spread_by,
            hot=hot.get(foreign_key),
        )
    return fact_df


def explode_keys(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Explode each row into one row per distinct non-null value in ``columns``, stored in ``key``."""
    keys_expr = f"array_distinct(array({', '.join(map(identifier, columns))}))"
    exploded_df = df.selectExpr("*", f"explode({keys_expr}) AS {identifier(key)}")
    return exploded_df.filter(f"{identifier(key)} IS NOT NULL")


def join_on_any_key(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    key: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join on ``columns[0] = key OR columns[1] = key ...``, returning each matching pair once.

    An OR condition forces a nested loop join. Exploding the keys allows an equi-join instead.
    """
    return skew_aware_join(
        explode_keys(left_df, columns, key), right_df, key, spread_by=spread_by
    )
