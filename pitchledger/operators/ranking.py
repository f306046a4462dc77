"""Ranking operators that preserve ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, struct_of
from pitchledger.operators.ordered import OrderedGroups
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize


def top_with_ties(df: DataFrame, metric_col: str) -> DataFrame:
    """Return all rows with the maximum ``metric_col``, or no rows if the column is all null."""
    return df.filter(F.col(metric_col) == df.agg(F.max(metric_col)).scalar())


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    score_exprs: Sequence[str],
    output_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the SQL ``rank()`` within each group, ordered by the numeric ``score_exprs`` descending.

    Only each group's distinct scores are sorted, along with their row counts, so neither a very
    large group nor a very large set of tied rows is sorted in a single task.
    """
    score_cols = [f"_score_{i}" for i in range(len(score_exprs))]
    negated_exprs = (
        f"-({expr}) AS {alias}" for expr, alias in zip(score_exprs, score_cols)
    )
    rank_key_expr = (
        f"struct({', '.join([*map(identifier, keys), *negated_exprs])}) AS _standing"
    )
    scored_df = materialize(df.selectExpr("*", rank_key_expr), "ranking")

    score_counts_df = (
        scored_df.groupBy("_standing").count().select("_standing.*", "count")
    )
    running_counts_df = (
        OrderedGroups.of(score_counts_df, keys, score_cols)
        .with_running_sums(_through="count")
        .rows
    )
    ranks_df = running_counts_df.selectExpr(
        f"{struct_of([*keys, *score_cols])} AS _standing",
        f"int(_through - count + 1) AS {identifier(output_col)}",
    )
    return skew_aware_join(scored_df, ranks_df, "_standing", spread_by=spread_by).drop(
        "_standing"
    )
