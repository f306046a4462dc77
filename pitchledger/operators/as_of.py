"""Binary search over sorted arrays, and an as-of join built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import identifier, struct_of
from pitchledger.operators.skew import HotKeys, skew_aware_join
from pitchledger.workspace import materialize


def count_up_to(
    df: DataFrame, output_col: str, array_expr: str, value_expr: str, max_length: int
) -> DataFrame:
    """Add ``output_col``, the number of elements <= ``value_expr`` in the ascending ``array_expr``.

    Uses a binary search, unrolled into one projection per step to allow code generation. Do not
    filter on the result: Spark would inline every step into the predicate, growing it exponentially.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        step_condition = f"get({array_expr}, {output_col} + {step - 1}) <= {value_expr}"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({step_condition}, {step}, 0)")
        )
    return df


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    *,
    row_day: str,
    event_day: str,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add structs for the key's ``latest`` event on or before ``row_day`` and ``next`` one after it.

    ``events_df`` must have at most one row per key and day. Each key's events are collected into
    one array, whose size is therefore bounded by the date range. The lookup does not sort ``df``.
    """
    event_cols = [
        event_day,
        *(name for name in events_df.columns if name not in (key, event_day)),
    ]
    history_df = (
        events_df.filter(f"{identifier(event_day)} IS NOT NULL")
        .groupBy(key)
        .agg(
            *named_columns(_events=f"sort_array(collect_list({struct_of(event_cols)}))")
        )
        .selectExpr("*", f"_events.{identifier(event_day)} AS _days")
    )
    history_df = materialize(history_df, "histories")
    max_length = history_df.selectExpr("nvl(max(size(_days)), 0)").first()[0]
    joined_df = skew_aware_join(
        df, history_df, key, "left", spread_by=spread_by, hot=hot
    )
    return count_up_to(
        joined_df, "_passed", "_days", identifier(row_day), max_length
    ).selectExpr(
        *map(identifier, df.columns),
        "get(_events, _passed - 1) AS latest",
        "get(_events, _passed) AS next",
    )
