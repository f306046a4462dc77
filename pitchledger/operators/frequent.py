"""Find frequent values in multiple columns in one scan, without shuffling distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitchledger.functions.literals import identifier, literal


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return (column_name, value, count) for the frequent values of each column.

    A value is frequent if its fraction of the column's non-null rows is at least ``min_support``.
    Each column uses a fixed-size Misra-Gries sketch that never underestimates, so every frequent
    value is returned and ``count`` is overestimated by at most a fifth of the threshold.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    sketch_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, count({identifier(name)}) AS total,"
        f" approx_top_k({identifier(name)}, {top_k}, {max_items_tracked}) AS top)"
        for name in columns
    )
    return (
        df.selectExpr(f"inline(array({sketch_exprs}))")
        .selectExpr("column_name", "total", "inline(top) AS (value, count)")
        .filter(f"value IS NOT NULL AND count >= total * {min_support:f}BD")
        .drop("total")
    )
