"""Consecutive global row numbers without shuffling the table into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import long_array, pack_rows, unpack_rows
from pitchledger.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order_by: Column) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``row_number`` ordered by ``order_by``, and the row count.

    Rows are range-partitioned, sorted and materialized once, so their positions survive executor
    loss. Only the partition sizes are collected. The input partition id is a secondary partitioning
    key, so heavily duplicated rows do not skew a single partition.
    """
    sort_keys = {f"key_{index}": column for index, column in enumerate(order_by)}
    indexed = (
        pack_rows(df, **sort_keys, origin=F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc", F.monotonically_increasing_id().alias("place"))
    )
    indexed = materialize(indexed, "numbered-rows")
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    row_number = long_array(offsets)[partition_id] + F.col("place") % (1 << _ROW_BITS)
    return (
        unpack_rows(indexed.withColumn("row_number", row_number), "row_number"),
        offsets[-1],
    )
