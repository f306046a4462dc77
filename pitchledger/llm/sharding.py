"""Shuffling a corpus into training shards, reproducibly and with every place computable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier
from pitchledger.llm.columns import apply_in_batches, let, with_struct_fields
from pitchledger.llm.feistel import FeistelPermutation
from pitchledger.llm.numbering import number_rows

DEFAULT_SEED = 42


def assign_shards(docs: DataFrame, shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``.

    Rows are numbered by ``doc_id``, null first, and then by a hash of all their columns, so the
    result does not depend on how the input is laid out. Equal rows each get a place of their own.
    Shards differ by at most one row, and the slots of each are gapless from 0.

    Every row gives one row, also a repeated one or one with nulls, and no rows give none. A column
    with the name of an added one is replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    content = F.xxhash64(
        *(F.col(identifier(name)).cast("string") for name in docs.columns)
    )
    numbered, row_count = number_rows(docs, F.col("doc_id"), content)
    return shuffle_numbered(numbered, row_count, shards, seed)


def shuffle_numbered(
    rows: DataFrame, row_count: int, shards: int, seed: int
) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that have a ``row_number``. No row is moved.

    A Feistel permutation turns each number into a position, and the positions are dealt out to
    the shards in turn. Another epoch or shard count thus needs only this step again.
    """
    permutation = FeistelPermutation(row_count, seed)
    position = apply_in_batches(
        lambda numbers: pa.array(permutation.apply(numbers.to_numpy())),
        "long",
        F.col("row_number"),
    )
    place = let(
        position,
        lambda at: F.struct(
            (at % shards).cast("int").alias("shard"),
            F.call_function("div", at, F.lit(shards)).alias("slot"),
        ),
    )
    return with_struct_fields(rows, place)


def row_number_at(
    shard: int, slot: int, row_count: int, shards: int, seed: int = DEFAULT_SEED
) -> int:
    """The number of the row in a slot, as when tracing a training step back to its document."""
    return int(
        FeistelPermutation(row_count, seed).invert(np.array([slot * shards + shard]))[0]
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a new folder with one subfolder per shard, whose files hold its slots in name order.

    Tasks write ranges of slots, so a shard may be far larger than one task.
    """
    ranges = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ranges.write.parquet(location, partitionBy="shard")
