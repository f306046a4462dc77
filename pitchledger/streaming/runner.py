"""Run a streaming query into a table store with exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchledger.sources.store import TableStore, Transaction
from pitchledger.workspace import scratch_scope

POLL_SECONDS = 10


class LiveTable(Protocol):
    """A stored table, identified by ``name``, that is updated incrementally per micro-batch."""

    name: str

    def prepare(self, txn: Transaction) -> None:
        """Initialize the tables before the first micro-batch."""

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables."""


def start_live_table(
    table: LiveTable,
    stream_df: DataFrame,
    store: TableStore,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Start a query that writes to a dedicated store, resuming from the last checkpoint.

    Spark may replay a micro-batch after a failure. Each batch's writes are committed atomically
    with its batch ID, so batches that are already committed are skipped.
    """
    if not store.latest().version:
        with store.transaction() as txn:
            table.prepare(txn)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not store.latest().includes(batch_id):
            with scratch_scope(), store.transaction(batch_id) as txn:
                table.apply(txn, batch_df)

    return start_batches(stream_df, apply_batch_once, store, poll_seconds)


def start_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    store: TableStore,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a query that triggers every ``poll_seconds``; if None, process available data and stop.

    The checkpoint is located inside the store, so the two are retained or deleted together.
    """
    if poll_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{round(poll_seconds * 1000)} milliseconds"}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=store.folder.path("stream_checkpoint"))
