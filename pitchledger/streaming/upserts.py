"""Streaming upserts into a keyed table from its feed or from delivered CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import struct_of
from pitchledger.operators.joins import union_all
from pitchledger.schema import CSV_LINES_SCHEMA, Table
from pitchledger.sources.csv_files import split_into_lines
from pitchledger.sources.deliveries import DELIVERY_OF_FOLDER, Extracts
from pitchledger.sources.feeds import ARRIVAL_ORDER, LINE_ORDER, cast_feed_lines
from pitchledger.sources.store import Transaction

_ORDER_TYPES = {"delivery_id": "bigint", "folder": "string", "line_id": "bigint"}


@dataclass(frozen=True)
class LatestRows:
    """Maintains the latest row per key, as determined by the ``order`` columns.

    The ordering columns are stored with each row, so late-arriving data from an older delivery
    never overwrites a newer row. The table is initialized from the Parquet snapshot at ``opening``,
    if given, and otherwise starts empty. Snapshot rows are older than any streamed row.
    Micro-batches read them only if ``returns_replaced`` is set, in which case the snapshot is
    range-partitioned by key once and each batch reads only the ranges it affects.
    """

    table: Table
    opening: str | None = None
    returns_replaced: bool = False
    order: Sequence[str] = ARRIVAL_ORDER

    @property
    def name(self) -> str:
        return self.table.name

    def prepare(self, txn: Transaction) -> None:
        schema = ", ".join(
            [self.table.schema, *(f"{c} {_ORDER_TYPES[c]}" for c in self.order)]
        )
        txn.declare(self.name, schema, self.opening)
        if self.opening and self.returns_replaced:
            txn.replace_in_ranges(self.name, txn.read(self.name), [self.table.key])

    def apply(self, txn: Transaction, batch_df: DataFrame) -> Future[DataFrame]:
        """Upsert a batch; return a future of the merged rows, each with any row it ``replaced``."""
        key = self.table.key
        columns = [*self.table.columns, *self.order]
        typed_df = cast_feed_lines(batch_df, self.table)
        if self.returns_replaced:
            existing_df = txn.read(self.name, only=typed_df.select(key))
        else:
            existing_df = txn.read(
                self.name, only=typed_df.select(key), having="line_id"
            )
            existing_df = existing_df.select(key, *self.order)
        row_struct = struct_of(columns)
        latest_df = (
            union_all([typed_df, existing_df.selectExpr("*", "true AS is_held")])
            .groupBy(key)
            .agg(
                *named_columns(
                    winner=f"max_by({row_struct}, {struct_of(self.order)})",
                    replaced=f"any_value({row_struct}) FILTER (WHERE is_held)",
                )
            )
        )
        upserts_df = latest_df.filter("NOT winner <=> replaced").selectExpr(
            "winner.*", "replaced"
        )
        return txn.merge(self.name, upserts_df, [key])


class DeliveredRows:
    """Upserts a table's raw CSV files using ``LatestRows``.

    The input stream is ``CsvInbox.text_stream``. Each file is parsed with its own header, and
    malformed lines are appended to ``broken_lines``.
    """

    def __init__(self, table: Table, opening: str | None = None):
        self.name = table.name
        self._rows = LatestRows(table, opening, order=("delivery_id", *LINE_ORDER))

    def prepare(self, txn: Transaction) -> None:
        self._rows.prepare(txn)
        txn.declare("broken_lines", f"delivery_id bigint, {CSV_LINES_SCHEMA}")

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        table = self._rows.table
        extracts = Extracts.from_csv(
            split_into_lines(batch_df), DELIVERY_OF_FOLDER, [table]
        )
        txn.append("broken_lines", extracts.broken_lines)
        self._rows.apply(txn, extracts.lines[table])
