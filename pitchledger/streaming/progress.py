"""Track each delivery's ingestion progress with a streaming aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.fields import is_unreadable
from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.schema import TABLES, Table
from pitchledger.sources.feeds import text_fields
from pitchledger.sources.store import Transaction

_KEYS = ["feed", "delivery_id"]
_COUNTS = {
    "lines": "count(*)",
    "keyless_lines": "count_if(is_keyless)",
    "unreadable_lines": "count_if(is_unreadable)",
}


@dataclass(frozen=True)
class DeliveryProgress:
    """Running counts of total, null-key and unparseable lines per feed and delivery.

    The counts are few and only increase, so they are kept in Spark's streaming state store. Each
    micro-batch then contains only the updated counts.
    """

    tables: Sequence[Table] = TABLES

    name = "delivery_progress"

    def combine(self, *feeds: DataFrame) -> DataFrame:
        """Aggregate one feed per table into the stream whose micro-batches ``apply`` consumes."""
        lines = union_all(map(_with_quality_flags, self.tables, feeds))
        return lines.groupBy(*_KEYS).agg(*named_columns(**_COUNTS))

    def prepare(self, txn: Transaction) -> None:
        count_fields = ", ".join(f"{name} bigint" for name in _COUNTS)
        txn.declare(self.name, f"feed string, delivery_id bigint, {count_fields}")

    def apply(self, txn: Transaction, lines: DataFrame) -> None:
        txn.merge(self.name, lines, _KEYS)


def _with_quality_flags(table: Table, lines: DataFrame) -> DataFrame:
    checks = (
        is_unreadable(field.feed_name, field.type)
        for field in text_fields(lines, table)
    )
    return lines.selectExpr(
        f"{literal(table.feed_name)} AS feed",
        "delivery_id",
        f"{table.fields[0].feed_name} IS NULL AS is_keyless",
        f"{' OR '.join(checks)} AS is_unreadable",
    )
