"""Track which deliveries have been applied to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchledger.plans.runs import DeliveryRun
from pitchledger.sources.store import TableStore, Transaction
from pitchledger.sources.table_files import TableFiles

APPLIED = "applied_deliveries"
APPLIED_SCHEMA = "delivery_id bigint"


class LateDelivery(ValueError):
    """A delivery was marked complete after one with a higher ID and cannot be applied in order."""


def record_applied(txn: Transaction, run: DeliveryRun) -> None:
    txn.append(
        APPLIED, txn.spark.sql(f"SELECT explode({run.ids_array}) AS delivery_id")
    )


def applied_deliveries(store: TableStore) -> DataFrame:
    return (
        store.latest().tables.get(APPLIED, TableFiles(APPLIED_SCHEMA)).read(store.spark)
    )


def first_late_delivery(markers_df: DataFrame, store: TableStore) -> int | None:
    """Return the lowest marked but unapplied delivery ID up to the store's position, if any."""
    position = store.latest().position
    if position is None:
        return None
    late_df = unapplied_markers(
        markers_df.filter(markers_df.delivery_id <= position), store
    )
    return late_df.selectExpr("min(delivery_id)").first()[0]


def unapplied_markers(markers_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the markers of all deliveries not yet applied to the store, including late ones."""
    return markers_df.join(applied_deliveries(store), "delivery_id", "left_anti")
