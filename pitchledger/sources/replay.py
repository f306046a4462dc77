"""Plan a store rollback and replay so that a late-arriving delivery is applied in order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchledger.schema import Table
from pitchledger.sources.applied import (
    LateDelivery,
    applied_deliveries,
    first_late_delivery,
)
from pitchledger.sources.deliveries import DeliverySource
from pitchledger.sources.store import Commit, TableStore, Transaction
from pitchledger.sources.table_files import TableFiles
from pitchledger.workspace import materialize


@dataclass(frozen=True)
class ReplayPlan:
    """The commit to roll back to, and the markers of the deliveries to replay from there."""

    start: Commit
    markers: DataFrame


@dataclass(frozen=True)
class ReplayPlanner:
    """Plans replays for the job ``made_by``, which loads ``tables`` from ``source`` into ``store``.

    Only the job's own commits are ever rolled back, because it can reproduce them.
    """

    made_by: str
    source: DeliverySource
    store: TableStore
    tables: Sequence[Table]

    def declare(self, txn: Transaction) -> None:
        """Create any missing tables and tag the commit as written by this job."""
        txn.notes["made_by"] = self.made_by
        for table in self.tables:
            txn.declare(table.name, table.schema, self.source.opening_table(table))
        if not txn.base.version:
            txn.notes["openings"] = {
                t.name: txn.files(t.name).folders for t in self.tables
            }

    def replay_for(self, markers: DataFrame) -> ReplayPlan | None:
        """Return a replay plan for the late deliveries in ``markers``, or None if none is late.

        Raises ``LateDelivery`` if a rollback would lose a delivery or another writer's commit.
        """
        late_id = first_late_delivery(markers, self.store)
        if late_id is None:
            return None
        start = self._state_before(late_id)
        position = self.store.latest().position
        ids = applied_deliveries(self.store).union(markers.select("delivery_id"))
        ids = ids.filter(ids.delivery_id <= position)
        if start.position is not None:
            ids = ids.filter(ids.delivery_id > start.position)
        to_replay = (
            self.source.markers()
            .unionByName(markers)
            .join(ids, "delivery_id", "left_semi")
        )
        to_replay = materialize(to_replay, "replayed-markers")
        has_missing_markers = not ids.join(
            to_replay, "delivery_id", "left_anti"
        ).isEmpty()
        if has_missing_markers or self.source.missing_extracts(to_replay, self.tables):
            raise LateDelivery(
                f"Delivery {late_id} is late, and those after it are no longer there"
            )
        return ReplayPlan(start, to_replay)

    def _state_before(self, delivery_id: int) -> Commit:
        """Return the latest commit that precedes the delivery and still has all its files."""
        commit = self.store.latest()
        while commit.includes(delivery_id) or not self.store.is_intact(commit):
            if commit.notes.get("made_by") != self.made_by:
                raise LateDelivery(
                    f"Delivery {delivery_id} is late, and going back would lose version"
                    f" {commit.version} of the store, which no {self.made_by} wrote"
                )
            commit = (
                self.store.commit_at(commit.parent)
                if commit.parent
                else self._opening_state()
            )
        return commit

    def _opening_state(self) -> Commit:
        """Return the store's initial tables, which the current source may not reference."""
        seed_paths = self.store.commit_at(1).notes["openings"]
        files = (
            TableFiles(t.schema, seed_paths[t.name], is_borrowed=True)
            for t in self.tables
        )
        return Commit(
            tables={table.name: seed for table, seed in zip(self.tables, files)}
        )
