"""Delivery runs: batches of deliveries that are applied together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.dates import format_timestamp
from pitchledger.functions.literals import literal, literal_list

DELIVERIES_PER_RUN = 64
MARKERS_PER_PAGE = 1024


@dataclass(frozen=True)
class DeliveryRun:
    """A batch of delivery ids in ascending order, with their receipt timestamps as strings."""

    delivery_ids: tuple[int, ...]
    stamps: tuple[str, ...]

    @classmethod
    def waiting(
        cls, markers: DataFrame, position: int | None, size: int = DELIVERIES_PER_RUN
    ) -> Iterator[DeliveryRun]:
        """Yield the deliveries in ``markers`` with ids above ``position``, in runs of up to ``size``."""
        deliveries = markers.groupBy("delivery_id").agg(
            F.expr(format_timestamp("min(received_at)"))
        )
        while True:
            predicate = (
                "true" if position is None else f"delivery_id > {literal(position)}"
            )
            page = (
                deliveries.filter(predicate)
                .orderBy("delivery_id")
                .limit(MARKERS_PER_PAGE)
                .collect()
            )
            for start in range(0, len(page), size):
                yield cls(*zip(*page[start : start + size]))
            if len(page) < MARKERS_PER_PAGE:
                return
            position = page[-1].delivery_id

    @property
    def last(self) -> int:
        return self.delivery_ids[-1]

    @property
    def is_single(self) -> bool:
        return len(self.delivery_ids) == 1

    @property
    def ids_array(self) -> str:
        return f"array({literal_list(self.delivery_ids)})"

    def one_by_one(self) -> list[DeliveryRun]:
        return [
            DeliveryRun((delivery_id,), (ts,))
            for delivery_id, ts in zip(self.delivery_ids, self.stamps)
        ]

    def step(self, delivery_id: str, if_null: int) -> str:
        """Return a SQL expression for a delivery's 1-based index in the run."""
        return f"int(nvl(array_position({self.ids_array}, {delivery_id}), {if_null}))"

    def deliveries_between(self, first_step: str, last_step: str) -> str:
        """Return a SQL expression for the array of delivery ids between two steps, inclusive."""
        return (
            f"slice({self.ids_array}, {first_step}, ({last_step}) - ({first_step}) + 1)"
        )
