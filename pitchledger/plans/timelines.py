"""Row version history of the raw tables across a delivery run.

A run applies its deliveries in a single pass. The timelines give the state after each delivery as
if they had been applied sequentially, so a backlog needs one rewrite of the tables instead of one
per delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.operators.quality import find_broadcastable_orphan_keys
from pitchledger.operators.skew import skew_aware_join
from pitchledger.operators.timeline import delivered_spans, snapshot_spans, stored_spans
from pitchledger.plans.runs import DeliveryRun
from pitchledger.schema import PLAYER_CHILDREN, PLAYERS, Table
from pitchledger.sources.feeds import LINE_ORDER, cast_feed_lines

# Selects the timeline rows that make up the raw table after the run.
IS_CURRENT = "valid_to IS NULL AND NOT is_orphan"


@dataclass(frozen=True)
class RunTimelines:
    """Timelines built by applying a run's untyped feed ``lines`` to the ``stored`` tables.

    A timeline has the table's columns plus ``valid_from``, ``valid_to`` and ``is_orphan``. Players
    are never deleted, so a stat or transfer is an orphan if and only if its player is missing at
    the first delivery that processes the row, including players added by that delivery. For the
    same reason, stored rows validated by an earlier run do not need revalidation.
    """

    run: DeliveryRun
    stored: Mapping[Table, DataFrame]
    lines: Mapping[Table, DataFrame]

    def whole(self, table: Table, *, stored_is_checked: bool = False) -> DataFrame:
        """Return the validity intervals of all stored rows and deduplicated feed lines."""
        stored = self.stored[table]
        typed_lines = self._typed[table]
        if table.is_snapshot:
            return _mark_not_orphan(
                snapshot_spans(stored, typed_lines, table.key, LINE_ORDER)
            )
        if stored_is_checked:
            return self.checked_stored(table).union(self.delivered(table))
        spans = stored_spans(stored, typed_lines, table.key)
        orphan_keys = self._unknown_players(table)
        if orphan_keys is None:
            return self._checked(
                table, spans.union(self._delivered_spans(table)), stored, typed_lines
            )
        joined = spans.join(
            orphan_keys.selectExpr("*", "true AS is_unknown"), "player_id", "left"
        )
        is_orphan = "player_id IS NULL OR is_unknown IS NOT NULL AS is_orphan"
        return joined.selectExpr(*spans.columns, is_orphan).union(self.delivered(table))

    def checked_stored(self, table: Table) -> DataFrame:
        """Return the validity intervals of the stored rows, assuming none is an orphan."""
        return _mark_not_orphan(
            stored_spans(self.stored[table], self._typed[table], table.key)
        )

    def delivered(self, table: Table) -> DataFrame:
        """Return the validity intervals of the deduplicated feed lines."""
        return self._checked(table, self._delivered_spans(table), self._typed[table])

    def result(self, table: Table) -> DataFrame:
        """Return the raw table after applying the run."""
        return self.whole(table).filter(IS_CURRENT).selectExpr(*table.columns)

    def _delivered_spans(self, table: Table) -> DataFrame:
        typed_lines = self._typed[table]
        is_single = self.run.is_single
        return delivered_spans(
            typed_lines, table.columns, table.key, LINE_ORDER, single_delivery=is_single
        )

    def _unknown_players(self, table: Table) -> DataFrame | None:
        """Run ``find_broadcastable_orphan_keys`` on the stored rows as of the run's first delivery."""
        if table not in PLAYER_CHILDREN:
            return None
        first_delivery_players = self._typed[PLAYERS].filter(
            f"delivery_id <= {literal(self.run.delivery_ids[0])}"
        )
        known_ids = union_all(
            df.select("player_id")
            for df in (self.stored[PLAYERS], first_delivery_players)
        )
        return find_broadcastable_orphan_keys(
            self.stored[table], known_ids, "player_id"
        )

    def _checked(
        self, table: Table, spans: DataFrame, *sources: DataFrame
    ) -> DataFrame:
        """Add ``is_orphan`` to ``spans``, sampling their ``sources`` to detect hot player ids."""
        if table not in PLAYER_CHILDREN:
            return _mark_not_orphan(spans)
        first_delivery = literal(self.run.delivery_ids[0])
        first_seen = (
            self.stored[PLAYERS]
            .selectExpr("player_id", f"{first_delivery} AS delivery_id")
            .union(self._typed[PLAYERS].selectExpr("player_id", "delivery_id"))
            .groupBy("player_id")
            .agg(*named_columns(known_from="min(delivery_id)"))
        )
        player_ids = union_all(source.selectExpr("player_id") for source in sources)
        joined = skew_aware_join(
            spans, first_seen, "player_id", "left", spread_by=table.key, hot=player_ids
        )
        is_orphan = f"(known_from <= nvl(valid_from, {first_delivery})) IS NOT TRUE AS is_orphan"
        return joined.selectExpr(*spans.columns, is_orphan)

    @cached_property
    def _typed(self) -> dict[Table, DataFrame]:
        return {
            table: cast_feed_lines(lines, table) for table, lines in self.lines.items()
        }


def _mark_not_orphan(spans: DataFrame) -> DataFrame:
    return spans.selectExpr("*", "false AS is_orphan")
