"""Detect club changes from player snapshots that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchledger.operators.keyed import deduplicate_keep_last
from pitchledger.schema import PLAYERS
from pitchledger.sources.feeds import ARRIVAL_ORDER, cast_feed_lines
from pitchledger.sources.store import Transaction
from pitchledger.workspace import materialize

_KEYS = ["player_id", "delivery_id"]
_SNAPSHOT = [*_KEYS, "line_id", "team_id"]
_IN_DELIVERY_ORDER = "OVER (PARTITION BY player_id ORDER BY delivery_id)"


class ClubChanges:
    """Maintains one row per player and delivery where the club differs from the previous delivery.

    An in-order line is compared only with the player's latest snapshot. A late-arriving line falls
    between two existing snapshots and can add or retract a change, so snapshot history is read
    only for players with late lines.
    """

    name = "club_changes"
    snapshots_name = "club_snapshots"
    latest_name = "latest_clubs"

    def prepare(self, txn: Transaction) -> None:
        for name, columns in (
            (self.snapshots_name, _SNAPSHOT),
            (self.latest_name, _SNAPSHOT),
            (self.name, [*_KEYS, "old_team_id", "new_team_id"]),
        ):
            txn.declare(name, ", ".join(f"{column} bigint" for column in columns))

    def apply(self, txn: Transaction, lines: DataFrame) -> None:
        typed = (
            cast_feed_lines(lines, PLAYERS)
            .filter("player_id IS NOT NULL")
            .select(*_SNAPSHOT)
        )
        deduplicated = deduplicate_keep_last(typed, _KEYS, ["line_id"])
        history_files = txn.files(self.snapshots_name)
        incoming = txn.append(self.snapshots_name, deduplicated).result()
        latest = txn.read(self.latest_name, only=incoming.select("player_id"))
        stored = latest.selectExpr("player_id", "struct(*) AS held")
        joined = materialize(
            incoming.join(stored, "player_id", "left"), "arrived-snapshots"
        )
        latest = joined.filter("held IS NOT NULL").select("held.*")
        updated_latest = deduplicate_keep_last(
            latest.union(incoming), ["player_id"], ARRIVAL_ORDER
        )
        txn.merge(self.latest_name, updated_latest, ["player_id"])

        new = joined.selectExpr(
            *_SNAPSHOT, "(delivery_id <= held.delivery_id) IS TRUE AS is_late"
        )
        history = history_files.read(
            txn.spark, only=new.filter("is_late").select("player_id")
        )
        snapshots = new.unionByName(latest.union(history), allowMissingColumns=True)
        # ``is_late`` is null for stored snapshots, and thus for pairs unaffected by this batch.
        pairs = deduplicate_keep_last(snapshots, _KEYS, ["line_id"]).selectExpr(
            *_KEYS,
            f"lag(struct(team_id)) {_IN_DELIVERY_ORDER} AS before",
            "team_id AS new_team_id",
            f"greatest(is_late, lag(is_late) {_IN_DELIVERY_ORDER}) AS is_late",
        )
        updates = pairs.filter("before IS NOT NULL AND is_late IS NOT NULL").selectExpr(
            *_KEYS, "before.team_id AS old_team_id", "new_team_id", "is_late"
        )
        same_club = "old_team_id <=> new_team_id"
        txn.merge(
            self.name,
            updates.filter(f"is_late OR NOT {same_club}"),
            _KEYS,
            delete_if=same_club,
        )
