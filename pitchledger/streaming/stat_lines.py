"""Validate streaming stat lines and join them to their matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchledger.operators.joins import union_all
from pitchledger.operators.pairs import many_to_many_join
from pitchledger.operators.quality import mark_orphans, rule_violations
from pitchledger.plans.cleaning import ROW_RULES, repair_cards
from pitchledger.schema import MATCHES, STATS
from pitchledger.sources.feeds import cast_feed_lines
from pitchledger.sources.store import Transaction


@dataclass(frozen=True)
class StatErrors:
    """Writes all rule violations to one table and cleaned lines of known players to another."""

    players: DataFrame

    name = "stat_line_errors"
    clean_name = "clean_stat_lines"

    def prepare(self, txn: Transaction) -> None:
        metadata_schema = "line_id bigint, delivery_id bigint"
        txn.declare(self.name, f"{metadata_schema}, stat_id bigint, reason string")
        txn.declare(self.clean_name, f"{metadata_schema}, {STATS.schema}")

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        typed_df = cast_feed_lines(batch_df, STATS)
        flagged_df = mark_orphans(
            typed_df, self.players, "player_id", spread_by="line_id"
        )
        violations_df = rule_violations(flagged_df, ROW_RULES[STATS])
        txn.append(
            self.name,
            violations_df.select("line_id", "delivery_id", "stat_id", "reason"),
        )
        matched_df = flagged_df.filter("NOT is_orphan").drop("is_orphan")
        txn.append(self.clean_name, repair_cards(matched_df))


class StatsWithMatches:
    """Incremental many-to-many join of stat lines and match lines on delivery and match ID.

    A matching row can arrive arbitrarily late, so no row can be evicted. A stream-stream join
    would keep every row in its state store, with a hot match key skewing a single partition.
    Instead, previously seen rows are stored in Parquet tables that each micro-batch joins against.
    """

    name = "stats_with_matches"

    _KEYS = ("delivery_id", "match_id")
    _KEY_SCHEMA = "delivery_id bigint, match_id bigint"
    _SEEN = {
        "stat_lines": f"stat_line_id bigint, {_KEY_SCHEMA}, player_id bigint, goals int",
        "match_lines": f"match_line_id bigint, {_KEY_SCHEMA}, match_date date",
    }

    @classmethod
    def combine(cls, stats_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Union the two feeds into the single input stream for ``apply``."""
        stat_lines_df = cast_feed_lines(stats_df, STATS).selectExpr(
            "line_id AS stat_line_id", *cls._KEYS, "player_id", "goals"
        )
        match_lines_df = cast_feed_lines(matches_df, MATCHES).selectExpr(
            "line_id AS match_line_id", *cls._KEYS, "match_date"
        )
        return union_all([stat_lines_df, match_lines_df]).filter("match_id IS NOT NULL")

    def prepare(self, txn: Transaction) -> None:
        for name, schema in self._SEEN.items():
            txn.declare(name, schema)
        txn.declare(
            self.name,
            f"stat_line_id bigint, match_line_id bigint, {self._KEY_SCHEMA},"
            " match_date date, player_id bigint, goals int",
        )

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        seen_stats_df, seen_matches_df = map(txn.read, self._SEEN)
        new_stats_df = batch_df.filter("stat_line_id IS NOT NULL").select(
            *seen_stats_df.columns
        )
        new_matches_df = batch_df.filter("match_line_id IS NOT NULL").select(
            *seen_matches_df.columns
        )
        for name, new_df in zip(self._SEEN, (new_stats_df, new_matches_df)):
            txn.append(name, new_df)

        # A literal range predicate is pushed down to Parquet, skipping files of other deliveries.
        min_id, max_id = batch_df.selectExpr(
            "min(delivery_id)", "max(delivery_id)"
        ).first()
        delivery_filter = f"delivery_id BETWEEN {min_id or 0}L AND {max_id or 0}L"
        join_inputs = (
            (
                new_stats_df,
                seen_matches_df.filter(delivery_filter).union(new_matches_df),
            ),
            (seen_stats_df.filter(delivery_filter), new_matches_df),
        )
        id_cols = ("stat_line_id", "match_line_id")
        joined_dfs = (
            many_to_many_join(*dfs, self._KEYS, spread_by=id_cols)
            for dfs in join_inputs
        )
        txn.append(self.name, union_all(joined_dfs))
