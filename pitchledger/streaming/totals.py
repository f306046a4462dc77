"""Incremental aggregates over keyed rows: add each new row and retract the one it replaces.

Each micro-batch writes only the rows and totals that changed.
"""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import replace

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.numbers import flag
from pitchledger.operators.joins import explode_keys
from pitchledger.plans.rules import HAT_TRICK_GOALS, SQUAD_LIMIT
from pitchledger.schema import MATCHES, PLAYERS, STATS, Table
from pitchledger.sources.store import Transaction
from pitchledger.streaming.upserts import LatestRows


class LiveTotals:
    """Maintains ``row_count`` and the sum of each measure per ``group`` over the latest rows.

    A group is deleted when its row count drops to zero.
    """

    name: str
    group: str
    measures: dict[str, str]

    def __init__(self, table: Table, opening: str | None):
        self._rows = LatestRows(table, opening, returns_replaced=True)

    def assign(self, df: DataFrame) -> DataFrame:
        """Return each row once per group it contributes to, with the ``group`` column set."""
        return df

    def restrict(self, totals_df: DataFrame) -> DataFrame:
        """Filter the totals to the groups that should be stored."""
        return totals_df

    def prepare(self, txn: Transaction) -> None:
        self._rows.prepare(txn)
        initial_df = txn.read(self._rows.name).selectExpr("*", "1L AS sign")
        txn.replace_in_ranges(self.name, self._signed_totals(initial_df), [self.group])

    def apply(self, txn: Transaction, batch_df: DataFrame) -> Future[DataFrame]:
        """Apply a batch and return a future of the changed groups' totals (zeros if deleted)."""
        merged_df = self._rows.apply(txn, batch_df).result()
        added_df = merged_df.selectExpr("* EXCEPT (replaced)", "1L AS sign")
        retracted_df = merged_df.filter("replaced IS NOT NULL").selectExpr(
            "replaced.*", "-1L AS sign"
        )
        deltas_df = self._signed_totals(added_df.unionByName(retracted_df))
        sum_cols = deltas_df.columns[1:]
        deltas_df = deltas_df.filter(" OR ".join(f"{name} != 0" for name in sum_cols))
        updated_df = (
            txn.read(self.name, only=deltas_df.select(self.group))
            .unionByName(deltas_df)
            .groupBy(self.group)
            .agg(*named_columns(**{name: total(name) for name in sum_cols}))
        )
        return txn.merge(self.name, updated_df, [self.group], delete_if="row_count = 0")

    def _signed_totals(self, df: DataFrame) -> DataFrame:
        sums = {name: total(f"sign * {sql}") for name, sql in self.measures.items()}
        keyed_df = self.assign(df).filter(f"{self.group} IS NOT NULL")
        totals_df = keyed_df.groupBy(self.group).agg(
            *named_columns(row_count="sum(sign)", **sums)
        )
        return self.restrict(totals_df)


class PlayerTotals(LiveTotals):
    """Totals per player. Hat-tricks are stored as a count because a flag cannot be retracted."""

    name = "player_totals"
    group = "player_id"
    measures = {
        "goals": "goals",
        "assists": "assists",
        "minutes": "mins_played",
        "hat_tricks": flag(f"goals >= {HAT_TRICK_GOALS}"),
    }

    def __init__(self, snapshot_path: str | None = None):
        super().__init__(STATS, snapshot_path)


class TeamResults(LiveTotals):
    """Home wins, away wins and clean sheets per known team."""

    name = "team_results"
    group = "team_id"
    measures = {
        "home_wins": flag(
            "team_id = home_team_id AND home_team_score > away_team_score"
        ),
        "away_wins": flag(
            "team_id = away_team_id AND away_team_score > home_team_score"
        ),
        "clean_sheets": flag(
            "(team_id = home_team_id AND away_team_score = 0)"
            " OR (team_id = away_team_id AND home_team_score = 0)"
        ),
    }

    def __init__(self, teams: DataFrame, snapshot_path: str | None = None):
        super().__init__(MATCHES, snapshot_path)
        self._teams = teams

    def assign(self, df: DataFrame) -> DataFrame:
        return explode_keys(df, ["home_team_id", "away_team_id"], "team_id")

    def restrict(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.join(self._teams, "team_id", "left_semi")


class SquadSizes(LiveTotals):
    """The number of players per team."""

    name = "squad_sizes"
    group = "team_id"
    measures = {}

    def __init__(self, snapshot_path: str | None = None):
        memberships = replace(PLAYERS, name="memberships", fields=PLAYERS.fields[:2])
        super().__init__(memberships, snapshot_path)


class OversizedTeams:
    """Known teams whose player count exceeds the squad limit, with their names."""

    name = "oversized_teams"

    def __init__(
        self,
        teams: DataFrame,
        snapshot_path: str | None = None,
        limit: int = SQUAD_LIMIT,
    ):
        self._sizes = SquadSizes(snapshot_path)
        self._teams = teams
        self._is_within_limit = f"player_count <= {limit:d}"

    def prepare(self, txn: Transaction) -> None:
        self._sizes.prepare(txn)
        squads_df = self._with_names(txn.read(self._sizes.name))
        txn.replace(self.name, squads_df.filter(f"NOT {self._is_within_limit}"))

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        updated_df = self._with_names(self._sizes.apply(txn, batch_df).result())
        txn.merge(self.name, updated_df, ["team_id"], delete_if=self._is_within_limit)

    def _with_names(self, sizes_df: DataFrame) -> DataFrame:
        squads_df = sizes_df.join(self._teams, "team_id")
        return squads_df.selectExpr("team_id", "team_name", "row_count AS player_count")
