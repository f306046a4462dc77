"""Publish the cleaned tables and the player summary."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from pitchledger.plans.cleaning import apply_repairs
from pitchledger.plans.summary import apply_stat_deltas, stat_sums, summary_from_sums
from pitchledger.refresh.raw import Patches
from pitchledger.schema import PLAYERS, STATS, TABLES, TEAMS, TRANSFERS, Table
from pitchledger.sources.published import PublishedFolder
from pitchledger.sources.store import Rows, TableStore, Transaction

SUMMARY_INPUTS = {PLAYERS, STATS, TRANSFERS, TEAMS}
# Pre-aggregated stats per player, so ``final_view`` can be built without scanning the stats table.
STAT_SUMS = "stat_sums"

RawReader = Callable[[str], DataFrame]


def publish(
    txn: Transaction,
    tables: Sequence[Table],
    read_raw: RawReader,
    as_of: date,
    patches: Patches,
    patch_cleaned: bool,
) -> None:
    """Update the cleaned tables, and the summary if ``tables`` includes all of its inputs.

    ``patches`` must contain every change to their raw tables since the last publish.
    """
    patches_to_merge = patches if patch_cleaned else {}

    def clean_table(table: Table) -> DataFrame:
        return apply_repairs(
            (
                patches_to_merge[table].rows()
                if table in patches_to_merge
                else read_raw(table.name)
            ),
            table,
        )

    for table in tables:
        if table in patches_to_merge:
            txn.merge(
                table.cleaned_name,
                partial(clean_table, table),
                [table.key],
                "is_orphan",
            )
        else:
            txn.replace(table.cleaned_name, partial(clean_table, table))
    if not SUMMARY_INPUTS <= set(tables):
        return
    if STATS in patches:
        previous_sums_df = txn.read(STAT_SUMS)
        txn.replace(
            STAT_SUMS,
            lambda: apply_stat_deltas(previous_sums_df, patches[STATS].signed_rows()),
        )
    else:
        txn.replace(STAT_SUMS, lambda: stat_sums(read_raw(STATS.name)))
    publish_ages(txn, tables, read_raw, as_of)


def publish_ages(
    txn: Transaction, tables: Sequence[Table], read_raw: RawReader, as_of: date
) -> None:
    """Rebuild the summary, the only output that depends on the ``as_of`` date."""

    def build_summary() -> DataFrame:
        players_df, transfers_df, teams_df = (
            read_raw(t.name) for t in (PLAYERS, TRANSFERS, TEAMS)
        )
        return summary_from_sums(
            players_df, txn.read(STAT_SUMS), transfers_df, teams_df, as_of
        )

    if SUMMARY_INPUTS <= set(tables):
        publish_summary(txn, build_summary)


def publish_summary(txn: Transaction, summary: Rows) -> None:
    """Overwrite ``final_view`` and export it to ``final_view_csv`` as CSV with a header."""
    txn.replace("final_view", summary)
    txn.export_csv("final_view_csv", lambda: txn.read("final_view"))


def export_output(output_store: TableStore, target: PublishedFolder) -> None:
    """Copy the cleaned tables, ``final_view`` and ``final_view.csv`` to their fixed paths."""
    tables = output_store.read_all(
        [*(table.cleaned_name for table in TABLES), "final_view"]
    )
    target.publish(tables | {"final_view.csv": tables["final_view"]})
