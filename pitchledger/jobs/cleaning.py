"""Jobs that validate and clean the stored tables without applying any deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.literals import literal
from pitchledger.operators.quality import mark_orphans
from pitchledger.plans import cleaning, merges
from pitchledger.plans.rules import ORPHAN_REASON, SQUAD_LIMIT
from pitchledger.schema import PLAYER_CHILDREN, PLAYERS, STATS, TEAMS, TRANSFERS
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.store import TableStore


def quarantine_orphan_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split transfers into a valid table and an error table in one pass; return the errors."""
    data = DataFolder(spark, data_dir)
    output = TableStore(spark, out_dir)
    valid_name = TRANSFERS.cleaned_name
    errors_name = TRANSFERS.errors_name
    flagged = mark_orphans(
        data.transfers, data.players, "player_id", spread_by="trans_id"
    )
    routed = flagged.selectExpr(
        *TRANSFERS.columns,
        f"if(is_orphan, {literal(ORPHAN_REASON)}, NULL) AS reason",
        f"if(is_orphan, '{errors_name}', '{valid_name}') AS part",
    )
    with output.transaction() as txn:
        txn.split(
            routed,
            "part",
            {valid_name: TRANSFERS.schema, errors_name: TRANSFERS.errors_schema},
        )
    return output.read(errors_name)


def player_stats_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the stats error table: unrepaired orphans and card rule violations."""
    data = DataFolder(spark, data_dir)
    errors = cleaning.row_errors(data.stats, data.players, STATS)
    return (
        TableStore(spark, out_dir)
        .replace(player_stats_errors=errors)
        .read(STATS.errors_name)
    )


def oversized_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = SQUAD_LIMIT,
) -> DataFrame:
    """Overwrite and return ``teams_errors``. Teams over the limit stay in ``cleaned_teams``."""
    data = DataFolder(spark, data_dir)
    output = TableStore(spark, out_dir)
    errors = cleaning.oversized_teams(data.teams, data.players, limit)
    return output.replace(teams_errors=errors, cleaned_teams=data.teams).read(
        TEAMS.errors_name
    )


def repair_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stats, including orphans, with invalid card counts corrected.

    Red cards are capped at 1 and yellow cards at 2, and two yellow cards imply a red card. Nulls
    are otherwise preserved.
    """
    return cleaning.repair_cards(DataFolder(spark, data_dir).stats)


def stored_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, table and reason for each violation that cleaning would log."""
    data = DataFolder(spark, data_dir)
    errors = {
        t: cleaning.row_errors(data.stored(t), data.players, t) for t in PLAYER_CHILDREN
    }
    errors[TEAMS] = cleaning.oversized_teams(data.teams, data.players)
    return cleaning.cleaning_log(errors)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before and after cleaning, as a dry run."""
    stored = DataFolder(spark, data_dir).all_stored()
    return cleaning.row_counts(stored, cleaning.cleaned_tables(stored))


def publish_cleaned_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite all five cleaned tables in one commit; return row counts before and after."""
    stored = DataFolder(spark, data_dir).all_stored()
    output = TableStore(spark, out_dir).replace(**cleaning.cleaned_tables(stored))
    return cleaning.row_counts(stored, output.read_all())


def merge_duplicate_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate players and return a summary of the resulting records.

    Players linked directly or transitively by ``duplicate_players`` are merged. The row with the
    lowest id is kept unchanged, and the group's stats and transfers are reassigned to it. The three
    tables are committed with ``merged_ids``, which maps each dropped id to its canonical id.
    """
    data = DataFolder(spark, data_dir)
    output = TableStore(spark, out_dir)
    with output.transaction() as txn:
        txn.replace("merged_ids", merges.merged_ids(data.players))
        id_map = txn.read("merged_ids")
        dropped_ids = id_map.selectExpr("dropped_id AS player_id")
        txn.replace(
            PLAYERS.name, data.players.join(dropped_ids, "player_id", "left_anti")
        )
        for table in PLAYER_CHILDREN:
            txn.replace(
                table.name, merges.with_canonical_ids(data.stored(table), id_map, table)
            )
    table_names = [PLAYERS.name, "merged_ids", STATS.name, TRANSFERS.name]
    return merges.summarise_merged_players(*output.read_all(table_names).values())
