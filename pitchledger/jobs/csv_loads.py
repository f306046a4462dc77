"""Jobs that read and write CSV files.

``data_dir`` is a folder of CSV files, or a data folder that holds their lines as ``csv_lines``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.literals import literal, literal_list
from pitchledger.operators.joins import union_all
from pitchledger.plans.rules import DEFAULT_AS_OF, ORPHAN_REASON
from pitchledger.refresh import Refresh
from pitchledger.schema import PLAYERS, STATS, TABLES, TEAMS, Table
from pitchledger.sources.csv_export import from_extract, to_extract
from pitchledger.sources.csv_records import CsvScan
from pitchledger.sources.deliveries import CsvDelivery, DataFolder
from pitchledger.sources.feeds import cast_feed_lines
from pitchledger.sources.store import TableStore


def csv_scan_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every ``players.csv`` into typed rows, regardless of column order.

    Malformed lines are written to the ``broken_lines`` table.
    """
    return scan_csv(spark, data_dir, PLAYERS, out_dir)


def csv_scan_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The records of every ``player_stats.csv`` as typed rows, before any check or repair."""
    return scan_csv(spark, data_dir, STATS, out_dir)


def scan_csv(
    spark: SparkSession, data_dir: str, table: Table, out_dir: str | None
) -> DataFrame:
    """Return the ``folder`` and typed fields of each record in the CSV files for ``table``."""
    scan = CsvScan.of(DataFolder(spark, data_dir).csv_lines(), [table]).materialized()
    TableStore(spark, out_dir).replace(broken_lines=scan.broken_lines())
    return cast_feed_lines(scan.records(table), table).drop("line_id")


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file so that invalid files can be rejected before loading.

    The result lists missing headers and counts extra headers, records, short records, empty and
    malformed lines, and unparseable fields.
    """
    return CsvScan.of(DataFolder(spark, data_dir).csv_lines()).file_check()


def csv_export_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export teams to CSV with their delivery headers, then read the export back and return it.

    Overwrites any previous ``teams_csv`` export. Strings round-trip unchanged unless they are
    empty or match a null token.
    """
    output = TableStore(spark, out_dir)
    with output.transaction() as txn:
        txn.export_csv(
            "teams_csv", to_extract(DataFolder(spark, data_dir).teams, TEAMS)
        )
    return from_extract(output.read("teams_csv"), TEAMS)


def refresh_from_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    delivery_id: int | None = None,
    received_at: datetime | None = None,
) -> DataFrame:
    """Apply the CSV files as one delivery, publish, and return ``final_view``.

    Intended for extracts that are overwritten in place and have no completion markers. A new store
    is seeded from the stored tables in ``data_dir``, if any. Each ``delivery_id`` is applied only
    once. If it is omitted, the next id is assigned, unless the files match the store's latest
    delivery and have not been published to ``out_dir`` yet. In that case the interrupted run is
    resumed rather than repeated.
    """
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, store_dir)
    output = TableStore(spark, out_dir)
    lines = data.csv_lines()
    last_commit = store.latest()
    metadata = {"files": str(lines.selectExpr("bit_xor(xxhash64(*))").first()[0])}

    def build_refresh(candidate_id: int) -> Refresh:
        delivery = CsvDelivery(
            lines, candidate_id, received_at or datetime.now(), opening=data
        )
        return Refresh(delivery, store, output, as_of, notes=metadata)

    if delivery_id is None:
        delivery_id = last_commit.position or 0
        is_applied = metadata.items() <= last_commit.notes.items()
        if (
            not (is_applied and out_dir)
            or build_refresh(delivery_id).output_is_current()
        ):
            delivery_id += 1
    build_refresh(delivery_id).catch_up()
    return output.read("final_view")


def first_load_from_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all CSV files as the first delivery of an empty store; return reconciliation counts.

    For each table, counts records read, rows stored, malformed lines, quarantined rows, and
    stored rows that violate a rule.
    """
    delivery = CsvDelivery(DataFolder(spark, data_dir).csv_lines(), 1, datetime.now())
    store = TableStore(spark, store_dir)
    Refresh(delivery, store, TableStore(spark, out_dir), as_of).catch_up()

    audit_tables = store.read_all(["record_counts", "broken_lines", "cleaning_log"])
    counts, malformed, log = (
        df.filter("delivery_id = 1") for df in audit_tables.values()
    )
    labels = literal_list(
        name for table in TABLES for name in (table.file_name, table.label)
    )
    is_orphan = f"reason = {literal(ORPHAN_REASON)} AS is_orphan"
    audit_dfs = [
        counts,
        malformed.selectExpr(
            f"map({labels})[file_name] AS table_name", "true AS is_broken"
        ),
        log.selectExpr("table_name", "row_id", is_orphan).distinct(),
    ]
    return (
        union_all(audit_dfs)
        .groupBy("table_name")
        .agg(
            *named_columns(
                old_count=total("old_count"),
                new_count=total("new_count"),
                broken_lines="count_if(is_broken)",
                quarantined="count_if(is_orphan)",
                flagged="count_if(NOT is_orphan)",
            )
        )
    )
