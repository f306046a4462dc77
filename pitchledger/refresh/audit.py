"""Write the audit trail for a delivery run."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from enum import Flag, auto
from functools import partial

from pyspark.sql import DataFrame

from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.operators.keyed import null_safe_join
from pitchledger.plans import audit_trail
from pitchledger.plans.cleaning import cleaning_log
from pitchledger.plans.feed_audits import unreadable_report
from pitchledger.plans.rules import ORPHAN_REASON
from pitchledger.plans.runs import DeliveryRun
from pitchledger.refresh.raw import RawWrites
from pitchledger.schema import CHECKED_TABLES, CSV_LINES_SCHEMA, PLAYERS, Table
from pitchledger.sources.deliveries import Extracts
from pitchledger.sources.store import Commit, Rows, Transaction


class Audit(Flag):
    """Audit outputs to write. ``LOG`` is derived from the error tables, so it implies ``ERRORS``."""

    NONE = 0
    HISTORY = auto()
    ERRORS = auto()
    LOG = auto()
    COUNTS = auto()
    UNREADABLE = auto()
    BROKEN_LINES = auto()
    ALL = HISTORY | ERRORS | LOG | COUNTS | UNREADABLE | BROKEN_LINES


# Name and schema of each audit table that is appended to on every run.
AUDIT_TABLES = {
    flag: (name, f"delivery_id bigint, {columns}")
    for flag, name, columns in (
        (
            Audit.HISTORY,
            "players_history",
            f"{PLAYERS.schema}, operation string, Time string",
        ),
        (Audit.LOG, "cleaning_log", "row_id bigint, table_name string, reason string"),
        (
            Audit.COUNTS,
            "record_counts",
            "table_name string, old_count bigint, new_count bigint",
        ),
        (
            Audit.UNREADABLE,
            "unreadable_fields",
            "feed string, folder string, line_id bigint, column_name string, raw_text string",
        ),
        (Audit.BROKEN_LINES, "broken_lines", CSV_LINES_SCHEMA),
    )
}


class AuditTrail:
    """Writer for the ``enabled`` audit outputs that apply to the tables being refreshed."""

    def __init__(self, enabled: Audit, tables: Sequence[Table], squad_limit: int):
        errors_enabled = enabled & (Audit.ERRORS | Audit.LOG)
        self._checked = [
            table for table in tables if table in CHECKED_TABLES and errors_enabled
        ]
        if not self._checked:
            enabled &= ~Audit.LOG
        if PLAYERS not in tables:
            enabled &= ~Audit.HISTORY
        self._appended = {
            flag: table for flag, table in AUDIT_TABLES.items() if flag in enabled
        }
        self._squad_limit = squad_limit

    def declare(self, txn: Transaction) -> None:
        for table in self._checked:
            txn.declare(table.errors_name, table.errors_schema)
            txn.declare(
                table.error_history_name, f"delivery_id bigint, {table.errors_schema}"
            )
        for name, schema in self._appended.values():
            txn.declare(name, schema)

    def write(
        self, txn: Transaction, run: DeliveryRun, extracts: Extracts, raw: RawWrites
    ) -> None:
        error_futures = {
            table: self._write_errors(txn, run, raw, table) for table in self._checked
        }
        get_count_timeline = partial(_row_count_timeline, txn.base, raw)

        def build_cleaning_log() -> DataFrame:
            error_dfs = {
                table: future.result() for table, future in error_futures.items()
            }
            return cleaning_log(error_dfs, "delivery_id")

        outputs: dict[Audit, Rows | None] = {
            Audit.HISTORY: lambda: audit_trail.players_history(
                raw.timeline(PLAYERS), run
            ),
            Audit.LOG: build_cleaning_log,
            Audit.COUNTS: lambda: audit_trail.record_counts(
                get_count_timeline, extracts.lines, run
            ),
            Audit.UNREADABLE: lambda: _compact_violations(
                unreadable_report(extracts.lines)
            ),
            Audit.BROKEN_LINES: extracts.broken_lines,
        }
        for flag, (name, _) in self._appended.items():
            if outputs[flag] is not None:
                txn.append(name, outputs[flag])

    def _write_errors(
        self, txn: Transaction, run: DeliveryRun, raw: RawWrites, table: Table
    ) -> Future[DataFrame]:
        """Append all errors to the history and overwrite the error table with the last delivery's."""

        def build_partitioned_errors() -> DataFrame:
            get_candidates = partial(_violation_candidate_timeline, txn.base, raw)
            errors_df = audit_trail.errors(
                table, get_candidates, run, self._squad_limit
            )
            is_last_delivery = f"delivery_id = {literal(run.last)}"
            partition_expr = (
                f"if({is_last_delivery}, '{table.errors_name}', 'earlier') AS part"
            )
            return _compact_violations(errors_df.selectExpr("*", partition_expr))

        schemas = {table.errors_name: table.errors_schema}
        return txn.split(
            build_partitioned_errors,
            "part",
            schemas,
            append_to=table.error_history_name,
        )


def _violation_candidate_timeline(
    before: Commit, raw: RawWrites, table: Table
) -> DataFrame:
    """Return the timeline of rows that may violate a validation rule.

    For a patched table, only the patch and the rows that failed in the previous run need checking.
    """
    if table not in raw.patches or not before.were_written_together(
        table.name, table.errors_name
    ):
        return raw.timeline(table)
    patch_df = raw.patches[table].rows()
    errors_df = before.tables[table.errors_name].read(patch_df.sparkSession)
    invalid_df = (
        errors_df.filter(errors_df.reason != ORPHAN_REASON).drop("reason").distinct()
    )
    unchanged_df = null_safe_join(
        invalid_df, patch_df.select(table.key), [table.key], "left_anti"
    )
    return union_all([patch_df, unchanged_df.selectExpr("*", "false AS is_orphan")])


def _row_count_timeline(before: Commit, raw: RawWrites, table: Table) -> DataFrame:
    """Return a timeline whose ``weight`` sums to the table's row count.

    For a patched table, it contains the previous run's count plus the signed row deltas.
    """
    if table not in raw.patches or not before.were_written_together(
        table.name, "record_counts"
    ):
        return raw.timeline(table)
    deltas_df = raw.patches[table].signed_rows().selectExpr("sign AS weight")
    counts_df = before.tables["record_counts"].read(deltas_df.sparkSession)
    is_last_run = counts_df.delivery_id == before.tables[table.name].position
    previous_df = counts_df.filter(
        is_last_run & (counts_df.table_name == table.label)
    ).select("new_count")
    unbounded_exprs = (
        "bigint(NULL) AS valid_from",
        "bigint(NULL) AS valid_to",
        "false AS is_orphan",
    )
    return deltas_df.union(previous_df).selectExpr("weight", *unbounded_exprs)


def _compact_violations(violations_df: DataFrame) -> DataFrame:
    """Rebalance the sparse violation rows to avoid writing one small file per scan task."""
    return violations_df.hint("rebalance")
