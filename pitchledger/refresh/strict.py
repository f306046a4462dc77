"""Strict mode: reject deliveries with unparseable values instead of storing nulls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pitchledger.functions.literals import literal
from pitchledger.operators.joins import union_all
from pitchledger.plans.feed_audits import unreadable_report
from pitchledger.plans.runs import DeliveryRun
from pitchledger.refresh.audit import AUDIT_TABLES, Audit
from pitchledger.refresh.job import Refresh
from pitchledger.refresh.raw import Patches
from pitchledger.schema import SIZE_COLUMNS
from pitchledger.sources.store import Transaction

_FAULTS, _FAULTS_SCHEMA = AUDIT_TABLES[Audit.UNREADABLE]


class StrictRefresh(Refresh):
    """A refresh that rejects an entire delivery if any number or date fails to parse.

    A rejected delivery leaves the league tables unchanged and does not block later ones. Its parse
    errors are appended to ``unreadable_fields``. Every delivery gets a row in ``delivery_verdicts``.
    """

    VERDICTS = "delivery_verdicts"

    def apply(self, run: DeliveryRun) -> None:
        """Validate all deliveries in the run, then commit each one separately."""
        extracts = self.source.extracts(run.delivery_ids, self.tables)
        errors_df = unreadable_report(extracts.lines)
        error_counts = dict(errors_df.groupBy("delivery_id").count().collect())

        def write_delivery(txn: Transaction, delivery: DeliveryRun) -> Patches | None:
            patches = None
            if delivery.last in error_counts:
                txn.append(
                    _FAULTS, errors_df.filter(f"delivery_id = {literal(delivery.last)}")
                )
            else:
                patches = self._write_run(
                    txn, delivery, extracts.of_delivery(delivery.last)
                )
            build_verdict = partial(
                self._verdict, txn, delivery.last, error_counts.get(delivery.last, 0)
            )
            txn.append(self.VERDICTS, build_verdict)
            return patches

        for delivery in run.one_by_one():
            self._commit(delivery, partial(write_delivery, delivery=delivery))

    def _declare_tables(self, txn: Transaction) -> None:
        super()._declare_tables(txn)
        row_counts_ddl = ", ".join(
            f"{SIZE_COLUMNS[table]} bigint" for table in self.tables
        )
        txn.declare(_FAULTS, _FAULTS_SCHEMA)
        txn.declare(
            self.VERDICTS,
            f"delivery_id bigint, unreadable_fields bigint, applied int, {row_counts_ddl}",
        )

    def _verdict(
        self, txn: Transaction, delivery_id: int, error_count: int
    ) -> DataFrame:
        all_rows_df = union_all(
            txn.read(table.name).selectExpr(f"'{table.name}' AS name")
            for table in self.tables
        )
        return all_rows_df.selectExpr(
            f"{literal(delivery_id)} AS delivery_id",
            f"{literal(error_count)} AS unreadable_fields",
            f"{int(error_count == 0)} AS applied",
            *(f"count_if(name = '{t.name}') AS {SIZE_COLUMNS[t]}" for t in self.tables),
        )
