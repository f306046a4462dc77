"""Per-delivery change history, errors and record counts, derived from a run's timelines."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.literals import literal, literal_list
from pitchledger.operators.joins import union_all
from pitchledger.operators.keyed import DELETED, UPDATED
from pitchledger.operators.quality import oversized_groups, rule_violations
from pitchledger.plans.cleaning import ROW_RULES
from pitchledger.plans.rules import SQUAD_REASON
from pitchledger.plans.runs import DeliveryRun
from pitchledger.schema import PLAYERS, TEAMS, Table

TableReader = Callable[[Table], DataFrame]


def players_history(timeline: DataFrame, run: DeliveryRun) -> DataFrame:
    """For each delivery, return the previous row of every stored player it updates or omits."""
    later_deliveries = run.deliveries_between(
        f"{run.step('valid_from', if_null=0)} + 1",
        run.step("valid_to", if_null=len(run.delivery_ids)),
    )
    return (
        timeline.selectExpr("*", f"explode({later_deliveries}) AS delivery_id")
        .filter("NOT (delivery_id <=> valid_to AND is_repeated)")
        .selectExpr(
            "delivery_id",
            *PLAYERS.columns,
            f"if(delivery_id = valid_to, '{UPDATED}', '{DELETED}') AS operation",
            f"element_at(array({literal_list(run.stamps)}), {run.step('delivery_id', 1)}) AS Time",
        )
    )


def errors(
    table: Table, read_timeline: TableReader, run: DeliveryRun, squad_limit: int
) -> DataFrame:
    """Return a validated table's quarantined rows and rule violations for each delivery."""
    if table is TEAMS:
        teams, players = (
            _explode_by_delivery(read_timeline(t), run) for t in (TEAMS, PLAYERS)
        )
        reason = SQUAD_REASON.format(limit=squad_limit)
        violations = oversized_groups(
            teams, players, ["team_id", "delivery_id"], squad_limit, reason
        )
    else:
        violations = _explode_by_delivery(
            rule_violations(read_timeline(table), ROW_RULES[table]), run
        )
    return violations.selectExpr("delivery_id", *table.columns, "reason")


def record_counts(
    read_timeline: TableReader, feeds: Mapping[Table, DataFrame], run: DeliveryRun
) -> DataFrame:
    """Count the lines delivered and the rows stored afterwards, per delivery and table.

    If a timeline has a ``weight`` column, each row contributes its weight to the count.
    """

    def count_by_table(read: TableReader, *columns: str) -> DataFrame:
        def read_with_table_name(table: Table) -> DataFrame:
            rows = read(table)
            weight = "weight" if "weight" in rows.columns else "1L AS weight"
            return rows.selectExpr(
                f"{literal(table.label)} AS table_name", *columns, weight
            )

        combined = union_all(map(read_with_table_name, feeds))
        return combined.groupBy("table_name", *columns).agg(
            *named_columns(count="sum(weight)")
        )

    delivered_counts = count_by_table(feeds.get, "delivery_id").withColumnRenamed(
        "count", "old_count"
    )
    interval_counts = count_by_table(
        read_timeline, "valid_from", "valid_to", "is_orphan"
    ).filter("NOT is_orphan")
    stored_counts = _explode_by_delivery(interval_counts, run).withColumnRenamed(
        "count", "new_count"
    )
    table_delivery_pairs = delivered_counts.sparkSession.sql(
        f"SELECT explode(array({literal_list(table.label for table in feeds)})) AS table_name"
    ).selectExpr("table_name", f"explode({run.ids_array}) AS delivery_id")
    return (
        union_all([table_delivery_pairs, delivered_counts, stored_counts])
        .groupBy("delivery_id", "table_name")
        .agg(*named_columns(old_count=total("old_count"), new_count=total("new_count")))
    )


def _explode_by_delivery(timeline: DataFrame, run: DeliveryRun) -> DataFrame:
    """Emit each row once per delivery that validates it. Orphans are emitted at most once."""
    first_step = run.step("valid_from", if_null=1)
    last_step = f"{run.step('valid_to', if_null=len(run.delivery_ids) + 1)} - 1"
    delivery_ids = run.deliveries_between(
        first_step, f"if(is_orphan, least({first_step}, {last_step}), {last_step})"
    )
    return timeline.selectExpr("*", f"explode({delivery_ids}) AS delivery_id")
