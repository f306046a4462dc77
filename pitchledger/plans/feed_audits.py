"""Data quality audits on feed lines, run before or alongside a refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.dates import format_timestamp
from pitchledger.functions.fields import (
    detect_date_format,
    is_missing,
    parse_date,
    cast_field,
)
from pitchledger.functions.literals import literal, literal_list, struct_of
from pitchledger.operators.joins import union_all
from pitchledger.operators.keyed import null_safe_join, deduplicate_keep_last
from pitchledger.operators.skew import skew_aware_join
from pitchledger.schema import Table
from pitchledger.sources.feeds import (
    ARRIVAL_ORDER,
    text_fields,
    cast_feed_lines,
    unreadable_fields,
)
from pitchledger.workspace import materialize


def delivery_status(feeds: Mapping[Table, DataFrame], markers: DataFrame) -> DataFrame:
    """Return the status and per-feed line counts of each delivery that has a marker or a line."""
    received_times = markers.selectExpr(
        "delivery_id", f"{format_timestamp('received_at')} AS received"
    )
    feed_lines = union_all(
        lines.selectExpr("delivery_id", f"{literal(table.feed_name)} AS feed")
        for table, lines in feeds.items()
    )
    count_exprs = {
        f"{t.feed_name}_lines": total(f"if(feed = '{t.feed_name}', count, 0)")
        for t in feeds
    }
    return (
        union_all([received_times, feed_lines.groupBy("delivery_id", "feed").count()])
        .groupBy("delivery_id")
        .agg(
            *named_columns(
                is_complete="int(count(received) > 0)",
                received="max(received)",
                **count_exprs,
            )
        )
    )


def unreadable_report(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the feed, line, column and raw text of every field that fails to parse."""
    return union_all(unreadable_fields(lines, table) for table, lines in feeds.items())


def field_profile(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Count lines and missing, unparseable and distinct values per feed, delivery and column.

    Raw values are aggregated first, so each distinct value is cast only once.
    """

    def count_raw_values(table: Table, lines: DataFrame) -> DataFrame:
        string_fields = text_fields(lines, table)
        stack_args = ", ".join(
            (
                f"{index}, {field.feed_name}, bigint(NULL)"
                if field in string_fields
                else f"{index}, string(NULL), {field.feed_name}"
            )
            for index, field in enumerate(table.fields)
        )
        stack_expr = f"stack({len(table.fields)}, {stack_args}) AS (slot, text, id)"
        unpivoted = lines.selectExpr("delivery_id", stack_expr)
        value_counts = unpivoted.groupBy(*unpivoted.columns).count()
        return value_counts.selectExpr(
            f"{literal(table.feed_name)} AS feed",
            "delivery_id",
            f"array({literal_list(field.feed_name for field in table.fields)})[slot] AS column_name",
            f"array({literal_list(field.type for field in table.fields)})[slot] AS type",
            "text",
            "id",
            "count",
        )

    dtypes = sorted({field.type for table in feeds for field in table.fields})
    cast_cases = " ".join(
        f"WHEN '{dtype}' THEN string({cast_field('text', dtype)})" for dtype in dtypes
    )
    values = union_all(
        count_raw_values(table, lines) for table, lines in feeds.items()
    ).selectExpr(
        "*",
        f"CASE type {cast_cases} END AS value",
        f"id IS NULL AND {is_missing('text')} AS is_missing",
    )
    return values.groupBy("feed", "delivery_id", "column_name").agg(
        *named_columns(
            lines="sum(count)",
            missing="sum(if(is_missing, count, 0))",
            unreadable="sum(if(id IS NULL AND value IS NULL AND NOT is_missing, count, 0))",
            distinct_values="count(id) + count(DISTINCT value)",
        )
    )


def date_format_profile(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the format, parsed date and frequency of each distinct raw value per date column."""
    raw_dates = union_all(
        lines.selectExpr(
            f"'{field.feed_name}' AS column_name", f"{field.feed_name} AS raw_text"
        )
        for table, lines in feeds.items()
        for field in table.fields
        if field.type == "date"
    )
    value_counts = raw_dates.groupBy("column_name", "raw_text").count()
    return value_counts.selectExpr(
        "column_name",
        "raw_text",
        f"{detect_date_format('raw_text')} AS form",
        f"{parse_date('raw_text')} AS parsed_date",
        "count AS lines",
    )


def repeated_keys(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Report duplicate keys within a delivery, with the retained line and distinct version count.

    Duplicates are detected from the keys alone, so only their lines are cast and compared.
    """

    def build_key_expr(table: Table) -> str:
        key = table.fields[0].feed_name
        return f"struct({literal(table.feed_name)} AS feed, delivery_id, {key} AS row_id) AS slot"

    line_keys = union_all(
        lines.selectExpr(build_key_expr(table)) for table, lines in feeds.items()
    )
    duplicate_keys = materialize(
        line_keys.groupBy("slot").count().filter("count > 1"), "repeated-keys"
    )

    def get_duplicate_lines(table: Table, lines: DataFrame) -> DataFrame:
        keyed_lines = lines.selectExpr("*", build_key_expr(table))
        duplicates = skew_aware_join(
            keyed_lines, duplicate_keys, "slot", "left_semi", spread_by="line_id"
        )
        typed_lines = cast_feed_lines(duplicates, table)
        return typed_lines.selectExpr(
            "slot.*", "line_id", f"to_json({struct_of(table.columns)}) AS row"
        )

    group_keys = ["feed", "delivery_id", "row_id"]
    return (
        union_all(get_duplicate_lines(table, lines) for table, lines in feeds.items())
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                lines="count(*)",
                kept_line_id="max(line_id)",
                versions="count(DISTINCT row)",
            )
        )
    )


def upsert_preview(
    table: Table, stored: DataFrame, typed_lines: DataFrame
) -> DataFrame:
    """Summarize an upsert in one row: counts of new, changed, unchanged and undelivered keys."""
    row_struct = struct_of(table.columns)
    latest_lines = deduplicate_keep_last(
        typed_lines, [table.key], ARRIVAL_ORDER
    ).selectExpr(table.key, f"{row_struct} AS new")
    stored_key_states = null_safe_join(
        stored, latest_lines, [table.key], "left"
    ).selectExpr(
        f"if(new IS NULL, 'undelivered', if(new = {row_struct}, 'unchanged', 'changed')) AS state"
    )
    delivered_key_states = (
        typed_lines.select(table.key).distinct().selectExpr("'delivered' AS state")
    )
    return stored_key_states.unionByName(delivered_key_states).selectExpr(
        f"{literal(table.name)} AS table_name",
        "count_if(state = 'delivered') - count_if(state IN ('changed', 'unchanged')) AS new_keys",
        *(
            f"count_if(state = '{state}') AS {state}_keys"
            for state in ("changed", "unchanged", "undelivered")
        ),
    )


def early_stat_lines(
    stat_lines: DataFrame, players: DataFrame, player_lines: DataFrame
) -> DataFrame:
    """Return stat lines that arrived before their player, with the player's first delivery."""
    player_arrivals = (
        union_all(
            [
                players.select("player_id"),
                player_lines.select("player_id", "delivery_id"),
            ]
        )
        .groupBy("player_id")
        .agg(
            *named_columns(
                is_stored="bool_or(delivery_id IS NULL)", arrival="min(delivery_id)"
            )
        )
    )
    lines_with_player_id = stat_lines.filter("player_id IS NOT NULL")
    return (
        skew_aware_join(
            lines_with_player_id,
            player_arrivals,
            "player_id",
            "left",
            spread_by="line_id",
        )
        .filter("(is_stored OR arrival <= delivery_id) IS NOT TRUE")
        .selectExpr(
            "line_id",
            "delivery_id",
            "stat_id",
            "player_id",
            "arrival AS admitted_delivery_id",
        )
    )
