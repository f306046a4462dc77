"""Queries over feed lines, for tracing a stored row back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.dates import format_timestamp
from pitchledger.functions.fields import parse_date
from pitchledger.operators.joins import union_all
from pitchledger.operators.keyed import (
    change_history,
    changed_rows,
    common_keys,
    deduplicate_keep_last,
    upsert,
)
from pitchledger.operators.skew import skew_aware_join
from pitchledger.schema import MATCHES, STATS, TEAMS, TRANSFERS
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.feeds import ARRIVAL_ORDER


def match_lines_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed match feed with columns renamed to the stored column names."""
    column_mapping = {field.feed_name: field.name for field in MATCHES.fields}
    return DataFolder(spark, data_dir).feed(MATCHES).withColumnsRenamed(column_mapping)


def match_line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date string and parsed date of each match feed line."""
    lines = DataFolder(spark, data_dir).feed(MATCHES)
    return lines.selectExpr(
        "line_id", "date AS raw_text", f"{parse_date('date')} AS match_date"
    )


def match_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored matches with every delivered version. Stored rows have no ``line_id``."""
    data = DataFolder(spark, data_dir)
    return union_all([data.matches, data.typed_feed(MATCHES)])


def transfer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each transfer line was received, or null if its delivery is incomplete."""
    data = DataFolder(spark, data_dir)
    markers = data.markers().distinct()
    lines = skew_aware_join(
        data.typed_feed(TRANSFERS), markers, "delivery_id", "left", spread_by="line_id"
    )
    return lines.selectExpr(
        "line_id", "trans_id", f"{format_timestamp('received_at')} AS received"
    )


def latest_transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed line for each transfer, by arrival order."""
    lines = DataFolder(spark, data_dir).typed_feed(TRANSFERS)
    return deduplicate_keep_last(lines, [TRANSFERS.key], ARRIVAL_ORDER)


def provisional_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with the unvalidated feed upserted, including incomplete deliveries."""
    data = DataFolder(spark, data_dir)
    return upsert(
        data.transfers, data.typed_feed(TRANSFERS), [TRANSFERS.key], ARRIVAL_ORDER
    )


def resent_stat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of stored stats that also appear in the feed, whether changed or not."""
    data = DataFolder(spark, data_dir)
    return common_keys(data.stats, data.typed_feed(STATS), [STATS.key])


def outdated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-update rows of stored matches that complete deliveries change."""
    data = DataFolder(spark, data_dir)
    updates = deduplicate_keep_last(
        data.delivered(MATCHES), [MATCHES.key], ARRIVAL_ORDER
    )
    return changed_rows(data.matches, updates, [MATCHES.key])


def outdated_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored teams the latest complete snapshot updates or deletes, with its timestamp."""
    data = DataFolder(spark, data_dir)
    latest_marker = data.markers().selectExpr(
        "max(delivery_id)", format_timestamp("max_by(received_at, delivery_id)")
    )
    delivery_id, received_at = latest_marker.first()
    lines = data.typed_feed(TEAMS)
    snapshot = deduplicate_keep_last(
        lines.filter(lines.delivery_id == delivery_id), [TEAMS.key], ["line_id"]
    )
    if delivery_id is None:
        snapshot, received_at = data.teams, ""
    return change_history(data.teams, snapshot, [TEAMS.key], received_at)
