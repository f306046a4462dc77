"""Data quality jobs that audit feeds and stored tables without modifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators.joins import union_all
from pitchledger.plans import feed_audits, table_audits
from pitchledger.schema import PLAYERS, STATS, TABLES
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.store import TableStore


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in each delivery, to detect changes in an upstream export.

    Counts rows, missing and unparseable fields, and distinct typed values. Incomplete
    deliveries are included.
    """
    return feed_audits.field_profile(DataFolder(spark, data_dir).all_feeds())


def unreadable_feed_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the report of unparseable fields, for providers to fix and resend."""
    report = feed_audits.unreadable_report(DataFolder(spark, data_dir).all_feeds())
    return (
        TableStore(spark, out_dir)
        .replace(unreadable_fields=report)
        .read("unreadable_fields")
    )


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's completion status and the current row count of each extract."""
    data = DataFolder(spark, data_dir)
    return feed_audits.delivery_status(data.all_feeds(), data.markers())


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse result and row count for each distinct date string in the feeds.

    Shows which formats are in use, and which strings become null as 'missing' or 'unreadable'.
    """
    return feed_audits.date_format_profile(DataFolder(spark, data_dir).all_feeds())


def repeated_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within an extract, for which the upsert keeps only the last row.

    ``versions`` is 1 for identical duplicates. A higher value means that the rows conflict.
    """
    return feed_audits.repeated_keys(DataFolder(spark, data_dir).all_feeds())


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes a refresh would make to each table, without writing anything.

    Keys are classified as new, changed, unchanged or undelivered by their latest row in a complete
    delivery. Orphan rows are not quarantined here.
    """
    data = DataFolder(spark, data_dir)
    return union_all(
        feed_audits.upsert_preview(table, data.stored(table), data.delivered(table))
        for table in TABLES
    )


def late_player_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stat rows that arrived before their player record and are candidates for redelivery.

    ``admitted_delivery_id`` is the delivery that contained the late-arriving player, or null if
    the player has not arrived yet.
    """
    data = DataFolder(spark, data_dir)
    stats_feed = data.typed_feed(STATS)
    players_feed = data.typed_feed(PLAYERS)
    return feed_audits.early_stat_lines(stats_feed, data.players, players_feed)


def stored_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in DataFolder(spark, data_dir).all_stored().items()
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team and match foreign keys in the stored tables that have no matching parent row.

    The refresh validates only player ids, so these rows are kept but silently drop out of reports.
    A null id is not a violation.
    """
    return table_audits.dangling_references(DataFolder(spark, data_dir).all_stored())


def duplicate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with more than one stat row for the same match.

    The rows have different ids, so the upsert keeps them all. The surplus is the amount that all
    rows except the last add to the player's totals.
    """
    return table_audits.duplicate_appearances(DataFolder(spark, data_dir).stats)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches where the sum of player goals differs from the recorded score.

    A positive ``difference`` means that too many goals are credited. Only stats of known players
    are included.
    """
    data = DataFolder(spark, data_dir)
    return table_audits.score_reconciliation(data.matches, data.stats, data.players)


def duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate players and return their id pairs for manual review.

    A pair has the same birthdate and nationality, and names within an edit distance of one,
    ignoring case and leading or trailing spaces.
    """
    return table_audits.duplicate_players(DataFolder(spark, data_dir).players)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: ids that account for about 1% or more of a foreign key column.

    These are usually placeholders, such as one player id used for all unidentified appearances,
    and they skew totals. Row counts are close approximations.
    """
    return table_audits.find_dominant_ids(DataFolder(spark, data_dir).all_stored())
