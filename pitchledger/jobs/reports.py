"""Jobs that run the eight league reports, individually or as a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators.joins import union_all
from pitchledger.plans.reports import REPORTS, run_report_over
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.schema import Table
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.store import TableStore


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league's top scorer, including ties.

    Only players in the players table count. A player whose goals are all null has no total.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "top_scorers")


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player with the most combined goals and assists, including ties.

    A player needs at least one non-null value in each column to have a total.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "top_contributors")


def most_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player with the most minutes played, including ties.

    The report has no id column, so tied players with the same name produce duplicate rows.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "most_minutes")


def minutes_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row breakdown of players with more than 300 minutes versus the rest.

    Players without stats fall in the second group. Percentages are null if there are no players.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "minutes_split")


def team_average_age(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank teams by mean player age in completed years on ``as_of``, oldest first.

    Teams are grouped by name. A team whose players have no birthdates has a null mean and sorts
    first.
    """
    return run_report_over(
        DataFolder(spark, data_dir).stored, "team_average_age", as_of
    )


def team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by home wins, then by away wins.

    Teams with the same name are reported separately, and teams without matches are excluded.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "team_wins")


def record_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive transfer, including ties, sorted by player name.

    Transfers with no matching player are excluded. An unmatched club has a null id and name.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "record_transfers")


def team_clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by the number of matches in which the opponent did not score.

    Teams are grouped by name, and a goalless draw counts for both teams.
    """
    return run_report_over(DataFolder(spark, data_dir).stored, "team_clean_sheets")


def league_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = tuple(REPORTS),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the selected reports (all by default) over the stored tables and save them."""
    data = DataFolder(spark, data_dir)
    output = TableStore(spark, out_dir)
    return save_reports(data.stored, output, names, as_of)


def save_reports(
    read_table: Callable[[Table], DataFrame],
    output: TableStore,
    names: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Run reports over the raw or cleaned tables from ``read_table``; save each under its name.

    Sorted reports keep their row order when their files are read in file name order. Returns each
    report's row count and the maximum of its primary metric.
    """
    output.replace(**{name: run_report_over(read_table, name, as_of) for name in names})
    return union_all(
        df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"double(max({REPORTS[name]})) AS top_value",
        )
        for name, df in output.read_all(names).items()
    )
