"""Publish the outputs to stable paths for spreadsheets and downstream jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.aggregates import total
from pitchledger.functions.literals import literal
from pitchledger.jobs.database import CONTROL_COLUMNS
from pitchledger.operators.joins import union_all
from pitchledger.plans.cleaning import cleaned_tables
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.plans.summary import player_summary
from pitchledger.refresh import Audit, Refresh
from pitchledger.refresh.publish import export_output
from pitchledger.schema import MONEY_TOTAL
from pitchledger.sources.csv_export import read_csv
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.published import PublishedFolder
from pitchledger.sources.store import TableStore
from pitchledger.workspace import materialize, scratch_folder

_CONTROL_COLUMNS = {
    **{table.cleaned_name: column for table, column in CONTROL_COLUMNS.items()},
    "final_view": "TotalGoals",
    "final_view.csv": "TotalAssists",
}


def publish_outputs(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the outputs to ``target_dir`` before and after applying the deliveries.

    Returns control totals for each edition, computed by reading back the published paths.
    """
    data = DataFolder(spark, data_dir)
    output = TableStore(spark)
    target = PublishedFolder(
        spark, target_dir or scratch_folder(spark, "published").location
    )
    summary = player_summary(
        data.players, data.stats, data.transfers, data.teams, as_of
    )
    summaries = dict.fromkeys(
        ["final_view", "final_view.csv"], materialize(summary, "summary")
    )
    target.publish(cleaned_tables(data.all_stored()) | summaries)
    initial_totals = _compute_control_totals(spark, target, edition=1)

    Refresh(data, TableStore(spark), output, as_of, audit=Audit.NONE).catch_up()
    export_output(output, target)
    return initial_totals.union(_compute_control_totals(spark, target, edition=2))


def _compute_control_totals(
    spark: SparkSession, target: PublishedFolder, edition: int
) -> DataFrame:
    def read_output(name: str) -> DataFrame:
        df = spark.read.parquet(target.folder.path(name.removesuffix(".csv")))
        if name.endswith(".csv"):
            return read_csv(spark, [target.folder.path(name)], df.schema.toDDL())
        return df

    totals = (
        read_output(name).selectExpr(
            f"{edition} AS edition",
            f"{literal(name)} AS output_name",
            "count(*) AS row_count",
            f"CAST({total(column)} AS {MONEY_TOTAL}) AS value_total",
        )
        for name, column in _CONTROL_COLUMNS.items()
    )
    return materialize(union_all(totals), "control-totals")
