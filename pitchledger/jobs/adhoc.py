"""Jobs that run ad hoc SQL on the tables maintained by the refresh."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.aggregates import total
from pitchledger.functions.literals import identifier, literal
from pitchledger.operators.joins import union_all
from pitchledger.plans.cleaning import cleaned_table
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.refresh import Refresh
from pitchledger.schema import MATCHES, TABLES
from pitchledger.sources.deliveries import DataFolder
from pitchledger.sources.sql_scripts import SavedResult, run_scripts
from pitchledger.sources.store import TableStore
from pitchledger.sources.table_files import empty_frame
from pitchledger.sources.views import register_views, sql_session

STARTER_SCRIPT = files(__package__).joinpath("starter_script.sql")

# Default statements when the caller provides none: a sample query for each kind of table.
STARTER_STATEMENTS = {
    "squads_by_country": """
        SELECT country, sum(players) AS players, sum(market_value) AS market_value
        FROM (
            SELECT team_id, count(*) AS players, sum(market_value) AS market_value
            FROM cleaned_players
            GROUP BY team_id
        )
        JOIN cleaned_teams USING (team_id)
        GROUP BY country
    """,
    "player_changes_by_delivery": """
        SELECT delivery_id, operation, count(*) AS players FROM players_history GROUP BY ALL
    """,
    "open_errors_by_reason": """
        SELECT table_name, reason, count(*) AS errors
        FROM (
            SELECT 'player_stats' AS table_name, reason FROM player_stats_errors
            UNION ALL SELECT 'transfer_history', reason FROM transfer_history_errors
            UNION ALL SELECT 'teams', reason FROM teams_errors
        )
        GROUP BY ALL
    """,
    "goals_by_team": """
        SELECT team_name, sum(TotalGoals) AS goals, sum(PlayedOver300Min) AS regular_players
        FROM final_view
        GROUP BY team_name
    """,
}


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    results_dir: str | None = None,
    statements: Mapping[str, str] = STARTER_STATEMENTS,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the store, then run named SQL statements on it and save their results."""
    store = TableStore(spark, store_dir)
    output = TableStore(spark, out_dir)
    Refresh(DataFolder(spark, data_dir), store, output, as_of).catch_up()
    return run_statements(
        statements, store, output, TableStore(spark, results_dir), as_of
    )


def query_cleaned_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = STARTER_STATEMENTS["squads_by_country"],
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run one SQL statement on cleaned views of the stored tables. Nothing is written."""
    return _create_cleaned_session(spark, data_dir, statement, as_of).sql(statement)


def sql_script_results(
    spark: SparkSession,
    data_dir: str,
    script: str | Path | None = None,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a SQL script on cleaned views of the stored tables and save every result.

    Returns one row per statement and column, with the original column name and the saved result's
    row, non-null and distinct counts. Duplicate column names are numbered when saved.
    ``script`` defaults to the starter script bundled with this package.
    """
    file = Path(script) if script else STARTER_SCRIPT
    sql = file.read_text(encoding="utf-8")
    results = TableStore(spark, out_dir)
    session = _create_cleaned_session(spark, data_dir, sql, as_of)
    saved_results = run_scripts(session, {Path(file.name).stem: sql}, results)
    schema = (
        "statement_no int, column_no int, column_name string,"
        " row_count bigint, filled bigint, distinct_values bigint"
    )
    profiles = (
        df for result in saved_results for df in _profile_columns(results, result)
    )
    return union_all([empty_frame(spark, schema), *profiles])


def read_stored_table(
    spark: SparkSession, data_dir: str, name: str = MATCHES.name
) -> DataFrame:
    """Read a stored table in full, using its declared schema."""
    return DataFolder(spark, data_dir).stored(
        {table.name: table for table in TABLES}[name]
    )


def run_statements(
    statements: Mapping[str, str],
    store: TableStore,
    output: TableStore,
    results: TableStore,
    as_of: date,
) -> DataFrame:
    """Run named statements or multi-statement scripts with ``run_scripts`` and save the results.

    Statements can query the cleaned tables, ``final_view`` and the audit trail by name, and raw
    tables as ``raw_<name>``. Returns all saved rows as (statement, result_row), each row as JSON.
    """
    session = sql_session(store.spark, as_of)
    raw_names = {table.name for table in TABLES}
    table_readers = {
        f"raw_{name}" if name in raw_names else name: partial(table.read, session)
        for name, table in {**store.latest().tables, **output.latest().tables}.items()
    }
    register_views(table_readers, " ".join(statements.values()))
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false')) AS result_row"
    json_dfs = (
        results.read(result.table).selectExpr(
            f"{literal(result.table)} AS statement", json_expr
        )
        for result in run_scripts(session, statements, results)
    )
    return union_all(
        [empty_frame(results.spark, "statement string, result_row string"), *json_dfs]
    )


def _create_cleaned_session(
    spark: SparkSession, data_dir: str, sql: str, as_of: date
) -> SparkSession:
    session = sql_session(spark, as_of)
    read_table = DataFolder(session, data_dir).stored
    register_views(
        {t.cleaned_name: partial(cleaned_table, read_table, t) for t in TABLES}, sql
    )
    return session


def _profile_columns(results: TableStore, result: SavedResult) -> Iterator[DataFrame]:
    """Yield a one-row profile per column. Each scans only its column; maps compare as strings."""
    df = results.read(result.table)
    for column_no, (label, (name, dtype)) in enumerate(
        zip(result.columns, df.dtypes), start=1
    ):
        value_expr = (
            f"string({identifier(name)})" if "map<" in dtype else identifier(name)
        )
        value_counts = df.selectExpr(f"{value_expr} AS value").groupBy("value").count()
        yield value_counts.selectExpr(
            f"{result.statement_no} AS statement_no",
            f"{column_no} AS column_no",
            f"{literal(label)} AS column_name",
            f"{total('count')} AS row_count",
            f"{total('if(value IS NULL, 0, count)')} AS filled",
            "count(value) AS distinct_values",
        )
