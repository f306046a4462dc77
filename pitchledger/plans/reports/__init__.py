"""The eight league reports, defined as Spark SQL queries over the cleaned tables.

Each report aggregates its large table by id before joining names, so hot keys cause no skew.
Reports on stats or transfers also join to players themselves, and none reads the card columns, so
they return the same results on raw tables. Every sort ends with a unique tiebreaker column, which
makes the order deterministic and lets Spark split a large group of ties across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame

from pitchledger.plans.rules import DEFAULT_AS_OF, REGULAR_PLAYER_MINUTES
from pitchledger.schema import TABLES, Table

# Maps each report name to its primary metric column.
REPORTS = {
    "top_scorers": "totalgoals",
    "top_contributors": "totalcontributions",
    "most_minutes": "totalminutes",
    "minutes_split": "over300mins",
    "team_average_age": "average_age",
    "team_wins": "totalhomewins",
    "record_transfers": "trans_fee",
    "team_clean_sheets": "clean_sheets",
}


def report_sql(name: str) -> str:
    if name not in REPORTS:
        raise ValueError(f"Unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_report_over(
    read_table: Callable[[Table], DataFrame], name: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run a report, binding its ``cleaned_*`` table names to the DataFrames from ``read_table``."""
    sql = report_sql(name)
    inputs = {
        table.cleaned_name: read_table(table)
        for table in TABLES
        if table.cleaned_name in sql
    }
    ctes = ", ".join(f"{view} AS (SELECT * FROM {{{view}}})" for view in inputs)
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(f"WITH {ctes}\n({sql})", _parameters(as_of), **inputs)


def _parameters(as_of: date) -> dict:
    return {"as_of": as_of.isoformat(), "minutes": REGULAR_PLAYER_MINUTES}
