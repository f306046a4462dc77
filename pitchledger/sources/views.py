"""Register temporary views and helper functions in an isolated per-job SQL session."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.literals import literal


def sql_session(spark: SparkSession, as_of: date) -> SparkSession:
    """Create a session with the caller's config and temporary views isolated from other jobs.

    For PostgreSQL compatibility, double quotes delimit identifiers and
    ``extract(YEAR FROM age(day))`` returns the age on ``as_of``.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value and spark.conf.isModifiable(name):
            session.conf.set(name, value)
    for name in ("spark.sql.ansi.enabled", "spark.sql.ansi.doubleQuotedIdentifiers"):
        session.conf.set(name, True)
    register_age_function(session, as_of)
    return session


def register_age_function(spark: SparkSession, as_of: date) -> None:
    """Register ``age(day)``, which returns the full years and months from a date to ``as_of``."""
    as_of_sql = literal(as_of)
    month_diff = (
        f"(year({as_of_sql}) - year(born)) * 12 + month({as_of_sql}) - month(born)"
    )
    full_months = f"(({month_diff}) * 100 + day({as_of_sql}) - day(born)) div 100"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION age(born DATE) RETURNS INTERVAL YEAR TO MONTH"
        f" RETURN make_ym_interval(0, int({full_months}))"
    )


def register_views(tables: Mapping[str, Callable[[], DataFrame]], sql: str) -> None:
    """Register views only for tables that ``sql`` mentions, avoiding file listing for the rest."""
    sql_tokens = set(re.findall(r"\w+", sql.lower()))
    for name in tables.keys() & sql_tokens:
        tables[name]().createOrReplaceTempView(name)
