"""Helpers to build small DataFrames and data folders from Python rows and to inspect results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from pitchledger.operators import skew
from pitchledger.schema import (
    CSV_LINES_SCHEMA,
    INBOX_FILES_SCHEMA,
    INBOX_MARKERS_SCHEMA,
    MARKERS_SCHEMA,
    MONEY,
    TABLES,
)

FOLDER_SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{table.feed_name: table.feed_schema for table in TABLES},
    "deliveries": MARKERS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "inbox_files": INBOX_FILES_SCHEMA,
    "inbox_markers": INBOX_MARKERS_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}


def arrow_table(schema: str, values) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, padding short rows with nulls."""
    fields = [field.split(" ") for field in schema.split(", ")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in values], arrow_schema)


def make_df(spark, schema: str, values):
    return spark.createDataFrame(arrow_table(schema, values), schema)


def write_folder(folder: Path, **tables) -> str:
    """Write each table to ``folder`` as Parquet and return the path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in FOLDER_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def row_multiset(result) -> Counter:
    """Return DataFrame or list rows as a multiset, rounding floats to 10 significant digits."""
    rows = collect_rows(result) if hasattr(result, "toArrow") else result
    return Counter(
        tuple(
            float(f"{cell:.10g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def duckdb_query(folder: str, sql: str):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.stem in sql:
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(look_at):
    """Call ``look_at`` with each DataFrame before it is written, from any thread."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer, df) -> None:
        look_at(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths by disabling auto-broadcast and lowering the hot-key threshold."""
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=2):
        yield
