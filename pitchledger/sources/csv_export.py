"""Read and write CSV files with headers in the delivery dialect, using Spark's CSV source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchledger.schema import Table
from pitchledger.sources.feeds import cast_feed_lines

# Override Spark defaults that would alter the text: the writer trims values and escapes quotes
# with a backslash, and the reader infers the line ending and drops a NUL next to a quote.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = WRITE_OPTIONS | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, location: str, *, single_file: bool = False) -> None:
    """Write a new folder of CSV files, each with a header. Nulls become empty fields.

    ``single_file`` coalesces to one partition and is intended for small results.
    """
    if single_file:
        writer = df.coalesce(1).write
    else:
        writer = df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.options(**WRITE_OPTIONS).csv(location)


def read_csv(spark: SparkSession, locations: Sequence[str], schema: str) -> DataFrame:
    """Read CSV files, failing on malformed records or headers that do not match ``schema``."""
    return spark.read.options(**READ_OPTIONS).csv(list(locations), schema)


def to_extract(df: DataFrame, table: Table) -> DataFrame:
    """Cast a stored table's columns to strings and rename them to their CSV headers."""
    return df.selectExpr(
        *(f"string({field.name}) AS {field.header}" for field in table.fields)
    )


def from_extract(extract_df: DataFrame, table: Table) -> DataFrame:
    """Convert an extract's string columns to the table schema using the delivery casting rules."""
    feed_df = extract_df.selectExpr(
        *(f"{field.header} AS {field.feed_name}" for field in table.fields)
    )
    return cast_feed_lines(feed_df, table)
