"""Parse feed lines: extract lines split into fields named after their lowercased headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchledger.functions.fields import is_unreadable, cast_field
from pitchledger.functions.literals import identifier, literal
from pitchledger.schema import Field, Table

# Deduplication order: for each key, keep the line that sorts last by these columns.
ARRIVAL_ORDER = ("delivery_id", "line_id")
# Deduplication order within a single delivery, whose files may come from several folders.
LINE_ORDER = ("folder", "line_id")


def text_fields(lines_df: DataFrame, table: Table) -> list[Field]:
    """Return the table's fields that are still string columns in ``lines_df``."""
    column_types = dict(lines_df.dtypes)
    return [
        field for field in table.fields if column_types[field.feed_name] == "string"
    ]


def cast_feed_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Rename and cast fields to the table schema. Missing and unparseable values become null.

    Other columns, such as ``line_id``, are preserved and come first.
    """
    string_fields = text_fields(lines_df, table)
    field_exprs = (
        f"{cast_field(field.feed_name, field.type) if field in string_fields else field.feed_name}"
        f" AS {field.name}"
        for field in table.fields
    )
    return lines_df.selectExpr(*_other_columns(lines_df, table), *field_exprs)


def unreadable_fields(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per unparseable field: feed, passthrough columns, column name and raw text."""
    error_exprs = ", ".join(
        f"if({is_unreadable(field.feed_name, field.type)},"
        f" struct({literal(field.feed_name)} AS column_name, {field.feed_name} AS raw_text), NULL)"
        for field in text_fields(lines_df, table)
        if field.type != "string"
    )
    return lines_df.selectExpr(
        f"{literal(table.feed_name)} AS feed",
        *_other_columns(lines_df, table),
        f"inline(array({error_exprs}))",
    ).filter("column_name IS NOT NULL")


def _other_columns(lines_df: DataFrame, table: Table) -> list[str]:
    feed_columns = {field.feed_name for field in table.fields}
    return [identifier(name) for name in lines_df.columns if name not in feed_columns]
