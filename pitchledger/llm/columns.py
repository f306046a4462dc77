"""Text column expressions and helpers for adding columns to documents with any schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Spark's default lets a batch of texts grow to tens of megabytes, and each task holds several
# copies of it, off-heap and in its Python worker.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def deterministic_uniform(*values: Column | str, seed: int = 0) -> Column:
    """Hash the values to a uniform sample strictly between 0 and 1, stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal in a single step, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array], result_type: str, col: Column
) -> Column:
    """Apply a function to a column's values, one Arrow batch at a time."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, result_type)(col)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    The struct is expanded by a generator, so a downstream filter on a field does not recompute it.
    """
    new_cols = F.inline(F.array(struct_col))
    return docs.select(
        *_columns_except(docs.columns, docs.select(new_cols).columns), new_cols
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add ``columns`` alongside, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("doc"), *(v.alias(name) for name, v in columns.items())
    )


def unpack_rows(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``doc`` struct created by ``pack_rows`` and append ``extra_cols``."""
    doc_cols = _columns_except(packed_df.schema["doc"].dataType.names, extra_cols)
    return packed_df.select(*(f"doc.{name}" for name in doc_cols), *extra_cols)


def _columns_except(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [identifier(name) for name in names if name.lower() not in excluded_lower]
