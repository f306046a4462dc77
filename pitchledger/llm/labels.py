"""Training data selection for classifiers: holdout splits, label cleaning and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import deterministic_uniform


def is_held_out(folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``folds`` is ``fold``. False for null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` (0 or 1) per ``doc_id``.

    Null ids, non-binary values and ids with conflicting labels are dropped.
    """
    value = F.col(label_col).try_cast("double")
    label = value.cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing the unique ``key``; keep all rows if they fit."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    random_value = deterministic_uniform(key)
    return (
        df.filter(random_value < max_rows / row_count)
        .orderBy(random_value)
        .limit(max_rows)
    )
