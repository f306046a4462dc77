"""Helpers for results that depend only on the text, stored separately and keyed by text digest.

A multi-pass operator writes a small result table in each pass and joins them back to the corpus
once. Using the digest as the join key works even when document ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import document_text
from pitchledger.operators.skew import skew_aware_join


def text_digest(column: str = "text") -> Column:
    return F.sha2(document_text(column), 256).alias("digest")


def join_by_text(
    packed_df: DataFrame, docs: DataFrame, results: DataFrame
) -> DataFrame:
    """Left join ``results`` (one row per ``digest``) onto the ``pack_rows`` output for ``docs``.

    Unmatched rows get nulls. Duplicates of a frequent text are spread across tasks to avoid skew.
    """
    keyed = packed_df.select(
        "*", text_digest("doc.text"), F.spark_partition_id().alias("task")
    )
    digests = docs.select(text_digest())
    joined = skew_aware_join(
        keyed, results, "digest", "left", spread_by="task", hot=digests
    )
    return joined.drop("digest", "task")
