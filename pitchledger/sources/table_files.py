"""File metadata and merge-on-read logic for a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators.keyed import null_safe_join, deduplicate_keep_last
from pitchledger.operators.skew import fits_broadcast
from pitchledger.operators.sparse import KeyBloomFilter
from pitchledger.sources.csv_export import read_csv
from pitchledger.sources.key_spans import KeySpans

IS_DELETED = "_is_deleted"
PATCH_NO = "_patch_no"
PATCH_FIELDS = f"{IS_DELETED} boolean, {PATCH_NO} bigint"
KEY_RANGE = "key_range"

# Maximum number of key spans in a partition filter and in a row filter. The row filter is part
# of the scan's generated loop, which is not JIT-compiled if it gets too long.
FOLDER_FILTER_TERMS = 256
ROW_FILTER_TERMS = 8


@dataclass(frozen=True)
class TableFiles:
    """A table's base data folders, plus any upsert patches that replace rows by key.

    Attributes:
        position: The delivery or batch that last wrote the table; None if none did.
        last_patch: The patch number stored in the rows of the latest patch.
        range_bits: If set, the single folder is partitioned by ``keys[0] >> range_bits``.
        is_borrowed: Whether the folders are the initial seed table, which is outside the store.
    """

    schema: str
    folders: Sequence[str] = ()
    format: str = "parquet"
    keys: Sequence[str] = ()
    patches: Sequence[str] = ()
    position: int | None = None
    last_patch: int = 0
    range_bits: int | None = None
    is_borrowed: bool = False

    def read(
        self,
        spark: SparkSession,
        only: DataFrame | None = None,
        having: str | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``only``, a DataFrame of key columns.

        If the first key column is a BIGINT, Spark prunes the partitions, row groups and pages that
        cannot contain these keys. With ``only``, ``having`` may name a column that upserted rows
        populate and the seed table lacks; rows where it is null are then skipped as well.
        """
        if self.format == "csv":
            return _filter_by_keys(read_csv(spark, self.folders, self.schema), only)
        if only is not None:
            versions = _filter_by_keys(self._scan_around(spark, only, having), only)
            merged = (
                deduplicate_keep_last(versions, self.keys, [PATCH_NO])
                if self.patches
                else versions
            )
        elif self.patches:
            patches = self.read_patches(spark)
            latest = (
                deduplicate_keep_last(patches, self.keys, [PATCH_NO])
                if self.patches[1:]
                else patches
            )
            base = self._scan_folders(spark).drop(KEY_RANGE)
            merged = null_safe_join(base, patches, self.keys, "left_anti").union(latest)
        else:
            return _scan(spark, self.schema, self.folders).drop(KEY_RANGE)
        return merged.filter(f"{IS_DELETED} IS NOT TRUE").drop(IS_DELETED, PATCH_NO)

    def read_patches(self, spark: SparkSession) -> DataFrame:
        return _scan(spark, f"{self.schema}, {PATCH_FIELDS}", self.patches)

    def _scan_folders(self, spark: SparkSession) -> DataFrame:
        partition_field = "" if self.range_bits is None else f", {KEY_RANGE} bigint"
        return _scan(
            spark, f"{self.schema}, {PATCH_FIELDS}{partition_field}", self.folders
        )

    def _scan_around(
        self, spark: SparkSession, only: DataFrame, having: str | None
    ) -> DataFrame:
        """Scan all row versions for the requested keys, pruning other rows where filters allow."""
        column, dtype = only.dtypes[0]
        spans = KeySpans.of(only, column) if dtype == "bigint" else None
        versions = self.read_patches(spark)
        if not (having and self.is_borrowed):
            base = self._scan_folders(spark)
            if spans and self.range_bits is not None and column == self.keys[0]:
                base = base.filter(
                    spans.condition(KEY_RANGE, FOLDER_FILTER_TERMS, self.range_bits)
                )
            versions = versions.unionByName(base.drop(KEY_RANGE))
        if spans:
            versions = versions.filter(spans.condition(column, ROW_FILTER_TERMS))
        return versions.filter(f"{having} IS NOT NULL") if having else versions


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def _scan(spark: SparkSession, schema: str, folders: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_frame(spark, schema)
    )


def _filter_by_keys(df: DataFrame, only: DataFrame | None) -> DataFrame:
    if only is None:
        return df
    distinct_keys = only.distinct()
    if not fits_broadcast(distinct_keys) and (
        bloom_filter := KeyBloomFilter.if_useful(df, only)
    ):
        df = bloom_filter.candidates(df)
    return null_safe_join(df, distinct_keys, only.columns, "left_semi")
