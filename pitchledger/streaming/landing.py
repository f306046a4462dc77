"""Landing zones for streaming sources, and helpers to replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchledger.filesystem import Folder
from pitchledger.functions.literals import literal
from pitchledger.sources import csv_export

MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class LandingZone:
    """A folder for incoming files with a declared schema, as 'parquet' or 'csv' with a header."""

    spark: SparkSession
    location: str
    schema: str
    format: str = "parquet"

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        reader = self.spark.readStream.options(
            **self._options, maxBytesPerTrigger=max_batch_bytes
        )
        return reader.load(self.location, self.format, self.schema)

    def add(self, df: DataFrame) -> None:
        df.write.options(**self._options).save(
            self.location, self.format, mode="append"
        )

    def lacking(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is not yet in the landing zone."""
        if not Folder(self.spark, self.location).exists("."):
            return df
        reader = self.spark.read.options(**self._options)
        landed_df = reader.load(self.location, self.format, self.schema)
        return df.join(landed_df, key, "left_anti").select(*df.columns)

    @property
    def _options(self) -> dict:
        return csv_export.READ_OPTIONS if self.format == "csv" else {}


def replay(
    tables: Mapping[LandingZone, DataFrame],
    order_by: str,
    num_batches: int,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Backfill a streaming query from stored tables, in batches of ascending ``order_by`` values.

    Rows already landed by an earlier replay are skipped. ``start_query`` receives one stream per
    landing zone and must return a query that terminates on its own. The query is restarted for
    each batch, so it resumes from its checkpoint as it would after an outage.
    """
    pending_dfs = (zone.lacking(df, order_by) for zone, df in tables.items())
    for batch in zip(
        *(split_into_batches(df, order_by, num_batches) for df in pending_dfs)
    ):
        for zone, df in zip(tables, batch):
            zone.add(df)
        start_query(*(zone.stream() for zone in tables)).awaitTermination()


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[DataFrame]:
    """Split the rows into contiguous ``order_by`` ranges of roughly equal size."""
    fractions = ", ".join(f"{i / num_batches}D" for i in range(num_batches))
    quantiles = df.selectExpr(
        f"approx_percentile({order_by}, array({fractions}), 100)"
    ).first()[0]
    bounds = [literal(bound) for bound in quantiles or [0] * num_batches][1:]
    lower_filters = ["true", *(f"{order_by} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{order_by} <= {bound}" for bound in bounds), "true"]
    return [
        df.filter(f"{low} AND {high}")
        for low, high in zip(lower_filters, upper_filters)
    ]
