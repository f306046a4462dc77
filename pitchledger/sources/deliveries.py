"""Delivery sources: feed tables in a data folder, or an inbox of CSV files.

A delivery consists of five extracts and a completion marker, which is written last. A delivery's
lines are not applied until its marker exists.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pitchledger.filesystem import Folder
from pitchledger.functions.literals import literal, literal_list
from pitchledger.operators.skew import skew_aware_join
from pitchledger.schema import (
    CSV_LINES_SCHEMA,
    MARKERS_SCHEMA,
    MATCHES,
    PLAYERS,
    STATS,
    TABLES,
    TEAMS,
    TRANSFERS,
    Table,
)
from pitchledger.sources.csv_files import read_csv_lines, stream_csv_text
from pitchledger.sources.csv_records import CsvScan
from pitchledger.sources.feeds import cast_feed_lines
from pitchledger.sources.table_files import empty_frame

# A file's delivery ID is the name of its top-level folder in the inbox.
DELIVERY_OF_FOLDER = "substring_index(folder, '/', 1)"


class IncompleteDelivery(ValueError):
    """Deliveries marked complete were rejected. ``missing`` maps each ID to its missing files."""

    def __init__(self, missing: Mapping[int, Sequence[str]]):
        messages = (
            f"delivery {delivery_id} lacks {', '.join(names)}"
            for delivery_id, names in missing.items()
        )
        super().__init__(f"Not applied: {'; '.join(messages)}")
        self.missing = missing


@dataclass(frozen=True)
class Extracts:
    """Untyped feed lines per table, each with ``delivery_id``, ``folder`` and ``line_id``."""

    lines: Mapping[Table, DataFrame]
    broken_lines: DataFrame | None = None

    @classmethod
    def from_csv(
        cls, lines_df: DataFrame, delivery_id_expr: str, tables: Sequence[Table]
    ) -> Extracts:
        """Parse CSV lines. ``delivery_id_expr`` is a SQL expression that may reference ``folder``."""
        scan = CsvScan.of(lines_df, tables).materialized()
        delivery_column = f"bigint({delivery_id_expr}) AS delivery_id"
        feed_dfs = {
            table: scan.records(table).selectExpr(delivery_column, "*")
            for table in tables
        }
        return cls(feed_dfs, scan.broken_lines().selectExpr(delivery_column, "*"))

    def of_delivery(self, delivery_id: int) -> Extracts:
        predicate = f"delivery_id = {literal(delivery_id)}"
        malformed_df = (
            None if self.broken_lines is None else self.broken_lines.filter(predicate)
        )
        return Extracts(
            {table: df.filter(predicate) for table, df in self.lines.items()},
            malformed_df,
        )


class DeliverySource(Protocol):
    def markers(self) -> DataFrame:
        """Return completion markers as (delivery_id, received_at). May contain duplicates."""

    def extracts(
        self, delivery_ids: Sequence[int], tables: Sequence[Table]
    ) -> Extracts:
        """Return the feed lines for the given deliveries."""

    def missing_extracts(
        self, markers_df: DataFrame, tables: Sequence[Table]
    ) -> dict[int, list[str]]:
        """Map marked but incomplete deliveries to their missing files. Empty feeds are allowed."""
        return {}

    def opening_table(self, table: Table) -> str | None:
        """Return the location of the Parquet table used to initialize a new store, if any."""


@dataclass(frozen=True)
class DataFolder(DeliverySource):
    """A folder of ``<name>.parquet`` tables: stored tables, feeds, markers and CSV lines."""

    spark: SparkSession
    location: str

    @property
    def teams(self) -> DataFrame:
        return self.stored(TEAMS)

    @property
    def players(self) -> DataFrame:
        return self.stored(PLAYERS)

    @property
    def matches(self) -> DataFrame:
        return self.stored(MATCHES)

    @property
    def stats(self) -> DataFrame:
        return self.stored(STATS)

    @property
    def transfers(self) -> DataFrame:
        return self.stored(TRANSFERS)

    def stored(self, table: Table) -> DataFrame:
        return self._read(table.name, table.schema)

    def feed(self, table: Table) -> DataFrame:
        """Read all raw lines of the table's feed."""
        return self._read(table.feed_name, table.feed_schema)

    def all_stored(self) -> dict[Table, DataFrame]:
        return {table: self.stored(table) for table in TABLES}

    def all_feeds(self) -> dict[Table, DataFrame]:
        return {table: self.feed(table) for table in TABLES}

    def typed_feed(self, table: Table) -> DataFrame:
        """Read all lines of the table's feed, converted to the stored column names and types."""
        return cast_feed_lines(self.feed(table), table)

    def delivered(self, table: Table) -> DataFrame:
        """Return the typed feed lines of deliveries that are marked complete."""
        completed_df = self.markers().select("delivery_id")
        lines_df = skew_aware_join(
            self.feed(table),
            completed_df,
            "delivery_id",
            "left_semi",
            spread_by="line_id",
        )
        return cast_feed_lines(lines_df, table)

    def csv_lines(self) -> DataFrame:
        """Read the ``csv_lines`` table if it exists, otherwise the lines of the folder's CSV files."""
        if Folder(self.spark, self.location).exists("csv_lines.parquet"):
            return self._read("csv_lines", CSV_LINES_SCHEMA)
        return read_csv_lines(self.spark, self.location)

    def markers(self) -> DataFrame:
        return self._read("deliveries", MARKERS_SCHEMA)

    def extracts(
        self, delivery_ids: Sequence[int], tables: Sequence[Table]
    ) -> Extracts:
        predicate = f"delivery_id IN ({literal_list(delivery_ids)})"
        return Extracts(
            {
                t: self.feed(t).filter(predicate).selectExpr("'' AS folder", "*")
                for t in tables
            }
        )

    def opening_table(self, table: Table) -> str | None:
        folder = Folder(self.spark, self.location)
        name = f"{table.name}.parquet"
        return folder.path(name) if folder.exists(name) else None

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")


@dataclass(frozen=True)
class CsvInbox(DeliverySource):
    """A source that reads each delivery's CSV files recursively from ``<inbox>/<delivery_id>/``.

    A delivery's marker is the file ``<inbox>/markers/<delivery_id>.json``. ``opening`` is a data
    folder with the initial state of the tables, before the first delivery.
    """

    spark: SparkSession
    location: str
    opening: DataFolder | None = None

    @property
    def markers_location(self) -> str:
        return f"{self.location}/markers"

    def mark_complete(self, delivery_id: int, received_at: datetime) -> None:
        """Write a delivery's completion marker. Call this only after all its files are in place."""
        naive_timestamp = received_at.replace(tzinfo=None).isoformat(
            timespec="milliseconds"
        )
        marker = json.dumps(
            {"delivery_id": delivery_id, "received_at": naive_timestamp}
        )
        Folder(self.spark, self.markers_location).create_text(
            f"{delivery_id}.json", marker
        )

    def is_marked(self, delivery_id: int) -> bool:
        return Folder(self.spark, self.markers_location).exists(f"{delivery_id}.json")

    def missing_files(
        self, delivery_id: int, tables: Sequence[Table] = TABLES
    ) -> list[str]:
        """Return the expected file names for which the delivery has no non-empty file."""
        existing_files = Folder(
            self.spark, f"{self.location}/{delivery_id}"
        ).file_names()
        return [
            table.file_name for table in tables if table.file_name not in existing_files
        ]

    def missing_extracts(
        self, markers_df: DataFrame, tables: Sequence[Table]
    ) -> dict[int, list[str]]:
        id_rows = markers_df.select("delivery_id").distinct().toLocalIterator()
        return {
            delivery_id: names
            for (delivery_id,) in id_rows
            if (names := self.missing_files(delivery_id, tables))
        }

    def markers(self) -> DataFrame:
        if not Folder(self.spark, self.location).exists("markers"):
            return empty_frame(self.spark, MARKERS_SCHEMA)
        return self.spark.read.json(
            self.markers_location, MARKERS_SCHEMA, mode="FAILFAST"
        )

    def marker_stream(self) -> DataFrame:
        pattern = f"{self.markers_location}/*.json"
        return self.spark.readStream.json(pattern, MARKERS_SCHEMA, mode="FAILFAST")

    def text_stream(self, table: Table) -> DataFrame:
        """Stream the table's files as text from all delivery folders, marked complete or not."""
        text_df = stream_csv_text(self.spark, self.location, table.file_name)
        return text_df.filter(
            "try_cast(substring_index(file, '/', 1) AS bigint) IS NOT NULL"
        )

    def extracts(
        self, delivery_ids: Sequence[int], tables: Sequence[Table]
    ) -> Extracts:
        lines_df = read_csv_lines(
            self.spark,
            self.location,
            [str(delivery_id) for delivery_id in delivery_ids],
        )
        return Extracts.from_csv(lines_df, DELIVERY_OF_FOLDER, tables)

    def opening_table(self, table: Table) -> str | None:
        return self.opening.opening_table(table) if self.opening else None


@dataclass(frozen=True)
class CsvDelivery(DeliverySource):
    """A source that treats CSV lines from any number of folders as one complete delivery."""

    csv_lines: DataFrame
    delivery_id: int
    received_at: datetime
    opening: DataFolder | None = None

    def markers(self) -> DataFrame:
        naive_timestamp = literal(self.received_at.replace(tzinfo=None).isoformat())
        return self.csv_lines.sparkSession.sql(
            f"SELECT {literal(self.delivery_id)} AS delivery_id,"
            f" CAST({naive_timestamp} AS timestamp_ntz) AS received_at"
        )

    def extracts(
        self, delivery_ids: Sequence[int], tables: Sequence[Table]
    ) -> Extracts:
        return Extracts.from_csv(self.csv_lines, literal(self.delivery_id), tables)

    def opening_table(self, table: Table) -> str | None:
        return self.opening.opening_table(table) if self.opening else None
