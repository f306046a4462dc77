"""A folder of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder destroys it if the job fails, or if the job also reads from it. A
transaction therefore writes only to new folders, then adds a small commit file that lists every
table's folders. Readers use the latest commit, so they never see a partially written run.

    <store>/commits/000000000007.json
    <store>/tables/<table>/000000000007-<random>/part-*.parquet

A store supports one writer at a time and any number of readers. Spark does all reading, writing
and merging; the store only tracks the folders, so no table format has to be installed.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.filesystem import Folder, OwnedFolder
from pitchledger.operators.keyed import deduplicate_keep_last
from pitchledger.sources.csv_export import write_csv
from pitchledger.sources.table_files import (
    IS_DELETED,
    KEY_RANGE,
    PATCH_NO,
    TableFiles,
    empty_frame,
)
from pitchledger.workspace import scratch_folder

# Compaction is triggered when a table reaches this many patches or appended folders.
MAX_FOLDERS = 16
# Compact patches into the base table once they exceed both this share of its size and SMALL_BYTES.
MAX_PATCH_SHARE = 0.25
SMALL_BYTES = 64 * 2**20
# Target rows per range partition of a keyed table, and the cap on the number of partitions.
ROWS_PER_RANGE = 2**18
MAX_RANGES = 4096

# The DataFrame to write, or a callable that builds it and may block on earlier writes.
Rows = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Commit:
    """A snapshot of a store.

    ``position`` is the last delivery or batch it includes, ``parent`` is the version it is based
    on, and ``notes`` is metadata that the writer records for later runs.
    """

    version: int = 0
    position: int | None = None
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    parent: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Commit:
        content = json.loads(text)
        tables = {
            name: TableFiles(**files) for name, files in content.pop("tables").items()
        }
        return cls(**content, tables=tables)

    def includes(self, position: int) -> bool:
        return self.position is not None and position <= self.position

    def was_written_by_run(self, name: str) -> bool:
        """Return whether a delivery or batch, not a seed or manual edit, last wrote the table."""
        return name in self.tables and self.tables[name].position is not None

    def were_written_together(self, *names: str) -> bool:
        """Return whether all the named tables were last written by the same run."""
        if not all(map(self.was_written_by_run, names)):
            return False
        return len({self.tables[name].position for name in names}) == 1

    def uses(self, location: str) -> bool:
        """Return whether any table references files in or under ``location``."""
        folders = (
            path for t in self.tables.values() for path in (*t.folders, *t.patches)
        )
        return any(f"{path}/".startswith(f"{location}/") for path in folders)


class TableStore:
    """Versioned tables stored under ``location``, or in a new scratch folder if none is given.

    The last ``retained_commits`` snapshots stay readable. Older folders are removed if this
    instance wrote them; ``unused_folders`` lists those left by other processes. ``after_write`` is
    called with a table's name once its files are written, before the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        retained_commits: int = 10,
        concurrent_writes: int = 16,
        after_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location or scratch_folder(spark, "store").location)
        self.after_write = after_write
        self._concurrent_writes = concurrent_writes
        self._retained: deque[Commit] = deque(maxlen=retained_commits)
        self._written: list[OwnedFolder] = []
        self._revision: Commit | None = None

    @property
    def is_revising(self) -> bool:
        return self._revision is not None

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so binary search avoids a listing."""
        if self._revision:
            return self._revision

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_name(version))

        high = 1
        while not is_missing(high):
            high *= 2
        return self.commit_at(
            bisect_left(range(high), True, lo=high // 2 + 1, key=is_missing) - 1
        )

    def commit_at(self, version: int) -> Commit:
        if not version:
            return Commit()
        return Commit.from_json(self.folder.read_text(_commit_name(version)))

    def read(
        self, name: str, only: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a table, optionally at an earlier version or filtered to the keys in ``only``."""
        commit = self.latest() if version is None else self.commit_at(version)
        if name not in commit.tables:
            raise KeyError(f"{self.folder.location} has no table {name!r}")
        return commit.tables[name].read(self.spark, only)

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all tables, from one consistent snapshot."""
        tables = self.latest().tables
        return {name: tables[name].read(self.spark) for name in names or tables}

    def replace(self, **tables: Rows) -> TableStore:
        """Replace the named tables in one commit."""
        with self.transaction() as txn:
            for name, rows in tables.items():
                txn.replace(name, rows)
        return self

    @contextmanager
    def transaction(self, position: int | None = None) -> Iterator[Transaction]:
        """Commit the changes made in the block, unless the block or one of its writes fails."""
        base = self.latest()
        if position is not None and base.includes(position):
            raise ValueError(
                f"{self.folder.location} already includes position {position}"
            )
        with ThreadPoolExecutor(self._concurrent_writes, "table-write") as pool:
            txn = Transaction(self, base, pool)
            yield txn
            tables = txn.finish(position)
        position = base.position if position is None else position
        commit = Commit(txn.version, position, tables, base.version, txn.notes)
        self._written += txn.written_folders
        if self._revision:
            self._revision = commit
        else:
            self._add(commit)

    @contextmanager
    def revising(self, start: Commit) -> Iterator[None]:
        """Apply the block's transactions to an earlier snapshot and commit them atomically.

        Other readers see the latest commit until then, and continue to if the block fails.
        """
        version, self._revision = self.latest().version + 1, start
        try:
            yield
            revised = self._revision
        finally:
            self._revision = None
        self._add(replace(revised, version=version, parent=start.version))

    def is_intact(self, commit: Commit) -> bool:
        """Return whether all folders referenced by the commit still exist."""
        folders = (
            path for t in commit.tables.values() for path in (*t.folders, *t.patches)
        )
        return all(Folder(self.spark, path).exists(".") for path in folders)

    def unused_folders(self) -> list[str]:
        """List table folders no retained commit uses. Safe to delete while no writer is running."""
        latest_version = self.latest().version
        versions = range(
            max(1, latest_version - self._retained.maxlen + 1), latest_version + 1
        )
        commits = [self.commit_at(version) for version in versions]
        locations = map(self.folder.path, self.folder.matching("tables/*/*"))
        return [
            path
            for path in locations
            if not any(commit.uses(path) for commit in commits)
        ]

    def _add(self, commit: Commit) -> None:
        self.folder.create_text(
            _commit_name(commit.version), json.dumps(asdict(commit), indent=1)
        )
        self._retained.append(commit)
        self._remove_expired()

    def _remove_expired(self) -> None:
        for folder in list(self._written):
            if not any(
                commit.uses(folder.location) for commit in reversed(self._retained)
            ):
                folder.remove()
                self._written.remove(folder)


class Transaction:
    """Pending changes to a store, with at most one write per table.

    Writes start immediately and run concurrently, so small tables can use the cluster while a
    large one finishes. ``read`` blocks on a table's pending write and sees its result.
    """

    def __init__(self, store: TableStore, base: Commit, pool: ThreadPoolExecutor):
        self.base = base
        self.spark = store.spark
        self.version = base.version + 1
        self.notes: dict[str, Any] = {}
        self.written_folders: list[OwnedFolder] = []
        self._store = store
        self._tables = dict(base.tables)
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def files(self, name: str) -> TableFiles:
        if name in self._writes:
            self._writes[name].result()
        return self._tables[name]

    def read(
        self, name: str, only: DataFrame | None = None, having: str | None = None
    ) -> DataFrame:
        return self.files(name).read(self.spark, only, having)

    def declare(self, name: str, schema: str, starting_from: str | None = None) -> None:
        """Create the table if missing, either empty or referencing existing Parquet in place."""
        folders = [Folder(self.spark, starting_from).location] if starting_from else []
        self._tables.setdefault(
            name, TableFiles(schema, folders, is_borrowed=bool(folders))
        )

    def replace(self, name: str, rows: Rows, partition_by: str | None = None) -> Future:
        """Create or replace the table. The ``partition_by`` column comes last when read back."""

        def write(df: DataFrame) -> None:
            location = self._save(name, df, partition_by)
            self._tables[name] = TableFiles(df.schema.toDDL(), [location])

        return self._start([name], rows, write)

    def replace_in_ranges(self, name: str, rows: Rows, keys: Sequence[str]) -> None:
        """Replace the table, range-partitioning it on the first key for keyed lookups."""

        def write(df: DataFrame) -> None:
            self._tables[name] = self._save_in_ranges(name, df, keys)

        self._start([name], rows, write)

    def append(self, name: str, rows: Rows) -> Future[DataFrame]:
        """Append rows, creating the table if missing. The future resolves to the written rows."""

        def write(df: DataFrame) -> DataFrame:
            location = self._save(name, df)
            self.declare(name, df.schema.toDDL())
            self._add_folders(name, [location])
            return self.spark.read.schema(df.schema).parquet(location)

        return self._start([name], rows, write)

    def export_csv(self, name: str, rows: Rows) -> None:
        """Replace the table with CSV files that include a header row."""

        def write(df: DataFrame) -> None:
            location = self._new_location(name)
            write_csv(df, location)
            self._tables[name] = TableFiles(df.schema.toDDL(), [location], "csv")

        self._start([name], rows, write)

    def split(
        self,
        rows: Rows,
        by: str,
        tables: Mapping[str, str],
        append_to: str | None = None,
    ) -> Future[DataFrame]:
        """Replace several tables in one pass over ``rows``.

        Rows are partitioned on the string column ``by``. ``tables`` maps the partitions that become
        tables to their schemas. The future resolves to the written rows of all partitions, which
        are also appended to the declared table ``append_to`` without being copied.
        """

        def write(df: DataFrame) -> DataFrame:
            target = Folder(self.spark, self._new_location(next(iter(tables))))
            df.write.parquet(target.location, partitionBy=by)
            for name, schema in tables.items():
                partition = f"{by}={name}"
                if not target.exists(partition):
                    empty_frame(self.spark, schema).write.parquet(
                        target.path(partition)
                    )
                self._tables[name] = TableFiles(schema, [target.path(partition)])
            if append_to:
                self._add_folders(
                    append_to, list(map(target.path, target.matching(f"{by}=*")))
                )
            return self.spark.read.schema(df.schema).parquet(target.location)

        return self._start([*tables, *filter(None, [append_to])], rows, write)

    def merge(
        self, name: str, rows: Rows, keys: Sequence[str], delete_if: str = "false"
    ) -> Future[DataFrame]:
        """Upsert rows with unique keys into an existing table; ``delete_if`` marks keys to delete.

        Only the given rows are written, so cost scales with the change rather than the table. The
        future resolves to the written rows, including any columns not in the table schema.
        """

        def write(df: DataFrame) -> DataFrame:
            files = self._tables[name]
            patch_no = max(self.version, files.last_patch + 1)
            metadata_exprs = (
                f"{delete_if} AS {IS_DELETED}",
                f"{patch_no}L AS {PATCH_NO}",
            )
            patch = self._save(
                name, df.selectExpr("*", *metadata_exprs).sortWithinPartitions(*keys)
            )
            patches = [*files.patches, patch]
            files = replace(
                files, keys=list(keys), patches=patches, last_patch=patch_no
            )
            self._tables[name] = self._fold_patches(name, files)
            return self.spark.read.schema(df.schema).parquet(patch)

        return self._start([name], rows, write)

    def finish(self, position: int | None) -> dict[str, TableFiles]:
        """Wait for all writes and return the table metadata to commit."""
        for name, future in self._writes.items():
            future.result()
            self._tables[name] = replace(self._tables[name], position=position)
        return self._tables

    def _add_folders(self, name: str, locations: Sequence[str]) -> None:
        files = self._tables[name]
        files = replace(files, folders=[*files.folders, *locations], is_borrowed=False)
        self._tables[name] = self._fold_folders(name, files)

    def _fold_folders(self, name: str, files: TableFiles) -> TableFiles:
        """Compact the smaller half of the folders, so that large ones are rarely rewritten."""
        if len(files.folders) < MAX_FOLDERS:
            return files
        by_size = sorted(files.folders, key=lambda folder: self._size([folder]))
        small = by_size[: MAX_FOLDERS // 2]
        large = by_size[MAX_FOLDERS // 2 :]
        compacted = self._save(name, TableFiles(files.schema, small).read(self.spark))
        return replace(files, folders=[*large, compacted])

    def _fold_patches(self, name: str, files: TableFiles) -> TableFiles:
        patch_bytes = self._size(files.patches)
        if patch_bytes > SMALL_BYTES and patch_bytes > MAX_PATCH_SHARE * self._size(
            files.folders
        ):
            return self._save_in_ranges(name, files.read(self.spark), files.keys)
        if len(files.patches) < MAX_FOLDERS:
            return files
        latest_df = deduplicate_keep_last(
            files.read_patches(self.spark), files.keys, [PATCH_NO]
        )
        return replace(files, patches=[self._save(name, latest_df)])

    def _start(self, names: Sequence[str], rows: Rows, write: Callable) -> Future:
        if already_written := self._writes.keys() & set(names):
            raise ValueError(
                f"Already written in this transaction: {sorted(already_written)}"
            )

        prior_writes = list(self._writes.values())

        def run_write() -> DataFrame | None:
            # Fail fast if an earlier write has already failed.
            for finished in filter(Future.done, prior_writes):
                finished.result()
            result = write(rows() if callable(rows) else rows)
            if self._store.after_write:
                for name in names:
                    self._store.after_write(name)
            return result

        future = self._pool.submit(inheritable_thread_target(self.spark)(run_write))
        self._writes.update(dict.fromkeys(names, future))
        return future

    def _save(self, name: str, rows: DataFrame, partition_by: str | None = None) -> str:
        location = self._new_location(name)
        rows.write.parquet(location, partitionBy=partition_by)
        return location

    def _save_in_ranges(
        self, name: str, rows: DataFrame, keys: Sequence[str]
    ) -> TableFiles:
        """Write sorted range partitions, keeping tasks evenly sized even if ranges are skewed."""
        key = keys[0]
        schema = rows.schema.toNullable().toDDL()
        if dict(rows.dtypes)[key] != "bigint":
            return TableFiles(schema, [self._save(name, rows)])
        count, min_key, max_key = rows.agg(F.count(key), F.min(key), F.max(key)).first()
        num_ranges = min(count // ROWS_PER_RANGE + 1, MAX_RANGES)
        bits = (
            min(((max_key - min_key) // num_ranges).bit_length(), 63) if count else 63
        )
        partitioned = rows.withColumn(
            KEY_RANGE, F.shiftright(key, bits)
        ).repartitionByRange(*keys)
        location = self._save(
            name, partitioned.sortWithinPartitions(KEY_RANGE, key), KEY_RANGE
        )
        return TableFiles(schema, [location], keys=list(keys), range_bits=bits)

    def _new_location(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"Not a valid table name: {name!r}")
        folder = self._store.folder.new_folder(f"tables/{name}/{self.version:012d}")
        self.written_folders.append(folder)
        return folder.location

    def _size(self, locations: Sequence[str]) -> int:
        return sum(
            Folder(self.spark, location).size_in_bytes() for location in locations
        )


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}.json"
