"""Scratch storage shared by all executors, used to truncate lineage and for default outputs."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from pitchledger.filesystem import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_workspaces: dict[tuple[str, str | None], Folder] = {}
_workspaces_lock = Lock()
_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("scoped_folders")


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application exits."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    workspace_key = (sc.applicationId, shared_dir)
    with _workspaces_lock:
        if workspace_key not in _workspaces:
            root = Folder(spark, shared_dir or tempfile.gettempdir()).new_folder(
                "pitchledger"
            )
            root.remove_on_exit()
            _workspaces[workspace_key] = Folder(spark, root.location)
        return _workspaces[workspace_key].new_folder(label)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss. Unlike a checkpoint, it also provides accurate size
    statistics for planning downstream joins and supports column pruning.
    """
    folder = scratch_folder(df.sparkSession, label)
    _scoped_folders.get([]).append(folder)
    return _write_and_read(df, folder, partition_by)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables that this thread materializes within the block when it exits.

    This prevents recurring jobs from accumulating scratch data.
    """
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class LoopState:
    """Truncates lineage in a loop by materializing its state once per ``every`` iterations.

    Only the latest materialized state is kept on disk. Use ``every=1`` if an iteration reads its
    state more than once; otherwise the query plan grows exponentially.
    """

    def __init__(self, label: str, every: int = 1):
        self._label = label
        self._every = every
        self._steps = 0
        self._folder: OwnedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Advance to the next state. DataFrames returned by earlier calls must not be reused."""
        self._steps += 1
        if self._steps % self._every:
            return df
        previous_folder, self._folder = self._folder, scratch_folder(
            df.sparkSession, self._label
        )
        materialized_df = _write_and_read(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_read(
    df: DataFrame, folder: OwnedFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(folder.location, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema.toDDL()).parquet(folder.location)
