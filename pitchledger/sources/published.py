"""Publish plain Parquet and CSV at stable paths for consumers that do not use a table store."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchledger.filesystem import Folder
from pitchledger.sources.csv_export import write_csv


class PublishedFolder:
    """A folder with the current version of each output, in a subfolder named after the output.

    All outputs are first staged in ``archive``, by default ``<location>_replaced``. Each is then
    swapped with its previous version using two renames, so a failed write leaves published data
    intact. Nothing is ever deleted: the archive's owner is responsible for cleanup.
    """

    def __init__(self, spark: SparkSession, location: str, archive: str | None = None):
        self._spark = spark
        self.folder = Folder(spark, location)
        self._archive = Folder(spark, archive or f"{self.folder.location}_replaced")

    def publish(self, outputs: Mapping[str, DataFrame]) -> None:
        """Overwrite each output, as CSV with a header if its name ends in .csv, else as Parquet."""
        staging = Folder(self._spark, self._archive.new_folder("edition").location)

        def stage_output(name: str) -> None:
            if name.endswith(".csv"):
                write_csv(outputs[name], staging.path(f"new-{name}"))
            else:
                outputs[name].write.parquet(staging.path(f"new-{name}"))

        with_session = inheritable_thread_target(self._spark)
        with ThreadPoolExecutor(thread_name_prefix="publish") as pool:
            futures = [
                pool.submit(with_session(stage_output), name) for name in outputs
            ]
        for future in futures:
            future.result()
        for name in outputs:
            if self.folder.exists(name):
                self.folder.move(name, staging.path(name))
            staging.move(f"new-{name}", self.folder.path(name))
