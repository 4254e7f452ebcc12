"""The layout of a job's output directory."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from cohortlab.storage.files import Folder
from cohortlab.storage.scratch import scratch_folder
from cohortlab.storage.table import CsvExport, KeyedTable, StoredTable


class ConfigMismatchError(ValueError):
    """Raised when a job resumes with parameters or lookup tables that differ from those used for its stored output."""


class OutputStore:
    """Named tables under ``output_dir``, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = str(output_dir or scratch_folder(spark)).rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.folder(name))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.folder(name), keys)

    def csv(self, name: str) -> CsvExport:
        return CsvExport(self.spark, self.folder(name))

    def quarantine(
        self, name: str, keys: Sequence[str] = ()
    ) -> StoredTable | KeyedTable:
        """Return the quarantine table for a job's rejected input, where each row has a ``reason``."""
        return (
            self.keyed_table(f"quarantine/{name}", keys)
            if keys
            else self.table(f"quarantine/{name}")
        )

    def bind(self, job: str, config: Mapping[str, object]) -> None:
        """Save an incremental job's config on its first run, and raise ``ConfigMismatchError`` if it later changes."""
        folder = Folder(self.spark, self.folder("conditions"))
        name = f"{job}.json"
        if not folder.has(name):
            folder.publish_text(name, json.dumps(config))
        saved_config = json.loads(folder.read_text(name))
        if changed := [
            key for key, value in config.items() if saved_config.get(key) != value
        ]:
            raise ConfigMismatchError(
                f"{job} began with other {', '.join(changed)}; rebuild in a new output folder"
            )

    def progress(self, name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return self.folder(f"progress/{name}")
