"""Versioned storage for named outputs, with atomic commits.

Each write goes to a new directory, ``<root>/<name>/<version>-<attempt>``, and is committed with a
marker file once it succeeds. Readers ignore uncommitted directories, so a rerun replaces an output
atomically and an interrupted run leaves the previous version readable. Nothing is deleted:
expiring old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lintel.concurrency import map_jobs
from lintel.sources.files import FileSystem
from lintel.sources.scratch import new_unique_path

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


class MissingOutput(FileNotFoundError):
    """Raised when a requested output has no committed version."""


class Store:
    """Versioned outputs under ``root``, which defaults to a unique path in the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_unique_path(spark, "outputs")
        self.files = FileSystem(spark, self.root)

    def path(self, name: str) -> str:
        """Return the directory that contains all versions of an output."""
        return f"{self.root}/{name}"

    def versions(self, name: str, required: bool = False) -> dict[int, str]:
        """Return an output's committed directories keyed by version number, oldest first."""
        parent = self.path(name)
        dir_names = self.files.folders_with(parent, COMPLETE_MARKER)
        if required and not dir_names:
            raise MissingOutput(f"There is no complete output '{name}' in {self.root}.")
        return {
            int(dir_name.partition("-")[0]): f"{parent}/{dir_name}"
            for dir_name in dir_names
        }

    def has(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return bool(self.versions(name))

    def current(self, name: str) -> str:
        """Return the directory of the output's latest committed version."""
        return max(self.versions(name, required=True).values())

    def publish(
        self, name: str, write_fn: Callable[[str], object], version: int | None = None
    ) -> str:
        """Call ``write_fn`` with a new version directory, commit it and return its path."""
        if version is None:
            version = max(self.versions(name), default=-1) + 1
        version_dir = f"{self.path(name)}/{version:09d}-{uuid.uuid4().hex[:8]}"
        write_fn(version_dir)
        self.files.write_text(f"{version_dir}/{COMPLETE_MARKER}")
        log.info("stored %s in %s", name, version_dir)
        return version_dir

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the latest version of a table and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        tables = map_jobs(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, tables, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.current(name))

    def load_or_build(
        self, name: str, build_fn: Callable[[], DataFrame]
    ) -> tuple[DataFrame, bool]:
        """Return ``(table, was_built)``, building and writing the table first if it does not exist."""
        if self.has(name):
            return self.read(name), False
        return self.write(name, build_fn()), True

    def append(self, name: str, df: DataFrame, part: int | None = None) -> None:
        """Append ``df`` to a table as a new part. This is a no-op if ``part`` is already committed."""
        if part is None or not self.files.folders_with(
            self.path(name), COMPLETE_MARKER, f"{part:09d}-"
        ):
            self.publish(name, df.write.parquet, part)

    def read_appended(self, name: str) -> DataFrame:
        """Read all committed parts of an append-only table."""
        return self.spark.read.parquet(*self.versions(name, required=True).values())
