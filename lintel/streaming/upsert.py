"""A merge-on-read table that supports batch upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import col, named, quote
from lintel.operators.joins import is_broadcastable
from lintel.sources.store import Store

COMPACT_AT_FRACTION = 0.25
COMPACT_AT_BATCHES = 100


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row per ``key``, ordered by ``newest_by`` with nulls treated as oldest.

    Rewriting a large table for every batch is too expensive, so a merge writes only the batch's latest
    row per key as a delta, and readers apply the deltas to the latest snapshot. Deltas are compacted
    into a new snapshot once their count or relative size crosses a threshold. Every write is atomic.
    """

    store: Store
    name: str
    key: str
    newest_by: Sequence[str]

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. ``df`` must have one row per key."""
        self.store.append(self._snapshots, df, part=0)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. Batch IDs must increase from 0."""
        self.store.append(self._changes, self._newest(batch_df), part=batch_id + 1)
        snapshot_dir, delta_dirs = self._current_folders()
        get_size = self.store.files.size
        if len(delta_dirs) >= COMPACT_AT_BATCHES or sum(
            map(get_size, delta_dirs.values())
        ) > COMPACT_AT_FRACTION * get_size(snapshot_dir):
            self.store.append(self._snapshots, self.read(), part=max(delta_dirs))

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        snapshot_dir, delta_dirs = self._current_folders()
        snapshot_df = self.store.spark.read.parquet(snapshot_dir)
        if not delta_dirs:
            return snapshot_df
        delta_df = self.store.spark.read.schema(snapshot_df.schema).parquet(
            *delta_dirs.values()
        )
        delta_keys = delta_df.select(col(self.key))
        delta_keys = (
            F.broadcast(delta_keys) if is_broadcastable(delta_keys) else delta_keys
        )
        candidates_df = snapshot_df.join(delta_keys, self.key, "left_semi").unionByName(
            delta_df
        )
        merged_df = snapshot_df.join(delta_keys, self.key, "left_anti").unionByName(
            self._newest(candidates_df)
        )
        return merged_df.select(*map(col, snapshot_df.columns))

    @property
    def _snapshots(self) -> str:
        return f"{self.name}/snapshots"

    @property
    def _changes(self) -> str:
        return f"{self.name}/changes"

    def _current_folders(self) -> tuple[str, dict[int, str]]:
        """Return the latest snapshot directory and the subsequent delta directories keyed by version."""
        snapshot_version, snapshot_dir = max(
            self.store.versions(self._snapshots, required=True).items()
        )
        return snapshot_dir, {
            version: path
            for version, path in self.store.versions(self._changes).items()
            if version > snapshot_version
        }

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Uses an aggregate instead of a window to reduce hot keys before the shuffle."""
        value_columns_sql = ", ".join(
            quote(name) for name in df.columns if name != self.key
        )
        latest_row_sql = f"max_by(struct({value_columns_sql}), struct({', '.join(map(quote, self.newest_by))}))"
        latest_df = df.groupBy(col(self.key)).agg(*named(_winner=latest_row_sql))
        return latest_df.select(col(self.key), "_winner.*").select(
            *map(col, df.columns)
        )
