"""Batch-partitioned Parquet tables for streaming and incremental loads.

Each batch is a partition directory that is visible only once Spark has marked it complete. Rewriting a batch
overwrites that partition, so retries and replays are idempotent and the write cost depends only on the batch size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cohortcast.operators.joins import spread
from cohortcast.workspace import get_input_size_bytes, is_write_complete, list_subdirs

BATCH_COLUMN = "batch"

# Minimum size of the pending changes, as a fraction of the stored bytes, before a full snapshot is written.
SNAPSHOT_THRESHOLD_RATIO = 0.2


class AppendTable:
    """An append-only table containing the rows of all completed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.select(self.schema.names).write.mode("overwrite").parquet(
            self._path(batch_id)
        )

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return the completed batch IDs in ascending order, optionally within exclusive bounds."""
        prefix = f"{BATCH_COLUMN}="
        batch_ids = [
            int(name[len(prefix) :])
            for name in list_subdirs(self.spark, self.folder)
            if name.startswith(prefix)
        ]
        ids_in_range = [
            i
            for i in batch_ids
            if (after is None or i > after) and (before is None or i < before)
        ]
        return sorted(
            i for i in ids_in_range if is_write_complete(self.spark, self._path(i))
        )

    def read(self, after: int | None = None, before: int | None = None) -> DataFrame:
        """Read the completed batches within the exclusive bounds, including the `batch` partition column."""
        schema = StructType(list(self.schema)).add(BATCH_COLUMN, LongType())
        paths = [self._path(batch_id) for batch_id in self.batches(after, before)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, or the row with the lowest `keep_lowest` value.

    An upsert writes only the changed rows, and reads merge them with the latest snapshot. Every `snapshot_every`
    batches, the changes are compacted into a new snapshot if they are large enough to justify the cost. Older data
    can then be expired by the storage retention policy. Upserting a row that matches `removed` deletes its key.

    `clustered_by` optionally names a key column with a bounded number of keys per value. Rows with the same value
    are merged in one task, and compress well during the shuffle if they were written together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        keep_lowest: str | None = None,
        removed: Column | None = None,
        snapshot_every: int = 16,
        clustered_by: str | None = None,
    ):
        self.changes = AppendTable(spark, f"{folder}/changes", schema)
        self.snapshots = AppendTable(spark, f"{folder}/snapshots", schema)
        self.keys = list(keys)
        self.keep_lowest = keep_lowest
        self.removed = removed
        self.snapshot_every = snapshot_every
        self.clustered_by = clustered_by

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert `df`, which must be unique by key. Batches must arrive in ascending order but may be replayed."""
        self.changes.write(batch_id, df)
        snapshot_id = self._last_snapshot()
        n_pending = len(self.changes.batches(after=snapshot_id))
        if n_pending and n_pending % self.snapshot_every == 0:
            merged_df = self.read(before=batch_id + 1)
            if get_input_size_bytes(
                self.changes.read(after=snapshot_id)
            ) >= SNAPSHOT_THRESHOLD_RATIO * get_input_size_bytes(merged_df):
                self.snapshots.write(batch_id, merged_df)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state `before` a batch, optionally filtered to the keys in `only`."""
        snapshot_id = self._last_snapshot(before)
        versions_df = self.changes.read(after=snapshot_id, before=before)
        if snapshot_id is not None:
            versions_df = versions_df.union(
                self.snapshots.read(after=snapshot_id - 1, before=snapshot_id + 1)
            )
        if only is not None:
            versions_df = versions_df.join(
                only.select(self.keys), self.keys, "left_semi"
            )
        if self.clustered_by:
            versions_df = spread(versions_df, self.clustered_by)
        column_names = self.changes.schema.names
        precedence = (
            F.col(self.keep_lowest) if self.keep_lowest else -F.col(BATCH_COLUMN)
        )
        agg_exprs = [
            F.min_by(name, precedence).alias(name)
            for name in column_names
            if name not in self.keys
        ]
        current_df = versions_df.groupBy(self.keys).agg(*agg_exprs).select(column_names)
        return current_df if self.removed is None else current_df.where(~self.removed)

    def _last_snapshot(self, before: int | None = None) -> int | None:
        return max(self.snapshots.batches(before=before), default=None)
