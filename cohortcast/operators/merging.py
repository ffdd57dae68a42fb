"""Persisted tables that are updated incrementally from numbered batches (deliveries).

Merges are idempotent: each reads only the state from earlier batches, so it is safe to rerun, even if interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.apps import label_counts
from cohortcast.operators.ordering import deduplicate_keep_first
from cohortcast.operators.rows import get_distinct_keys
from cohortcast.sources.batched_tables import BATCH_COLUMN, AppendTable, UpsertTable
from cohortcast.sources.schemas import PHONES


class HandsetTable:
    """Table with one handset row per device. The first row is always kept, so merges are insert-only."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = AppendTable(spark, path, PHONES.record_schema)

    def merge(self, batch_id: int, handsets: DataFrame, order_col: str) -> None:
        """Insert the row with the lowest `order_col` for each device not yet in the table."""
        if _is_already_merged(self._rows, batch_id):
            return
        deduped = deduplicate_keep_first(
            handsets.select(*PHONES.columns, order_col), "device_id", order_col
        )
        self._rows.write(
            batch_id,
            deduped.join(self._rows.read(before=batch_id), "device_id", "left_anti"),
        )

    def read(self) -> DataFrame:
        """Return the handsets, with the id of the batch that inserted each row as `delivery`."""
        return self._rows.read().withColumnRenamed(BATCH_COLUMN, "delivery")


class LabelCountTable:
    """Per device and label, the count of distinct events where an app with that label was active."""

    def __init__(self, spark: SparkSession, path: str):
        self._counted = AppendTable(
            spark, f"{path}/counted_events", "device_id string, event_id bigint"
        )
        self._counts = UpsertTable(
            spark,
            f"{path}/counts",
            "device_id string, label_id bigint, n_events bigint, last_delivery int",
            ["device_id", "label_id"],
        )

    def merge(
        self,
        batch_id: int,
        events: DataFrame,
        app_events: DataFrame,
        app_labels: DataFrame,
    ) -> None:
        """Upsert the counts, adding only the `events` not seen in an earlier batch."""
        if _is_already_merged(self._counts.changes, batch_id):
            return
        # Event ids tend to increase over time, so a range filter lets scans skip most app events and history.
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        in_range = F.col("event_id").between(F.lit(min_id), F.lit(max_id))
        key_cols = ["device_id", "event_id"]
        seen_events = self._counted.read(before=batch_id).where(in_range)
        self._counted.write(
            batch_id,
            get_distinct_keys(events, *key_cols).join(
                seen_events, key_cols, "left_anti"
            ),
        )

        new_events = self._counted.read(after=batch_id - 1, before=batch_id + 1)
        increments = label_counts(
            new_events, app_events.where(in_range), app_labels
        ).withColumnRenamed("n_events", "gain")
        existing_counts = self._counts.read(before=batch_id, only=increments)
        updated_counts = increments.join(
            existing_counts, self._counts.keys, "left"
        ).withColumns(
            {
                "n_events": F.col("gain") + F.coalesce("n_events", F.lit(0)),
                "last_delivery": F.lit(batch_id),
            }
        )
        self._counts.upsert(batch_id, updated_counts)

    def read(self) -> DataFrame:
        """Return device_id, label_id, n_events and last_delivery, the last batch that incremented the count."""
        return self._counts.read()


def _is_already_merged(table: AppendTable, batch_id: int) -> bool:
    merged_ids = table.batches()
    if batch_id not in merged_ids and merged_ids and batch_id < merged_ids[-1]:
        raise ValueError(
            f"delivery {batch_id} cannot be merged after delivery {merged_ids[-1]}"
        )
    return batch_id in merged_ids
