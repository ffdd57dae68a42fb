"""Helpers for reading tables as streams and writing streams to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortcast.sources.batched_tables import UpsertTable
from cohortcast.sources.schemas import TABLE_SCHEMAS
from cohortcast.workspace import scratch_scope


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a `read` callable that returns the output written so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `path` in bounded micro-batches, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be shuffled to one task.
    Deduplicating within each Arrow batch first reduces this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `process_batch` on a micro-batch every `interval`. If unset, process all available input and stop."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def start_upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    interval: str | None,
    removed: Column | None = None,
) -> RunningStream:
    """Start a query that upserts the changed rows of a streaming aggregation into a table on each micro-batch."""
    table = UpsertTable(
        updates_df.sparkSession,
        f"{output_dir}/table",
        updates_df.schema,
        keys,
        removed=removed,
    )
    query = start_foreach_batch(
        updates_df,
        "update",
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
        output_dir,
        interval,
    )
    return RunningStream(query, table.read)
