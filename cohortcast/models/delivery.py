"""Distribute per-token weight rows to the blocks, by broadcast or by shuffle depending on vocabulary size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from cohortcast.models.sparse import find_run_starts

# Session config: the broadcast threshold for token weights. It affects the execution plan, never the result.
BROADCAST_BYTES_SETTING = "spark.cohortcast.training.broadcastBytes"
BROADCAST_BYTES = 256 << 20

# Token rows per range. Each range is shuffled and aggregated as a unit.
RANGE_ROWS = 4_096


def can_broadcast(spark: SparkSession, token_rows: np.ndarray) -> bool:
    return token_rows.nbytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )


def split_by_token_range(columns: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield (range ID, slice of `columns`) for each token range present. `columns` must be sorted."""
    starts = find_run_starts(columns // RANGE_ROWS).tolist()
    for start, end in zip(starts, [*starts[1:], len(columns)]):
        yield int(columns[start] // RANGE_ROWS), slice(start, end)


def with_own_rows(
    spark: SparkSession,
    items: RDD,
    columns_of: Callable,
    token_rows: np.ndarray,
    common: object = None,
) -> tuple[RDD, Callable[[], None]]:
    """Return an RDD of (item, `token_rows[columns_of(item)]`, `common`) and a callback that destroys the broadcast.

    Expects one item per partition. Above the broadcast threshold, rows are joined by token range, so each item
    receives only the rows for its own tokens.
    """
    sc = items.context
    if can_broadcast(spark, token_rows):
        bcast = sc.broadcast((token_rows, common))
        return (
            items.map(
                lambda item: (item, bcast.value[0][columns_of(item)], bcast.value[1])
            ),
            bcast.destroy,
        )

    bcast = sc.broadcast((token_rows[:0], common))
    ranges = list(
        enumerate(np.split(token_rows, range(RANGE_ROWS, len(token_rows), RANGE_ROWS)))
    )

    def build_requests(partition: int, partition_items: Iterable) -> Iterator[tuple]:
        for columns in map(columns_of, partition_items):
            yield from (
                (i, (partition, columns[span] % RANGE_ROWS))
                for i, span in split_by_token_range(columns)
            )

    def lookup_rows(group: tuple) -> list[tuple]:
        range_id, ((rows,), requests) = group
        return [
            (partition, (range_id, rows[offsets])) for partition, offsets in requests
        ]

    def concat_rows(responses: Iterable) -> list[np.ndarray]:
        rows_by_range = dict(chunk for _, chunk in responses)
        return [
            np.concatenate(
                [
                    bcast.value[0],
                    *(rows_by_range[range_id] for range_id in sorted(rows_by_range)),
                ]
            )
        ]

    requests = sc.parallelize(ranges, len(ranges)).cogroup(
        items.mapPartitionsWithIndex(build_requests), len(ranges)
    )
    item_rows = (
        requests.flatMap(lookup_rows)
        .partitionBy(items.getNumPartitions(), int)
        .mapPartitions(concat_rows)
    )
    zipped = items.glom().zip(item_rows)
    return (
        zipped.flatMap(
            lambda pair: [(item, pair[1], bcast.value[1]) for item in pair[0]]
        ),
        bcast.destroy,
    )
