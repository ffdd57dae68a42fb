"""Cache labelled examples as NumPy blocks and aggregate the per-block results.

Training makes hundreds of passes over the same rows, running imperative code on each partition. Like Spark ML's own
solvers, it uses an RDD of prebuilt blocks to avoid decoding the rows and planning a query on every pass.
Blocks are sorted hash partitions of a stored table, so a lost block is recomputed deterministically.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.cohorts import N_CLASSES
from cohortcast.models.examples import Examples
from cohortcast.models.sparse import SparseRows
from cohortcast.session import ship_package

# Spark config key for the number of cells per block, which bounds the memory use of each training task.
BLOCK_CELLS_SETTING = "spark.cohortcast.training.blockCells"
BLOCK_CELLS = 4_000_000

# Maximum number of partial results per key merged in one task.
FAN_IN = 8

# Partial results are merged on the executors until at most this many bytes remain to be collected.
MAX_COLLECTED_BYTES = 256 << 20

# Cache data that every pass reads as plain pickled bytes. The serialized storage levels would decode it on each pass.
UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """A batch of labelled devices. `gender` and `log_age` are NaN where unknown; `key` is a hash of the device id."""

    rows: SparseRows
    label: np.ndarray
    fold: np.ndarray
    gender: np.ndarray
    log_age: np.ndarray
    key: np.ndarray


def block_cells(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_CELLS_SETTING, str(BLOCK_CELLS)))


def choose_block_count(examples: Examples, n_fits: int = 1, worthwhile: int = 1) -> int:
    """Return the block count required by the size limit, or up to `worthwhile` if the fits would leave cores idle.

    Only request extra blocks for models whose results do not depend on the partitioning.
    """
    spark = examples.frame.sparkSession
    min_blocks = math.ceil(
        (examples.total("n_entries") + N_CLASSES * examples.total("n_rows"))
        / block_cells(spark)
    )
    return max(
        1, min_blocks, min(worthwhile, spark.sparkContext.defaultParallelism // n_fits)
    )


def parallelize_unbatched(rdd: RDD) -> RDD:
    """Reserialize `rdd` with one pickle per element, so two such RDDs can be zipped without a Python round trip."""
    return rdd._reserialize(CPickleSerializer())


@contextmanager
def cached_partitions(
    frame: DataFrame, pack: Callable[[pa.RecordBatch], Any]
) -> Iterator[RDD]:
    """Apply `pack` to each non-empty partition and yield the resulting RDD, cached until the context exits."""
    ship_package(frame.sparkSession)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            buffered = [pa.concat_batches(buffered)]
            block = pickle.dumps(pack(buffered.pop()))
            # This worker stays idle during training, and Arrow's pool would otherwise hold on to the rows' memory.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"block": [block]})

    blocks = parallelize_unbatched(
        frame.mapInArrow(serialize_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
    )
    try:
        yield blocks.persist(UNCOMPRESSED)
    finally:
        blocks.unpersist()


def cached_blocks(
    examples: Examples,
    n_blocks: int,
    transform: Callable[[Block], Any] = lambda block: block,
) -> AbstractContextManager[RDD]:
    """Return a context manager for a cached RDD with at most one block per partition, each mapped by `transform`."""
    spark = examples.frame.sparkSession
    if not examples.totals:
        # Spark would produce zero partitions for an empty table.
        ship_package(spark)
        return nullcontext(
            parallelize_unbatched(spark.sparkContext.parallelize([], n_blocks))
        )
    feature_columns = [
        name
        for name in ("feature_indices", "amounts")
        if name in examples.frame.columns
    ]

    def build_block(batch: pa.RecordBatch) -> Any:
        rows = SparseRows.from_arrow(*[batch[name] for name in feature_columns])
        return transform(
            Block(
                rows,
                *[
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in Block._fields[1:]
                ],
            )
        )

    labelled_df = examples.frame.where(F.col("label").isNotNull()).select(
        *[
            F.col(name).cast("array<float>") if name == "amounts" else name
            for name in feature_columns
        ],
        "label",
        "fold",
        F.col("gender_code").cast("float").alias("gender"),
        F.col("log_age").cast("float").alias("log_age"),
        F.xxhash64("device_id").alias("key"),
        "device_id",
    )
    sorted_df = labelled_df.repartition(n_blocks, "key").sortWithinPartitions(
        "device_id"
    )
    return cached_partitions(sorted_df.drop("device_id"), build_block)


def share_out(blocks: RDD, work: list) -> tuple[RDD, Callable[[int], list]]:
    """Return the replicated blocks and a function that maps a partition index to its chunk of `work`.

    The work is split across replicas when there are fewer blocks than cores.
    """
    n_blocks = blocks.getNumPartitions()
    max_replicas = max(1, min(len(work), blocks.context.defaultParallelism // n_blocks))
    chunk_size = math.ceil(len(work) / max_replicas)
    chunks = [
        work[start : start + chunk_size] for start in range(0, len(work), chunk_size)
    ]
    return (
        blocks.context.union([blocks] * len(chunks)),
        lambda index: chunks[index // n_blocks],
    )


def pair_work_with_blocks(blocks: RDD, work: list) -> RDD:
    """Return an RDD of (chunk of `work`, block) pairs, as assigned by `share_out`."""
    replicas, get_chunk = share_out(blocks, work)
    return replicas.mapPartitionsWithIndex(
        lambda index, partition: ((get_chunk(index), block) for block in partition)
    )


def add_up_blocks(
    partials: RDD,
    n_blocks: int,
    merge: Callable,
    partial_bytes: int = 0,
    finish: Callable | None = None,
    fan_in: int = FAN_IN,
    finish_all: Callable[[RDD], RDD] | None = None,
    last_tasks: int | None = None,
) -> dict:
    """Tree-reduce the (key, partial result) pairs of all blocks by key and collect the totals.

    `finish(key, total)` shrinks each total on the executors before it is collected. `finish_all` does the same for the
    whole RDD of totals and must preserve its keys. Without either, the last few partial results are merged on the
    driver; how many depends on `partial_bytes`, the size of one block's results. `last_tasks` fixes the partition count
    of the final shuffle, so a key lands in the same partition on every pass, even if the cluster is resized.
    """
    max_collected = (
        1
        if finish or finish_all
        else max(1, min(FAN_IN, MAX_COLLECTED_BYTES // max(partial_bytes, 1)))
    )
    grouped = partials.mapPartitionsWithIndex(
        lambda index, pairs: (((key, index % n_blocks), value) for key, value in pairs)
    )
    n_groups = n_blocks
    while n_groups > max_collected:
        n_groups = math.ceil(n_groups / fan_in)
        rekeyed = grouped.map(
            lambda pair: ((pair[0][0], pair[0][1] // fan_in), pair[1])
        )
        n_tasks = min(
            FAN_IN * n_groups, max(n_groups, partials.context.defaultParallelism)
        )
        grouped = rekeyed.reduceByKey(
            merge, last_tasks if last_tasks and n_groups == 1 else n_tasks
        )
    if finish:
        grouped = grouped.map(lambda pair: (pair[0], finish(pair[0][0], pair[1])))
    if finish_all:
        grouped = finish_all(grouped)

    totals = {}
    for (key, _), value in grouped.collect():
        totals[key] = merge(totals[key], value) if key in totals else value
    if n_groups < n_blocks:
        grouped.cleanShuffleDependencies()
    return totals
