"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each input partition to each shard follow a multivariate
hypergeometric distribution. Sampling these counts first, then permuting each partition, splitting it accordingly and
permuting each shard, makes every ordering equally likely with one exchange. Rows are processed only by Spark SQL
expressions, and shard assignment ignores their content, so no source, key or group of duplicates can cause skew.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.ordering import ROW_BITS
from cohortcast.workspace import get_input_size_bytes, materialize

# Caps the size of the two broadcast tables. Input partitions are coalesced to stay within this limit.
MAX_MATRIX_CELLS = 1 << 22
# Shards are permuted in slices. These set the target stored size per slice and the minimum total slice count.
SLICE_BYTES = 16 << 20
MIN_SLICES = 2048
# NumPy's hypergeometric sampler only supports populations below this size.
NUMPY_POPULATION_LIMIT = 10**9


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Return `df` with a random zero-based `shard` and `slot` (consecutive from 0 within the shard) for each row.

    Shard sizes differ by at most one row, with the larger shards first. Nulls, long values and duplicate rows get no
    special handling, empty input gives empty output, and existing `shard` or `slot` columns are replaced.
    The result is deterministic for the same seed and input partitions.
    """
    if not 0 < n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"n_shards must be between 1 and {MAX_MATRIX_CELLS}")
    # Materialize the local permutation so row ids (`ticket`) stay stable if tasks are recomputed after executor loss.
    permuted = materialize(
        df.drop("shard", "slot")
        .select(F.struct("*").alias("row"))
        .coalesce(MAX_MATRIX_CELLS // n_shards)
        .withColumn(
            "lot",
            F.xxhash64(F.lit(seed), F.lit("local"), F.monotonically_increasing_id()),
        )
        .sortWithinPartitions("lot")
        .select("row", F.monotonically_increasing_id().alias("ticket"))
    ).withColumn("source", F.shiftright("ticket", ROW_BITS).cast("int"))

    partition_counts = dict(permuted.groupBy("source").count().collect())
    source_sizes = np.array(
        [
            partition_counts.get(source, 0)
            for source in range(max(partition_counts, default=0) + 1)
        ]
    )
    base_size, remainder = divmod(int(source_sizes.sum()), n_shards)
    matrix = sample_communication_matrix(
        source_sizes,
        base_size + (np.arange(n_shards) < remainder),
        np.random.default_rng(seed),
    )
    bounds = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    bounds_by_source = df.sparkSession.range(1).select(
        F.posexplode(bounds).alias("source", "cuts")
    )

    n_slices = min(
        max(MIN_SLICES, get_input_size_bytes(permuted) // SLICE_BYTES), MAX_MATRIX_CELLS
    )
    slice_bits = max(1, (n_slices // n_shards).bit_length() - 1)
    sort_key = F.xxhash64(F.lit(seed), F.lit("shard"), "ticket")
    rank = F.col("ticket").bitwiseAND((1 << ROW_BITS) - 1)
    sharded = permuted.join(F.broadcast(bounds_by_source), "source").select(
        "row",
        _search_sorted(F.col("cuts"), rank, n_shards).alias("shard"),
        F.shiftright(sort_key, 64 - slice_bits).alias("slice"),
        sort_key.alias("lot"),
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = (
        sharded.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", offset.alias("before"))
    )
    slot = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("shard", "slice").orderBy("lot"))
        - 1
    )
    return (
        sharded.join(F.broadcast(slice_offsets), ["shard", "slice"])
        .withColumn("slot", slot)
        .select("row.*", "shard", "slot")
    )


def sample_communication_matrix(
    source_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count for each (source, shard) under a uniform permutation by recursively halving the sources."""
    if len(source_sizes) == 1:
        return shard_sizes[None, :]
    left, right = np.array_split(source_sizes, 2)
    left_counts = _draw_without_replacement(shard_sizes, int(left.sum()), rng)
    return np.vstack(
        [
            sample_communication_matrix(left, left_counts, rng),
            sample_communication_matrix(right, shard_sizes - left_counts, rng),
        ]
    )


def sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in `n_draws` draws, for any population size.

    Tails with probabilities below double precision are truncated.
    """
    mean = n_draws * n_good // max(n_good + n_bad, 1)
    max_deviation = 12 * math.isqrt(mean) + 60
    counts = np.arange(
        max(0, n_draws - n_bad, mean - max_deviation),
        min(n_good, n_draws, mean + max_deviation) + 1,
    )
    k = counts[:-1].astype(float)
    ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_weights = np.concatenate([[0], np.log(ratios).cumsum()])
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(counts, p=weights / weights.sum()))


def _draw_without_replacement(
    sizes: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    remaining = int(sizes.sum())
    if remaining < NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(sizes, n_draws)
    counts = []
    for size in sizes.tolist():
        remaining -= size
        counts.append(sample_hypergeometric(size, remaining, n_draws, rng))
        n_draws -= counts[-1]
    return np.array(counts)


def _search_sorted(bounds: Column, rank: Column, n_bounds: int) -> Column:
    """Count the values in the ascending array `bounds` that are at most `rank`, using binary search."""
    steps = F.lit([1 << power for power in reversed(range(n_bounds.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= rank, acc + step
        ).otherwise(acc),
    )
