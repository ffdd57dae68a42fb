"""Equi-joins that handle data skew by salting hot keys.

Hot keys are detected with an exact count per key. A hot key's rows on one side are split into salt buckets according
to their count, and its rows on the other side are replicated to each bucket. Adaptive query execution (AQE) cannot do
this once a side is aggregated on the join key. The salt is a hash of the row, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.nulls import all_not_null
from cohortcast.workspace import get_input_size_bytes, is_broadcastable, materialize

# Session configs: the maximum input size that skips skew handling, and the target number of rows per salt bucket.
SMALL_INPUT_SETTING = "spark.cohortcast.skew.smallInputBytes"
ROWS_PER_SALT_SETTING = "spark.cohortcast.skew.rowsPerSalt"
SMALL_INPUT_BYTES = 16 << 20
ROWS_PER_SALT = 250_000

# Caps the broadcast list of hot keys. Any other key has under 0.001% of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000

# Keys in a stream cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALTS = 16

# Session config: on-disk input bytes per task in a large shuffle. The data is many times larger after fan-out.
TASK_INPUT_SETTING = "spark.cohortcast.shuffle.taskInputBytes"
TASK_INPUT_BYTES = 4 << 20

# Above this many shuffle partitions, a map task sorts its entire output in memory, so it gets a smaller file split.
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
BYPASS_MERGE_THRESHOLD = 200
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_PARTITION_BYTES = 16 << 20

# Spark reports at least this value when the input size is unknown.
UNKNOWN_SIZE_BYTES = 1 << 62

# A dimension table is broadcast if its on-disk size is at most this fraction of the small-input threshold.
BROADCAST_SIZE_FRACTION = 1 / 8


def spread(
    rows: DataFrame, key: str, sizing_dfs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Repartition `rows` by `key`, scaling the partition count with the input size of `sizing_dfs` (default: `rows`).

    AQE sizes tasks by compressed shuffle bytes and cannot account for downstream fan-out.
    A shuffle with many partitions also lowers the session's file split size, unless it was set explicitly.
    """
    spark = rows.sparkSession
    sizes = [
        get_input_size_bytes(frame)
        for frame in sizing_dfs or [rows]
        if not frame.isStreaming
    ]
    bytes_per_task = int(spark.conf.get(TASK_INPUT_SETTING, str(TASK_INPUT_BYTES)))
    n_tasks = math.ceil(
        sum(size for size in sizes if size < UNKNOWN_SIZE_BYTES) / bytes_per_task
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_tasks / n_cores)
    uses_sort_shuffle = n_partitions > int(
        spark.conf.get(BYPASS_MERGE_THRESHOLD_SETTING, str(BYPASS_MERGE_THRESHOLD))
    )
    if uses_sort_shuffle and spark.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES_SETTING, str(MAX_PARTITION_BYTES))
    return (
        rows.repartition(key) if n_tasks <= 1 else rows.repartition(n_partitions, key)
    )


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    source: DataFrame,
) -> DataFrame:
    """Apply `aggregate(rows)` with skew handling. It groups by `key` and other columns, and may explode rows first.

    Rows of non-hot keys are shuffled unaggregated, so later steps on `key` need no further shuffle. Keys that are hot
    in `source`, the table the rows derive from, are aggregated before the shuffle instead.
    """
    hot_keys = None if _is_small_input(source) else _find_hot_keys(source, None, [key])
    if hot_keys is None:
        return aggregate(spread(rows, key))
    non_hot_rows, hot_rows = (
        rows.join(hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return aggregate(spread(non_hot_rows, key)).union(aggregate(hot_rows))


def join_repartitioned(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` in tasks of bounded size, assuming a bounded number of rows per join key.

    Both sides are co-partitioned. Otherwise Spark would shuffle `rows` into an aggregated `lookup`'s few partitions.
    """
    if _is_small_input(rows) or is_broadcastable(lookup):
        return rows.join(lookup, key, how)
    inputs = [rows, lookup]
    return spread(rows, key, inputs).join(
        spread(lookup, key, inputs).hint("shuffle_hash"), key, how
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like `join_skewed`, but broadcast `dimension` if it is small on disk to avoid shuffling `rows`."""
    if _is_small_input(dimension, BROADCAST_SIZE_FRACTION):
        return rows.join(F.broadcast(dimension), key, how)
    return join_skewed(rows, dimension, key, how)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` to a `lookup` of any size with few rows per key, salting hot keys.

    Exact duplicates in `rows` get the same salt, so aggregate or drop them first.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if _is_small_input(rows) or is_broadcastable(lookup):
        return rows.join(lookup, keys, how)
    if rows.isStreaming:
        bucket_counts = {"_left_parts": F.lit(STREAM_SALTS), "_right_parts": F.lit(1)}
        return _join_in_parts(
            rows.withColumns(bucket_counts),
            lookup.withColumns(bucket_counts),
            keys,
            how,
        )
    return _join_salted(rows, lookup, keys, how, _find_hot_keys(rows, None, keys))


def join_fact_tables(
    left: DataFrame,
    right: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Inner join two large tables when duplicate rows in the result do not matter. Some duplicates may remain.

    `pre_aggregate` may aggregate the left side by `key` before the join, reusing the join's single shuffle.
    Keys that are hot on either side are joined separately: their rows are deduplicated before any shuffle, and keys
    that are still hot afterwards are salted.
    """
    keys, hot_results = [key], []
    hot_keys = (
        None
        if _is_small_input(left) and _is_small_input(right)
        else _find_hot_keys(left, right, keys)
    )
    if hot_keys is not None:
        hot_left = materialize(
            pre_aggregate(left.join(hot_keys, keys, "left_semi").distinct())
        )
        hot_right = materialize(right.join(hot_keys, keys, "left_semi").distinct())
        hot_results.append(
            _join_salted(
                hot_left,
                hot_right,
                keys,
                "inner",
                _find_hot_keys(hot_left, hot_right, keys),
            )
        )
        left = left.join(hot_keys, keys, "left_anti")
        right = right.join(hot_keys, keys, "left_anti")
    non_hot_result = pre_aggregate(spread(left, key, [left, right])).join(
        spread(right, key, [left, right]).distinct(), keys
    )
    return reduce(DataFrame.union, hot_results, non_hot_result)


def _is_small_input(frame: DataFrame, fraction: float = 1) -> bool:
    max_bytes = fraction * int(
        frame.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
    return not frame.isStreaming and get_input_size_bytes(frame) <= max_bytes


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: list[str]
) -> DataFrame | None:
    """Return the keys (including null) that need multiple tasks, with per-side bucket counts, or None if none do."""
    rows_per_salt = int(
        left.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT))
    )
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left"))
    if right is not None:
        tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))

    def count_buckets(on_side: Column) -> Column:
        # Target about rows_per_salt output rows per task, using equal bucket sizes if both sides are large.
        n_other_rows = F.greatest(F.count_if(~on_side), F.lit(1))
        rows_per_bucket = F.greatest(
            rows_per_salt / n_other_rows, F.lit(rows_per_salt**0.5)
        )
        return F.greatest(F.ceil(F.count_if(on_side) / rows_per_bucket), F.lit(1)).cast(
            "int"
        )

    n_tasks = F.col("_left_parts").cast("bigint") * F.col("_right_parts")
    hot_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            count_buckets(F.col("_is_left")).alias("_left_parts"),
            count_buckets(~F.col("_is_left")).alias("_right_parts"),
        )
        .where(n_tasks > 1)
        .orderBy(n_tasks.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return None if hot_keys.isEmpty() else F.broadcast(hot_keys)


def _join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    if hot_keys is None:
        return left.join(right, keys, how)
    return _join_in_parts(
        left.join(hot_keys, keys, "left"), right.join(hot_keys, keys, "left"), keys, how
    )


def _join_in_parts(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salt_cols = ["_left_salt", "_right_salt"]
    joined = _add_salt(left, keys, "left", "right").join(
        _add_salt(right, keys, "right", "left"), keys + salt_cols, how
    )
    return joined.drop(*salt_cols)


def _add_salt(
    frame: DataFrame, keys: list[str], this_side: str, other_side: str
) -> DataFrame:
    """Assign each row to one salt bucket on this side and replicate it to every bucket on the other side."""
    columns = [
        frame[name]
        for name in frame.columns
        if name not in ("_left_parts", "_right_parts")
    ]
    n_buckets, n_other_buckets = (
        F.coalesce(f"_{side}_parts", F.lit(1)) for side in (this_side, other_side)
    )
    row_hash = F.hash(*columns)
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(all_not_null(keys), F.pmod(row_hash, n_buckets)).otherwise(row_hash)
    other_salts = F.explode(F.sequence(F.lit(0), n_other_buckets - 1))
    return frame.select(
        *columns,
        salt.alias(f"_{this_side}_salt"),
        other_salts.alias(f"_{other_side}_salt"),
    )
