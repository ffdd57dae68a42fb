"""Row numbering, ordinal encoding and deduplication without a single-partition sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import long_array
from cohortcast.workspace import materialize

# `monotonically_increasing_id` stores the row index in the lower bits and the partition id in the upper bits.
ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with row numbers, and the row count of each group."""

    frame: DataFrame
    sizes: dict

    @property
    def total(self) -> int:
        return sum(self.sizes.values())


def lookup_by_group(group: Column, mapping: dict) -> Column:
    """Look up the integer for `group` in `mapping`. Intended for a small number of groups."""
    if not mapping:
        return F.lit(None).cast("bigint")
    return F.get(
        long_array(mapping.values()),
        F.array_position(F.lit(list(mapping)), group).cast("int") - 1,
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> NumberedRows:
    """Add a 0-based bigint row number as `output_col`, ordered by `order_by`, which must have no ties.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    `within` is a non-null, low-cardinality column (e.g. class or fold); numbering restarts per group, of any size.
    """
    group = F.col(within) if within else F.lit(0)
    sort_keys = [within, *order_by] if within else list(order_by)
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition = F.shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group_name, n_rows in (
        sorted_df.groupBy(partition, group.alias("_group")).count().collect()
    ):
        partition_sizes[partition_id] += n_rows
        group_sizes[group_name] += n_rows

    partition_ids = range(max(partition_sizes, default=0))
    partition_offsets = long_array(
        accumulate((partition_sizes[idx] for idx in partition_ids), initial=0)
    )
    groups = sorted(group_sizes)
    group_offsets = dict(
        zip(groups, accumulate((group_sizes[value] for value in groups), initial=0))
    )
    global_index = F.get(partition_offsets, partition) + F.col(output_col).bitwiseAND(
        (1 << ROW_BITS) - 1
    )
    numbered_df = sorted_df.withColumn(
        output_col, global_index - lookup_by_group(group, group_offsets)
    )
    return NumberedRows(numbered_df, {value: group_sizes[value] for value in groups})


def deduplicate_keep_first(
    df: DataFrame, key: str, order_col: str, *aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest `order_col` per non-null key, dropping `order_col` and adding any `aggregates`."""
    payload = F.struct(*[name for name in df.columns if name not in (key, order_col)])
    grouped = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(payload, order_col).alias("_row"), *aggregates)
    )
    return grouped.select(key, "_row.*", *grouped.columns[2:])


def build_ordinal_dictionary(df: DataFrame, input_col: str, code_col: str) -> DataFrame:
    """Map the distinct non-null values of `input_col`, in sorted order, to 0-based int codes in `code_col`."""
    values = df.select(input_col).dropna().distinct()
    return number_rows(values, [input_col], code_col).frame.withColumn(
        code_col, F.col(code_col).cast("int")
    )
