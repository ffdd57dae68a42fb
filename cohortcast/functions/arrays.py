"""Array expressions for histograms and sparse vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions in one JVM call; the Column API would need several per element."""
    return F.expr(f"array({', '.join(expressions)})")


def long_array(values: Iterable[int]) -> Column:
    """Build an array<bigint> literal."""
    return sql_array(f"{int(value)}L" for value in values).cast("array<bigint>")


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def elementwise_mean(arrays: Sequence[Column]) -> Column:
    """Return the unweighted element-wise mean of several arrays."""
    total = arrays[0]
    for values in arrays[1:]:
        total = F.zip_with(total, values, lambda left, right: left + right)
    return F.transform(total, lambda value: value / len(arrays))


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a zero-based `index` as an array of length `size`."""
    return F.transform(long_array(range(size)), lambda i: (index == i).cast("int"))


def sparse_to_dense(entries: Column, size: int, fill_value: Column) -> Column:
    """Expand (index, value) `entries`, sorted by index, into an array of length `size` padded with `fill_value`.

    Filling the gaps between entries is linear in `size`; a lookup per element would be quadratic.
    """

    def fill_gap(end: Column, entry_idx: Column) -> Column:
        prev_index = F.coalesce(F.get(entries, entry_idx - 1)["index"], F.lit(-1))
        return F.array_repeat(fill_value, end - prev_index - 1)

    chunks = F.transform(
        entries,
        lambda entry, i: F.concat(fill_gap(entry["index"], i), F.array(entry["value"])),
    )
    return F.concat(F.flatten(chunks), fill_gap(F.lit(size), F.size(entries)))


def collect_sorted_entries(index: Column, value: Column) -> Column:
    """Aggregate a group's (index, value) pairs into an array sorted by index, as `sparse_to_dense` expects."""
    return F.sort_array(
        F.collect_list(F.struct(index.cast("int").alias("index"), value.alias("value")))
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap `expression` in a generator so that downstream operators reuse its result instead of recomputing it."""
    return F.explode(F.array(expression))
