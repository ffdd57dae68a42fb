"""The few sparse-array operations that tasks need."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Table rows that are fetched together, few enough to stay in the processor's cache until they are added up.
GATHER_CHUNK_ROWS = 2_048


class SparseRows(NamedTuple):
    """Row i has the columns `columns[offsets[i]:offsets[i + 1]]`, with those `amounts` or else ones."""

    offsets: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray | None = None

    @classmethod
    def from_arrow(
        cls, indices: pa.Array, amounts: pa.Array | None = None
    ) -> SparseRows:
        offsets = indices.offsets.to_numpy().astype(np.int64)
        values = (
            None if amounts is None else amounts.flatten().to_numpy().astype(np.float32)
        )
        return cls(offsets - offsets[0], indices.flatten().to_numpy(), values)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows, dtype=np.int32), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        starts = self.offsets.take(rows)
        offsets = np.zeros(len(rows) + 1, np.int64)
        lengths = self.offsets[1:].take(rows) - starts
        lengths.cumsum(out=offsets[1:])
        entries = (starts - offsets[:-1]).repeat(lengths)
        entries += np.arange(len(entries))
        amounts = None if self.amounts is None else self.amounts.take(entries)
        return SparseRows(offsets, self.columns.take(entries), amounts)

    def compacted(self) -> tuple[np.ndarray, SparseRows]:
        """The ascending columns that occur, and these rows with each column replaced by its position among them."""
        if self.columns.max(initial=0) < len(self.columns):
            # A table of all columns is smaller than the copies of the entries that sorting makes.
            occurs = np.zeros(int(self.columns.max()) + 1, bool)
            occurs[self.columns] = True
            present = np.flatnonzero(occurs)
            positions = np.cumsum(occurs, dtype=np.int32) - 1
            return present.astype(self.columns.dtype), self._replace(
                columns=positions[self.columns]
            )
        present, positions = np.unique(self.columns, return_inverse=True)
        return present, self._replace(columns=positions.astype(np.int32))

    def distinct(self) -> tuple[SparseRows, np.ndarray]:
        """The different rows, and for each row its position among them."""
        cells = (
            self.columns[:, None]
            if self.amounts is None
            else np.column_stack([self.columns, self.amounts])
        )
        data = cells.tobytes()
        bounds = (self.offsets * cells.shape[1] * cells.itemsize).tolist()
        seen = {}
        positions = np.array(
            [
                seen.setdefault(data[start:end], len(seen))
                for start, end in pairwise(bounds)
            ],
            np.intp,
        )
        return self.take(np.unique(positions, return_index=True)[1]), positions

    def split(
        self, is_common: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, SparseRows]:
        """The columns that the mask `is_common` picks as a dense matrix, and these rows without them."""
        picked = is_common.take(self.columns)
        inside = np.flatnonzero(picked)
        outside = np.flatnonzero(~picked)
        dense = np.zeros((self.n_rows, np.count_nonzero(is_common)), dtype)
        slots = (np.cumsum(is_common) - 1).take(self.columns.take(inside))
        dense[self.entry_rows.take(inside), slots] = (
            1 if self.amounts is None else self.amounts.take(inside)
        )
        amounts = None if self.amounts is None else self.amounts.take(outside)
        return dense, SparseRows(
            np.searchsorted(outside, self.offsets), self.columns.take(outside), amounts
        )

    def times(self, table: np.ndarray) -> np.ndarray:
        """The matrix product with `table`. With the longest rows first, those that have an n-th entry are a prefix.

        Rows with a single entry, which most rare tokens are, go straight to their place.
        """

        def terms(entries: np.ndarray) -> np.ndarray:
            found = table.take(self.columns.take(entries), axis=0)
            if self.amounts is not None:
                amounts = self.amounts.take(entries)
                (counted,) = (amounts != 1).nonzero()
                found[counted] *= amounts[counted, None]
            return found

        if not len(self.columns):
            return np.zeros((self.n_rows, table.shape[1]), table.dtype)
        lengths = self.lengths
        product = terms(np.minimum(self.offsets[:-1], len(self.columns) - 1))
        product[lengths == 0] = 0
        n_longer = (self.n_rows - np.cumsum(np.bincount(lengths))).tolist()
        order = np.argsort(-lengths, kind="stable")[: n_longer[1]]
        starts = self.offsets.take(order)
        sums = product.take(order, axis=0)
        for no, n_rows in enumerate(n_longer[1:-1], 1):
            sums[:n_rows] += terms(starts[:n_rows] + no)
        product[order] = sums
        return product

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        offsets = np.searchsorted(self.columns[order], np.arange(n_columns + 1))
        return SparseRows(
            offsets,
            self.entry_rows[order],
            None if self.amounts is None else self.amounts[order],
        )

    def by_column(self) -> SparseColumns:
        order = np.argsort(self.columns, kind="stable")
        present, starts = np.unique(self.columns[order], return_index=True)
        return SparseColumns(
            present, np.append(starts, len(order)), self.entry_rows[order]
        )


class SparseColumns(NamedTuple):
    """Column `present[j]` occurs in the rows `rows[offsets[j]:offsets[j + 1]]`."""

    present: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    def starts(self, columns: np.ndarray) -> np.ndarray:
        """Where in `rows` each of `columns` begins, or would begin."""
        return self.offsets[np.searchsorted(self.present, columns)]

    def with_feature(
        self, feature: int, bins: np.ndarray, n_bins: int
    ) -> SparseColumns:
        """A copy in which the columns of one binned feature follow each row's entry of `bins`, 0 meaning absent."""
        first, end = np.searchsorted(
            self.present, [feature * n_bins, (feature + 1) * n_bins]
        )
        own, lengths = np.unique(bins[bins > 0], return_counts=True)
        rows = np.argsort(bins, kind="stable")[len(bins) - lengths.sum() :]
        old_lengths = np.diff(self.offsets)
        return SparseColumns(
            np.concatenate(
                [
                    self.present[:first],
                    own.astype(int) + feature * n_bins,
                    self.present[end:],
                ]
            ),
            np.concatenate(
                [[0], old_lengths[:first], lengths, old_lengths[end:]]
            ).cumsum(),
            np.concatenate(
                [self.rows[: self.offsets[first]], rows, self.rows[self.offsets[end] :]]
            ),
        )


class RowGroups(NamedTuple):
    """Groups of a table's rows, laid out to be summed many times. Each of `stacks` is (groups, their rows).

    Groups of like size share a stack, in which they are padded with the number of a row of zeros after the table.
    """

    n_groups: int
    stacks: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, offsets: np.ndarray, rows: np.ndarray, n_rows: int) -> RowGroups:
        """Group i is `rows[offsets[i]:offsets[i + 1]]`, out of `n_rows`."""
        lengths, stacks = np.diff(offsets), []
        size_classes = np.ceil(3 * np.log2(lengths + 1))
        for size_class in np.unique(size_classes[lengths > 0]):
            groups = np.flatnonzero(size_classes == size_class).astype(np.int32)
            slots = np.arange(lengths[groups].max())[:, None]
            padded = np.where(
                slots < lengths[groups],
                rows.take(offsets[groups] + slots, mode="clip"),
                n_rows,
            )
            stacks.append((groups, padded.astype(np.min_scalar_type(n_rows))))
        return cls(len(lengths), stacks)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Groups x the table's columns."""
        padded = np.zeros((len(table) + 1, table.shape[1]))
        sums = np.zeros((self.n_groups, table.shape[1]))
        padded[:-1] = table
        for groups, rows in self.stacks:
            ones = np.ones(len(rows))
            at_once = max(1, GATHER_CHUNK_ROWS // len(rows))
            for first in range(0, len(groups), at_once):
                gathered = padded.take(
                    rows[:, first : first + at_once], axis=0
                ).reshape(len(rows), -1)
                sums[groups[first : first + at_once]] = (ones @ gathered).reshape(
                    -1, table.shape[1]
                )
        return sums


class SparseSums(NamedTuple):
    """Sums under ascending integer keys; `values` has the keys along its first axis."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, n_keys: int) -> SparseSums:
        """Add up `values` by key: in a dense array while that stays small, else by sorting."""
        if n_keys <= 16 * len(keys):
            sums = sum_by_key(keys, values, n_keys)
            used = np.flatnonzero(sums != 0)
            return cls(used, sums[used])
        used, slots = np.unique(keys, return_inverse=True)
        return cls(used, sum_by_key(slots, values, len(used)))

    def where(self, wanted: np.ndarray) -> SparseSums:
        positions = np.flatnonzero(wanted)
        return SparseSums(
            self.keys.take(positions), self.values.take(positions, axis=0)
        )

    def plus(self, other: SparseSums) -> SparseSums:
        if np.array_equal(self.keys, other.keys):
            return SparseSums(self.keys, self.values + other.values)
        both = np.concatenate([self.keys, other.keys])
        order = np.argsort(both, kind="stable")
        both, is_new, slots = (
            both.take(order),
            np.ones(len(both), bool),
            np.empty_like(order),
        )
        np.not_equal(both[1:], both[:-1], out=is_new[1:])
        keys, slots[order] = both.compress(is_new), is_new.cumsum() - 1
        values = np.zeros((len(keys), *self.values.shape[1:]), self.values.dtype)
        values[slots[: len(self.keys)]] = self.values
        values[slots[len(self.keys) :]] += other.values
        return SparseSums(keys, values)


def sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    sums = np.zeros(n_keys, values.dtype)
    np.add.at(sums, keys, values)
    return sums


def find_run_starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(groups), bool)
    np.not_equal(groups[1:], groups[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def segmented_suffix_sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the sum of `values` from there to the end of its run of equal `groups`."""
    bounds = np.append(find_run_starts(groups), len(groups))
    running = np.cumsum(values, axis=0, dtype=values.dtype)
    return (
        np.repeat(running[bounds[1:] - 1], np.diff(bounds), axis=0) - running + values
    )


def segmented_argmax(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The position of the first highest score in each run of equal `groups`."""
    bounds = np.append(find_run_starts(groups), len(groups))
    best = np.flatnonzero(
        scores == np.repeat(np.maximum.reduceat(scores, bounds[:-1]), np.diff(bounds))
    )
    return best[find_run_starts(groups[best])]
