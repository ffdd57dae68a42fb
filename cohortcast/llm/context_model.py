"""Predict the next token id by mixing order-0, order-1 and order-2 context models.

Each id is assigned an interval of integer weights. Order 0 gives it a nonzero weight based on its frequency. Each
higher order adds weight for the ids seen in the current context, scaled by how predictive that context is: frequent
contexts with few distinct successors get more weight (Witten and Bell, 1991). The coded probability is therefore an
exact mixture of all three orders, and integer arithmetic keeps it deterministic across machines.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from cohortcast.llm.buffers import lengths_to_offsets, find_run_boundaries

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
ORDER_0_WEIGHT = 1 << 18
# Maximum factor by which one order can increase the total weight, which keeps the total below 2^32.
MAX_GAIN = 32
# Ids seen only once in a context fall back to the lower orders.
MIN_COUNT = 2
CELLS_PER_ENTRY = 4
# The fields needed to code an entry are stored contiguously, so fetching them takes a single memory read.
ENTRY_DTYPE = np.dtype(
    [(name, np.uint32) for name in ("mark", "before", "weight", "next_pair")]
)
GUIDE_DTYPE = np.dtype([("base", np.int64), ("scale", np.int64)])


class _GuideTable:
    """Guide table for indexed search over the entries of a context (Chen and Asau, 1974).

    `upper_bounds`, stored in the `mark` field, ascend within each context and end with its total range. Lookups fall
    back to binary search in the rare case that both the initial guess and the next entry miss.
    """

    def __init__(self, order: ContextOrderTable, upper_bounds: np.ndarray):
        n_cells = CELLS_PER_ENTRY * np.diff(order.lasts, prepend=-1) - CELLS_PER_ENTRY
        self.guides = _to_structured_array(
            GUIDE_DTYPE,
            lengths_to_offsets(n_cells + 1)[:-1],
            (n_cells << 32) // np.maximum(upper_bounds[order.lasts], 1),
        )
        self.entries = _to_structured_array(
            ENTRY_DTYPE, upper_bounds, order.before, order.weights, order.next_pairs
        )
        self.keys = order.contexts << 32 | upper_bounds
        self.guesses = np.bincount(
            self._cells(order.contexts, upper_bounds) + 1
        ).cumsum(dtype=np.int32)

    def first_above(self, contexts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each context's first entry whose upper bound exceeds the value, with one row per field."""
        indices = self.guesses.take(self._cells(contexts, values))
        matches = self.entries.take(indices)
        first_misses = np.flatnonzero(matches["mark"] <= values.astype(np.uint32))
        indices = indices.take(first_misses) + 1
        values = values.take(first_misses)
        second_misses = np.flatnonzero(self.entries.take(indices)["mark"] <= values)
        indices[second_misses] = self.keys.searchsorted(
            contexts[first_misses[second_misses]] << 32 | values[second_misses], "right"
        )
        matches.put(first_misses, self.entries.take(indices))
        return (
            matches.view(np.uint32)
            .reshape(len(matches), -1)
            .T.astype(np.int64, order="C")
        )

    def descend(
        self, contexts: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Map `points` to the next lower order.

        Returns the mapped points, their entries' interval ends in that order, and the entries' remaining fields.
        """
        upper_bounds, cum_weights, weights, next_pairs = self.first_above(
            contexts, points
        )
        lower_order_ends = upper_bounds - cum_weights - weights
        return (
            np.minimum(points - cum_weights, lower_order_ends - 1),
            lower_order_ends,
            cum_weights,
            weights,
            next_pairs,
        )

    def _cells(self, contexts: np.ndarray, values: np.ndarray) -> np.ndarray:
        guides = self.guides.take(contexts)
        return guides["base"] + (values * guides["scale"] >> 32)


class ContextOrderTable:
    """Entries of one higher order, sorted by (context, id), each with the weight it adds to the id's interval.

    Every context ends with a sentinel entry whose id exceeds all others, so a lookup by id or point always succeeds.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        singleton_counts: np.ndarray,
        lower_order_totals: np.ndarray,
        n_ids: int,
    ):
        """`keys` and `counts` are per observed (context, id); `singleton_counts` and `lower_order_totals` are per context."""
        sizes = np.bincount(keys >> ID_BITS, minlength=len(singleton_counts)) + 1
        self.contexts = np.repeat(np.arange(len(sizes)), sizes)
        self.lasts = np.cumsum(sizes) - 1
        self.places = np.arange(len(keys)) + (keys >> ID_BITS)
        self.ids, discounted_counts = np.full(
            len(self.contexts), n_ids, np.int32
        ), np.zeros(len(self.contexts), np.int64)
        self.ids[self.places], discounted_counts[self.places] = (
            keys & ID_MASK,
            counts - 1,
        )

        context_counts = np.diff(np.cumsum(discounted_counts)[self.lasts], prepend=0)
        escape_counts = np.maximum(
            singleton_counts + sizes, context_counts // (MAX_GAIN - 1) + 1
        )
        weights = (
            discounted_counts * (lower_order_totals // escape_counts)[self.contexts]
        )
        cum_weights = np.cumsum(weights) - weights
        cum_weights -= cum_weights[self.lasts - sizes + 1][self.contexts]
        self.weights, self.before, self.gains = (
            weights,
            cum_weights,
            cum_weights[self.lasts].astype(np.uint32),
        )
        self.next_pairs = np.zeros(len(self.contexts), np.uint32)


class ContextModel:
    """Next-token model fitted on `history`, a (steps, lanes) array in which each lane is a contiguous token sequence.

    Order-2 (pair) contexts are numbered from 1 by their order-1 entry. Context 0 represents any pair with no frequent
    successor.
    """

    def __init__(self, history: np.ndarray, n_ids: int):
        unigram_counts = np.bincount(history.ravel(), minlength=n_ids)
        self.sizes = 1 + unigram_counts * ORDER_0_WEIGHT // (
            history.size + n_ids // 16 + 1
        )
        self.starts = lengths_to_offsets(self.sizes)

        trigrams, trigram_counts = _count_trigrams(history)
        boundaries = find_run_boundaries(trigrams >> ID_BITS)
        bigrams = trigrams[boundaries[:-1]] >> ID_BITS
        bigram_counts = np.add.reduceat(trigram_counts, boundaries[:-1])
        is_frequent = bigram_counts >= MIN_COUNT
        singleton_counts = np.bincount(
            bigrams[~is_frequent] >> ID_BITS, minlength=n_ids
        )
        self.first = ContextOrderTable(
            bigrams[is_frequent],
            bigram_counts[is_frequent],
            singleton_counts,
            np.full(n_ids, self.starts[-1]),
            n_ids,
        )
        self.first_totals = self.starts[-1] + self.first.gains

        frequent_idx = np.flatnonzero(trigram_counts >= MIN_COUNT)
        n_frequent = np.add.reduceat(
            trigram_counts >= MIN_COUNT, boundaries[:-1], dtype=np.int64
        )
        predictive_idx = np.flatnonzero(n_frequent)
        self.first.next_pairs[self.first.places[n_frequent[is_frequent] > 0]] = (
            pair_ids
        ) = (np.arange(len(predictive_idx)) + 1)
        self.last_of_pair = np.append(0, bigrams[predictive_idx] & ID_MASK)
        keys = (
            np.repeat(pair_ids, n_frequent[predictive_idx]) << ID_BITS
            | trigrams[frequent_idx] & ID_MASK
        )
        singleton_counts = np.append(
            0, (np.diff(boundaries) - n_frequent)[predictive_idx]
        )
        self.second = ContextOrderTable(
            keys,
            trigram_counts[frequent_idx],
            singleton_counts,
            self.first_totals[self.last_of_pair],
            n_ids,
        )

    def pair_contexts(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self._order_1(prev_ids, ids)[2]

    def totals(self, pair_ids: np.ndarray, prev_ids: np.ndarray) -> np.ndarray:
        return self.first_totals.take(prev_ids) + self.second.gains.take(pair_ids)

    def intervals(
        self, pair_ids: np.ndarray, prev_ids: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and size of each id's interval, and the next pair contexts."""
        return self._refined(
            ids, (self._second_by_id, pair_ids), (self._first_by_id, prev_ids)
        )

    def resolve(
        self, pair_ids: np.ndarray, prev_ids: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ids whose intervals contain `points`, followed by the result of `intervals` for those ids."""
        order2_table, order1_table = self._by_point
        points, order2_ends, order2_cum_weights, order2_weights, _ = (
            order2_table.descend(pair_ids, points)
        )
        points, order1_ends, order1_cum_weights, order1_weights, next_pairs = (
            order1_table.descend(prev_ids, points)
        )
        ids = self._id_at.take(points).astype(np.int64)
        starts = self.starts.take(ids)
        sizes = self.sizes.take(ids)
        in_context = order1_ends == starts + sizes
        starts += order1_cum_weights
        sizes += order1_weights * in_context
        sizes += order2_weights * (order2_ends == starts + sizes)
        return ids, starts + order2_cum_weights, sizes, next_pairs * in_context

    def _order_1(self, prev_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        return self._refined(ids, (self._first_by_id, prev_ids))

    def _refined(
        self, ids: np.ndarray, *orders: tuple[_GuideTable, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Add the weights of `orders` to the ids' order-0 intervals.

        The last of `orders` must be order 1, which supplies the next pair contexts.
        """
        base_starts = self.starts.take(ids)
        base_ends = self.starts[1:].take(ids)
        starts = base_starts.copy()
        sizes = base_ends - base_starts
        for guide_table, contexts in orders:
            upper_bounds, cum_weights, weights, next_pairs = guide_table.first_above(
                contexts, base_starts
            )
            in_context = upper_bounds == base_ends
            starts += cum_weights
            sizes += weights * in_context
        return starts, sizes, next_pairs * in_context

    def _by_id(self, order: ContextOrderTable) -> _GuideTable:
        """Build a guide table for lookup by id, keyed by order-0 interval end to spread frequent ids across cells."""
        return _GuideTable(order, self.starts.take(order.ids + 1, mode="clip"))

    @cached_property
    def _first_by_id(self) -> _GuideTable:
        return self._by_id(self.first)

    @cached_property
    def _second_by_id(self) -> _GuideTable:
        return self._by_id(self.second)

    @cached_property
    def _id_at(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))),
            self.sizes,
        )

    @cached_property
    def _by_point(self) -> list[_GuideTable]:
        """The order-2 and order-1 guide tables for lookup by point, keyed by interval end."""
        ids = np.minimum(self.second.ids, len(self.sizes) - 1)
        starts, sizes, _ = self._order_1(self.last_of_pair[self.second.contexts], ids)
        # Pair context 0 can precede any id, so its single entry must cover every point.
        starts[0], sizes[0] = 0, (1 << 32) - 1
        lower_order_ends = (self.second, starts + sizes), (
            self.first,
            self.starts.take(self.first.ids + 1, mode="clip"),
        )
        return [
            _GuideTable(order, ends + order.before + order.weights)
            for order, ends in lower_order_ends
        ]


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _count_trigrams(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams, bit-packed and sorted in ascending order, and their counts."""
    trigrams = history[:-2].astype(np.int64).ravel()
    for next_ids in (history[1:-1], history[2:]):
        trigrams <<= ID_BITS
        trigrams |= next_ids.ravel()
    trigrams.sort()
    boundaries = find_run_boundaries(trigrams)
    return trigrams[boundaries[:-1]], np.diff(boundaries)
