"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all unsorted groups.

Multikey quicksort separates most suffixes within their first few bytes. The remaining ties have long common
prefixes, on which quicksort is slow, so they are sorted with blind tries: compacted tries that skip a group's common
prefix and store only the position and byte of each branch.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortcast.llm.buffers import (
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

KEY_BYTES = 8
SHALLOW_DEPTH = 16
POSITION_BITS = 31


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `suffixes` (start positions in `data`) by their first `depth` bytes, within each bucket.

    Returns the suffix array and a mask of the entries that equal their predecessor up to that depth. Ties are
    ordered by position. Every suffix must have at least `depth` bytes, and `depth` must exceed `SHALLOW_DEPTH`.
    """
    order = suffixes.astype(np.int64)
    starts, sizes = _multikey_quicksort(
        data, order, bucket_offsets[:-1], np.diff(bucket_offsets)
    )
    return order, _blind_trie_sort(data, order, starts, sizes, depth)


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight-byte window starting at each position as a uint64."""
    count = max(len(data) - KEY_BYTES + 1, 0)
    return np.ndarray(count, f"{byte_order}u8", data, strides=(1,)).astype(np.uint64)


def _multikey_quicksort(
    data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the groups in place up to `SHALLOW_DEPTH` and return the starts and sizes of those still tied."""
    words = sliding_uint64_view(data, ">")
    rng = np.random.default_rng(0)
    # As in the paper, start with a bucket sort on roughly the first two bytes.
    bits = 63 - POSITION_BITS - len(starts).bit_length()
    prefixes = (words[order] >> 64 - bits).view(np.int64)
    starts, sizes, _ = _partition_entries(
        order,
        np.arange(len(order)),
        np.repeat(np.arange(len(starts)) << bits, sizes) | prefixes,
    )
    depths, tied_groups = np.zeros_like(starts), []
    while True:
        tied_groups.append(
            np.stack([starts, sizes])[:, (sizes > 1) & (depths >= SHALLOW_DEPTH)]
        )
        active = np.flatnonzero((sizes > 1) & (depths < SHALLOW_DEPTH))
        if not len(active):
            return tuple(np.hstack(tied_groups))
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
        indices = concat_ranges(starts, sizes)
        groups = np.repeat(np.arange(len(starts)), sizes)
        pivot = words[order[starts + rng.integers(sizes)] + depths][groups]
        keys = words[order[indices] + depths[groups]]
        starts, sizes, partition_ids = _partition_entries(
            order, indices, 4 * groups + (keys >= pivot) + (keys > pivot)
        )
        depths = depths[partition_ids >> 2] + KEY_BYTES * (partition_ids & 3 == 1)


def _blind_trie_sort(
    data: np.ndarray,
    order: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Sort each group in place by expanding its trie one level at a time. Returns a mask of the tied entries."""
    is_tied = np.zeros(len(order), bool)
    skip_bytes = SHALLOW_DEPTH - (-depth) % KEY_BYTES
    while len(starts):
        indices = concat_ranges(starts, sizes)
        groups = np.repeat(np.arange(len(starts)), sizes)
        suffixes = order[indices]
        group_offsets = lengths_to_offsets(sizes)[:-1]
        tails = sliding_window_view(data, depth)[suffixes, skip_bytes:].view(np.uint64)
        word_differs = tails[1:] != tails[:-1]
        word_differs[group_offsets[1:] - 1] = False
        rows, cols = np.divmod(np.flatnonzero(word_differs), tails.shape[1])
        first_mismatches = find_run_boundaries(rows)[:-1]
        rows = rows[first_mismatches]
        cols = cols[first_mismatches]
        byte_differs = (tails[rows, cols] ^ tails[rows + 1, cols]).view(
            np.uint8
        ).reshape(-1, KEY_BYTES) != 0
        branch_depths = np.full(len(starts), depth)
        np.minimum.at(
            branch_depths,
            groups[rows],
            skip_bytes + KEY_BYTES * cols + byte_differs.argmax(axis=1),
        )

        is_leaf = branch_depths == depth
        is_tied[concat_ranges(starts[is_leaf] + 1, sizes[is_leaf] - 1)] = True
        non_leaf = np.flatnonzero(~is_leaf[groups])
        edge_labels = data[suffixes[non_leaf] + branch_depths[groups[non_leaf]]]
        starts, sizes, _ = _partition_entries(
            order, indices[non_leaf], 256 * groups[non_leaf] + edge_labels
        )
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
    return is_tied


def _partition_entries(
    order: np.ndarray, indices: np.ndarray, partition_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort `order[indices]` in place by partition id and return each partition's start, size and id."""
    packed = partition_ids << POSITION_BITS | order[indices]
    packed.sort()
    order[indices] = packed & ((1 << POSITION_BITS) - 1)
    packed >>= POSITION_BITS
    bounds = find_run_boundaries(packed)
    return indices[bounds[:-1]], np.diff(bounds), packed[bounds[:-1]]
