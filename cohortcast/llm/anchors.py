"""Co-partition identical byte windows without shuffling each one, using minimizers (Roberts et al., 2004).

A window's anchor (minimizer) is its substring of length `ANCHOR_BYTES` with the smallest hash. It depends only on the
window's bytes, and dozens of consecutive windows share it, so they can be shuffled together as one segment.
"""

from __future__ import annotations

import numpy as np

from cohortcast.llm.buffers import find_run_boundaries, mix64
from cohortcast.llm.suffix_sort import KEY_BYTES, sliding_uint64_view

ANCHOR_BYTES = 40
# Windows per batch. Small enough that a batch fits in the CPU cache and a position fits in the hash's low bits.
WINDOW_BATCH_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 16) - 1)
MAX_WINDOW = 1 << 15


def split_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the texts delimited by `offsets` into segments of consecutive windows that share an anchor.

    Returns the start position, window count and anchor hash of each segment. Every window within a text belongs to
    exactly one segment, and no segment contains two identical windows.
    """
    n_windows = max(len(data) - window_size + 1, 0)
    run_starts = [np.zeros(0, np.int64)]
    run_anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, n_windows, WINDOW_BATCH_SIZE):
        hashes = _anchor_hashes(
            data[batch_start : batch_start + WINDOW_BATCH_SIZE + window_size - 1]
        )
        packed_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed_keys, window_size - ANCHOR_BYTES + 1)
        batch_run_starts = find_run_boundaries(minimizers)[:-1]
        run_starts.append(batch_start + batch_run_starts)
        run_anchors.append(hashes[minimizers[batch_run_starts] & POSITION_MASK])
    run_starts = np.concatenate(run_starts)
    run_anchors = mix64(np.concatenate(run_anchors))

    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, start_limits]))
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    starts = starts[in_bounds]
    return (
        starts,
        lengths[in_bounds],
        run_anchors[np.searchsorted(run_starts, starts, "right") - 1],
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the full contents of each window that begins at one of `starts`."""
    words = np.ndarray(max(len(data) - KEY_BYTES + 1, 0), "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (
        *range(0, window_size - KEY_BYTES, KEY_BYTES),
        window_size - KEY_BYTES,
    ):
        hashes = mix64(hashes + words[starts + offset])
    return hashes


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    hashes_8 = sliding_uint64_view(data, "<")
    hashes_8 *= np.uint64(0x9E3779B97F4A7C15)
    hashes_8 ^= hashes_8 >> 32
    hashes_16 = hashes_8[:-8] * np.uint64(0xBF58476D1CE4E5B9) + hashes_8[8:]
    hashes_32 = hashes_16[:-16] * np.uint64(0x94D049BB133111EB) + hashes_16[16:]
    return hashes_32[:-8] * np.uint64(0xD6E8FEB86659FD93) + hashes_8[32:]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
