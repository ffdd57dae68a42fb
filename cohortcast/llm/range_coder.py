"""Adaptive arithmetic coding of a block of token ids.

The block is split into lanes, each a contiguous token sequence with its own 64-bit range coder. One step encodes one id
per lane. All lanes share a model, which starts untrained and is refit on the steps already encoded whenever their
number has grown by a fixed factor. The decoder performs the same refits, so no frequency table is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortcast.llm.buffers import lengths_to_offsets
from cohortcast.llm.context_model import ContextModel

LANE_STEPS = 512
# The model is refit before each of these steps.
MODEL_REFIT_STEPS = (0, 1, 4, 16, 64, 192)

WORD_BITS = np.uint64(32)
WORD_MASK = np.uint64((1 << 32) - 1)
FULL_RANGE = np.uint64((1 << 64) - 1)


def lane_shape(n_tokens: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = max(1, -(-n_tokens // LANE_STEPS))
    return n_lanes, -(-n_tokens // n_lanes)


def encode_ids(ids: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode `ids`, which must be below `vocab_size`. Return all 32-bit words and the word count of each lane."""
    n_lanes, n_steps = lane_shape(len(ids))
    # Pad with two steps of zeros to provide a context for the first ids.
    grid = np.zeros((n_steps + 2, n_lanes), np.int32)
    grid[2:] = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T
    )
    encoder = _Encoder(n_lanes, n_steps)
    for start, end in _epoch_bounds(n_steps):
        model = ContextModel(grid[: start + 2], vocab_size)
        prev_prev_ids, prev_ids = grid[start : start + 2].astype(np.int64)
        contexts = model.pair_contexts(prev_prev_ids, prev_ids)
        for step in range(start, end):
            current_ids = grid[step + 2].astype(np.int64)
            totals = model.totals(contexts, prev_ids)
            starts, sizes, contexts = model.intervals(contexts, prev_ids, current_ids)
            encoder.narrow(
                starts.view(np.uint64), sizes.view(np.uint64), totals.view(np.uint64)
            )
            prev_ids = current_ids
    return encoder.finish()


def decode_ids(
    words: np.ndarray, words_per_lane: np.ndarray, n_tokens: int, vocab_size: int
) -> np.ndarray:
    n_lanes, n_steps = lane_shape(n_tokens)
    grid = np.zeros((n_steps + 2, n_lanes), np.int32)
    decoder = _Decoder(words, words_per_lane)
    for start, end in _epoch_bounds(n_steps):
        model = ContextModel(grid[: start + 2], vocab_size)
        prev_ids, ids = grid[start : start + 2].astype(np.int64)
        contexts = model.pair_contexts(prev_ids, ids)
        for step in range(start, end):
            points = decoder.points(model.totals(contexts, ids).view(np.uint64))
            ids, starts, sizes, contexts = model.resolve(
                contexts, ids, points.view(np.int64)
            )
            decoder.narrow(starts.view(np.uint64), sizes.view(np.uint64))
            grid[step + 2] = ids
    return grid[2:].T.ravel()[:n_tokens].astype("<u4")


def _epoch_bounds(n_steps: int) -> Iterator[tuple[int, int]]:
    starts = [step for step in MODEL_REFIT_STEPS if step < n_steps]
    return zip(starts, [*starts[1:], n_steps])


class _Encoder:
    """Range encoder. Ranges stay above 2^32 and totals below it, so a step emits at most one word per lane."""

    def __init__(self, n_lanes: int, n_steps: int):
        self.low = np.zeros(n_lanes, np.uint64)
        self.range = np.full(n_lanes, FULL_RANGE)
        self.words = np.zeros((n_steps + 1) * n_lanes, np.uint32)
        self.cursors = np.arange(n_lanes)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray, totals: np.ndarray) -> None:
        unit = self.range // totals
        self._raise_low(unit * starts)
        self.range = unit * sizes
        renorm_lanes = np.flatnonzero(self.range <= WORD_MASK)
        self._emit(renorm_lanes)
        self.range[renorm_lanes] <<= WORD_BITS

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush each lane with an in-range value whose last word is zero, and omit that word from the output."""
        n_lanes = len(self.low)
        self._raise_low(WORD_MASK)
        self._emit(np.arange(n_lanes))
        lengths = self.cursors // n_lanes
        by_lane = self.words.reshape(-1, n_lanes)[: lengths.max()].T
        return by_lane[np.arange(lengths.max()) < lengths[:, None]], lengths

    def _raise_low(self, increments: np.ndarray) -> None:
        self.low += increments
        carry_positions = self.cursors[np.flatnonzero(self.low < increments)]
        while len(carry_positions):
            carry_positions = carry_positions - len(self.low)
            self.words[carry_positions] += 1
            carry_positions = carry_positions[self.words[carry_positions] == 0]

    def _emit(self, lanes: np.ndarray) -> None:
        low = self.low[lanes]
        cursors = self.cursors[lanes]
        self.words[cursors] = low >> WORD_BITS
        self.low[lanes], self.cursors[lanes] = low << WORD_BITS, cursors + len(self.low)


class _Decoder:
    """Range decoder that tracks each lane's code value as an offset from the lower bound of its range."""

    def __init__(self, words: np.ndarray, words_per_lane: np.ndarray):
        offsets = lengths_to_offsets(words_per_lane)
        self.words = np.insert(words, offsets[1:], 0)
        lane_starts = offsets[:-1] + np.arange(len(words_per_lane))
        self.distance = (
            self.words[lane_starts].astype(np.uint64) << WORD_BITS
            | self.words[lane_starts + 1]
        )
        self.cursors = lane_starts + 2
        self.range = np.full(len(words_per_lane), FULL_RANGE)

    def points(self, totals: np.ndarray) -> np.ndarray:
        """Return each lane's code value scaled to [0, total). Divides the range by `totals` in place."""
        self.range //= totals
        return self.distance // self.range

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.distance -= self.range * starts
        self.range *= sizes
        renorm_lanes = np.flatnonzero(self.range <= WORD_MASK)
        cursors = self.cursors[renorm_lanes]
        self.distance[renorm_lanes] = (
            self.distance[renorm_lanes] << WORD_BITS | self.words[cursors]
        )
        self.range[renorm_lanes] <<= WORD_BITS
        self.cursors[renorm_lanes] = cursors + 1
