"""Detect exact and approximate benchmark passages in documents using the q-gram lemma (Rasmussen et al., 2006).

A passage of n characters that occurs with at most k edits shares at least n + 1 - q(k + 1) of its q-grams with the
text, all within k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, and only
bands that reach the bound are aligned. The filter is lossless: the result is the same as aligning every passage with
every document. Texts are normalized before comparison by lowercasing them and replacing each run of non-alphanumeric
characters with a single space.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.buffers import rebatch_by_bytes, lengths_to_offsets, concat_ranges
from cohortcast.llm.documents import (
    join_row_results,
    select_keyed_texts,
    prepare_workers,
    select_texts,
    text_or_empty,
    anti_join_rows,
)
from cohortcast.workspace import materialize

LEAK_SCHEMA = "doc_id long, row_hash long, item_id long, n_passages long, coverage double, min_edits long"
SPACE = ord(" ")
# Batch limits: characters scanned, q-gram hits held in memory, and candidate regions aligned at a time.
SCAN_CHARS = 1 << 18
MAX_HITS = 1 << 20
MAX_REGIONS = 1 << 12
# Number of alignment matrix rows to compute before pruning regions that exceed their edit budget.
ROWS_PER_CHECK = 12


@dataclass(frozen=True)
class MatchSettings:
    """Matching thresholds for benchmark leak detection.

    Each item is split into passages of `passage_chars` characters, starting every `stride` characters. A passage
    matches with up to `max_edits` edits. A shorter item is a single passage with a proportional edit budget. Items
    under `min_chars` are too short to indicate contamination and never match. `q` affects only performance.
    """

    passage_chars: int = 64
    stride: int = 8
    max_edits: int = 6
    min_chars: int = 24
    q: int = 8

    def __post_init__(self):
        lengths = np.arange(
            min(self.min_chars, self.passage_chars), self.passage_chars + 1
        )
        if self.required_grams(lengths).min() < 1:
            raise ValueError(
                "q is too long for this edit budget: a match might share no q-gram"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.max_edits // self.passage_chars

    def required_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_chars: int = 1 << 22,
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, row_hash, item_id, n_passages, coverage, min_edits.

    `coverage` is the fraction of the item's passages that matched. `benchmark` (item_id, text) is broadcast in blocks
    of about `block_chars` characters. The documents are scanned once per block, without shuffling their text. Null and
    empty texts on either side never match, and long texts are not truncated. Null ids are reported as null, and
    duplicate documents produce duplicate rows.
    """
    prepare_workers(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    indexes = (
        PassageIndex(items.where(block_id == i).collect(), settings)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, (_search_passages(docs, index) for index in indexes))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return doc_id, contaminated, n_items, and the highest-coverage item's item_id and coverage per row of `docs`."""
    top_item_id = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id"))
    leaks_by_doc = (
        find_leaks(docs, benchmark, settings).distinct().groupBy("doc_id", "row_hash")
    )
    leak_stats = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        top_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    return join_row_results(select_texts(docs), leak_stats, "found").select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.coalesce("found.n_items", F.lit(0)).alias("n_items"),
        "found.item_id",
        F.coalesce("found.coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark passage, preserving all columns."""
    return anti_join_rows(docs, find_leaks(docs, benchmark, settings))


def _search_passages(docs: DataFrame, index: PassageIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, SCAN_CHARS):
            if (leaks := broadcast_index.value.leaks(batch)).num_rows:
                yield leaks

    leaks_df = materialize(
        select_keyed_texts(docs).mapInArrow(scan_batches, LEAK_SCHEMA)
    )
    broadcast_index.unpersist()
    return leaks_df


class PassageIndex:
    """A q-gram index over the passages of benchmark items, whose normalized texts are concatenated in `chars`."""

    def __init__(self, items: list[tuple[int | None, str]], settings: MatchSettings):
        self.matching = settings
        self.band_step = 1 << (2 * settings.max_edits).bit_length()
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.chars, starts, lengths = _normalize_texts(
            [text for _, text in items], settings.max_edits
        )

        max_offsets = np.maximum(lengths - settings.passage_chars, 0)
        self.n_passages = np.where(
            lengths >= settings.min_chars, -(-max_offsets // settings.stride) + 1, 0
        )
        self.owner = np.repeat(np.arange(len(items)), self.n_passages)
        passage_offsets = (
            concat_ranges(np.zeros_like(starts), self.n_passages) * settings.stride
        )
        self.starts = starts[self.owner] + np.minimum(
            passage_offsets, max_offsets[self.owner]
        )
        self.lengths = (lengths - max_offsets)[self.owner]
        self.last_grams = self.starts + self.lengths - settings.q
        self.required_at = np.ones(len(self.chars), np.int16)
        self.required_at[concat_ranges(starts, lengths)] = np.repeat(
            settings.required_grams(lengths - max_offsets), lengths
        )

        item_positions = concat_ranges(
            starts, np.where(self.n_passages > 0, lengths - settings.q + 1, 0)
        )
        gram_hashes = _hash_qgrams(self.chars, settings.q)[item_positions]
        order = np.argsort(gram_hashes)
        self.grams = gram_hashes[order]
        self.places = item_positions[order].astype(np.int32)
        # Bucket by the leading hash bits, sparsely enough that most q-grams not in the index map to an empty bucket.
        bucket_bits = min(max(len(gram_hashes), 1).bit_length() + 4, 24)
        self.shift = 32 - bucket_bits
        self.directory = lengths_to_offsets(
            np.bincount(gram_hashes >> self.shift, minlength=1 << bucket_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.directory) > 0

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        chars, starts, lengths = _normalize_texts(
            batch["text"].to_pylist(), self.matching.max_edits
        )
        passages, ends, edits = np.hstack(
            [np.zeros((3, 0), np.int64), *self._matches(chars, 0, len(chars))]
        )
        rows = np.searchsorted(starts + lengths, ends - self.lengths[passages] // 2)
        matches = pa.table(
            {
                "row": rows,
                "item": self.owner[passages],
                "passage": passages,
                "edits": edits,
            }
        )
        matches = matches.group_by(["row", "item"], use_threads=False)
        matches = matches.aggregate([("passage", "count_distinct"), ("edits", "min")])
        rows, items, counts, edits = (column.to_numpy() for column in matches.columns)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "row_hash": batch["row_hash"].take(rows),
                "item_id": self.item_ids.take(items),
                "n_passages": counts,
                "coverage": counts / self.n_passages[items],
                "min_edits": edits,
            }
        )

    def _matches(self, chars: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield (passage, end, edits) for matches in chars[start:end], bisecting ranges over the size or hit limit."""
        overlap = self.matching.passage_chars + self.matching.max_edits
        hits = None
        if end - start <= 2 * SCAN_CHARS:
            hits = self._shared_grams(
                chars[start:end], MAX_HITS if end - start > 4 * overlap else math.inf
            )
        if hits is None:
            middle = (start + end) // 2
            yield from self._matches(chars, start, middle + overlap)
            yield from self._matches(chars, middle, end)
            return
        passages, diagonals = self._regions(*hits)
        for offset in range(0, len(passages), MAX_REGIONS):
            chunk = slice(offset, offset + MAX_REGIONS)
            yield self._align(chars, passages[chunk], diagonals[chunk] + start)

    def _shared_grams(
        self, chars: np.ndarray, max_hits: float
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the positions of shared q-grams in `chars` and the items, or None if bucket hits exceed `max_hits`."""
        gram_hashes = _hash_qgrams(chars, self.matching.q)
        buckets = (gram_hashes >> self.shift).astype(np.intp)
        doc_positions = np.flatnonzero(self.occupied.take(buckets))
        buckets = buckets[doc_positions]
        bucket_starts = self.directory[buckets]
        bucket_sizes = self.directory[buckets + 1] - bucket_starts
        if bucket_sizes.sum() > max_hits:
            return None
        doc_positions = np.repeat(doc_positions, bucket_sizes)
        entries = concat_ranges(bucket_starts, bucket_sizes)
        match_indices = np.flatnonzero(
            self.grams[entries] == gram_hashes[doc_positions]
        )
        return doc_positions[match_indices], self.places[entries[match_indices]].astype(
            np.int64
        )

    def _regions(
        self, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest band diagonal of each candidate region that meets the q-gram lemma's bound."""
        step, n_chars = self.band_step, len(self.chars)
        diagonals = doc_positions - item_positions + n_chars
        position_bits = n_chars.bit_length()
        hits = (diagonals // step) << position_bits | item_positions
        # Adjacent bands overlap by max_edits diagonals, so every alignment fits entirely within some band.
        overlapping = np.flatnonzero((diagonals & (step - 1)) < self.matching.max_edits)
        hits = np.sort(np.concatenate([hits, hits[overlapping] - (1 << position_bits)]))
        # Hits are sorted by item position within each band, so a passage meets the bound if it spans a window of
        # the required number of consecutive hits.
        bands = hits >> position_bits
        item_positions = hits & ((1 << position_bits) - 1)
        window_ends = np.arange(len(hits)) + self.required_at[item_positions] - 1
        distances = hits.take(window_ends, mode="clip") - hits
        candidates = np.flatnonzero(
            (distances <= self.matching.passage_chars) & (window_ends < len(hits))
        )
        first_passages = np.searchsorted(
            self.last_grams, item_positions[candidates] + distances[candidates]
        )
        passage_counts = np.maximum(
            np.searchsorted(self.starts, item_positions[candidates], "right")
            - first_passages,
            0,
        )
        region_keys = np.unique(
            np.repeat(bands[candidates], passage_counts) << position_bits
            | concat_ranges(first_passages, passage_counts)
        )
        return (
            region_keys & ((1 << position_bits) - 1),
            (region_keys >> position_bits) * step - n_chars,
        )

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute banded edit distances for all regions at once and return (passage, end, edits) if within budget."""
        margin = self.matching.max_edits
        width = self.band_step + 3 * margin
        lengths = self.lengths[passages]
        starts = self.starts[passages]
        regions = np.stack([passages, lengths, starts, starts + diagonals - margin])
        costs = np.zeros((width, len(passages)), np.int16)
        for first_row in range(0, lengths.max(), ROWS_PER_CHECK):
            _, lengths, starts, window_starts = regions
            window = chars.take(
                window_starts
                + np.arange(first_row, first_row + ROWS_PER_CHECK + width)[:, None],
                mode="clip",
            )
            for row in range(
                first_row, min(first_row + ROWS_PER_CHECK, lengths.max(initial=0))
            ):
                new_costs = costs + (
                    window[row - first_row :][:width]
                    != self.chars.take(starts + row, mode="clip")
                )
                np.minimum(new_costs[:-1], costs[1:] + 1, out=new_costs[:-1])
                for n_inserts in (1 << power for power in range(margin.bit_length())):
                    np.minimum(
                        new_costs[n_inserts:],
                        new_costs[:-n_inserts] + n_inserts,
                        out=new_costs[n_inserts:],
                    )
                costs = (
                    new_costs
                    if row < lengths.min()
                    else np.where(row < lengths, new_costs, costs)
                )
            within_budget = costs.min(axis=0) <= self.matching.budget(lengths)
            regions = regions.compress(within_budget, axis=1)
            costs = costs.compress(within_budget, axis=1)
        passages, lengths, _, window_starts = regions
        return np.stack(
            [
                passages,
                window_starts + lengths + costs.argmin(axis=0),
                costs.min(axis=0),
            ]
        )


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.full(len(characters), SPACE, np.uint32)
    is_alnum = np.strings.isalnum(characters)
    table[is_alnum] = [
        ord(character.lower()[0]) for character in characters[is_alnum].tolist()
    ]
    return table


def _normalize_texts(
    texts: list[str], max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of `texts`, with each text's start offset and length.

    Each text is padded with more zeros than the edit budget allows, so a match cannot span two texts.
    """
    pad_length = max_edits + 1
    encoded = "".join(f"{text} {' ' * pad_length}" for text in texts).encode(
        "utf-32-le"
    )
    chars = _build_normalization_table().take(np.frombuffer(encoded, np.uint32))
    ends = lengths_to_offsets([len(text) + 1 + pad_length for text in texts])[1:]
    chars[(ends[:, None] - np.arange(1, pad_length + 1)).ravel()] = 0
    keep_mask = chars != SPACE
    keep_mask[1:] |= chars[:-1] > SPACE
    chars = np.concatenate([np.zeros(pad_length, np.uint32), chars[keep_mask]])
    pad_starts = np.flatnonzero(chars == 0)[::pad_length]
    starts = pad_starts[:-1] + pad_length
    return chars, starts, np.maximum(pad_starts[1:] - 1 - starts, 0)


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of the q-gram at each position by repeatedly doubling the hashed window."""
    hashes = chars * np.uint32(0x9E3779B1)
    window_size = 1
    while window_size < q:
        step = min(window_size, q - window_size)
        hashes = ((hashes[:-step] >> 15) ^ hashes[:-step]) * np.uint32(
            0x85EBCA6B
        ) + hashes[step:]
        window_size += step
    return hashes
