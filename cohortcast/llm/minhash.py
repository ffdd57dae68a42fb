"""Shingling, MinHash signatures, and an inverted-index similarity join over a bounded group of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.buffers import (
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    mix64,
    hash_words,
)

# Number of shingles hashed per batch, which bounds memory use regardless of text length.
SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria: sets of `words`-word shingles must have a Jaccard similarity of at least `percent`.

    Signatures have `coordinates` values each. The number that must match is chosen so that a pair exactly at the
    similarity threshold has a false negative rate of at most `miss_rate`. The rate is far lower for more similar pairs.
    """

    words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5

    @cached_property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @property
    def prefix_length(self) -> int:
        """Prefix filter length. Under any global order, signatures with enough matches share a posting in the prefix."""
        return self.coordinates - self.min_matches + 1

    @cached_property
    def multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | np.uint64(1)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A non-empty text under `words` words has one."""
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        # Pad each text so that shingles never span two texts and a short text still forms one full shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], self.words - 1), 0)
        starts = offsets[:-1] + np.arange(len(texts)) * (self.words - 1)
        shingles = np.zeros(max(len(padded) - self.words + 1, 0), np.uint64)
        for shift in range(self.words):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles += padded[shift : shift + len(shingles)]
        shingles, n_words = mix64(shingles), np.diff(offsets)
        ends = starts + np.maximum(n_words - self.words + 1, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [hashes[find_run_boundaries(hashes)[:-1]] for hashes in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature as postings: the minimum hash per coordinate, tagged with its index."""
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = (
                    self.multipliers[:, None]
                    * shingles[start : start + SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return (
            min_hashes * np.uint64(self.coordinates)
            + np.arange(self.coordinates, dtype=np.uint64)
        ).view(np.int64)


def find_group_edges(group: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return near-duplicate edges (a, b) between the components of a document group (component, side, text, prefix).

    Each side 0 document merges the posting lists of its prefix to find candidates. Its other, longer lists are skipped,
    and their collisions are counted from the candidates' signatures instead. If side 1 is present, only that side is
    indexed. Already connected pairs are skipped, so a cluster of near-duplicates costs about one check per member.
    """
    component_ids, initial_labels = np.unique(
        group["component"].to_numpy(), return_inverse=True
    )
    labels = initial_labels.copy()
    sides = group["side"].to_numpy()
    prefixes = group["prefix"].combine_chunks()
    postings = prefixes.flatten().to_numpy()
    prefix_offsets = lengths_to_offsets(prefixes.value_lengths().to_numpy())
    posting_docs = np.repeat(np.arange(len(group)), np.diff(prefix_offsets))
    index_entries = np.flatnonzero(sides[posting_docs] == sides.max())
    index_entries = index_entries[np.argsort(postings[index_entries])]
    indexed_docs = posting_docs[index_entries]
    list_starts = np.searchsorted(postings[index_entries], postings)
    list_lengths = (
        np.searchsorted(postings[index_entries], postings, "right") - list_starts
    )
    shingle_sets = settings.shingle_sets(group["text"].combine_chunks())
    signatures = settings.signatures(shingle_sets)
    shingle_table = _ShingleSetTable(shingle_sets)

    is_pending = np.ones(len(group), bool)
    for doc_index, (start, end) in enumerate(pairwise(prefix_offsets.tolist())):
        if sides[doc_index]:
            continue
        is_pending[doc_index] = False
        is_eligible = is_pending & (labels != labels[doc_index])
        if not is_eligible.any():
            continue
        has_collision = np.zeros(len(group), bool)
        has_collision[
            indexed_docs[concat_ranges(list_starts[start:end], list_lengths[start:end])]
        ] = True
        candidates = np.flatnonzero(has_collision & is_eligible)
        candidates = candidates[
            (signatures[candidates] == signatures[doc_index]).sum(axis=1)
            >= settings.min_matches
        ]
        if len(candidates):
            labels_to_merge = np.append(
                labels[
                    candidates[
                        shingle_table.similar(doc_index, candidates, settings.percent)
                    ]
                ],
                labels[doc_index],
            )
            label_map = np.arange(len(component_ids))
            label_map[labels_to_merge] = labels_to_merge.min()
            labels = label_map[labels]
    changed_rows = np.flatnonzero(labels != initial_labels)
    return pa.table(
        {
            "a": component_ids[initial_labels[changed_rows]],
            "b": component_ids[labels[changed_rows]],
        }
    )


class _ShingleSetTable:
    """Full shingle sets, dictionary-encoded per group so one set can be compared with many in a single lookup."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        self.sets = np.split(shingle_ids, lengths_to_offsets(self.sizes)[1:-1])
        self.marked = np.zeros(len(unique_shingles), bool)

    def similar(
        self, doc_index: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        self.marked[self.sets[doc_index]] = True
        hits = self.marked.take(
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        )
        self.marked[self.sets[doc_index]] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= min_percent * (
            self.sizes[doc_index] + self.sizes[candidates] - intersection_sizes
        )
