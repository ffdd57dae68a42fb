"""Exact substring deduplication across the corpus by suffix sorting (based on Lee et al., 2022).

Building a global suffix array would shuffle many times the corpus size. Instead, suffixes are partitioned by their
anchor, which identical windows share, and each partition is sorted independently:

1. Documents are hash-partitioned into chunks once. Each chunk emits its distinct anchors and their counts.
2. A window whose anchor occurs once in the corpus is unique. All others are shuffled, as segments, to their anchor's
   bucket. For hot anchors, each chunk deduplicates locally first, then partitions the rest by a hash of the window.
3. Each bucket is sorted by the deep-shallow method, and every suffix equal to its predecessor is a duplicate.
4. Duplicate positions are shuffled back to their chunks, which remove the corresponding bytes.

Hashes are used only for partitioning. Windows are compared byte by byte, so the result is exact. Shuffled records are
packed into one binary value per (chunk, bucket) pair to avoid the overhead of a Spark row for every few dozen bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.llm.anchors import (
    ANCHOR_BYTES,
    MAX_WINDOW,
    split_anchored_segments,
    hash_windows,
)
from cohortcast.llm.buffers import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_boundaries,
)
from cohortcast.llm.documents import prepare_workers, estimate_text_bytes, select_texts
from cohortcast.llm.suffix_sort import sort_suffixes

SHUFFLE_SCHEMA = pa.schema(
    [("chunk", pa.int64()), ("bucket", pa.int64()), ("records", pa.binary())]
)
SEGMENT_SHUFFLE_SCHEMA = pa.schema([*SHUFFLE_SCHEMA, ("content", pa.binary())])
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

# `start` is a byte offset into the chunk, whose documents are sorted by id.
RUN_DTYPE = np.dtype([("start", "<u4"), ("n_windows", "<u4")])
SEGMENT_DTYPE = np.dtype(
    [("route", "<u4"), ("doc_id", "<i8"), ("start", "<u4"), ("n_windows", "<u2")]
)
# The low bits of a shuffled anchor hold a count or a flag.
COUNT_MASK = np.uint64((1 << 11) - 1)
# Segment bytes per sort batch.
SORT_BYTES = 1 << 19
# Chunk size scales with the corpus within these bounds, so a chunk has about SHUFFLE_ROW_BYTES of text per bucket.
CHUNK_BYTES = (4 << 20, 32 << 20)
SHUFFLE_ROW_BYTES = 16 << 10


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 100,
    chunk_bytes: int | None = None,
    hot_anchor: int = 2000,
) -> DataFrame:
    """Return doc_id, n_bytes, `spans` (maximal removed ranges, in UTF-8 bytes) and the `kept` bytes for each row.

    A byte is removed if it lies in a substring of `window` bytes that also occurs earlier, either in a document with a
    smaller id or in the same document. Matches never cross documents and are evaluated on the original input. `kept`
    may split a character. Null text is treated as empty, and long texts are not truncated. Rows with the same id are
    ordered by text, so a duplicate row counts as a later occurrence. Rows with a null id are excluded from matching.
    `chunk_bytes` and `hot_anchor` (the occurrence threshold for splitting an anchor) do not affect the result.
    """
    if not ANCHOR_BYTES <= window <= MAX_WINDOW or not 1 < hot_anchor <= COUNT_MASK:
        raise ValueError(
            f"window must be {ANCHOR_BYTES} to {MAX_WINDOW} bytes, and hot_anchor 2 to {COUNT_MASK}"
        )
    prepare_workers(docs.sparkSession)
    total_bytes = estimate_text_bytes(docs)
    chunk_bytes = chunk_bytes or int(
        np.clip(math.isqrt(total_bytes * SHUFFLE_ROW_BYTES), *CHUNK_BYTES)
    )
    tasks = _SpanDedupTasks(
        window,
        max(1, math.ceil(total_bytes / chunk_bytes)),
        hot_anchor,
        pile_bytes=2 * chunk_bytes,
    )
    chunk_id = F.pmod(
        F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(tasks.n_parts)
    )
    # All three uses read the same shuffle output.
    chunks = select_texts(docs).withColumn("chunk", chunk_id).groupBy("chunk")

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tasks.sort_bucket(batches):
            yield from table.to_batches()

    shuffle_schema = from_arrow_schema(SHUFFLE_SCHEMA)
    segment_schema = from_arrow_schema(SEGMENT_SHUFFLE_SCHEMA)
    anchor_counts = chunks.applyInArrow(
        lambda group: tasks.tally_anchors(group), shuffle_schema
    )
    shared_anchors = (
        anchor_counts.groupBy("bucket")
        .applyInArrow(lambda group: tasks.find_shared_anchors(group), shuffle_schema)
        .groupBy("chunk")
    )
    segments = chunks.cogroup(shared_anchors).applyInArrow(
        lambda a, b: tasks.send_segments(a, b), segment_schema
    )
    duplicates = segments.groupBy("bucket").applyInArrow(sort_bucket, shuffle_schema)
    return chunks.cogroup(duplicates.groupBy("chunk")).applyInArrow(
        lambda a, b: tasks.cut_out(a, b), RESULT_SCHEMA
    )


class _Chunk:
    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["chunk"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = to_byte_buffer(docs["text"])

    def segments(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = self.offsets[: len(self.offsets) - self.doc_ids.null_count]
        starts, counts, anchors = split_anchored_segments(
            self.data[: offsets[-1]], offsets, window
        )
        return starts, counts, anchors & ~COUNT_MASK

    def records(
        self, starts: np.ndarray, counts: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        doc_ids = self.doc_ids.drop_null().to_numpy()[
            np.searchsorted(self.offsets, starts, "right") - 1
        ]
        return np.rec.fromarrays(
            [hashes >> 32, doc_ids, starts, counts], SEGMENT_DTYPE
        ).view(SEGMENT_DTYPE, np.ndarray)


@dataclass(frozen=True)
class _SpanDedupTasks:
    """Executor-side steps of span deduplication. The number of buckets equals the number of chunks."""

    window: int
    n_parts: int
    hot_anchor: int
    pile_bytes: int

    def tally_anchors(self, docs: pa.Table) -> pa.Table:
        chunk = _Chunk(docs)
        anchors, counts = np.unique(chunk.segments(self.window)[2], return_counts=True)
        anchor_counts = anchors | np.minimum(counts, self.hot_anchor).astype(np.uint64)
        return _pack_records(anchor_counts, chunk.number, self._bucket(anchors))

    def find_shared_anchors(self, shuffle_rows: pa.Table) -> pa.Table:
        """Return each chunk's anchors that occur more than once in the corpus, with the low bit set on hot anchors."""
        anchor_counts, chunk_ids = _unpack_records(shuffle_rows, np.uint64)
        order = np.argsort(anchor_counts)
        anchor_counts = anchor_counts[order]
        chunk_ids = chunk_ids[order]
        anchors = anchor_counts & ~COUNT_MASK
        bounds = find_run_boundaries(anchors)
        totals = np.repeat(
            np.add.reduceat(anchor_counts & COUNT_MASK, bounds[:-1]), np.diff(bounds)
        )
        return _pack_records(
            (anchors | (totals >= self.hot_anchor))[totals > 1],
            chunk_ids[totals > 1],
            0,
        )

    def send_segments(self, docs: pa.Table, shuffle_rows: pa.Table) -> pa.Table:
        """Return the segments to sort. Rows with null content hold duplicates already found within the chunk."""
        chunk = _Chunk(docs)
        shared_anchors = np.sort(_unpack_records(shuffle_rows, np.uint64)[0])
        if not len(shared_anchors):
            return SEGMENT_SHUFFLE_SCHEMA.empty_table()
        starts, counts, anchors = chunk.segments(self.window)
        flags = (
            shared_anchors.take(np.searchsorted(shared_anchors, anchors), mode="clip")
            - anchors
        )
        is_cold, is_hot = flags == 0, flags == 1

        hot_records = chunk.records(starts[is_hot], counts[is_hot], anchors[is_hot])
        local_duplicates = self._repeats(hot_records, chunk.data, starts[is_hot])[1]
        window_starts = concat_ranges(starts[is_hot], counts[is_hot])
        window_starts = window_starts[
            ~_coverage_mask(
                local_duplicates["start"],
                local_duplicates["n_windows"],
                len(chunk.data),
            )[window_starts]
        ]
        hashes = np.concatenate(
            [anchors[is_cold], hash_windows(chunk.data, window_starts, self.window)]
        )
        counts = np.append(counts[is_cold], np.ones_like(window_starts))
        records = chunk.records(
            np.append(starts[is_cold], window_starts), counts, hashes
        )

        segment_rows, compressor = _pack_records(
            records, chunk.number, self._bucket(hashes)
        ), zstandard.ZstdCompressor(level=1)
        bucket_records = (
            np.frombuffer(packed, SEGMENT_DTYPE)
            for packed in segment_rows["records"].to_pylist()
        )
        contents = [
            compressor.compress(
                chunk.data[concat_ranges(part["start"], self._lengths(part))]
            )
            for part in bucket_records
        ]
        segment_rows = segment_rows.append_column(
            "content", pa.array(contents, pa.binary())
        )
        return pa.concat_tables(
            [segment_rows, _pack_records(local_duplicates, chunk.number, chunk.number)],
            promote_options="default",
        )

    def sort_bucket(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield a bucket's duplicate runs. A bucket skewed by a very common window is sorted in batches."""
        records = np.zeros(0, SEGMENT_DTYPE)
        chunk_ids = np.zeros(0, np.int64)
        data = np.zeros(0, np.uint8)
        decompressor = zstandard.ZstdDecompressor()
        for table, is_last in _batch_shuffle_rows(batches, self.pile_bytes):
            yield table.filter(pc.field("content").is_null()).select(
                SHUFFLE_SCHEMA.names
            )
            table = table.drop_null()
            records, chunk_ids = map(
                np.concatenate,
                zip((records, chunk_ids), _unpack_records(table, SEGMENT_DTYPE)),
            )
            data = np.frombuffer(
                b"".join(
                    [data, *map(decompressor.decompress, table["content"].to_pylist())]
                ),
                np.uint8,
            )
            data_offsets = lengths_to_offsets(self._lengths(records))[:-1]
            record_indices, runs = self._repeats(records, data, data_offsets)
            yield _pack_records(runs, chunk_ids[record_indices], 0)
            if not is_last:
                has_first_occurrence = (
                    np.bincount(record_indices, runs["n_windows"], len(records))
                    < records["n_windows"]
                )
                records = records[has_first_occurrence]
                chunk_ids = chunk_ids[has_first_occurrence]
                data = data[
                    concat_ranges(
                        data_offsets[has_first_occurrence], self._lengths(records)
                    )
                ]

    def cut_out(self, docs: pa.Table, shuffle_rows: pa.Table) -> pa.Table:
        chunk = _Chunk(docs)
        runs = _unpack_records(shuffle_rows, RUN_DTYPE)[0]
        offsets = chunk.offsets
        is_removed = _coverage_mask(runs["start"], self._lengths(runs), len(chunk.data))
        bounds = np.union1d(find_run_boundaries(is_removed), offsets)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    chunk.data[~is_removed],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _repeats(
        self, records: np.ndarray, data: np.ndarray, data_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find runs of duplicate windows in the segments at `data_offsets` of `data`. Return (record indices, runs)."""
        order = np.lexsort((records["start"], records["doc_id"], records["route"]))
        route_bounds = find_run_boundaries(records["route"][order])
        route_bytes = np.diff(
            lengths_to_offsets(self._lengths(records)[order])[route_bounds]
        )
        record_indices = [np.zeros(0, np.int64)]
        runs = [np.zeros(0, RUN_DTYPE)]
        for batch in slice_by_size(route_bytes, SORT_BYTES):
            bounds = route_bounds[batch.start : batch.stop + 1]
            batch_indices = order[bounds[0] : bounds[-1]]
            counts = records["n_windows"][batch_indices]
            lengths = self._lengths(records[batch_indices])
            # Segments are laid out in corpus order, so the first of any equal suffixes is the earliest occurrence.
            text = data[concat_ranges(data_offsets[batch_indices], lengths)]
            offsets = lengths_to_offsets(lengths)[:-1]
            bucket_bounds = lengths_to_offsets(counts)[bounds - bounds[0]]
            suffixes, tied = sort_suffixes(
                text, concat_ranges(offsets, counts), bucket_bounds, self.window
            )
            is_duplicate = np.zeros(len(text), bool)
            is_duplicate[suffixes[tied]] = True
            run_bounds = find_run_boundaries(is_duplicate)
            run_starts = run_bounds[:-1][is_duplicate[run_bounds[:-1]]]
            run_lengths = np.diff(run_bounds)[is_duplicate[run_bounds[:-1]]]
            segments = np.searchsorted(offsets, run_starts, "right") - 1
            record_indices.append(batch_indices[segments])
            runs.append(
                np.rec.fromarrays(
                    [
                        records["start"][record_indices[-1]]
                        + run_starts
                        - offsets[segments],
                        run_lengths,
                    ],
                    RUN_DTYPE,
                )
            )
        return np.concatenate(record_indices), np.concatenate(runs)

    def _lengths(self, records: np.ndarray) -> np.ndarray:
        return records["n_windows"].astype(np.int64) + self.window - 1

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes // (COUNT_MASK + 1) % self.n_parts).astype(np.int64)


def _pack_records(
    records: np.ndarray, chunk_ids: np.ndarray | int, bucket_ids: np.ndarray | int
) -> pa.Table:
    """Pack `records` into one row per (chunk, bucket) pair. Either the chunk id or the bucket id must be constant."""
    chunk_ids = np.broadcast_to(chunk_ids, len(records))
    bucket_ids = np.broadcast_to(bucket_ids, len(records))
    order = np.argsort(chunk_ids + bucket_ids)
    bounds = find_run_boundaries((chunk_ids + bucket_ids)[order])
    first_indices = order[bounds[:-1]]
    packed = to_binary_array(records[order].view(np.uint8), bounds * records.itemsize)
    return pa.table(
        [chunk_ids[first_indices], bucket_ids[first_indices], packed],
        schema=SHUFFLE_SCHEMA,
    )


def _unpack_records(
    shuffle_rows: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records packed in `shuffle_rows` and the chunk id of each."""
    data, offsets = to_byte_buffer(shuffle_rows["records"])
    records = data.view(dtype)
    return records, np.repeat(
        shuffle_rows["chunk"].to_numpy(), np.diff(offsets) // records.itemsize
    )


def _batch_shuffle_rows(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup `batches` into tables of about `target_bytes`, yielding (table, is_last) pairs."""

    def iter_tables() -> Iterator[pa.Table | None]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["content"]).fill_null(0).to_numpy(), target_bytes
            ):
                buffer.append(batch[rows])
                buffered_bytes += buffer[-1].nbytes
                if buffered_bytes >= target_bytes:
                    yield pa.Table.from_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)
        yield None

    return (
        (table, next_table is None) for table, next_table in pairwise(iter_tables())
    )


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the given intervals."""
    order = np.argsort(starts)
    starts = starts[order].astype(np.int64)
    running_max_end = np.maximum.accumulate(np.append(0, starts + lengths[order]))
    bounds = np.column_stack(
        [np.maximum(starts, running_max_end[:-1]), running_max_end[1:]]
    ).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )
