"""Pack documents into training windows using sum-of-squares online bin packing (Csirik et al., 2006).

The packer tracks the number of open windows at each fill level. Each incoming document is assigned to the level, or
to a new window, that minimizes the sum of squared counts. This keeps a few windows open at many levels, so that most
later documents fill one exactly.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.llm.buffers import rebatch_by_bytes
from cohortcast.llm.documents import row_hash, estimate_text_bytes, select_texts
from cohortcast.llm.tokenizing import (
    BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)

PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)
ID_BYTES = 4
SEQUENCE_BITS = 32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 1,
    tokenizer_file: str | None = None,
    stream_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids (little-endian uint32).

    A single shuffle hash-partitions documents into streams of about `stream_bytes` of text, which are packed
    independently. The result depends only on the data. A sequence id is the stream index times 2^32 plus a counter.
    A null or empty text yields only the EOS token, and a long text fills whole windows before its remainder is packed.
    Every row is packed, including those with null or duplicate ids. Empty input produces no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    n_streams = max(1, math.ceil(estimate_text_bytes(docs) / stream_bytes))

    def pack_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_online(
            _tokenize_documents(
                batches, encoder_for(tokenizer_broadcast.value), eos_id
            ),
            capacity,
        )
        rows = _to_piece_rows(windows, TaskContext.get().partitionId() << SEQUENCE_BITS)
        while batch_rows := list(islice(rows, 1024)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=PIECE_SCHEMA)

    return (
        select_texts(docs)
        .repartitionById(n_streams, F.pmod(row_hash(), F.lit(n_streams)).cast("int"))
        .sortWithinPartitions(row_hash(), "doc_id")
        .mapInArrow(pack_stream, from_arrow_schema(PIECE_SCHEMA))
    )


def pack_online(documents: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield each window as soon as it is full. Only the last window may be partially filled."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if window := packer.place(document.part(start, start + capacity)):
                yield window
    yield from packer.drain()


class SumOfSquaresPacker:
    def __init__(self, capacity: int):
        self.capacity = capacity
        # Open windows and their counts, indexed by fill level. Empty and full windows are not tracked.
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.counts = np.zeros(capacity + 1, np.int32)

    def best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares (0 for a new window). Ties go to the fullest."""
        # At a level with n windows, removing one changes the sum by 1 - 2n and adding one changes it by 2n + 1.
        cost_deltas = 2 * (self.counts[length:] - self.counts[:-length])
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[1:][self.counts[1:-length] == 0] = np.iinfo(cost_deltas.dtype).max
        return self.capacity - length - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window. Return that window if it is now full, otherwise None."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self.windows[level].append(window)
        self.counts[level] += 1
        return None

    def drain(self) -> Iterator[list[Piece]]:
        """Flush open windows at the end of the stream without padding, splitting the emptiest to fill the fullest."""
        open_windows = deque(
            (level, window)
            for level, windows in enumerate(self.windows)
            for window in windows
        )
        pending_pieces: list[Piece] = []
        while open_windows or pending_pieces:
            level, window = open_windows.pop() if open_windows else (0, [])
            while level < self.capacity and (pending_pieces or open_windows):
                pending_pieces = pending_pieces or open_windows.popleft()[1]
                piece = pending_pieces.pop()
                remaining_capacity = self.capacity - level
                window.append(piece.part(0, remaining_capacity))
                level += window[-1].length
                if piece.length > remaining_capacity:
                    pending_pieces.append(piece.part(remaining_capacity, piece.length))
            yield window


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"], eos_id)
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            yield Piece(doc_id, 0, end - start, token_ids[start:end].tobytes())


def _to_piece_rows(
    windows: Iterator[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
            offset += piece.length
