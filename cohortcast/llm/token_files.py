"""Store a corpus as range-coded token ids, in blocks that can be verified and decoded independently.

The output directory holds two Parquet tables, so it works on any file system Spark supports. `blocks` has one row per
block, ordered by doc_id: part, block_no, first_doc_id, last_doc_id, part_start, n_tokens and `payload`. `parts` holds
each partition's global token offset (`first_token`) and is written last. Payload layout (little-endian):

    magic "CCT1" | crc32 of the remaining bytes | document count, alphabet size, crc32 of the token ids (uint32 each)
    per document: id (int64), null flag (uint8), token count (uint32) | words per lane (uint16) | encoded words (uint32)
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.llm.buffers import (
    to_binary_array,
    rebatch_by_bytes,
    to_byte_buffer,
    lengths_to_offsets,
    slice_by_size,
)
from cohortcast.llm.context_model import ID_MASK
from cohortcast.llm.documents import prepare_workers, row_hash, select_texts
from cohortcast.llm.range_coder import decode_ids, encode_ids, lane_shape
from cohortcast.llm.tokenizing import (
    BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from cohortcast.sources.tables import create_small_df

MAGIC = b"CCT1"
SEAL = struct.Struct("<4sI")
HEADER = struct.Struct("<III")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])

BLOCK_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "part",
            "block_no",
            "first_doc_id",
            "last_doc_id",
            "part_start",
            "n_tokens",
        )
    ]
    + [("payload", pa.binary())]
)
PART_SCHEMA = "part long, first_token long"
TOKENIZED_SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])


class CorruptBlockError(ValueError):
    pass


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize all documents, append `eos_id` to each, and write them in doc_id order to the new directory `path`.

    Blocks hold about `block_tokens` tokens. Documents are never split, so a very long one produces a larger block.
    Null or empty text is encoded as just `eos_id`. No rows are dropped: null ids sort first, and duplicate ids are
    ordered by a hash of the text. Empty input produces files with no blocks. Existing files are never overwritten.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for block_no, block in enumerate(
            _blocks(
                batches, encoder_for(tokenizer_broadcast.value), eos_id, block_tokens
            )
        ):
            n_tokens = len(to_byte_buffer(block["ids"])[0]) // 4
            doc_ids = block["doc_id"]
            row = (
                partition_id,
                block_no,
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                start,
                n_tokens,
                encode_block(block),
            )
            yield pa.record_batch([[value] for value in row], schema=BLOCK_SCHEMA)
            start += n_tokens

    sorted_df = select_texts(docs).orderBy("doc_id", row_hash())
    blocks_df = sorted_df.mapInArrow(encode_partition, from_arrow_schema(BLOCK_SCHEMA))
    # Rows are megabytes in size, so the writer must check the row group size after every row.
    write_options = {
        "compression": "none",
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    blocks_df.write.options(**write_options).parquet(f"{path}/blocks")

    part_sizes = sorted(
        _read_blocks(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_offsets = zip(
        (part for part, _ in part_sizes),
        lengths_to_offsets([size for _, size in part_sizes]).tolist(),
    )
    create_small_df(spark, list(part_offsets), PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian uint32).

    The job fails if either of a block's checksums does not match.
    """
    prepare_workers(spark)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, payload in zip(batch["start"].to_pylist(), batch["payload"]):
                block = decode_block(payload.as_py())
                offsets = to_byte_buffer(block["ids"])[1] // 4
                span_columns = {
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], **span_columns, "ids": block["ids"]}
                )

    # `parts` has only one small row per write task, so it is safe to broadcast.
    parts_df = F.broadcast(spark.read.schema(PART_SCHEMA).parquet(f"{path}/parts"))
    blocks_df = _read_blocks(spark, path).join(parts_df, "part")
    blocks_df = blocks_df.select(
        (F.col("first_token") + F.col("part_start")).alias("start"), "payload"
    )
    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_block(block: pa.RecordBatch) -> bytes:
    data, offsets = to_byte_buffer(block["ids"])
    ids, doc_ids = data.view("<u4"), block["doc_id"]
    alphabet_size = int(ids.max()) + 1
    if alphabet_size > ID_MASK:
        raise ValueError(f"token ids must be below {ID_MASK}")
    fields = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.diff(offsets) // 4,
    )
    words, lane_sizes = encode_ids(ids, alphabet_size)
    sections = (
        np.rec.fromarrays(fields, DOCUMENT_DTYPE),
        lane_sizes.astype("<u2"),
        words.astype("<u4"),
    )
    body = HEADER.pack(len(block), alphabet_size, zlib.crc32(data)) + b"".join(
        section.tobytes() for section in sections
    )
    return SEAL.pack(MAGIC, zlib.crc32(body)) + body


def decode_block(payload: bytes) -> pa.RecordBatch:
    body = memoryview(payload)[SEAL.size :]
    if len(body) < HEADER.size or SEAL.unpack_from(payload) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "the stored bytes of a token block do not match their checksum"
        )
    n_docs, alphabet_size, checksum = HEADER.unpack_from(body)
    documents = np.frombuffer(body, DOCUMENT_DTYPE, n_docs, HEADER.size)
    offsets = lengths_to_offsets(documents["n_tokens"])
    n_tokens = int(offsets[-1])
    position = HEADER.size + documents.nbytes
    lane_sizes = np.frombuffer(body, "<u2", lane_shape(n_tokens)[0], position)
    ids = decode_ids(
        np.frombuffer(body, "<u4", offset=position + lane_sizes.nbytes),
        lane_sizes,
        n_tokens,
        alphabet_size,
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "the decoded ids of a token block do not match their checksum"
        )
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["unnamed"].copy())
    return pa.record_batch(
        [doc_ids, to_binary_array(ids, offsets)], schema=TOKENIZED_SCHEMA
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def _blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize the documents and yield them in batches of about `block_tokens` tokens."""
    pending = pa.record_batch([[], []], schema=TOKENIZED_SCHEMA)
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        ids = to_binary_array(*encoder.encode(batch["text"], eos_id))
        pending = pa.concat_batches(
            [pending, pa.record_batch([batch["doc_id"], ids], schema=TOKENIZED_SCHEMA)]
        )
        *full_slices, remainder = slice_by_size(
            np.diff(to_byte_buffer(pending["ids"])[1]), 4 * block_tokens
        )
        yield from (pending[rows] for rows in full_slices)
        pending = pending[remainder]
    if pending.num_rows:
        yield pending
