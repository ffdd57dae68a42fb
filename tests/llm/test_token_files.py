import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from cohortcast.llm.range_coder import decode_ids, encode_ids
from cohortcast.llm.token_files import (
    TOKENIZED_SCHEMA,
    CorruptBlockError,
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
)


def measure_bits_per_id(ids, vocab_size):
    """Assert that `ids` round-trip through the range coder and return the encoded bits per id."""
    words, lane_words = encode_ids(ids, vocab_size)
    assert np.array_equal(decode_ids(words, lane_words, len(ids), vocab_size), ids)
    return 32 * len(words) / len(ids)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 4000),
    st.sampled_from([1, 2, 300, 70_000]),
    st.sampled_from([1.05, 1.5, 6.0]),
)
def test_range_coder_round_trips_token_ids(length, vocab_size, skew):
    measure_bits_per_id(
        vocab_size - 1 - np.random.default_rng(length).zipf(skew, length) % vocab_size,
        vocab_size,
    )


def test_compression_uses_every_context_order():
    rng, length = np.random.default_rng(0), 300_000
    noise = rng.integers(16, size=length)
    assert measure_bits_per_id(noise * 1000, 50_000) == pytest.approx(4, abs=0.25)
    assert measure_bits_per_id(np.cumsum(noise % 2) % 16, 50_000) == pytest.approx(
        1, abs=0.25
    )
    # Each id is determined by the previous two and one random bit; the previous id alone is not predictive.
    assert measure_bits_per_id(np.cumsum(np.cumsum(noise == 0)) % 16, 50_000) < 0.8
    assert measure_bits_per_id(np.zeros(length, int), 50_000) < 0.2


def test_detects_block_corruption_and_truncation_at_any_offset():
    block = pa.record_batch(
        [[5, None], [np.arange(40, dtype="<u4").tobytes(), bytes(4)]],
        schema=TOKENIZED_SCHEMA,
    )
    payload = encode_block(block)
    assert decode_block(payload) == block
    for pos in range(len(payload)):
        with pytest.raises(CorruptBlockError):
            decode_block(payload[:pos] + bytes([payload[pos] ^ 1]) + payload[pos + 1 :])
        with pytest.raises(CorruptBlockError):
            decode_block(payload[:pos])


def test_writes_every_document_in_id_order(spark, tmp_path, plain_ids):
    rows = make_edge_case_rows() + [(i * 37 % 101 + 10, prose(i)) for i in range(60)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        with_conflicting_columns(create_documents_df(session, rows)),
        str(tmp_path),
        block_tokens=1000,
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], plain_ids(row[1]) + [2]) for row in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows[:-1]]
    ).tolist()
    blocks = spark.read.parquet(f"{tmp_path}/blocks")
    assert blocks.count() > blocks.select("part").distinct().count() > 1


def test_empty_input_writes_empty_files_and_overwrite_fails(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException):
        write_token_files(create_documents_df(spark, [(1, "text")]), str(tmp_path))
