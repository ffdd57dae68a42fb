import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    pack_online,
)
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def make_document(doc_index, length):
    return Piece(doc_index, 0, length, np.arange(length, dtype="<u4").tobytes())


def test_every_placement_minimises_the_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(12)

    def compute_placement_cost(level, length):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:12] ** 2).sum()

    for i in range(1500):
        length = rng.choice([1, 2, 3, 5, 7, 8, 9, 12])
        min_cost = min(
            compute_placement_cost(level, length)
            for level in range(13 - length)
            if not level or packer.counts[level]
        )
        packer.place(make_document(i, length))
        assert (packer.counts**2).sum() == min_cost


def test_few_sequences_stay_open_when_perfect_packing_exists():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(100)
    for i in range(20_000):
        packer.place(make_document(i, rng.randint(1, 60)))
    assert packer.counts.sum() < 60


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 20))
def test_packs_each_token_once_and_fills_all_but_last_sequence(lengths, capacity):
    sequences = list(
        pack_online(
            (make_document(i, length) for i, length in enumerate(lengths)), capacity
        )
    )
    n_full, remainder = divmod(sum(lengths), capacity)
    assert [sum(piece.length for piece in sequence) for sequence in sequences] == [
        capacity
    ] * n_full + [remainder] * (remainder > 0)
    pieces = sorted(piece for sequence in sequences for piece in sequence)
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        make_document(0, length).ids for length in lengths
    )


def test_preserves_token_ids_regardless_of_partitioning(spark, plain_ids):
    texts = {i: prose(i, i * 7 % 150) for i in range(80)} | {80: None, 81: ""}
    docs = create_documents_df(spark, list(texts.items()))
    packed_df = pack_documents(docs, capacity=128, stream_bytes=10_000)
    pieces = packed_df.toPandas()
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(group.ids), "<u4").tolist() == plain_ids(
            texts.pop(doc_id)
        ) + [1]
        assert (group.start == group.length.cumsum() - group.length).all() and (
            group.doc_tokens == group.length.sum()
        ).all()
    assert not texts
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (
            group.offset == group.length.cumsum() - group.length
        ).all() and group.length.sum() <= 128
    assert pieces.sequence_id.nunique() <= pieces.length.sum() // 128 + 4
    assert collect_sorted_rows(
        pack_documents(docs.repartition(5), capacity=128, stream_bytes=10_000)
    ) == collect_sorted_rows(packed_df)


def test_packs_all_edge_case_rows(spark, plain_ids):
    pieces = pack_documents(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    expected = [
        token for row in make_edge_case_rows() for token in plain_ids(row[1]) + [1]
    ]
    assert sorted(
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    ) == sorted(expected)
    assert {piece.doc_id for piece in pieces} == {
        row[0] for row in make_edge_case_rows()
    }
    assert pack_documents(create_documents_df(spark, [])).count() == 0
