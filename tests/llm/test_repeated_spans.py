import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm import repeated_spans
from cohortcast.llm.repeated_spans import remove_repeated_spans
from cohortcast.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    replace_random_words,
)

PASSAGE = prose(1, 60)
BOILERPLATE_LINE = "a licence line that very many documents have in common"
ROWS = [
    *(
        (100 + i, f"{prose(i + 10, i)} {PASSAGE} {prose(i + 90, 20)}")
        for i in range(12)
    ),
    *((200 + i, replace_random_words(prose(2, 200), 0.02, i)) for i in range(12)),
    *(
        (300 + i, f"{prose(i % 5, 9)} {BOILERPLATE_LINE} {prose(i % 7, 9)}")
        for i in range(40)
    ),
    (400, "a" * 101),
    (401, "a" * 100),
    (402, "a" * 99),
    (403, "héllo " * 9000),
    (404, prose(3, 30)[:60]),
    (405, prose(3, 30)[60:]),
    (406, prose(3, 30)),
    (None, PASSAGE),
]


def brute_force_repeated_spans(rows, window=100):
    seen, results = set(), []
    for doc_id, data in sorted(
        ((row[0], (row[1] or "").encode()) for row in rows),
        key=lambda r: (r[0] or 0, r[1]),
    ):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1 if doc_id is not None else 0):
            if data[pos : pos + window] in seen:
                duplicate_mask[pos : pos + window] = b"\1" * window
            seen.add(data[pos : pos + window])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return sort_rows(results)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"a" * 23, b"abcdefghijklmnopqrs"])
    ),
    st.integers(17, 60),
)
def test_sorts_suffixes_up_to_given_depth(fragments, depth):
    data = b"".join(fragments) + b"a" * depth
    n_suffixes = len(data) - depth + 1
    order, tied = sort_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(n_suffixes),
        np.array([0, n_suffixes]),
        depth,
    )
    assert order.tolist() == sorted(
        range(n_suffixes), key=lambda pos: data[pos : pos + depth]
    )
    prefixes = [data[pos : pos + depth] for pos in order]
    assert tied.tolist() == [
        i > 0 and prefixes[i - 1] == prefixes[i] for i in range(n_suffixes)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 100_000, "hot_anchor": 4}, {"window": 40, "hot_anchor": 2}],
)
def test_span_removal_matches_brute_force(spark, options):
    rows = ROWS + make_edge_case_rows()
    result = remove_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, rows)), **options
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    )
    assert actual == brute_force_repeated_spans(rows, options.get("window", 100))


def test_sorting_bucket_in_batches_finds_all_duplicates():
    tasks = repeated_spans._SpanDedupTasks(
        window=100, n_parts=1, hot_anchor=2000, pile_bytes=3000
    )
    rows = ROWS[23::-1]
    chunks = [
        pa.table({"doc_id": [row[0]], "text": [row[1]], "chunk": [i]})
        for i, row in enumerate(rows)
    ]

    def apply_cogrouped(task, table):
        return pa.concat_tables(
            task(chunk, table.filter(table["chunk"].to_numpy() == i))
            for i, chunk in enumerate(chunks)
        )

    shared_anchors = tasks.find_shared_anchors(
        pa.concat_tables(map(tasks.tally_anchors, chunks))
    )
    batches = list(
        tasks.sort_bucket(
            iter(apply_cogrouped(tasks.send_segments, shared_anchors).to_batches())
        )
    )
    deduplicated = apply_cogrouped(tasks.cut_out, pa.concat_tables(batches))[
        "kept"
    ].to_pylist()
    assert len(batches) > 6 and deduplicated[::-1] == [
        row[3] for row in brute_force_repeated_spans(rows)
    ]


def test_empty_input_produces_empty_output(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).count() == 0
