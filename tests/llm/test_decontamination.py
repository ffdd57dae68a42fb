import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm import decontamination
from cohortcast.llm.decontamination import (
    MatchSettings,
    PassageIndex,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (1, prose(101, 40)),
    (2, prose(102, 8)),
    (3, "too short"),
    (4, None),
    (None, prose(103, 30)),
]


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, using full dynamic programming."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force_leaks(texts, items, settings):
    leaks = []
    for item_id, item in ((item_id, normalize_text(item)) for item_id, item in items):
        last_start = max(len(item) - settings.passage_chars, 0)
        passages = [
            item[pos : pos + settings.passage_chars]
            for pos in [*range(0, last_start, settings.stride), last_start]
        ]
        for doc_id, text in enumerate(texts if len(item) >= settings.min_chars else []):
            distances = [
                min_substring_edit_distance(passage, normalize_text(text) + " ")
                for passage in passages
            ]
            if matches := [
                distance
                for distance in distances
                if distance <= settings.budget(len(passages[0]))
            ]:
                leaks.append((doc_id, item_id, len(matches), min(matches)))
    return sorted(leaks)


def corrupt_text(text, n_edits, rng):
    """Apply `n_edits` random character deletions, substitutions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("max_hits", [1 << 20, 40])
def test_passage_index_matches_brute_force_alignment(monkeypatch, max_hits):
    monkeypatch.setattr(decontamination, "MAX_HITS", max_hits)
    rng = random.Random(1)
    items = [(i, prose(i, n_words)) for i, n_words in enumerate([2, 6, 9, 14, 25])] + [
        (9, "the cat " * 10)
    ]
    texts = [
        f"{prose(i + 50, i % 3 * 9)} {corrupt_text(items[i % 6][1], i % 17, rng)} {prose(i + 500, i % 2 * 9)}"
        for i in range(1, 90)
        if i % 6 or i % 17 < 3
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "row_hash": range(len(texts)), "text": texts}
    )
    actual = (
        PassageIndex(items, MatchSettings())
        .leaks(batch)
        .select(["doc_id", "item_id", "n_passages", "min_edits"])
    )
    expected = brute_force_leaks(texts, items, MatchSettings())
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == expected
    assert 20 < len(expected) < len(texts)


def test_passage_split_across_documents_is_not_flagged():
    item = prose(1, 13)
    batch = pa.record_batch(
        {"doc_id": [1, 2], "row_hash": [1, 2], "text": [item[:30], item[30:]]}
    )
    assert PassageIndex([(1, item)], MatchSettings()).leaks(batch).num_rows == 0


def test_flags_and_drops_leaks_with_edge_case_rows(spark):
    contaminated_rows = [
        (20, f"{prose(20, 150_000)} {BENCHMARK_ITEMS[0][1].upper()}"),
        (21, BENCHMARK_ITEMS[1][1].replace(" ", ",\n")),
        (21, BENCHMARK_ITEMS[1][1].replace(" ", ",\n")),
        (None, f"{BENCHMARK_ITEMS[4][1]} too short"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), (22, "too short"), *contaminated_rows]
        )
    )
    benchmark = spark.createDataFrame(
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
    )
    report = collect_sorted_rows(contamination_report(docs, benchmark))
    assert len(report) == docs.count()
    assert [row for row in report if row[1]] == [
        (20, True, 1, 1, 1.0),
        (21, True, 1, 2, 1.0),
        (21, True, 1, 2, 1.0),
        (None, True, 1, None, 1.0),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - len(
        contaminated_rows
    )
    assert collect_sorted_rows(
        find_leaks(docs, benchmark, block_chars=150)
    ) == collect_sorted_rows(find_leaks(docs, benchmark))


def test_empty_inputs_produce_no_leaks(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    assert contamination_report(create_documents_df(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, prose(1))]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_rejects_edit_budget_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError):
        MatchSettings(q=16)
