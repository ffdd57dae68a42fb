import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from cohortcast.llm.components import connected_components
from cohortcast.llm.minhash import SimilaritySettings
from cohortcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    replace_random_words,
)


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_overlapping_corpus():
    words = [f"w{i}" for i in range(600)]
    texts = [replace_random_words(prose(1, 150), 0.025, i) for i in range(120)]
    texts += [" ".join(words[pos : pos + 104]) for pos in range(0, 400, 10)]
    # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 29 of 39 falls just below it.
    texts += [
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in zip("aabb", (44, 34, 43, 33))
    ]
    texts += [f"{prose(2, 30)} {prose(i, i % 25)}" for i in range(100, 160)]
    texts += [prose(3)] * 30 + [prose(3).upper()]
    texts += ["Two words", "two\t\x0bWORDS ", "É", "é", "a\xa0b", "a b", "", " ", None]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_shingles", [1 << 18, 700])
def test_clusters_match_brute_force(spark, block_shingles):
    rows = make_overlapping_corpus()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), block_shingles=block_shingles
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(rows)


def test_minhash_signatures_estimate_jaccard_similarity():
    similarity, matches = SimilaritySettings(), []
    for seed in range(200):
        texts = [" ".join(f"{seed}w{i}" for i in range(size)) for size in (84, 64)]
        first, second = similarity.signatures(similarity.shingle_sets(pa.array(texts)))
        matches.append((first == second).sum())
    assert sum(matches) / 200 / similarity.coordinates == pytest.approx(0.75, abs=0.015)
    assert min(matches) >= similarity.min_matches


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (9, replace_random_words(prose(7, 120_000), 0.001, 0)),
        (10, prose(4)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [1, 2, 3, 4, 5, 9, -(2**63), None, None]
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(200), 200)
    paths = nodes[:150], nodes[150:]
    edges = spark.createDataFrame(
        [pair for path in paths for pair in zip(path, path[1:])], "a long, b long"
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert collect_sorted_rows(connected_components(edges)) == sort_rows(expected)
