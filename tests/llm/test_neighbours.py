import math

import numpy as np
import pytest
from cohortcast.llm.neighbours import (
    build_index,
    exact_neighbours,
    recall,
    search_index,
)
from cohortcast.llm.small_world import NO_NODE, GraphSettings, SmallWorldGraph
from tests.llm.support import sort_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def generate_unit_vectors(kind, rng, n_vectors=3000, dim=32):
    noise = rng.normal(size=(n_vectors, dim))
    if kind == "uneven lengths":
        return noise * rng.lognormal(sigma=0.7, size=(n_vectors, 1))
    if kind == "clusters":
        return (
            rng.normal(size=(15, dim))[rng.integers(15, size=n_vectors)] + 0.1 * noise
        )
    if kind == "one tight crowd":
        noise = np.where(
            rng.random((n_vectors, 1)) < 1 / 3, noise[0] + 1e-4 * noise, noise
        )
    return noise / np.linalg.norm(noise, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "kind", ["sphere", "uneven lengths", "clusters", "one tight crowd"]
)
def test_single_graph_has_high_recall(kind):
    vectors = generate_unit_vectors(kind, np.random.default_rng(0))
    settings = GraphSettings()
    graph = SmallWorldGraph.build(vectors[200:], settings)
    approximate = graph.search(vectors[:200], 20, settings.search_beam)
    exact = np.argsort(-vectors[:200] @ vectors[200:].T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(approximate, exact)
            ]
        )
        / 20
        > 0.95
    )
    assert len(graph.layers) > 1
    for layer in graph.layers:
        for node, links in enumerate(layer.tolist()):
            links = [link for link in links if link != NO_NODE]
            assert (
                node not in links
                and len(set(links)) == len(links)
                and max(links) < len(layer)
            )


def test_sharded_index_has_high_recall(spark):
    vectors = generate_unit_vectors("sphere", np.random.default_rng(1), 2500).astype(
        np.float32
    )
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries = embeddings.where("vec_id % 20 = 0")
    index = build_index(embeddings)
    exact_df = exact_neighbours(embeddings, queries, 20)
    scores = vectors.astype(float) @ vectors[40].astype(float)
    nearest = exact_df.where("query_id = 40").sort("rank").collect()
    assert [row.vec_id for row in nearest] == list(np.argsort(-scores)[1:21])
    assert (
        index.count() > 1 and index.selectExpr("sum(size(members))").first()[0] == 2500
    )
    assert recall(search_index(index, queries, 20), exact_df) > 0.97


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (7, [3.0, 0.0]),
        (8, [-1.0, 0.0]),
        (20, [1.0] * 3),
    ]
    valid_rows += [(i, [1.0, 5.0]) for i in range(141, 101, -2)] + [(9, [2.0] * 3)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = (
        valid_rows
        + [(None, [9.0, 9.0])]
        + [(40 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    )
    embeddings = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS width", "3 AS score"
    )
    neighbours_df = search_index(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), 3
    )
    assert collect_sorted_rows(neighbours_df) == sort_rows(
        [(0, 1, 7, 3.0), (0, 2, 103, 1.0), (0, 3, 105, 1.0), (20, 1, 9, 6.0)]
    )


def test_empty_or_single_vector_input_produces_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        embeddings = spark.createDataFrame(rows, SCHEMA)
        assert search_index(build_index(embeddings), embeddings, 5).count() == 0
