"""Approximate nearest neighbour search by inner product, merging results from one small-world graph per shard.

Embedding tables have the columns `vec_id` and `embedding`. A row is excluded if its id is null, or if its vector is
null, empty, all zeros or contains a null or non-finite component. Only vectors of the same dimension are compared.
Duplicate ids count once, with their best score. Ties go to the smaller id, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.llm.buffers import lengths_to_offsets, concat_ranges, mix64
from cohortcast.llm.documents import prepare_workers
from cohortcast.llm.small_world import NO_NODE, GraphSettings, SmallWorldGraph
from cohortcast.workspace import materialize

# Identical vectors share one node. Its ids are the slice of `members` between consecutive `member_offsets`.
SHARD_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("width", pa.int32())]
    + [
        (name, pa.list_(pa.int64()))
        for name in ("members", "member_offsets", "layer_sizes")
    ]
    + [("vectors", pa.list_(pa.float64())), ("neighbours", pa.list_(pa.int32()))]
)
HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Target number of vector components per shard and per query block. Small tables are also sharded, to build in parallel.
SHARD_CELLS = 1 << 20
QUERY_CELLS = 1 << 19
MIN_SHARDS, MIN_SHARD_ROWS = 8, 500


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_cells: int = SHARD_CELLS,
) -> DataFrame:
    """Index all valid embeddings. Return one row per shard with its graph as flat arrays; the result can be saved."""
    prepare_workers(embeddings.sparkSession)

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors, first_indices, nodes = np.unique(
            _to_matrix(rows), axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(
            mix64(ids[first_indices].view(np.uint64)), kind="stable"
        )
        nodes, ids = np.unique(np.stack([np.argsort(permutation)[nodes], ids]), axis=1)
        graph = SmallWorldGraph.build(vectors[permutation], settings)
        arrays = (
            ids,
            lengths_to_offsets(np.bincount(nodes)),
            graph.layer_sizes,
            graph.vectors.ravel(),
            graph.neighbours,
        )
        return pa.table(
            [rows["shard"][:1], rows["width"][:1], *([array] for array in arrays)],
            schema=SHARD_SCHEMA,
        )

    shards = _shard_embeddings(embeddings, shard_cells).groupBy("shard", "width")
    return materialize(
        shards.applyInArrow(build_shard, from_arrow_schema(SHARD_SCHEMA))
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` neighbours, excluding its own id.

    Every query block is searched against every shard. Scores are exact dot products in double precision.
    """

    def search_shard(
        shard: pa.Table, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        members, offsets, layer_sizes, flat_vectors, neighbours = (
            shard[name][0].values.to_numpy() for name in SHARD_SCHEMA.names[2:]
        )
        graph = SmallWorldGraph(
            flat_vectors.reshape(-1, query_vectors.shape[1]),
            layer_sizes.tolist(),
            neighbours,
        )
        nodes = graph.search(query_vectors, k + 1, settings.search_beam)
        counts = np.where(
            nodes == NO_NODE, 0, np.minimum(np.diff(offsets)[nodes], k + 1)
        )
        scores = _exact_dot_products(query_vectors, graph.vectors, nodes)
        query_indices = np.repeat(np.arange(len(query_vectors)), counts.sum(axis=1))
        return (
            query_indices,
            members[concat_ranges(offsets[nodes].ravel(), counts.ravel())],
            np.repeat(scores, counts.ravel()),
        )

    return _search_shards_top_k(index, queries, k, search_shard)


def exact_neighbours(embeddings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the ground truth for `search_index` by brute force, scoring each query block against every shard."""
    prepare_workers(embeddings.sparkSession)

    def scan_shard(
        shard: pa.Table, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shard = shard.sort_by("vec_id")
        candidates = _to_matrix(shard)
        query_chunks = np.array_split(query_vectors, math.ceil(len(query_vectors) / 64))
        top_indices = np.vstack(
            [
                np.argsort(-chunk @ candidates.T, axis=1, kind="stable")[:, : k + 1]
                for chunk in query_chunks
            ]
        )
        query_indices = np.repeat(np.arange(len(query_vectors)), top_indices.shape[1])
        return (
            query_indices,
            shard["vec_id"].to_numpy()[top_indices].ravel(),
            _exact_dot_products(query_vectors, candidates, top_indices).ravel(),
        )

    return _search_shards_top_k(
        materialize(_shard_embeddings(embeddings, SHARD_CELLS).distinct()),
        queries,
        k,
        scan_shard,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("met")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("met", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("bigint"), vector, F.size(vector).alias("width")
    )


def _count_rows_and_cells(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.agg(F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first()
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_partitions)).cast("int")


def _shard_embeddings(embeddings: DataFrame, shard_cells: int) -> DataFrame:
    """Shard valid embeddings by hash, one task per shard, so that clusters and duplicate vectors do not cause skew."""
    vectors = _filter_valid_embeddings(embeddings)
    n_rows, n_cells = _count_rows_and_cells(vectors)
    n_shards = max(
        math.ceil(n_cells / shard_cells), min(MIN_SHARDS, n_rows // MIN_SHARD_ROWS), 1
    )
    return vectors.withColumn("shard", _hash_partition_id(n_shards)).repartitionById(
        n_shards, "shard"
    )


def _search_shards_top_k(
    shards: DataFrame, queries: DataFrame, k: int, search_fn: Callable
) -> DataFrame:
    """Run `search_fn` on every (shard, query block) pair and merge the results into the top `k` per query.

    `search_fn` returns arrays of (query row indices, vector ids, scores).
    """

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return HIT_SCHEMA.empty_table()
        query_indices, ids, scores = search_fn(shard, _to_matrix(block))
        query_ids = block["vec_id"].to_numpy()[query_indices]
        return pa.table([query_ids, ids, scores], schema=HIT_SCHEMA).filter(
            query_ids != ids
        )

    def explode_range(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    queries = _filter_valid_embeddings(queries)
    n_blocks = max(1, math.ceil(_count_rows_and_cells(queries)[1] / QUERY_CELLS))
    n_shards = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    group_keys = ["shard", "width", "block"]
    shard_side = shards.select("*", explode_range("block", n_blocks))
    query_side = queries.withColumn("block", _hash_partition_id(n_blocks)).select(
        "*", explode_range("shard", n_shards)
    )
    shard_side, query_side = (
        side.repartition(2 * n_shards, *group_keys).groupBy(*group_keys)
        for side in (shard_side, query_side)
    )
    hits = shard_side.cogroup(query_side).applyInArrow(
        search_block, from_arrow_schema(HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    best_scores = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )


def _exact_dot_products(
    queries: np.ndarray, vectors: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Compute dot products, summing in component order so that identical vectors tie exactly across shards."""
    products = np.zeros(indices.shape)
    for query_components, vector_components in zip(queries.T, vectors.T):
        products += query_components[:, None] * vector_components[indices]
    return products
