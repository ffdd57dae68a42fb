"""Connected components of an edge list, computed with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.workspace import materialize


def connected_components(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Return (node, root) for each non-root node of `edges` (a, b), where `root` is the smallest node in its component.

    `initial_roots` is a previous result to update incrementally. Each iteration hooks every node to its smallest
    neighbour, flattens the trees by pointer jumping and contracts them, so the number of iterations is logarithmic in
    the component size. Only materialized tables are joined, which lets adaptive query execution split the skewed
    partitions of a very large component.
    """
    roots = initial_roots
    edges = _contract_edges(edges, initial_roots)
    while not edges.isEmpty():
        new_roots = _compress_paths(
            materialize(
                edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
            )
        )
        roots = (
            new_roots
            if roots is None
            else materialize(
                relabel_with_roots(roots, "root", new_roots).unionByName(new_roots)
            )
        )
        edges = _contract_edges(edges, new_roots)
    return edges.toDF("node", "root") if roots is None else roots


def relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    lookup_df = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("_root", column))
        .select(*df.columns)
    )


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Return the deduplicated edges between different roots, directed from the larger root to the smaller."""
    if roots is not None:
        edges = relabel_with_roots(relabel_with_roots(edges, "a", roots), "b", roots)
    directed_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize(directed_edges.where(F.col("a") != F.col("b")).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = materialize(
            relabel_with_roots(
                parents.withColumn("parent", F.col("root")), "root", parents
            )
        )
        if grandparents.where(F.col("root") != F.col("parent")).isEmpty():
            return parents
        parents = grandparents.drop("parent")
