"""Cluster near-duplicate documents using an inverted index on their MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative of each.
2. Index the representatives by each (coordinate, value) of their signatures and apply prefix filtering. With postings
   ordered from rare to frequent, two signatures that reach the match threshold must collide within their prefixes.
   This skips the long posting lists caused by boilerplate and prunes documents with no shared prefix posting.
3. Group the remaining candidates into bounded-size blocks, count collisions and verify edges on the full shingle sets.
   Each block also gets the first document of every posting list it touches, which connects a huge cluster in linear
   work.
4. Where a prefix posting list still spans several components, compare the documents outside its largest component
   against all its other blocks. No posting list is capped, and pairs within a known cluster are never generated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.buffers import rebatch_by_bytes
from cohortcast.llm.components import connected_components, relabel_with_roots
from cohortcast.llm.documents import (
    select_keyed_texts,
    prepare_workers,
    row_hash,
    materialize_result,
    unique_column_name,
)
from cohortcast.llm.minhash import SimilaritySettings, find_group_edges
from cohortcast.workspace import materialize

BATCH_BYTES = 4 << 20
BLOCK_SHINGLES = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document: doc_id, row_hash, n_shingles, component_id (its cluster's smallest id) and kept.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields
    one shingle. A null or wordless text yields none and matches nothing. Long texts are not truncated. Rows that share
    an id count as one document, represented by the lowest `row_hash`; rows with a null id are excluded.
    `block_shingles` bounds per-task memory and does not affect the result.
    """
    prepare_workers(docs.sparkSession)
    keyed_texts = select_keyed_texts(docs).where(F.col("doc_id").isNotNull())

    def build_clusters() -> DataFrame:
        doc_digests, representatives = _deduplicate_shingle_sets(
            materialize(_compute_signatures(keyed_texts, similarity))
        )
        candidates = representatives.select("doc_id", "row_hash", "n_shingles").join(
            _build_prefix_postings(representatives, similarity), "doc_id"
        )
        candidates = materialize(
            _deduplicate_rows(candidates.join(keyed_texts, ["doc_id", "row_hash"]))
        )

        roots = connected_components(
            _verify_candidates(
                candidates,
                _initial_candidate_groups(candidates, block_shingles),
                similarity,
            )
        )
        candidate_groups = _remaining_candidate_groups(
            candidates, roots, block_shingles
        )
        roots = connected_components(
            _verify_candidates(candidates, candidate_groups, similarity), roots
        )

        clusters = relabel_with_roots(
            representatives.select("digest", F.col("doc_id").alias("component_id")),
            "component_id",
            roots,
        )
        return (
            doc_digests.join(clusters, "digest", "left")
            .select(
                "doc_id",
                "row_hash",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
            )
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )

    return materialize_result(docs, build_clusters)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns. Rows with a null id are all kept."""
    kept_col = unique_column_name(docs, "kept")
    row_number_col = unique_column_name(docs, "copy_no")
    doc_id = F.col("doc_id").cast("bigint")
    kept_keys = (
        cluster_near_duplicates(docs, similarity)
        .where("kept")
        .select(F.struct("doc_id", "row_hash").alias(kept_col))
    )
    # The kept row has the lowest hash for its id. Comparing with >= leaves the id as the only join key, so the window
    # can reuse the join's partitioning.
    return (
        docs.where(doc_id.isNotNull())
        .join(
            kept_keys,
            (F.col(kept_col)["doc_id"] == doc_id)
            & (F.col(kept_col)["row_hash"] >= row_hash()),
            "left_semi",
        )
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(doc_id).orderBy(doc_id)),
        )
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .union(docs.where(doc_id.isNull()))
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row per (doc_id, row_hash) and drop the `row_hash` column."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "row_hash").orderBy("doc_id")
    )
    return (
        df.withColumn("copy_no", row_number)
        .where(F.col("copy_no") == 1)
        .drop("copy_no", "row_hash")
    )


def _compute_signatures(
    keyed_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            shingle_sets = similarity.shingle_sets(batch["text"])
            signatures = pa.FixedSizeListArray.from_arrays(
                similarity.signatures(shingle_sets).ravel(), similarity.coordinates
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_hash": batch["row_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": signatures.cast(pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, row_hash long, n_shingles long, digest binary, signature array<long>"
    return keyed_texts.mapInArrow(compute_batch_signatures, schema)


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per document (without signature) and one representative per non-empty shingle set (with it)."""
    by_id = signatures.groupBy("doc_id").agg(
        F.min(F.struct("row_hash", "n_shingles", "digest")).alias("first"),
        F.max("row_hash").alias("last"),
    )
    documents = materialize(by_id.select("doc_id", "first.*", "last"))
    conflicting_ids = documents.where(F.col("row_hash") != F.col("last")).select(
        "doc_id", F.col("row_hash").alias("chosen")
    )
    representatives = (
        signatures.join(materialize(conflicting_ids), "doc_id", "left")
        .where(
            (F.col("row_hash") == F.coalesce("chosen", "row_hash"))
            & (F.col("n_shingles") > 0)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "row_hash", "n_shingles", "signature")).alias(
                "first"
            )
        )
    )
    return documents.drop("last"), materialize(
        representatives.select("digest", "first.*")
    )


def _build_prefix_postings(
    signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the documents that can reach the match threshold, with their `prefix` and `heads`.

    `prefix` holds shared postings only, and `heads` holds the distinct smallest doc ids of those posting lists.
    """
    postings = signatures.select("doc_id", F.explode("signature").alias("posting"))
    posting_stats = postings.groupBy("posting").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("head")
    )
    shared_postings = postings.join(
        materialize(posting_stats.where(F.col("length") > 1)), "posting"
    )
    # A document's unshared postings are its rarest, so they sort first and count towards its prefix length.
    shared_prefix_length = F.size("entries") - (
        similarity.coordinates - similarity.prefix_length
    )
    return (
        shared_postings.groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "posting", "head"))).alias(
                "entries"
            )
        )
        .where(shared_prefix_length > 0)
        .select("doc_id", F.slice("entries", 1, shared_prefix_length).alias("entries"))
        .select(
            "doc_id",
            F.col("entries.posting").alias("prefix"),
            F.array_distinct("entries.head").alias("heads"),
        )
    )


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each row a `block` from its blocking key `home`, salting keys whose size exceeds `block_shingles`."""
    total_size = F.sum(F.col("n_shingles") + F.size("prefix"))
    salt_counts = materialize(
        members.groupBy("home")
        .agg(F.ceil(total_size / block_shingles).alias("parts"))
        .where("parts > 1")
    )
    block = F.xxhash64(
        "home", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    )
    return (
        members.join(salt_counts, "home", "left")
        .withColumn("block", block)
        .drop("home", "parts")
    )


def _initial_candidate_groups(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Block candidates by smallest head, which near-duplicates usually share, and add their heads to each block."""
    blocks = _blocks(
        candidates.withColumn("home", F.array_min("heads")), block_shingles
    )
    block_members = blocks.select(
        "block", F.explode(F.array_append("heads", F.col("doc_id"))).alias("doc_id")
    ).distinct()
    return block_members.select(
        "doc_id", F.col("doc_id").alias("component"), "block", F.lit(0).alias("side")
    )


def _remaining_candidate_groups(
    candidates: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Build groups covering every pair of documents that share a prefix posting but are in different components."""
    members = candidates.select(
        "doc_id", F.col("doc_id").alias("component"), "n_shingles", "prefix"
    )
    members = materialize(relabel_with_roots(members, "component", roots))
    postings = members.select(
        "doc_id", "component", F.explode("prefix").alias("posting")
    )
    cross_component_postings = (
        postings.groupBy("posting", "component")
        .count()
        .groupBy("posting")
        .agg(
            F.count("*").alias("components"),
            F.max_by("component", F.struct("count", "component")).alias("largest"),
        )
        .where(F.col("components") > 1)
    )
    is_minor = F.col("component") != F.col("largest")
    entries = materialize(
        postings.join(materialize(cross_component_postings), "posting").withColumn(
            "minor", is_minor
        )
    )

    # Block a large cluster separately from the minority components it shares postings with, so that it is compared
    # against their few blocks rather than against all of its own.
    blocking_key = F.xxhash64(F.min("largest"), 2 * F.count_if("minor") > F.count("*"))
    unresolved_docs = members.join(
        entries.groupBy("doc_id").agg(blocking_key.alias("home")), "doc_id"
    )
    blocks = _blocks(unresolved_docs, block_shingles).select("doc_id", "block")
    block_entries = materialize(entries.join(blocks, "doc_id"))
    block = F.col("block")
    target_block = F.col("host")
    target_blocks = block_entries.groupBy("posting", block.alias("host")).agg(
        F.bool_or("minor").alias("host_has_minor")
    )
    comparisons = block_entries.where("minor").join(target_blocks, "posting")
    comparisons = comparisons.union(
        block_entries.where(~F.col("minor")).join(
            target_blocks.where("host_has_minor"), "posting"
        )
    )
    block_pair_key = F.xxhash64(
        F.least(block, target_block), F.greatest(block, target_block)
    ).alias("block")
    return comparisons.select(
        "doc_id",
        "component",
        block_pair_key,
        (block > target_block).cast("int").alias("side"),
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, candidate_groups: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def verify_group(group: pa.Table) -> pa.Table:
        return find_group_edges(group, similarity)

    group_members = candidate_groups.join(
        candidates.select("doc_id", "text", "prefix"), "doc_id"
    )
    return group_members.groupBy("block").applyInArrow(verify_group, "a long, b long")
