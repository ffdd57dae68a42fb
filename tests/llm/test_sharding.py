import re
from collections import Counter

import numpy as np
import pytest

from cohortcast.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    collect_sorted_rows,
    with_conflicting_columns,
)


def test_shards_have_exact_sizes_contiguous_slots_and_random_order(spark):
    input_df = spark.range(0, 5003, numPartitions=7).where(
        "id not between 700 and 1499"
    )
    sharded_df = shuffle_into_shards(input_df, 16)
    assignments = sharded_df.toPandas()
    assert sorted(assignments.id) == [row.id for row in input_df.collect()]
    assert assignments.groupby("shard").size().tolist() == [263] * 11 + [262] * 5
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    assert (
        abs(assignments.id.corr(assignments.slot)) < 0.06
        and abs(assignments.id.corr(assignments.shard)) < 0.06
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        sharded_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        collect_sorted_rows(shuffle_into_shards(input_df, 16))
        == collect_sorted_rows(sharded_df)
        != collect_sorted_rows(shuffle_into_shards(input_df, 16, seed=1))
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    sharded_df = shuffle_into_shards(
        docs.selectExpr("*", "'old' AS shard", "'old' AS slot"), 16
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    assert sorted(collect_sorted_rows(sharded_df, "shard", "slot")) == [
        (shard, 0) for shard in range(docs.count())
    ]


def test_empty_input_produces_empty_output(spark):
    assert shuffle_into_shards(create_documents_df(spark, []), 4).count() == 0


def test_communication_matrix_matches_random_permutation_distribution():
    rng = np.random.default_rng(0)
    source_sizes = np.array([3, 0, 2, 1])
    shard_sizes = np.array([4, 2])
    sampled_counts = Counter(
        sample_communication_matrix(source_sizes, shard_sizes, rng).tobytes()
        for _ in range(4000)
    )
    cell_indices = (
        2 * np.repeat(range(4), source_sizes)
        + rng.permutation(np.repeat(range(2), shard_sizes))
        for _ in range(4000)
    )
    expected_counts = Counter(
        np.bincount(indices, minlength=8).tobytes() for indices in cell_indices
    )
    assert sampled_counts.keys() == expected_counts.keys()
    assert all(
        abs(sampled_counts[matrix] - count) < 6 * count**0.5
        for matrix, count in expected_counts.items()
    )


def test_sampling_is_exact_for_populations_of_billions():
    rng = np.random.default_rng(0)
    shard_sizes = np.full(4, 5 * 10**9)
    matrix = sample_communication_matrix(
        np.array([10**10, 7, 10**10 - 7]), shard_sizes, rng
    )
    assert matrix.sum(axis=0).tolist() == shard_sizes.tolist() and matrix.sum(
        axis=1
    ).tolist() == [10**10, 7, 10**10 - 7]
    samples = np.array(
        [sample_hypergeometric(10**10, 3 * 10**10, 1600, rng) for _ in range(2000)]
    )
    assert samples.mean() == pytest.approx(
        400, abs=2
    ) and samples.var() == pytest.approx(300, rel=0.15)
