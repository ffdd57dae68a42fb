import operator

import numpy as np
import pytest

from cohortcast.models.blocks import FAN_IN, add_up_blocks, pair_work_with_blocks
from cohortcast.models.sparse import SparseSums, segmented_argmax, segmented_suffix_sums
from cohortcast.models.training import best_round, should_stop_early
from cohortcast.session import ship_package


def test_early_stopping_triggers_after_patience_rounds_without_improvement():
    losses = [2.4, 2.3, 2.35, 2.3, 2.2]
    assert [should_stop_early(losses[:n], patience=2) for n in range(1, 5)] == [
        False,
        False,
        False,
        True,
    ]
    assert best_round(losses[:4]) == 2
    assert not should_stop_early(losses[:4], patience=None)
    assert best_round([None] * 3) == 3


@pytest.mark.parametrize("n_blocks", [1, 3, FAN_IN**2 + 1])
@pytest.mark.parametrize("finish", [None, lambda key, total: total])
def test_each_block_is_aggregated_once_per_work_item(spark, n_blocks, finish):
    ship_package(spark)
    pairs = pair_work_with_blocks(
        spark.sparkContext.parallelize(range(1, n_blocks + 1), n_blocks), list("abcde")
    )
    partials = pairs.flatMap(lambda pair: [(key, pair[1]) for key in pair[0]])
    totals = add_up_blocks(partials, n_blocks, operator.add, finish=finish)
    assert totals == dict.fromkeys("abcde", n_blocks * (n_blocks + 1) // 2)


@pytest.mark.parametrize("n_keys", [10, 10**12])
def test_sparse_sums_aggregate_by_key(n_keys):
    left = SparseSums.of(np.array([7, 2, 7]), np.array([1.0, 2.0, 3.0]), n_keys)
    total = left.plus(SparseSums.of(np.array([9, 2]), np.array([5.0, 1.0]), n_keys))
    assert dict(zip(*total)) == {2: 3.0, 7: 4.0, 9: 5.0}


def test_segmented_suffix_sums_and_argmax():
    groups = np.array([4, 4, 4, 6, 9, 9])
    values = np.array([1, 3, 3, 7, 2, 5])
    assert segmented_suffix_sums(groups, values).tolist() == [7, 6, 3, 7, 7, 5]
    assert segmented_argmax(groups, values).tolist() == [1, 3, 5]
    assert (
        segmented_argmax(groups[:0], values[:0]).size
        == segmented_suffix_sums(groups[:0], values[:0]).size
        == 0
    )
