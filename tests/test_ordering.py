from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_NAMES
from cohortcast.operators.ordering import number_rows, build_ordinal_dictionary
from cohortcast.operators.splits import with_holdout, with_stratified_folds
from cohortcast.sources.tables import create_small_df
from tests.odd_tables import TEXTS
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def labelled(salting_spark):
    sizes = {CLASS_NAMES[0]: 1_003, CLASS_NAMES[5]: 996, CLASS_NAMES[7]: 2}
    classes = [name for name, size in sizes.items() for _ in range(size)]
    rows = [(f"{i:04d}", grp) for i, grp in enumerate(classes)]
    return create_small_df(salting_spark, rows, "device_id string, grp string")


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_group(
    salting_spark,
):
    df = salting_spark.range(3_000).select((F.col("id") * 7_919 % 3_000).alias("value"))
    grouped = df.withColumn("group", (F.col("value") >= 100).cast("int"))
    numbered = number_rows(grouped, [F.desc("value")], "no", "group")
    assert len(numbered.frame.inputFiles()) > 1
    assert numbered.sizes == {0: 100, 1: 2_900}
    assert_rows_equal(
        numbered.frame,
        [(v, int(v >= 100), 2_999 - v if v >= 100 else 99 - v) for v in range(3_000)],
    )


def test_ordinal_dictionary_follows_code_point_order(salting_spark):
    texts = create_small_df(
        salting_spark, [(text,) for text in [*TEXTS, *TEXTS, None]], "text string"
    )
    assert_rows_equal(
        build_ordinal_dictionary(texts, "text", "code"),
        [(text, i) for i, text in enumerate(sorted(set(TEXTS)))],
    )


def test_holdout_is_exact_deterministic_and_independent_of_id_order(labelled):
    def get_holdout_ids(devices, seed):
        return {
            row.device_id
            for row in with_holdout(devices, 75, seed).collect()
            if row.held_out
        }

    holdout_ids = get_holdout_ids(labelled, 1)
    assert len(holdout_ids) == 2_001 - 1_500
    assert holdout_ids == get_holdout_ids(
        labelled.repartition(7).orderBy(F.desc("device_id")), 1
    )
    assert 80 < len(holdout_ids & get_holdout_ids(labelled, 2)) < 170
    assert 200 < sum(device < "1000" for device in holdout_ids) < 300


def test_stratified_folds_assign_class_remainders_to_lowest_folds(labelled):
    counts = Counter(
        (row.grp, row.fold) for row in with_stratified_folds(labelled, 4).collect()
    )
    sizes = [[counts[CLASS_NAMES[i], fold] for fold in range(4)] for i in (0, 5, 7)]
    assert sizes == [[251, 251, 251, 250], [249] * 4, [1, 1, 0, 0]]


def test_rejects_invalid_split_parameters(labelled):
    with pytest.raises(ValueError, match="train_percent"):
        with_holdout(labelled, 101)
    with pytest.raises(ValueError, match="n_folds"):
        with_stratified_folds(labelled, 1)
