import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_NAMES
from cohortcast.operators.selection import compute_anova_scores, select_percentile
from cohortcast.operators.vectors import Vocabulary, with_sparse_vectors
from cohortcast.sources.tables import create_small_df
from tests.support import assert_rows_equal, collect_sorted_rows


def create_tokens_df(spark, columns):
    rows = [
        (str(i), name, int(value))
        for name, values in columns.items()
        for i, value in enumerate(values)
        if value
    ]
    return create_small_df(
        spark, rows, "device_id string, feature string, amount bigint"
    )


def create_labels_df(spark, labels):
    rows = [(str(i), CLASS_NAMES[label], i % 3) for i, label in enumerate(labels)]
    return create_small_df(spark, rows, "device_id string, grp string, fold int")


def f_statistic(values, labels):
    groups = [values[labels == label] for label in set(labels)]
    ms_between = sum(
        len(group) * (group.mean() - values.mean()) ** 2 for group in groups
    ) / (len(groups) - 1)
    return ms_between / (
        sum(((group - group.mean()) ** 2).sum() for group in groups)
        / (len(values) - len(groups))
    )


def test_statuses_of_degenerate_features(spark):
    columns = {
        "plain": [1, 1, 0, 0, 0, 0],
        "everyone": [2] * 6,
        "one class": [0, 0, 0, 3, 3, 3],
        "two levels": [1, 1, 1, 2, 2, 2],
        "unlabelled": [0] * 6 + [1],
    }
    assert_rows_equal(
        compute_anova_scores(
            create_tokens_df(spark, columns),
            create_labels_df(spark, [0, 0, 0, 1, 1, 1]),
        ).drop("fold"),
        [
            ("plain", 2, "scored", 4.0, 4.0),
            ("everyone", 6, "constant", None, -1.0),
            ("one class", 3, "separating", None, 1e18),
            ("two levels", 6, "separating", None, 1e18),
            ("unlabelled", 0, "constant", None, -1.0),
        ],
    )


def test_fold_scores_match_dense_anova_on_training_rows(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(5, size=90)
    columns = {f"f{i}": rng.poisson(0.2 * (i + 1), size=90) for i in range(8)}
    scores = compute_anova_scores(
        create_tokens_df(spark, columns), create_labels_df(spark, labels), range(3)
    )
    train_masks = [np.arange(90) % 3 != fold for fold in range(3)]
    expected = [
        (fold, name, float(f_statistic(values[mask], labels[mask])))
        for fold, mask in enumerate(train_masks)
        for name, values in columns.items()
    ]
    assert_rows_equal(scores.select("fold", "feature", "f_score"), expected)


@pytest.mark.parametrize("percent", [0, 23, 25, 50, 99, 100])
def test_selection_uses_interpolated_percentile_and_breaks_ties_by_feature(
    spark, percent
):
    rng = np.random.default_rng(percent)
    fold_scores = [
        rng.integers(levels, size=41).astype(float) for levels in (1, 3, 12, 10_000)
    ]
    rows = [
        (fold, f"f{i:02d}", score)
        for fold, scores in enumerate(fold_scores)
        for i, score in enumerate(scores)
    ]
    expected = []
    for fold, scores in enumerate(fold_scores):
        threshold = np.percentile(scores, 100 - percent)
        above, tied = np.flatnonzero(scores > threshold), np.flatnonzero(
            scores == threshold
        )
        expected += [
            (fold, f"f{i:02d}")
            for i in [*above, *tied[: max(0, percent * 41 // 100 - len(above))]]
        ]
    selection = select_percentile(
        create_small_df(spark, rows, "fold int, feature string, score double"), percent
    )
    assert_rows_equal(selection.where("selected").select("fold", "feature"), expected)


def test_each_token_has_unique_feature_index(spark):
    tokens = create_tokens_df(spark, {f"f{i:02d}": [1, i % 2] for i in range(40)})
    vectors = collect_sorted_rows(
        with_sparse_vectors(
            tokens.select("device_id").distinct(), tokens, Vocabulary.fit(tokens)
        )
    )
    assert [indices for _, indices, _ in vectors] == [
        list(range(40)),
        list(range(1, 40, 2)),
    ]


def test_missing_required_vector_raises(spark):
    tokens = create_tokens_df(spark, {"f": [1]})
    unmatched_df = spark.range(1).select(F.lit("stranger").alias("device_id"))
    with pytest.raises(SparkRuntimeException, match="stranger"):
        with_sparse_vectors(
            unmatched_df, tokens, Vocabulary.fit(tokens), required=True
        ).collect()
