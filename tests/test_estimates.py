"""Compare sketch-based estimates with exact SQL results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortcast.plans import estimates
from cohortcast.plans.events_sql import DEVICE_HOUR_PIVOT
from cohortcast.plans.features_sql import (
    LABEL_EVENT_COUNTS,
    TOKEN_FEATURES,
    USAGE_TOKENS,
)
from cohortcast.plans.matrices_sql import TOP_TOKENS
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_matrix_shape_is_within_five_percent(spark, data_dir):
    cells_by_family = defaultdict(list)
    for device, feature in collect_sorted_rows(run_sql(TOKEN_FEATURES, data_dir)):
        for family in (feature.partition(":")[0], "all"):
            cells_by_family[family].append((device, feature))
    actual = {
        family: shape
        for family, *shape in estimates.approx_matrix_shape(spark, data_dir).collect()
    }
    assert actual.keys() == cells_by_family.keys()
    for family, pairs in cells_by_family.items():
        assert actual[family] == pytest.approx(
            [*(len(set(axis)) for axis in zip(*pairs)), len(pairs)], rel=0.05
        )


def test_token_reach_is_within_five_percent_for_every_token(spark, data_dir):
    exact = Counter(run_sql(USAGE_TOKENS, data_dir)["feature"].to_pylist())
    assert dict(
        estimates.approx_token_reach(spark, data_dir).collect()
    ) == pytest.approx(dict(exact), rel=0.05)


def test_cut_points_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    activity = run_sql(DEVICE_HOUR_PIVOT, data_dir).select(
        ["counts", "mean_longitude", "mean_latitude"]
    )
    values = defaultdict(
        list,
        {
            name: activity[name].drop_null().to_pylist()
            for name in activity.column_names
        },
    )
    for _, _, feature, n_events in collect_sorted_rows(
        run_sql(LABEL_EVENT_COUNTS, data_dir)
    ):
        values[feature].append(n_events)
    cut_points = estimates.approx_feature_bins(spark, data_dir).collect()
    assert sorted(row[:2] for row in cut_points) == [
        (name, i) for name in sorted(values) for i in range(1, 32)
    ]
    for feature, cut_no, n_values, cut_point in cut_points:
        diffs = np.round(np.array(values[feature]) - cut_point, 9)
        assert n_values == len(diffs) and (diffs == 0).any()
        assert (diffs < 0).mean() - 0.01 <= cut_no / 32 <= (diffs <= 0).mean() + 0.01


def test_selection_threshold_is_within_half_percent_rank_error(spark, data_dir):
    selection = estimates.approx_token_selection(spark, data_dir).toArrow()
    assert_rows_equal(
        selection.select([0, 1]),
        collect_sorted_rows(run_sql(TOP_TOKENS, data_dir).select(["feature", "score"])),
    )
    scores, (threshold,) = selection["score"].to_numpy(), set(
        selection["threshold"].to_pylist()
    )
    assert (
        threshold in scores
        and (scores < threshold).mean() <= 0.775
        and (scores <= threshold).mean() >= 0.765
    )
    assert selection["selected"].to_pylist() == list(scores > threshold)
