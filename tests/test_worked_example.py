"""Feature tests on a small synthetic dataset whose expected values can be computed by hand."""

from datetime import datetime

import pytest

from cohortcast.plans.devices import phone_codes
from cohortcast.plans.events import (
    LOCALIZED_EVENTS,
    device_event_lookup,
    localize_events,
)
from cohortcast.plans.features import (
    dense_features,
    token_features,
    token_features_with_hours,
    user_activity_tokens,
)
from cohortcast.plans.ingest import clean_category_names
from cohortcast.plans.matrices import prune_rare_tokens, selected_design_matrix
from cohortcast.sources.tables import Tables
from tests.odd_tables import OFFSETS, POLYGONS
from tests.support import assert_rows_equal, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        phone_brand_device_model=[
            (1, "d1", "Acme", "A 1"),
            (2, "d2", "Zed", "Z9"),
            (3, "d1", "Dup", "D0"),
            (4, "d4", "Acme", "Z9"),
        ],
        gender_age_train=[
            (1, "d1", "M", 30, "M29-31"),
            (2, "d2", "F", 25, "F24-26"),
            (3, "d3", "M", 40, "M39+"),
        ],
        gender_age_test=[("d4",)],
        device_events=[
            (1, 1, "d1", datetime(2021, 5, 1, 0, 10), 0.0, 0.0),
            (2, 2, "d1", datetime(2021, 5, 1, 9), -74.0, 40.0),
            (3, 3, "d1", datetime(2021, 5, 1, 9, 30), 116.0, 40.0),
            (4, 4, "d1", datetime(2021, 5, 1, 23), 0.0, 0.0),
            (5, 5, "d2", datetime(2021, 5, 2, 23, 59, 59), 0.0, 0.0),
            (6, 6, "d9", datetime(2021, 5, 2, 23), 139.0, 35.0),
        ],
        app_events=[
            (1, "a1", True, True),
            (1, "a2", True, True),
            (2, "a1", True, True),
            (2, "a3", True, False),
            (5, "a2", True, True),
            (6, "a4", True, True),
            (99, "a1", True, True),
        ],
        app_labels=[
            ("a1", 10),
            ("a1", 10),
            ("a1", 2),
            ("a2", 10),
            ("a3", 30),
            ("a4", 40),
        ],
        label_categories=[(10, "ab"), (2, None)],
        zone_polygons=POLYGONS,
        zone_offsets=OFFSETS,
    )


def test_events_without_location_fall_back_to_first_zone_not_latest(
    spark, data_dir, tmp_path
):
    localize_events(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        Tables(spark, str(tmp_path))
        .read(LOCALIZED_EVENTS)
        .select("event_id", "timezone", "local_hour"),
        [
            (1, "America/New_York", 12),
            (2, "America/New_York", 21),
            (3, "Asia/Shanghai", 9),
            (4, "America/New_York", 11),
            (5, "None", 23),
            (6, "Asia/Tokyo", 0),
        ],
    )


def test_dense_tables_share_feature_columns_and_overwrite_existing_output(
    spark, data_dir, odd_dir, tmp_path
):
    for source_dir in (odd_dir, data_dir):
        dense_features(spark, source_dir, str(tmp_path))
    train_df, test_df = (
        Tables(spark, str(tmp_path)).read(name)
        for name in ("train_features", "test_features")
    )
    features = ["brand_code", "model_code", "counts", "mean_longitude", "mean_latitude"]
    features += ["hour00", "hour09", "hour23", "cat:10", "cat:2", "cat:40"]
    assert (train_df.columns, test_df.columns) == (
        ["device_id", "class_code", *features],
        ["device_id", *features],
    )
    assert_rows_equal(
        train_df,
        [
            ("d1", 1, 0, 0, 4, 10.5, 20.0, 1, 2, 1, 2, 2, -1),
            ("d2", 0, 1, 1, 1, 0.0, 0.0, 0, 0, 1, 1, -1, -1),
            ("d3", 2, -1, -1, -1, -1.0, -1.0, -1, -1, -1, -1, -1, -1),
        ],
    )
    assert_rows_equal(test_df, [("d4", 0, 1, -1, -1.0, -1.0, -1, -1, -1, -1, -1, -1)])


def test_unused_label_counts_can_be_filled_with_zero(spark, data_dir):
    assert_rows_equal(
        dense_features(spark, data_dir, unused_label=0).select(
            "device_id", "label_counts"
        ),
        [
            ("d1", [2, 2, 0]),
            ("d2", [1, 0, 0]),
            ("d3", [-1, -1, -1]),
            ("d4", [-1, -1, -1]),
        ],
    )


def test_tokens_include_inactive_apps_and_unlisted_devices(spark, data_dir):
    expected = {
        "d1": "phone_brand:Acme|device_model:A 1|app_id:a1|app_id:a2|app_id:a3|label_id:10|label_id:2|label_id:30",
        "d2": "phone_brand:Zed|device_model:Z9|app_id:a2|label_id:10",
        "d3": "phone_brand:nan|device_model:nan",
        "d4": "phone_brand:Acme|device_model:Z9",
        "d9": "app_id:a4|label_id:40",
    }
    expected_rows = [
        (device_id, feature)
        for device_id, features in expected.items()
        for feature in features.split("|")
    ]
    assert_rows_equal(token_features(spark, data_dir), expected_rows)
    assert_rows_equal(
        prune_rare_tokens(spark, data_dir, min_devices=1).select(
            "device_id", "feature"
        ),
        expected_rows,
    )


def test_token_families_are_configurable(spark, data_dir):
    tokens_df = token_features_with_hours(spark, data_dir, ["label_id", "local_hour"])
    assert_rows_equal(
        tokens_df.where("device_id = 'd9'"),
        [("d9", "label_id:40", 1), ("d9", "local_hour:0", 1)],
    )
    with pytest.raises(ValueError, match="families"):
        token_features_with_hours(spark, data_dir, ["colour"])


def test_activity_tokens_support_arbitrary_event_tables(spark, data_dir):
    tokens_df = user_activity_tokens(
        spark, data_dir, "device_events", "device_id", "ts", ["latitude"]
    )
    expected = [
        ("hour:0", 1),
        ("hour:9", 2),
        ("hour:23", 1),
        ("latitude:0.0", 1),
        ("latitude:40.0", 1),
    ]
    assert_rows_equal(tokens_df.where("device_id = 'd1'").drop("device_id"), expected)


def test_phone_codes_writes_brand_and_model_lookup_tables(spark, data_dir, tmp_path):
    phone_codes(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        Tables(spark, str(tmp_path)).read("brand_codes"), [("Acme", 0), ("Zed", 1)]
    )
    assert_rows_equal(
        Tables(spark, str(tmp_path)).read("model_codes"), [("A 1", 0), ("Z9", 1)]
    )


def test_device_lookup_uses_predicate_pushdown(spark, data_dir):
    events_df = device_event_lookup(spark, data_dir, "d2")
    assert_rows_equal(
        events_df.select("event_id", "event_hour", "hour_name"), [(5, 23, "hour23")]
    )
    assert (
        "EqualTo(device_id,d2)"
        in events_df._jdf.queryExecution().executedPlan().toString()
    )


def test_replacements_apply_in_the_given_order(spark, data_dir):
    cleaned_df = clean_category_names(spark, data_dir, [("a", "b"), ("bb", "c")])
    assert_rows_equal(cleaned_df, [(10, "ab", "c", True), (2, None, None, False)])


def test_dense_vectors_match_sparse_indices(spark, odd_dir):
    matrix_df = selected_design_matrix(spark, odd_dir, dense=True).select(
        "n_features", "feature_indices", "features"
    )
    rows = collect_sorted_rows(matrix_df)
    assert {bool(indices) for _, indices, _ in rows} == {True, False}
    assert all(
        dense == [float(i in indices) for i in range(size)]
        for size, indices, dense in rows
    )
