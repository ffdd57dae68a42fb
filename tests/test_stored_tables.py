import pytest
from pyspark.sql import functions as F

from cohortcast.operators.merging import HandsetTable, LabelCountTable
from cohortcast.plans.ingest import merge_phone_delivery
from cohortcast.sources.batched_tables import UpsertTable
from cohortcast.sources.tables import create_small_df
from tests.support import assert_rows_equal, frame, collect_sorted_rows

SCHEMA = "key string, value int"


def simulate_incomplete_write(batch_dir):
    """Remove a batch's _SUCCESS marker to simulate an interrupted write."""
    (batch_dir / "_SUCCESS").unlink()


def test_upserts_and_deletes_are_consistent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        removed=F.col("value") == 0,
        snapshot_every=2,
    )
    batches = [{"a": 1, "b": 1}, {"a": 2, "b": 0}, {"c": 3}, {"b": 4}, {"a": 0}]
    expected = {}
    assert table.read().isEmpty()
    for batch, changes in enumerate(batches):
        for _ in range(2):
            table.upsert(batch, create_small_df(spark, list(changes.items()), SCHEMA))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_equal(table.read(), list(expected.items()))
    assert table.snapshots.batches() == [1, 3]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
    assert_rows_equal(table.read(before=3), [("a", 2), ("c", 3)])


def test_upsert_can_keep_lowest_value_instead_of_latest(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], keep_lowest="value", snapshot_every=2
    )
    for batch, value in enumerate([5, 2, 9]):
        table.upsert(batch, create_small_df(spark, [("a", value)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 2)])


def test_read_skips_incomplete_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in range(2):
        table.upsert(batch, create_small_df(spark, [("a", batch)], SCHEMA))
    simulate_incomplete_write(tmp_path / "changes" / "batch=1")
    assert_rows_equal(table.read(), [("a", 0)])


def test_phone_merge_is_idempotent_and_recovers_from_incomplete_write(
    spark, odd_dir, tmp_path
):
    expected = collect_sorted_rows(merge_phone_delivery(spark, odd_dir, str(tmp_path)))
    assert ("new", "Acme", None, "delivered", 1) in expected
    assert (
        collect_sorted_rows(merge_phone_delivery(spark, odd_dir, str(tmp_path)))
        == expected
    )
    simulate_incomplete_write(tmp_path / "handsets" / "batch=1")
    assert (
        collect_sorted_rows(merge_phone_delivery(spark, odd_dir, str(tmp_path)))
        == expected
    )


def test_deliveries_cannot_be_merged_out_of_order(spark, tmp_path):
    table = HandsetTable(spark, str(tmp_path))
    phones = frame(spark, "phone_brand_device_model", [(1, "a", "b", "c")])
    table.merge(2, phones, "src_pos")
    with pytest.raises(ValueError, match="after delivery 2"):
        table.merge(1, phones, "src_pos")


def test_label_counts_handle_duplicate_events_replays_and_incomplete_writes(
    spark, tmp_path
):
    app_events = frame(
        spark,
        "app_events",
        [(1, "x", True, True), (2, "y", True, True), (3, "x", True, None)],
    )
    app_labels = frame(
        spark, "app_labels", [("x", 10), ("y", 10), ("y", 20), ("y", None)]
    )
    table = LabelCountTable(spark, str(tmp_path))

    def merge(delivery, *pairs):
        events = frame(
            spark,
            "device_events",
            [(i, *pair, None, None, None) for i, pair in enumerate(pairs)],
        )
        table.merge(delivery, events, app_events, app_labels)

    merge(0, (1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None))
    merge(1, (1, "a"), (2, "a"), (3, "b"))
    simulate_incomplete_write(tmp_path / "counts" / "changes" / "batch=1")
    for delivery in (1, 1, 2):
        merge(delivery, (1, "a"), (2, "a"), (3, "b"))
    assert_rows_equal(table.read(), [("a", 10, 2, 1), ("a", 20, 1, 1), ("b", 10, 1, 0)])


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=1)
    table.upsert(
        0, spark.range(20_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    )
    table.upsert(1, create_small_df(spark, [("a", 1)], SCHEMA))
    assert table.snapshots.batches() == [0] and table.read().count() == 20_001
