from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortcast.operators import joins
from cohortcast.plans.features_sql import LOCAL_HOUR_TOKENS
from cohortcast.plans.handset_models import save_handset_model, score_saved_model
from cohortcast.sources.batched_tables import AppendTable
from cohortcast.sources.tables import Tables
from cohortcast.streaming.events import (
    maintain_app_tokens,
    maintain_device_summary,
    maintain_local_hour_tokens,
    maintain_zone_hourly_counts,
)
from cohortcast.streaming.ingest import ingest_csv_lines
from cohortcast.streaming.predictions import maintain_blend, maintain_handset_scores
from cohortcast.streaming.runner import read_table_stream
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
)

NEW_YORK = (-74.0, 40.0)
TOKYO = (139.0, 35.0)
NO_FIX = (0.0, 0.0)


def make_timestamp(day, hour, minute=0):
    return datetime(2021, 11, day, hour, minute)


class StreamHarness:
    """Appends rows to a stream's source directories and runs it from its checkpoint until they are processed."""

    def __init__(self, spark, base_dir: Path, start, tables, *static_args):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.tables = tables
        self.static = static_args

    def __call__(self, *rows_by_table):
        for name, rows in zip(self.tables, rows_by_table):
            frame(self.spark, name, rows).coalesce(1).write.mode("append").parquet(
                str(self.folder / name)
            )
        streams = [
            read_table_stream(self.spark, name, str(self.folder / name), 1)
            for name in self.tables
        ]
        return self.start(*streams, *self.static, str(self.folder / "out")).finish()

    def crashing(self, *rows_by_table):
        """Process the rows, simulating a crash after the batch is written but before it is committed."""
        write = AppendTable.write

        def write_then_fail(*args):
            write(*args)
            raise RuntimeError("made-up crash")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(AppendTable, "write", write_then_fail)
            self(*rows_by_table)


def test_events_are_processed_exactly_once_after_crash(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, maintain_device_summary, ["device_events"])
    feed(
        [
            (1, 1, "a", make_timestamp(8, 0), 2.0, None),
            (2, 2, None, make_timestamp(8, 0), 1.0, 1.0),
        ]
    )
    feed.crashing(
        [(3, 3, "a", make_timestamp(1, 0), 0.0, None), (4, None, "b", None, None, None)]
    )
    summary = feed([(5, 3, "a", make_timestamp(1, 0), 7.0, None)])
    assert_rows_equal(
        summary,
        [
            ("a", 3, 3.0, None, make_timestamp(1, 0), make_timestamp(8, 0)),
            ("b", 0, None, None, None, None),
        ],
    )


def test_hourly_counts_include_late_events_and_ignore_duplicates(
    spark, odd_dir, tmp_path
):
    feed = StreamHarness(
        spark,
        tmp_path,
        maintain_zone_hourly_counts,
        ["device_events"],
        Tables(spark, odd_dir).polygons,
    )
    feed(
        [
            (1, 1, "a", make_timestamp(1, 9, 5), *TOKYO),
            (2, 2, "a", make_timestamp(1, 9), None, None),
            (3, 3, "a", make_timestamp(8, 9), *TOKYO),
        ]
    )
    duplicates = [
        (4, 1, "a", make_timestamp(1, 9, 5), *TOKYO),
        (5, 2, "a", make_timestamp(1, 9), None, None),
    ]
    late = [
        (6, 4, "a", make_timestamp(1, 9, 59), *TOKYO),
        (7, 1, "b", make_timestamp(1, 9), *TOKYO),
        (8, None, "c", make_timestamp(1, 9), *TOKYO),
    ]
    assert_rows_equal(
        feed(duplicates + late),
        [
            ("Asia/Tokyo", make_timestamp(1, 9), 3, 2),
            ("None", make_timestamp(1, 9), 1, 1),
            ("Asia/Tokyo", make_timestamp(8, 9), 1, 1),
        ],
    )


def test_hour_tokens_are_recomputed_when_earlier_record_changes_time_zone(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    feed = StreamHarness(
        spark,
        tmp_path,
        maintain_local_hour_tokens,
        ["device_events"],
        tables.polygons,
        tables.offsets,
    )
    assert_rows_equal(
        feed(
            [
                (5, 1, "a", make_timestamp(1, 9), *NO_FIX),
                (6, 1, "a", make_timestamp(1, 9), *NO_FIX),
            ]
        ),
        [("a", "local_hour:9", 2)],
    )
    assert_rows_equal(
        feed([(9, 2, "a", make_timestamp(1, 23), *TOKYO)]),
        [("a", "local_hour:10", 2), ("a", "local_hour:0", 1)],
    )
    assert_rows_equal(
        feed([(1, 3, "a", None, *NEW_YORK)]),
        [("a", "local_hour:21", 2), ("a", "local_hour:0", 1)],
    )


def test_stream_is_salted_when_lookups_are_too_large_to_broadcast(
    salting_spark, odd_dir, tmp_path
):
    tables = Tables(salting_spark, odd_dir)
    feed = StreamHarness(
        salting_spark,
        tmp_path,
        maintain_local_hour_tokens,
        ["device_events"],
        tables.polygons,
        tables.offsets,
    )
    assert_matches_sql(
        feed(make_edge_case_tables()["device_events"]), LOCAL_HOUR_TOKENS, odd_dir
    )


def test_device_and_app_events_join_in_either_arrival_order(spark, tmp_path):
    labels = frame(spark, "app_labels", [("x", 1), ("x", 1), ("y", 1), ("y", None)])
    feed = StreamHarness(
        spark, tmp_path, maintain_app_tokens, ["device_events", "app_events"], labels
    )
    assert_rows_equal(
        feed(
            [(1, 1, "a", make_timestamp(8, 0), *NO_FIX)],
            [(2, "y", None, False), (3, "x", True, True)],
        ),
        [],
    )
    feed.crashing(
        [(2, 3, "a", make_timestamp(1, 0), None, 0.0)],
        [(1, app, True, True) for app in ("x", "z", None)],
    )
    assert_rows_equal(
        feed([(3, 2, "a", make_timestamp(2, 0), *NO_FIX)]).drop("device_id"),
        [
            ("app_id:x", make_timestamp(8, 0)),
            ("app_id:y", make_timestamp(2, 0)),
            ("app_id:z", make_timestamp(8, 0)),
            ("label_id:1", make_timestamp(2, 0)),
        ],
    )


def test_skewed_event_id_is_joined_across_multiple_tasks(
    salting_spark, tmp_path, monkeypatch
):
    join_in_parts = joins._join_in_parts
    rows_per_task = []

    def spy_join(*args):
        joined = join_in_parts(*args)
        rows_per_task.extend(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined

    monkeypatch.setattr(joins, "_join_in_parts", spy_join)
    labels = frame(salting_spark, "app_labels", [])
    feed = StreamHarness(
        salting_spark,
        tmp_path,
        maintain_app_tokens,
        ["device_events", "app_events"],
        labels,
    )
    tokens = feed(
        [(1, 7, "a", make_timestamp(8, 0), *NO_FIX)],
        [(7, f"app{i}", True, True) for i in range(200)],
    )
    assert tokens.count() == sum(rows_per_task) == 200 and max(rows_per_task) < 120


def test_csv_lines_are_ingested_exactly_once_after_crash(spark, tmp_path):
    texts = ["app,label", "007,1", "007,1", "", "007,one", "008,"]
    lines = [
        (line_no, "app_labels", "labels.csv", line_no, text)
        for line_no, text in enumerate(texts, 1)
    ]
    feed = StreamHarness(spark, tmp_path, ingest_csv_lines, ["csv_lines"])
    feed.crashing(lines[2:])
    counts = feed(lines[:2]).drop("table_name")
    assert_rows_equal(
        counts, [("skipped", 2, 1, 4), ("loaded", 3, 2, 6), ("bad_type", 1, 5, 5)]
    )
    stored = spark.read.parquet(str(tmp_path / "out" / "app_labels")).select(
        "app_id", "label_id"
    )
    assert_rows_equal(stored, [("007", 1), ("007", 1), ("008", None)])


def test_blend_averages_scores_received_so_far(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, maintain_blend, ["model_scores"])
    feed([("one", "a", 0.2, 0.5, *[None] * 12), ("one", None, *[1.0] * 14)])
    blend = feed([("two", "a", 0.5, *[None] * 13)] * 2)
    assert_rows_equal(blend, [("a", "F23-", 3, 0.4), ("a", "F24-26", 1, 0.5)])


def test_streaming_scores_match_batch_scores_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    save_handset_model(spark, odd_dir, model_dir)
    phones = sorted(make_edge_case_tables()["phone_brand_device_model"])
    feed = StreamHarness(
        spark,
        tmp_path,
        maintain_handset_scores,
        ["phone_brand_device_model"],
        model_dir,
    )
    feed(phones[40:80])
    feed.crashing(phones[:40])
    expected = collect_sorted_rows(
        score_saved_model(spark, odd_dir, model_dir).drop("n_known")
    )
    assert_rows_equal(feed(phones[80:]).select("device_id", "probs"), expected)
    assert len({tuple(probs) for _, probs in expected}) > 1
