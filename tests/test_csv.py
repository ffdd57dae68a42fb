"""CSV parsing and ingestion tests. The malformed lines and files are synthetic and trigger each error type."""

import csv
import io
import re
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.functions.csv_fields import split_fields
from cohortcast.plans.ingest import (
    InvalidSourceError,
    csv_rejects,
    load_csv_delivery,
    load_source_files,
)
from cohortcast.sources.csv_files import (
    read_inferred_csv,
    stage_source_csv,
    write_csv,
    write_source_csv,
)
from cohortcast.sources.schemas import LABEL_CATEGORIES, PHONES, SOURCE_TABLES, TEST
from cohortcast.sources.tables import Tables, create_small_df
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_rows_equal, collect_sorted_rows, session_settings

FIELDS = st.lists(st.text(' ,"\\aé\t\U0001f4f1', max_size=6), min_size=1, max_size=5)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(FIELDS, min_size=30, max_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_stdlib_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines_df = create_small_df(
        spark, [(line,) for line in buffer.getvalue().split("\n")[:-1]], "line string"
    )
    actual = [
        fields for (fields,) in lines_df.select(split_fields(F.col("line"))).collect()
    ]
    assert actual == [[field or None for field in record] for record in records]


def test_split_fields_matches_stdlib_reader_or_rejects_bad_quoting(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    valid_quoting = re.compile(r'(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
    lines_df = create_small_df(spark, [(line,) for line in lines], "line string")
    for line, fields in lines_df.select("line", split_fields(F.col("line"))).collect():
        expected = [field or None for field in next(csv.reader([line]))]
        assert fields == (
            expected if valid_quoting.fullmatch(f"{line},") else None
        ), line


def test_rejects_report_reason_and_column(spark, odd_dir):
    rejected_rows = csv_rejects(spark, odd_dir).collect()
    rejects = {
        (row.file_name, row.line_no): (row.reason, row.column_name)
        for row in rejected_rows
    }
    event_errors = {
        line_no: error
        for (name, line_no), error in rejects.items()
        if name == "events_b.csv"
    }
    assert event_errors == {
        **dict.fromkeys([7, 15, 17, 18, 19], ("bad_type", "event_id")),
        **dict.fromkeys([8, 9, 10, 11], ("bad_type", "ts")),
        12: ("bad_type", "longitude"),
        **dict.fromkeys([13, 20], ("bad_type", "latitude")),
        21: ("field_count", None),
    }
    category_errors = [rejects.get(("names.csv", line_no)) for line_no in range(2, 8)]
    assert category_errors == [
        None,
        *[("quoting", None)] * 3,
        None,
        ("too_long", "category"),
    ]
    assert rejects["weather.csv", 3] == ("unknown_table", None)


def test_load_csv_delivery_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        report = load_csv_delivery(spark, odd_dir, str(tmp_path)).collect()
    store = Tables(spark, str(tmp_path))
    for table in SOURCE_TABLES:
        assert store.read(table.name).count() == sum(
            row.n_loaded for row in report if row.table_name == table.name
        )
    assert collect_sorted_rows(
        store.read("quarantine").drop("line_text")
    ) == collect_sorted_rows(csv_rejects(spark, odd_dir))
    assert_rows_equal(store.categories, [(1, 'a, "b"'), (5, '"')])


def test_export_round_trip_preserves_values_and_row_order(spark, odd_dir, tmp_path):
    sources = {table.name: str(tmp_path / table.name) for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        write_source_csv(
            Tables(spark, odd_dir).read(table.name), table, sources[table.name]
        )
    report = load_source_files(
        spark, sources, str(tmp_path / "loaded"), multiline=["label_categories"]
    )
    assert {row.loaded for row in report.collect()} == {True}

    for table in SOURCE_TABLES:
        expected = [
            tuple(None if value == "" else value for value in row)
            for row in make_edge_case_tables()[table.name]
        ]
        loaded_df = Tables(spark, str(tmp_path / "loaded")).read(table.name)
        if table.ordered:
            assert [row[1:] for row in sorted(collect_sorted_rows(loaded_df))] == [
                row[1:] for row in sorted(expected)
            ]
        else:
            assert_rows_equal(loaded_df, expected)


def test_row_order_is_preserved_across_files_and_splits(spark, tmp_path):
    for name, ids in {
        "a.csv": range(5),
        "b.csv": range(5, 900),
        "c.csv": range(900, 1_000),
    }.items():
        (tmp_path / name).write_text(
            "".join(["id,brand,model\n", *(f"{i},x,y\n" for i in ids)])
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        staged_df = stage_source_csv(spark, PHONES, str(tmp_path))
    assert [row.device_id for row in staged_df.orderBy("src_pos").collect()] == [
        str(i) for i in range(1_000)
    ]


@pytest.mark.parametrize(
    ("table", "content", "multiline", "expected"),
    [
        (
            LABEL_CATEGORIES,
            'id,cat\r\n1,games\r\n3,"two\nlines"\r\n',
            True,
            [(1, "games"), (3, "two\nlines")],
        ),
        (LABEL_CATEGORIES, 'id,cat\r\n1,games\r\n3,"two\nlines"\r\n', False, None),
        (LABEL_CATEGORIES, 'id,cat\n1,"games\n2,news\n3,sport\n', False, None),
        (LABEL_CATEGORIES, 'id,cat\n1,"games\n2,news\n3,sport\n', True, None),
        (LABEL_CATEGORIES, 'id,"cat\n1,games\n', True, None),
        (LABEL_CATEGORIES, "id,cat\r1,games\r", False, None),
        (TEST, "device_id\n1\n\n \n2\n", False, [("1",), (None,), (" ",), ("2",)]),
    ],
)
def test_file_loads_exactly_or_reports_quoting_error(
    spark, tmp_path, table, content, multiline, expected
):
    (tmp_path / "table.csv").write_bytes(content.encode())
    staged_df = stage_source_csv(spark, table, str(tmp_path), multiline)
    if expected is None:
        assert "(quoting)" in {row.fault for row in staged_df.collect()}
    else:
        assert_rows_equal(staged_df, [(*row, None) for row in expected])


def test_multiline_records_are_parsed_across_file_splits(spark, tmp_path):
    rows = [
        (str(i), "a\n" * (i % 4) + '"', "\r\n,b" * (i % 40) + "c") for i in range(60)
    ]
    with (tmp_path / "phones.csv").open("w", newline="") as file:
        csv.writer(file).writerows([PHONES.columns, *rows])
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 120,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        staged_df = stage_source_csv(spark, PHONES, str(tmp_path), multiline=True)
    assert [row[1:] for row in staged_df.orderBy("src_pos").collect()] == [
        (*row, None) for row in rows
    ]


def test_invalid_source_leaves_all_stored_tables_unchanged(spark, tmp_path):
    sources = {table.name: tmp_path / f"{table.name}.csv" for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        sources[table.name].write_text(",".join(table.columns) + "\n")

    def write_and_load(test_device, training_line):
        sources["gender_age_test"].write_text(f"device_id\n{test_device}\n")
        sources["gender_age_train"].write_text(f"a,b,c,d\n{training_line}\n")
        return load_source_files(spark, sources, str(tmp_path / "loaded"))

    write_and_load("007", "1,M,30,M29-31")
    with pytest.raises(InvalidSourceError, match="gender_age_train") as exc_info:
        write_and_load("new", "1,M,thirty,M29-31\n1,M,30")
    assert "'age': 1" in str(exc_info.value) and "field count" in str(exc_info.value)
    report = write_and_load("new", "1" * 41 + ",M,30,M29-31")
    assert_rows_equal(
        report.where("n_too_long > 0"),
        [("gender_age_train", "device_id", 1, 0, 1, 1, False)],
    )
    assert_rows_equal(Tables(spark, str(tmp_path / "loaded")).test, [("007",)])


def test_schema_inference_keeps_ids_as_strings(spark, tmp_path):
    rows = [
        ("0123", 1, 0.5, datetime(2021, 3, 14, 2, 30), ' a, "b"'),
        ("-9223372036854775807", None, 2.0, None, None),
    ]
    source_df = create_small_df(
        spark,
        rows,
        "device_id string, n int, share double, ts timestamp_ntz, note string",
    )
    write_csv(source_df, str(tmp_path / "table"))
    inferred_df = read_inferred_csv(spark, [str(tmp_path / "table")])
    assert inferred_df.dtypes == source_df.dtypes
    assert_rows_equal(inferred_df, rows)
