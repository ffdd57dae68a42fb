"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortcast.sources.schemas import TABLE_SCHEMAS
from cohortcast.sources.tables import create_small_df

WEB_EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
)


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def frame(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_small_df(
        spark, rows, {**TABLE_SCHEMAS, "events": WEB_EVENTS_SCHEMA}[table_name]
    )


def write_tables(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in [*TABLE_SCHEMAS, "events"]:
        pq.write_table(
            frame(spark, name, tables.get(name, [])).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted so that floating-point noise does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if not isinstance(value, (float, list, type(None)))
        ]
        return exact_values, repr(
            [
                round(value, 6) + 0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(rows, key=sort_key)


def is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual, expected = collect_sorted_rows(result), sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
