"""Helpers for dropping rows that contain nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortcast.functions.nulls import all_not_null


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return df.where(all_not_null(df.columns))


def get_distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns`, excluding any that contain a null."""
    return drop_null_rows(df.select(*columns)).distinct()
