"""Null-check predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
