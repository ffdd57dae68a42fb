"""Streaming ingestion and validation of CSV lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.session import map_concurrently
from cohortcast.sources.batched_tables import AppendTable
from cohortcast.sources.deliveries import (
    LINE_KEYS,
    LOADED,
    SKIPPED,
    validate_lines,
    get_rejected_lines,
    parse_typed_records,
)
from cohortcast.sources.schemas import SOURCE_TABLES
from cohortcast.streaming.runner import RunningStream, start_foreach_batch

QUARANTINE = "quarantine"


def ingest_csv_lines(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Append each line exactly once to its typed table, the quarantine table or the skipped-lines table.

    Reading the result returns the stored row counts per table_name and outcome.
    """
    spark = lines.sparkSession
    validated_df = validate_lines(lines)
    tables = {
        name: AppendTable(spark, f"{output_dir}/{name}", df.schema)
        for name, df in _route_records(validated_df).items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            destination_rows = (
                batch_df.select(_destination_column()).distinct().collect()
            )
            routed_dfs = _route_records(batch_df)
            destinations = [name for (name,) in destination_rows]
            map_concurrently(
                spark,
                lambda name: tables[name].write(batch_id, routed_dfs[name]),
                destinations,
            )
        finally:
            batch_df.unpersist()

    def count_stored_lines() -> DataFrame:
        stored_dfs = [
            tables[QUARANTINE]
            .read()
            .select("table_name", F.col("reason").alias("outcome"), "line_id"),
            tables[SKIPPED].read().select("table_name", F.lit(SKIPPED), "line_id"),
            *[
                tables[table.name]
                .read()
                .select(F.lit(table.name), F.lit(LOADED), "line_id")
                for table in SOURCE_TABLES
            ],
        ]
        by_outcome = reduce(DataFrame.union, stored_dfs).groupBy(
            "table_name", "outcome"
        )
        return by_outcome.agg(
            F.count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )

    return RunningStream(
        start_foreach_batch(
            validated_df, "append", process_batch, output_dir, interval
        ),
        count_stored_lines,
    )


def _destination_column() -> Column:
    outcome = F.col("outcome")
    return (
        F.when(outcome == LOADED, F.col("table_name"))
        .when(outcome == SKIPPED, SKIPPED)
        .otherwise(QUARANTINE)
    )


def _route_records(validated_df: DataFrame) -> dict[str, DataFrame]:
    return {
        **{
            table.name: parse_typed_records(validated_df, table)
            for table in SOURCE_TABLES
        },
        QUARANTINE: get_rejected_lines(validated_df),
        SKIPPED: validated_df.where(F.col("outcome") == SKIPPED).select(
            "table_name", *LINE_KEYS
        ),
    }
