"""Ingestion jobs that load CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.text import replace_literals
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.merging import HandsetTable
from cohortcast.operators.ordering import number_rows
from cohortcast.session import map_concurrently
from cohortcast.sources.csv_files import stage_source_csv
from cohortcast.sources.deliveries import (
    LOADED,
    SKIPPED,
    validate_lines,
    infer_column_types,
    parse_inferred_values,
    get_rejected_lines,
    parse_typed_records,
)
from cohortcast.sources.schemas import (
    DEVICE_EVENTS,
    FILE_ORDER_COLUMN,
    PHONES,
    SOURCE_TABLES,
    SourceTable,
)
from cohortcast.sources.tables import Tables
from cohortcast.workspace import materialize, resolve_output_dir

# Applied in order to remove commas and quotes, which can break downstream CSV loaders.
CATEGORY_REPLACEMENTS = ((", ", " "), (",", " "), ('"', ""))


class InvalidSourceError(ValueError):
    """Raised when a source file contains records that do not match the declared types."""


def load_source_files(
    spark: SparkSession,
    sources: Mapping[str, str],
    output_dir: str | None = None,
    multiline: Collection[str] = (),
) -> DataFrame:
    """Bulk-load the seven source tables from CSV files with headers and return a profile of every column.

    All sources are parsed and validated before any table is overwritten. Type mismatches raise InvalidSourceError;
    strings over the maximum length are reported with loaded = false. `sources` maps each table name to its file or
    directory, and `multiline` lists the tables whose quoted fields may contain line breaks. The output directory
    can be used as the `data_dir` of any other job.
    """

    def stage_table(table: SourceTable) -> tuple[DataFrame, DataFrame]:
        records = stage_source_csv(
            spark, table, str(sources[table.name]), table.name in multiline
        )
        error_counts = dict(
            records.where(F.col("fault").isNotNull()).groupBy("fault").count().collect()
        )
        if error_counts:
            raise InvalidSourceError(
                f"{table.name} has invalid records, by column: {error_counts}"
            )
        return records.drop("fault"), materialize(_profile_columns(records, table))

    staged, profiles = zip(*map_concurrently(spark, stage_table, SOURCE_TABLES))
    profile = reduce(DataFrame.union, profiles)
    is_valid = profile.where(F.col("n_too_long") > 0).isEmpty()
    if is_valid:
        warehouse = Tables(spark, resolve_output_dir(spark, output_dir))
        map_concurrently(
            spark,
            lambda pair: warehouse.write(pair[0].name, pair[1]),
            zip(SOURCE_TABLES, staged),
        )
    return profile.withColumn("loaded", F.lit(is_valid))


def load_csv_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a raw delivery into seven typed tables, quarantine invalid lines and return load statistics per file."""
    validated = materialize(validate_lines(Tables(spark, data_dir).csv_lines))
    outputs = {
        table.name: parse_typed_records(validated, table) for table in SOURCE_TABLES
    }
    for table in SOURCE_TABLES:
        if table.ordered:
            outputs[table.name] = outputs[table.name].withColumn(
                FILE_ORDER_COLUMN, F.col("line_id")
            )
    outputs["quarantine"] = get_rejected_lines(validated)
    warehouse = Tables(spark, resolve_output_dir(spark, output_dir))
    map_concurrently(spark, lambda output: warehouse.write(*output), outputs.items())

    outcome = F.col("outcome")
    n_null_fields = F.when(
        outcome == LOADED, F.size("fields") - F.size(F.array_compact("fields"))
    ).otherwise(0)
    return validated.groupBy("table_name", "file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(outcome == SKIPPED).alias("n_skipped"),
        F.count_if(outcome == LOADED).alias("n_loaded"),
        F.count_if(~outcome.isin(SKIPPED, LOADED)).alias("n_rejected"),
        F.sum(n_null_fields).alias("n_null_fields"),
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that fail schema validation, with the rejection reason."""
    return get_rejected_lines(validate_lines(Tables(spark, data_dir).csv_lines)).drop(
        "line_text"
    )


def read_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events as typed rows, numbered from 1 in file order for downstream keep-first deduplication."""
    records = parse_typed_records(
        validate_lines(Tables(spark, data_dir).csv_lines), DEVICE_EVENTS
    )
    numbered = number_rows(
        records, ["file_name", "line_no", "line_id"], FILE_ORDER_COLUMN
    ).frame
    return numbered.select(
        "line_id",
        (F.col(FILE_ORDER_COLUMN) + 1).alias(FILE_ORDER_COLUMN),
        *DEVICE_EVENTS.columns,
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all of its rows; ID columns remain strings."""
    return infer_column_types(Tables(spark, data_dir).csv_lines)


def read_inferred_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field of every well-formed record, cast to the column type inferred for its file."""
    return parse_inferred_values(Tables(spark, data_dir).csv_lines)


def clean_category_names(
    spark: SparkSession,
    data_dir: str,
    replacements: Sequence[tuple[str, str]] = CATEGORY_REPLACEMENTS,
) -> DataFrame:
    """Add a sanitized category name for CSV loaders that do not support quoting."""
    clean_category = replace_literals(F.col("category"), replacements)
    changed = ~clean_category.eqNullSafe(F.col("category"))
    return Tables(spark, data_dir).categories.withColumns(
        {"clean_category": clean_category, "changed": changed}
    )


def merge_phone_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, delivery: int = 1
) -> DataFrame:
    """Merge incoming handset rows into the stored table and count those that conflict with the retained row.

    `delivery` must increase with each new delivery. Reusing an already merged number is a no-op.
    """
    tables = Tables(spark, data_dir)
    handsets = HandsetTable(spark, f"{resolve_output_dir(spark, output_dir)}/handsets")
    handsets.merge(0, tables.phones, FILE_ORDER_COLUMN)
    records = parse_typed_records(validate_lines(tables.csv_lines), PHONES)
    incoming = materialize(
        records.groupBy(PHONES.columns).agg(
            F.min("line_id").alias("line_id"), F.count("*").alias("n")
        )
    )
    handsets.merge(delivery, incoming, "line_id")

    merged = handsets.read()
    handset = F.struct("phone_brand", "device_model")
    conflicts = (
        join_skewed(
            incoming, merged.select("device_id", handset.alias("kept")), "device_id"
        )
        .where(handset != F.col("kept"))
        .groupBy("device_id")
        .agg(F.sum("n").alias("n_conflicts"))
    )
    return merged.join(conflicts, "device_id", "left").select(
        *PHONES.columns,
        F.when(F.col("delivery") < delivery, "stored")
        .otherwise("delivered")
        .alias("origin"),
        F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts"),
    )


def _profile_columns(records: DataFrame, table: SourceTable) -> DataFrame:
    """Count rows, nulls, distinct values and max-length violations for each column in a single pass."""
    profiles = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(field.name).isNull()).alias("n_nulls"),
            F.count_distinct(field.name).alias("n_distinct"),
            F.count_if(F.length(field.name) > F.lit(field.max_length)).alias(
                "n_too_long"
            ),
        )
        for field in table.fields
    ]
    return records.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
