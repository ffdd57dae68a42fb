"""Validate and parse deliveries: CSV files that arrive as a table of raw, possibly malformed lines.

Each row has line_id, table_name, file_name, line_no and line_text. Line 1 of a file is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import evaluate_once
from cohortcast.functions.csv_fields import has_type_mismatch, parse_field, split_fields
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.ordering import deduplicate_keep_first
from cohortcast.sources.schemas import ID_COLUMNS, SOURCE_TABLES, SourceTable
from cohortcast.workspace import materialize

LOADED = "loaded"
SKIPPED = "skipped"

LINE_KEYS = ("line_id", "file_name", "line_no")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line, adding `fields`, `outcome` and, for column-level errors, `column_name`.

    Headers and empty lines are SKIPPED. Other lines get the first applicable error of 'unknown_table', 'quoting',
    'field_count', 'bad_type' and 'too_long', or LOADED if valid. Validation is per row, so it needs no shuffle.
    """
    result = F.when(_is_header_or_empty(), _validation_result(SKIPPED))
    for table in SOURCE_TABLES:
        result = result.when(F.col("table_name") == table.name, _validate_record(table))
    fields_df = lines_df.withColumn(
        "fields", evaluate_once(split_fields(F.col("line_text")))
    )
    return fields_df.select(
        "*", F.inline(F.array(result.otherwise(_validation_result("unknown_table"))))
    )


def parse_typed_records(validated_df: DataFrame, table: SourceTable) -> DataFrame:
    """Parse the valid lines of `table` into typed rows, with the line key columns first."""
    typed_cols = [
        parse_field(F.get("fields", position), field.sql_type).alias(field.name)
        for position, field in enumerate(table.fields)
    ]
    return validated_df.where(
        (F.col("table_name") == table.name) & (F.col("outcome") == LOADED)
    ).select(*LINE_KEYS, *typed_cols)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason and raw text."""
    return validated_df.where(~F.col("outcome").isin(LOADED, SKIPPED)).select(
        "line_id",
        "table_name",
        "file_name",
        "line_no",
        F.col("outcome").alias("reason"),
        "column_name",
        "line_text",
    )


def infer_column_types(
    lines_df: DataFrame, string_cols: tuple[str, ...] = ID_COLUMNS
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file, using all its records.

    Records are pre-aggregated by field count before the join with the header, so a large file does not cause skew.
    """
    fields_df = lines_df.withColumn(
        "fields", evaluate_once(split_fields(F.col("line_text")))
    )
    join_keys = ["file_name", "width", "position"]

    def explode_fields(df: DataFrame, output_col: str) -> DataFrame:
        exploded = F.posexplode("fields").alias("position", output_col)
        return df.select("file_name", F.size("fields").alias("width"), exploded)

    first_lines_df = fields_df.where(F.col("line_no") == 1).select(
        "file_name", "line_id", "fields"
    )
    headers_df = deduplicate_keep_first(first_lines_df, "file_name", "line_id")
    value = F.col("value")
    column_stats_df = (
        explode_fields(fields_df.where(~_is_header_or_empty()), "value")
        .groupBy(join_keys)
        .agg(
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_nulls"),
            F.bool_and(~has_type_mismatch(value, "bigint")).alias("all_bigint"),
            F.bool_and(~has_type_mismatch(value, "double")).alias("all_double"),
        )
    )
    inferred_type = (
        F.when(
            F.col("column_name").isin(*string_cols) | (F.col("n_values") == 0), "string"
        )
        .when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return (
        explode_fields(headers_df, "column_name")
        .join(column_stats_df, join_keys, "left")
        .fillna(0, ["n_values", "n_nulls"])
        .withColumns(
            {"column_no": F.col("position") + 1, "inferred_type": inferred_type}
        )
        .select(
            "file_name",
            "column_no",
            "column_name",
            "inferred_type",
            "n_values",
            "n_nulls",
        )
    )


def parse_inferred_values(
    lines_df: DataFrame, string_cols: tuple[str, ...] = ID_COLUMNS
) -> DataFrame:
    """Return one row per record and column, with the parsed value in bigint_value, double_value or string_value.

    Each record is joined to its file's full schema before being exploded into fields.
    """
    columns = F.collect_list(
        F.struct("column_no", "column_name", "inferred_type")
    ).alias("columns")
    file_schemas_df = materialize(
        infer_column_types(lines_df, string_cols).groupBy("file_name").agg(columns)
    )
    text = F.get("fields", F.col("column_no") - 1)
    typed_cols = {
        f"{dtype}_value": F.when(
            F.col("inferred_type") == dtype, parse_field(text, dtype)
        )
        for dtype in ("bigint", "double", "string")
    }
    return (
        join_skewed(
            lines_df.where(~_is_header_or_empty()), file_schemas_df, "file_name"
        )
        .withColumn("fields", evaluate_once(split_fields(F.col("line_text"))))
        .where(F.size("fields") == F.size("columns"))
        .select(*LINE_KEYS, "fields", F.inline("columns"))
        .withColumns(typed_cols)
        .drop("fields")
    )


def _is_header_or_empty() -> Column:
    return (F.col("line_no") == 1) | (F.col("line_text") == "")


def _validation_result(outcome: str, column_name: str | None = None) -> Column:
    return F.struct(
        F.lit(outcome).alias("outcome"),
        F.lit(column_name).cast("string").alias("column_name"),
    )


def _validate_record(table: SourceTable) -> Column:
    result = F.when(F.col("fields").isNull(), _validation_result("quoting"))
    result = result.when(
        F.size("fields") != len(table.fields), _validation_result("field_count")
    )
    for position, field in enumerate(table.fields):
        if field.sql_type != "string":
            type_mismatch = has_type_mismatch(F.get("fields", position), field.sql_type)
            result = result.when(
                type_mismatch, _validation_result("bad_type", field.name)
            )
    for position, field in enumerate(table.fields):
        if field.max_length:
            too_long = F.length(F.get("fields", position)) > field.max_length
            result = result.when(too_long, _validation_result("too_long", field.name))
    return result.otherwise(_validation_result(LOADED))
