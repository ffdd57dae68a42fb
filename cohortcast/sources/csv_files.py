"""Read and write CSV files with headers, using declared or inferred schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from cohortcast.functions.csv_fields import field_text, parse_field, split_raw_fields
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.ordering import ROW_BITS, number_rows
from cohortcast.sources.schemas import FILE_ORDER_COLUMN, ID_COLUMNS, SourceTable
from cohortcast.workspace import materialize

# RFC 4180 with a header: embedded quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Error codes for records with the wrong number of fields, or with an unclosed or misplaced quote.
WRONG_FIELD_COUNT = "(field count)"
WRONG_QUOTING = "(quoting)"

# No declared string field is this long, so a quote left open for this many lines is malformed.
MAX_RECORD_LINES = 1_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV with a header, serializing arrays as JSON."""
    columns = [
        F.to_json(df[name]).alias(name) if "<" in dtype else df[name]
        for name, dtype in df.dtypes
    ]
    df.select(columns).write.options(**CSV_DIALECT, timestampNTZFormat=TIME_FORMAT).csv(
        path
    )


def read_inferred_csv(
    spark: SparkSession, paths: Sequence[str], string_cols: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Read CSV with headers, inferring types from all rows. `string_cols` stay strings to preserve leading zeros."""
    options = {
        **CSV_DIALECT,
        "timestampFormat": TIME_FORMAT,
        "timestampNTZFormat": TIME_FORMAT,
        "mode": "FAILFAST",
    }
    schema = StructType()
    for field in (
        spark.read.options(**options, inferSchema=True).csv(list(paths)).schema
    ):
        inferred_type = (
            TimestampNTZType() if field.dataType == TimestampType() else field.dataType
        )
        schema.add(
            field.name, StringType() if field.name in string_cols else inferred_type
        )
    return (
        spark.read.schema(schema)
        .options(**options, enforceSchema=False)
        .csv(list(paths))
    )


def write_source_csv(df: DataFrame, table: SourceTable, path: str) -> None:
    """Export a source table in its file order, with booleans as 0 and 1.

    Every field is quoted so that a row of nulls or whitespace is not mistaken for a blank line.
    """
    df = (df.orderBy(FILE_ORDER_COLUMN) if table.ordered else df).select(table.columns)
    columns = [
        df[name].cast("int") if dtype == "boolean" else df[name]
        for name, dtype in df.dtypes
    ]
    string_df = df.select(
        *[F.coalesce(column.cast("string"), F.lit("")) for column in columns]
    ).toDF(*table.columns)
    string_df.write.options(**CSV_DIALECT, quoteAll=True).csv(path)


def stage_source_csv(
    spark: SparkSession, table: SourceTable, path: str, multiline: bool = False
) -> DataFrame:
    """Strictly parse CSV with a header into typed rows, matching columns by position. Empty fields become null.

    Records end with LF or CRLF, and blank lines are not skipped. Quoted fields may contain line breaks only if
    `multiline` is set. Files are splittable in both modes. `fault` is WRONG_QUOTING, WRONG_FIELD_COUNT, the name of
    the first column with a type mismatch, or null. Ordered tables also get the file order column.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    line = F.col("value")
    record = F.col("_record")
    fields = F.col("_fields")
    text_cols = {field: F.col(f"_text_{i}") for i, field in enumerate(table.fields)}
    parse_error = F.coalesce(
        F.when(fields.isNull(), WRONG_QUOTING).when(
            F.size(fields) != len(text_cols), WRONG_FIELD_COUNT
        ),
        *[
            F.when(text.isNotNull() & F.col(field.name).isNull(), field.name)
            for field, text in text_cols.items()
        ],
    )
    parsed_df = materialize(
        (_merge_multiline_records(lines_df) if multiline else lines_df)
        .withColumn(
            "_record",
            F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
                line
            ),
        )
        .withColumn("_fields", split_raw_fields(record))
        .withColumns(
            {f"_text_{i}": field_text(F.get(fields, i)) for i in range(len(text_cols))}
        )
        .withColumns(
            {
                field.name: parse_field(text, field.sql_type, subseconds=True)
                for field, text in text_cols.items()
            }
        )
        .withColumn("_may_head", fields.isNotNull() & ~record.contains("\r"))
        .select(
            *table.columns, parse_error.alias("fault"), "_may_head", "_split", "_row"
        )
    )
    # A header with an unclosed quote or bare CR line endings may contain data records, so report it as an error.
    is_header = (F.col("_split.file_block_start") == 0) & (
        F.col("_row") == F.col("_first_row")
    )
    splits_df = materialize(
        parsed_df.groupBy("_split").agg(F.min("_row").alias("_first_row"))
    )
    order_cols = []
    if table.ordered:
        # Spark reads file splits in any order but preserves row order within each, so only the splits need ranking.
        splits_df = number_rows(splits_df, ["_split"], "_split_no").frame
        order_cols = [
            (
                F.shiftleft("_split_no", ROW_BITS) + F.col("_row") - F.col("_first_row")
            ).alias(FILE_ORDER_COLUMN)
        ]
    records_df = join_skewed(parsed_df, splits_df, "_split")
    parse_error = (
        F.when(is_header, WRONG_QUOTING).otherwise(F.col("fault")).alias("fault")
    )
    return records_df.where(~(is_header & F.col("_may_head"))).select(
        *order_cols, *table.columns, parse_error
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each continuation line (one preceded by an odd number of quotes in its file) with the previous line.

    Quote counts and record starts are pre-aggregated per split, so no task has to process more than one split.
    """
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    split_window = Window.partitionBy("_split").orderBy("_row")
    preceding_splits = (
        Window.partitionBy("_split.file_path")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_counts_df = materialize(
        lines_df.select(
            "*",
            n_quotes.alias("_own"),
            (F.sum(n_quotes).over(split_window)).alias("_quotes"),
        )
    )
    position = F.struct("_split", "_row")
    parity = (F.col("_quotes") - F.col("_own")) % 2
    last_record_starts = F.array(
        *[
            F.max(F.when(parity == initial_parity, position))
            for initial_parity in (0, 1)
        ]
    )
    splits_df = (
        quote_counts_df.groupBy("_split")
        .agg(
            F.max("_quotes").alias("_quotes"), last_record_starts.alias("_last_starts")
        )
        .withColumn(
            "_parity",
            (F.coalesce(F.sum("_quotes").over(preceding_splits), F.lit(0)) % 2).cast(
                "int"
            ),
        )
        .select(
            "_split",
            "_parity",
            F.max(F.get("_last_starts", "_parity"))
            .over(preceding_splits)
            .alias("_carried"),
        )
    )
    record_start = F.coalesce(
        F.max(F.when(parity == F.col("_parity"), position)).over(split_window),
        "_carried",
    )
    with_start_df = quote_counts_df.join(splits_df, "_split").withColumn(
        "_start", record_start
    )
    # Chunking an oversized record leaves an unclosed quote in its first chunk, which is reported as an error.
    chunk_index = F.floor(
        F.row_number().over(Window.partitionBy("_split", "_start").orderBy("_row"))
        / MAX_RECORD_LINES
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("_split", "_row", "value")))
    return (
        with_start_df.withColumn(
            "_part", F.when(chunk_index > 0, F.struct("_split", chunk_index))
        )
        .groupBy("_start", "_part")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
        .select("value", "_start.*")
    )
