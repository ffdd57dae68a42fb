"""DataFrame helpers shared by the corpus operators.

A documents table has an integer `doc_id` column and a `text` column. Operators select only the columns they need, so
extra columns never affect them, regardless of name. Null text is always treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.session import ship_package
from cohortcast.workspace import create_scratch_dir, scratch_scope

ROW_OVERHEAD_BYTES = 32
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless the session already configures one."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 << 20))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_hash() -> Column:
    """Return a hash that, with `doc_id`, distinguishes rows with null or duplicate ids as long as their texts differ."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty())


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text`, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the same columns as `select_texts`, plus the `row_hash` join key used by `join_row_results`."""
    return select_texts(docs, row_hash().alias("row_hash"), *extra_cols)


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of the texts plus per-row overhead. Operators use this to size units of work."""
    return (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_row_results(
    docs: DataFrame, results: DataFrame, struct_name: str, how: str = "left"
) -> DataFrame:
    """Join `results` to `docs` as the struct column `struct_name`. `results` must be unique on (doc_id, row_hash)."""
    result_col = F.col(struct_name)
    join_condition = result_col["doc_id"].eqNullSafe(F.col("doc_id").cast("bigint")) & (
        result_col["row_hash"] == row_hash()
    )
    return docs.join(
        results.select(F.struct("*").alias(struct_name)), join_condition, how
    )


def select_row_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each row's doc_id, row_hash and `found` struct, like `join_row_results` but without shuffling text."""
    row_keys = select_keyed_texts(docs).drop("text")
    result_col = F.col("found")
    join_condition = result_col["doc_id"].eqNullSafe(F.col("doc_id")) & (
        result_col["row_hash"] == F.col("row_hash")
    )
    return row_keys.join(
        results.select(F.struct("*").alias("found")), join_condition, "left"
    )


def anti_join_rows(docs: DataFrame, excluded_rows: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no match in `excluded_rows` on `doc_id` and `row_hash`."""
    return join_row_results(
        docs,
        excluded_rows.select("doc_id", "row_hash"),
        unique_column_name(docs, "unwanted"),
        "left_anti",
    )


def materialize_result(docs: DataFrame, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` on shared storage and clean up its intermediate tables."""
    spark = docs.sparkSession
    output_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        result = compute()
        result.write.mode("append").parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)
