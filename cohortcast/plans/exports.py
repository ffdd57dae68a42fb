"""Jobs that export feature tables as CSV for downstream tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.dense import MISSING
from cohortcast.plans.features import DENSE_TABLES, dense_features
from cohortcast.session import map_concurrently
from cohortcast.sources.csv_files import CSV_DIALECT
from cohortcast.sources.tables import Tables, create_small_df
from cohortcast.workspace import resolve_output_dir

EXPORT_COLUMN_RENAMES = {
    "class_code": "group",
    "brand_code": "phone_brand",
    "model_code": "device_model",
}
# Columns where -1 can be a valid value rather than the missing-value sentinel.
COLUMNS_WITHOUT_MISSING_COUNT = ("device_id", "mean_longitude", "mean_latitude")


def export_dense_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Write the wide train and test tables as CSV with headers, overwriting earlier exports, and profile the files.

    Returns one row per split and column: ordinal position, row count, distinct device count, missing count, min, max
    and sum. Pass `features_dir` to reuse existing dense tables instead of rebuilding them.
    """
    export_dir = resolve_output_dir(spark, output_dir)
    if features_dir is None:
        dense_features(spark, data_dir, export_dir)

    def export_split(split: str) -> DataFrame:
        path = f"{export_dir}/{DENSE_TABLES[split]}.csv"
        wide_df = (
            Tables(spark, features_dir or export_dir)
            .read(DENSE_TABLES[split])
            .withColumnsRenamed(EXPORT_COLUMN_RENAMES)
        )
        wide_df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
        # IDs may contain newlines. multiLine makes files unsplittable, but each holds at most one write task's output.
        options = {
            **CSV_DIALECT,
            "multiLine": True,
            "lineSep": "\n",
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        exported_df = (
            spark.read.schema(wide_df.schema)
            .options(**options)
            .csv(path)
            .fillna({"device_id": ""})
        )
        return _profile_wide_table(exported_df).select(F.lit(split).alias("split"), "*")

    return reduce(DataFrame.union, map_concurrently(spark, export_split, DENSE_TABLES))


def _profile_wide_table(wide_df: DataFrame) -> DataFrame:
    """Compute per-column statistics, unpivoting first to keep the query plan small for any number of features."""
    n_rows, n_devices = wide_df.agg(F.count("*"), F.count_distinct("device_id")).first()
    values_sql = ", ".join(
        ["NULL", *(f"double(`{name}`)" for name in wide_df.columns[1:])]
    )
    column_stats = (
        wide_df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
        .groupBy((F.col("position") + 1).alias("column_no"))
        .agg(
            F.count_if(F.col("value") == MISSING).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("value_sum"),
        )
    )
    columns_df = create_small_df(
        wide_df.sparkSession,
        list(enumerate(wide_df.columns, 1)),
        "column_no int, column_name string",
    )
    n_missing = F.when(
        ~F.col("column_name").isin(*COLUMNS_WITHOUT_MISSING_COUNT),
        F.coalesce("n_missing", F.lit(0)),
    )
    return columns_df.join(column_stats, "column_no", "left").select(
        "column_name",
        "column_no",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(n_devices).cast("bigint").alias("n_devices"),
        n_missing.alias("n_missing"),
        *column_stats.columns[2:],
    )
