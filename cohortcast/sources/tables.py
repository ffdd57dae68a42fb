"""Parquet tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.sources.schemas import TABLE_SCHEMAS
from cohortcast.workspace import is_write_complete, resolve_output_dir


def _table_property(name: str) -> property:
    return property(lambda store: store.read(name), doc=f"The `{name}` table.")


class Tables:
    """Reads and writes the tables in one directory. Input tables are read with their declared schemas."""

    events = _table_property("device_events")
    app_events = _table_property("app_events")
    app_labels = _table_property("app_labels")
    categories = _table_property("label_categories")
    phones = _table_property("phone_brand_device_model")
    train = _table_property("gender_age_train")
    test = _table_property("gender_age_test")
    later_events = _table_property("later_device_events")
    later_app_events = _table_property("later_app_events")
    csv_lines = _table_property("csv_lines")
    scores = _table_property("model_scores")
    polygons = _table_property("zone_polygons")
    offsets = _table_property("zone_offsets")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def has(self, *names: str) -> bool:
        """Return whether all the named tables were written successfully."""
        return all(is_write_complete(self.spark, self.path(name)) for name in names)


def create_job_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Tables, Tables]:
    """Create a job's input and output stores. `output_dir` defaults to a new directory on shared storage."""
    return Tables(spark, data_dir), Tables(spark, resolve_output_dir(spark, output_dir))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as per-epoch losses, using Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
