"""Distributed scoring of feature vectors with a trained model."""

from __future__ import annotations

import math
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.models.blocks import block_cells
from cohortcast.models.delivery import can_broadcast
from cohortcast.models.sparse import SparseRows
from cohortcast.session import ship_package
from cohortcast.workspace import materialize


class Model(Protocol):
    """Scoring interface. Models that grow with the vocabulary also provide `token_rows` and `with_token_rows`."""

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return predictions with shape (devices, classes)."""


class DistributedScorer:
    """Scores with a broadcast model. Token weights that exceed the broadcast limit are joined from a table instead."""

    def __init__(self, spark: SparkSession, model: Model):
        ship_package(spark)
        self._token_rows = None
        if hasattr(model, "token_rows") and not can_broadcast(
            spark, rows := model.token_rows
        ):
            table = pa.table(
                {
                    "feature_index": np.arange(len(rows), dtype=np.int32),
                    "weights": _to_list_array(rows),
                }
            )
            self._token_rows = materialize(spark.createDataFrame(table))
            model = model.with_token_rows(rows[:0])
        self._shared = spark.sparkContext.broadcast(model)

    def transform(self, vectors_df: DataFrame, output_col: str = "probs") -> DataFrame:
        """Return `vectors_df` with the model's twelve per-class predictions for each row in `output_col`."""
        broadcast_model = self._shared
        input_cols = [
            name
            for name in ("feature_indices", "amounts")
            if name in vectors_df.columns
        ]
        if self._token_rows is not None:
            return self._transform_in_blocks(vectors_df, input_cols, output_col)

        def predict(*input_arrays: pa.Array) -> pa.Array:
            return _to_list_array(
                broadcast_model.value.predict(SparseRows.from_arrow(*input_arrays))
            )

        return vectors_df.withColumn(
            output_col, F.arrow_udf(predict, "array<double>")(*input_cols)
        )

    def release(self) -> None:
        self._shared.destroy()

    def _transform_in_blocks(
        self, vectors_df: DataFrame, input_cols: list[str], output_col: str
    ) -> DataFrame:
        broadcast_model = self._shared

        def predict(devices: pa.Table, block_weights: pa.Table) -> pa.Table:
            flat_weights = (
                block_weights.sort_by("feature_index")["weights"]
                .combine_chunks()
                .flatten()
                .to_numpy()
            )
            model = broadcast_model.value.with_token_rows(
                flat_weights.reshape(-1, broadcast_model.value.token_rows.shape[1])
            )
            _, rows = SparseRows.from_arrow(
                *(devices[column].combine_chunks() for column in input_cols)
            ).compacted()
            return devices.append_column(
                output_col, _to_list_array(model.predict(rows))
            )

        n_cells = vectors_df.agg(F.sum(F.size("feature_indices") + 1)).first()[0] or 1
        n_blocks = math.ceil(n_cells / block_cells(vectors_df.sparkSession))
        blocks_df = materialize(
            vectors_df.withColumn(
                "_block", F.pmod(F.xxhash64("device_id"), F.lit(n_blocks))
            )
        )
        block_features_df = blocks_df.select(
            F.col("_block").alias("_for"),
            F.explode("feature_indices").alias("feature_index"),
        )
        block_weights_df = block_features_df.distinct().join(
            self._token_rows.hint("merge"), "feature_index"
        )
        schema = blocks_df.withColumn(
            output_col, F.lit(None).cast("array<double>")
        ).schema
        return (
            blocks_df.groupBy("_block")
            .cogroup(block_weights_df.groupBy("_for"))
            .applyInArrow(predict, schema)
            .drop("_block")
        )


def with_predictions(vectors_df: DataFrame, **models: Model) -> DataFrame:
    """Materialize `vectors_df` with its feature columns replaced by a probability column named after each model."""
    scorers = {
        name: DistributedScorer(vectors_df.sparkSession, model)
        for name, model in models.items()
    }
    try:
        for name, scorer in scorers.items():
            vectors_df = scorer.transform(vectors_df, name)
        return materialize(vectors_df.drop("feature_indices", "amounts"))
    finally:
        for scorer in scorers.values():
            scorer.release()


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()),
        matrix.ravel(),
    )
