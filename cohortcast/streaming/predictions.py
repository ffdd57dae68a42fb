"""Streaming updates to class probabilities from incoming prediction files and handset rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.cohorts import COHORTS
from cohortcast.models.storage import ModelStore
from cohortcast.operators.ordering import deduplicate_keep_first
from cohortcast.operators.tokens import build_handset_tokens
from cohortcast.sources.batched_tables import UpsertTable
from cohortcast.sources.schemas import FILE_ORDER_COLUMN, PHONES
from cohortcast.streaming.runner import (
    RunningStream,
    start_foreach_batch,
    start_upsert_stream,
)
from cohortcast.workspace import materialize


def maintain_blend(
    scores: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain the count and unweighted mean of all probabilities received for each device and class."""
    class_cols = [F.col(cohort.column).alias(cohort.name) for cohort in COHORTS]
    probabilities_df = scores.unpivot("device_id", class_cols, "grp", "value").dropna()
    keys = ["device_id", "grp"]
    blend_df = probabilities_df.groupBy(keys).agg(
        F.count("*").alias("n_values"), F.avg("value").alias("probability")
    )
    return start_upsert_stream(blend_df, keys, output_dir, interval)


def maintain_handset_scores(
    phones: DataFrame, model_dir: str, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Score each device's first handset row with a saved handset model.

    The output table keeps the row with the lowest file position regardless of arrival order, so the query is stateless.
    """
    spark = phones.sparkSession
    classifier = ModelStore(spark, model_dir).load()
    schema = f"{PHONES.stored_schema}, probs array<double>"
    table = UpsertTable(
        spark,
        f"{output_dir}/table",
        schema,
        ["device_id"],
        keep_lowest=FILE_ORDER_COLUMN,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handsets_df = materialize(
            deduplicate_keep_first(
                batch_df,
                "device_id",
                FILE_ORDER_COLUMN,
                F.min(FILE_ORDER_COLUMN).alias(FILE_ORDER_COLUMN),
            )
        )
        table.upsert(
            batch_id,
            classifier.transform(
                handsets_df, build_handset_tokens(handsets_df, classifier.families)
            ),
        )

    query = start_foreach_batch(phones, "append", process_batch, output_dir, interval)
    return RunningStream(query, lambda: table.read().drop(FILE_ORDER_COLUMN))
