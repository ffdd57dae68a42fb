"""Score document quality from a small labelled set using co-training (Blum and Mitchell, 1998).

One classifier uses the text and another uses the page metadata. In each round, both score all unlabelled documents,
and each one's most confident predictions become pseudo-labels for the other. Both are then calibrated on held-out
labels and combined. The texts are read only once; the rounds scan a compact feature table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortcast.llm.buffers import rebatch_by_bytes
from cohortcast.llm.documents import (
    select_keyed_texts,
    prepare_workers,
    materialize_result,
    anti_join_rows,
)
from cohortcast.llm.quality_features import extract_text_features
from cohortcast.llm.quality_models import (
    METADATA_BUCKETS,
    VIEWS,
    CombinedViews,
    sigmoid,
)
from cohortcast.workspace import materialize

BATCH_BYTES = 4 << 20
# Pseudo-label candidates are pruned within this many salt buckets before the final ranking in a single task.
CANDIDATE_SALT_BUCKETS = 64


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings. `wanted` maps each 0/1 label column to the value required to keep a document.

    The models are fitted on at most `max_labelled` labelled documents, sampled by hash, with every `hold_out_every`-th
    held out for calibration. In each of the `rounds`, a view produces up to `per_round` pseudo-labels with probability
    at least `confidence`, in proportion to the class prior.
    """

    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    metadata: Sequence[str] = ("lang", "source", "n_chars")
    max_labelled: int = 8000
    hold_out_every: int = 4
    rounds: int = 3
    per_round: int = 200
    confidence: float = 0.95
    threshold: float = 0.5


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Score each row, returning doc_id, row_hash, `<label>_score` (the probability of 1) per label column and `keep`.

    A document is kept if the probability of every wanted value meets the threshold. Labelled documents are scored like
    all others. Labels that are null, not 0 or 1, or in conflict with another row are ignored. A label column with
    fewer than two classes gets no model: its scores are null and it rejects no rows. Null text is treated as empty,
    long text is not truncated, and null metadata is its own category. Duplicate rows and rows with a null id are each
    scored.
    """
    prepare_workers(docs.sparkSession)

    def train_and_score() -> DataFrame:
        features = materialize(_extract_features(docs, settings))
        return _score_features(features, co_train(features, labels, settings), settings)

    return materialize_result(docs, train_and_score)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `keep`, preserving all columns."""
    return anti_join_rows(
        docs, score_quality(docs, labels, settings).where(~F.col("keep"))
    )


class CoTrainer:
    """Trains both views for one label column, each on its own growing training set."""

    def __init__(self, rows: pa.Table, labels: np.ndarray, hold_out_every: int):
        is_held_out = np.zeros(len(labels), bool)
        for value in (0, 1):
            is_held_out[
                np.flatnonzero(labels == value)[hold_out_every - 1 :: hold_out_every]
            ] = True
        self.prior = labels.mean()
        self.held_out = rows.filter(is_held_out), labels[is_held_out]
        self.training = [(rows.filter(~is_held_out), labels[~is_held_out])] * len(VIEWS)
        self.views = [
            view_cls(*examples) for view_cls, examples in zip(VIEWS, self.training)
        ]

    def teach(self, view_index: int, rows: pa.Table, labels: np.ndarray) -> None:
        train_rows, train_labels = self.training[view_index]
        self.training[view_index] = pa.concat_tables(
            [train_rows, rows]
        ), np.concatenate([train_labels, labels])
        self.views[view_index] = VIEWS[view_index](*self.training[view_index])

    def combined(self) -> CombinedViews:
        return CombinedViews(self.views, self.prior, *self.held_out)


def co_train(
    features: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> dict[str, CombinedViews]:
    """Train a model for each label column that contains both classes."""
    label_aggs = [
        F.when(
            (F.min(value) == F.max(value)) & F.min(value).isin(0, 1), F.min(value)
        ).alias(f"label_{name}")
        for name in settings.wanted
        for value in [F.col(name).try_cast("double")]
    ]
    valid_labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        *label_aggs
    )
    valid_labels = valid_labels.dropna(how="all", subset=valid_labels.columns[1:])
    labelled_keys = (
        features.select("doc_id", "row_hash").distinct().join(valid_labels, "doc_id")
    )
    sample_labels = (
        labelled_keys.orderBy("row_hash").limit(settings.max_labelled).toArrow()
    )
    sample_features = _collect_features(features, sample_labels["row_hash"])

    trainers = {}
    for name in settings.wanted:
        values = sample_labels[f"label_{name}"]
        if pc.count_distinct(values).as_py() == 2:
            rows = sample_features.filter(values.is_valid())
            trainers[name] = CoTrainer(
                rows, values.drop_null().to_numpy(), settings.hold_out_every
            )

    for _ in range(settings.rounds if trainers else 0):
        pseudo_labels = _select_pseudo_labels(
            features, valid_labels, trainers, settings
        )
        if not pseudo_labels.num_rows:
            break
        rows = _collect_features(features, pseudo_labels["row_hash"])
        for group in (
            pseudo_labels.group_by(["name", "pupil"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                pc.equal(pseudo_labels["name"], group["name"]),
                pc.equal(pseudo_labels["pupil"], group["pupil"]),
            )
            trainers[group["name"]].teach(
                group["pupil"],
                rows.filter(in_group),
                pseudo_labels["label"].filter(in_group).to_numpy(),
            )
    return {name: trainer.combined() for name, trainer in trainers.items()}


def _extract_features(docs: DataFrame, settings: CoTrainingSettings) -> DataFrame:
    def hash_to_bucket(name: str):
        value = F.col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return F.pmod(F.hash(F.lit(name), value), F.lit(METADATA_BUCKETS))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "row_hash", "metadata")
            }
            yield pa.record_batch(
                passthrough_columns | extract_text_features(batch["text"])
            )

    metadata = (
        F.array(*map(hash_to_bucket, settings.metadata))
        .cast("array<int>")
        .alias("metadata")
    )
    schema = (
        "doc_id long, row_hash long, metadata array<int>, shares binary, words binary"
    )
    return select_keyed_texts(docs, metadata).mapInArrow(featurize_batches, schema)


def _collect_features(features: DataFrame, row_hashes: pa.ChunkedArray) -> pa.Table:
    """Collect the features for a bounded list of row hashes to the driver, preserving the list's order."""
    lookup_keys = features.sparkSession.createDataFrame(
        pa.table({"row_hash": row_hashes}), "row_hash long"
    )
    rows = (
        features.join(F.broadcast(lookup_keys), "row_hash", "left_semi")
        .dropDuplicates(["row_hash"])
        .toArrow()
    )
    return rows.take(pc.index_in(row_hashes, rows["row_hash"].combine_chunks()))


def _select_pseudo_labels(
    features: DataFrame,
    valid_labels: DataFrame,
    trainers: dict[str, CoTrainer],
    settings: CoTrainingSettings,
) -> pa.Table:
    """Return (name, pupil, label, row_hash) for each view's most confident predictions on unlabelled rows.

    `pupil` is the index of the student view that receives the pseudo-label. Rows already in its training set are
    excluded.
    """
    labelling_tasks = [
        (
            name,
            student_index,
            trainer.views[1 - student_index],
            trainer.training[student_index][0]["row_hash"].to_numpy(),
        )
        for name, trainer in trainers.items()
        for student_index in (0, 1)
    ]
    tasks_broadcast = features.sparkSession.sparkContext.broadcast(labelling_tasks)
    min_log_odds = math.log(settings.confidence / (1 - settings.confidence))

    def select_confident_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES, "words"):
            for name, student_index, teacher, train_hashes in tasks_broadcast.value:
                scores = teacher(batch)
                is_candidate = (np.abs(scores) >= min_log_odds) & ~np.isin(
                    batch["row_hash"].to_numpy(), train_hashes
                )
                predictions = {
                    "name": pa.repeat(name, len(batch)),
                    "pupil": pa.repeat(student_index, len(batch)),
                    "score": scores,
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "row_hash": batch["row_hash"]}
                    | predictions
                ).filter(is_candidate)

    priors = F.create_map(
        *(
            F.lit(item)
            for name, trainer in trainers.items()
            for item in (name, float(trainer.prior))
        )
    )
    quota = F.ceil(
        settings.per_round * F.abs(1 - F.col("label") - priors[F.col("name")])
    )
    candidates = (
        features.mapInArrow(
            select_confident_predictions,
            "doc_id long, row_hash long, name string, pupil long, score double",
        )
        .join(valid_labels.select("doc_id"), "doc_id", "left_anti")
        .withColumn("label", (F.col("score") > 0).cast("int"))
    )
    for salts in ([F.pmod("row_hash", F.lit(CANDIDATE_SALT_BUCKETS))], []):
        confidence_window = Window.partitionBy(
            "name", "pupil", "label", *salts
        ).orderBy(-F.round(F.abs("score"), 6), "row_hash")
        candidates = candidates.withColumn(
            "rank", F.row_number().over(confidence_window)
        ).where(F.col("rank") <= settings.per_round)
    pseudo_labels = (
        candidates.where(F.col("rank") <= quota)
        .select("name", "pupil", "label", "row_hash")
        .distinct()
        .toArrow()
    )
    tasks_broadcast.unpersist()
    return pseudo_labels.sort_by("row_hash")


def _score_features(
    features: DataFrame, models: dict[str, CombinedViews], settings: CoTrainingSettings
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES, "words"):
            scored = batch.select(["doc_id", "row_hash"])
            for name in settings.wanted:
                scores = (
                    sigmoid(models[name](batch)).round(9)
                    if name in models
                    else pa.nulls(len(batch), pa.float64())
                )
                scored = scored.append_column(f"{name}_score", pa.array(scores))
            yield scored

    schema = "doc_id long, row_hash long" + "".join(
        f", `{name}_score` double" for name in settings.wanted
    )
    keep = F.lit(True)
    for name, value in settings.wanted.items():
        keep &= F.coalesce(
            F.abs(1 - value - F.col(f"{name}_score")) >= settings.threshold, F.lit(True)
        )
    return features.mapInArrow(score_batches, schema).withColumn("keep", keep)
