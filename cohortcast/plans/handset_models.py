"""Handset models fitted on all labelled devices: persistence, batch scoring and weight inspection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.text import make_token
from cohortcast.models.storage import ModelStore, TokenClassifier
from cohortcast.models.training import Trial
from cohortcast.operators.devices import (
    class_code,
    count_devices_by_class,
    deduplicate_phones,
    get_labelled_devices,
)
from cohortcast.operators.joins import join_dimension
from cohortcast.operators.selection import NO_FOLD
from cohortcast.operators.tokens import (
    BRAND,
    HANDSET_FAMILIES,
    MODEL,
    build_handset_tokens,
)
from cohortcast.plans.features import build_device_tokens
from cohortcast.plans.modelling import (
    build_fold_vocabularies,
    assign_folds,
    build_token_examples,
    train_token_models,
)
from cohortcast.plans.presets import LINEAR_PHONE, NETWORK_PHONE, Preset
from cohortcast.sources.tables import Tables, create_small_df
from cohortcast.workspace import materialize, resolve_output_dir

INTERCEPT = "(intercept)"


def save_handset_model(
    spark: SparkSession, data_dir: str, model_dir: str, preset: Preset = LINEAR_PHONE
) -> TokenClassifier:
    """Fit a handset preset on all labelled devices, using its `refit_rounds` if set, and save the model."""
    tables = Tables(spark, data_dir)
    if preset.refit_rounds:
        preset = preset.with_settings(max_rounds=preset.refit_rounds)
    labelled = materialize(
        assign_folds(tables, None).join(
            deduplicate_phones(tables.phones), "device_id", "left"
        )
    )
    tokens = build_handset_tokens(labelled, preset.families)
    (vocabulary,) = build_fold_vocabularies(tokens, labelled, preset, [NO_FOLD])
    (fit,) = train_token_models(
        [(build_token_examples(labelled, tokens, vocabulary), Trial(preset.settings))]
    )
    classifier = TokenClassifier(fit.model, vocabulary, preset.families)
    ModelStore(spark, model_dir).save(classifier)
    return classifier


def score_saved_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Load any saved token model and score every device that has a handset row. No training data is read."""
    return _score_known_devices(
        ModelStore(spark, model_dir).load(), Tables(spark, data_dir)
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: Preset = NETWORK_PHONE,
) -> DataFrame:
    """Train and save the handset network, then score all known devices with the in-memory and reloaded models."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/{preset.name}_model"
    classifier = save_handset_model(spark, data_dir, model_dir, preset)
    trained_scores = _score_known_devices(classifier, Tables(spark, data_dir))
    return (
        score_saved_model(spark, data_dir, model_dir)
        .join(
            trained_scores.select("device_id", F.col("probs").alias("trained_probs")),
            "device_id",
        )
        .select("device_id", "n_known", "trained_probs", "probs")
    )


def l1_softmax_weights(
    spark: SparkSession, data_dir: str, l1_penalty: float = 1.0
) -> DataFrame:
    """Fit an L1-regularized softmax regression to convergence and return its per-class brand and model weights.

    `objective` is the summed log loss plus the penalty. Devices with the same handset and class are aggregated into
    one weighted row for Spark ML's logistic regression, so the cost per iteration does not grow with device count.
    """
    tables = Tables(spark, data_dir)
    labelled = get_labelled_devices(tables.train)
    class_counts = count_devices_by_class(labelled)
    schema = "feature string, grp string, weight double, objective double"
    if not class_counts:
        return create_small_df(spark, [], schema)
    tokens = F.array(
        make_token(BRAND, F.col("phone_brand")),
        make_token(MODEL, F.col("device_model")),
    ).alias("tokens")
    weighted_examples = materialize(
        labelled.join(deduplicate_phones(tables.phones), "device_id", "left")
        .groupBy(tokens, class_code(list(class_counts)).alias("label"))
        .count()
    )
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=2 * weighted_examples.count()
    ).fit(weighted_examples)
    features = [INTERCEPT, *vectorizer.vocabulary]

    weights = np.zeros((1, len(features)))
    objective = 0.0
    if len(class_counts) > 1:
        vectors = vectorizer.transform(weighted_examples)
        model = LogisticRegression(
            family="multinomial",
            weightCol="count",
            elasticNetParam=1.0,
            regParam=l1_penalty / sum(class_counts.values()),
            standardization=False,
            maxIter=1_000,
            tol=1e-7,
        ).fit(vectors)
        weights = np.column_stack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
        )
        loss = -F.log(F.get(vector_to_array("probability"), F.col("label"))) * F.col(
            "count"
        )
        objective = (
            model.transform(vectors).agg(F.sum(loss)).first()[0]
            + l1_penalty * np.abs(weights[:, 1:]).sum()
        )
    weights_df = spark.createDataFrame(
        pa.table({"feature": features, **dict(zip(class_counts, weights))})
    )
    return weights_df.unpivot("feature", None, "grp", "weight").withColumn(
        "objective", F.lit(float(objective))
    )


def _score_known_devices(classifier: TokenClassifier, tables: Tables) -> DataFrame:
    """Score devices with a handset row. Handset-only models score each distinct handset once and join back."""
    handsets = deduplicate_phones(tables.phones)

    def score_devices(devices: DataFrame, *passthrough_columns: str) -> DataFrame:
        tokens = build_device_tokens(tables, classifier.families, handsets=devices)
        return classifier.transform(
            devices.select("device_id", *passthrough_columns), materialize(tokens)
        )

    if set(classifier.families) - set(HANDSET_FAMILIES):
        return score_devices(handsets)
    # A struct join key makes the brand and model comparison null-safe.
    device_handsets = materialize(
        handsets.select(
            "device_id", F.struct("phone_brand", "device_model").alias("handset")
        )
    )
    distinct_handsets = materialize(
        device_handsets.groupBy("handset")
        .agg(F.min("device_id").alias("device_id"))
        .select("*", "handset.*")
    )
    handset_scores = materialize(
        score_devices(distinct_handsets, "handset").drop("device_id")
    )
    return join_dimension(device_handsets, handset_scores, "handset").drop("handset")
