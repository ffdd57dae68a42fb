"""Shared steps for training jobs: fold assignment, example preparation and prediction output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.losses import log_loss
from cohortcast.functions.text import token_family
from cohortcast.models.binning import Bins
from cohortcast.models.boosting import BoostingSettings, train_boosted
from cohortcast.models.examples import Examples
from cohortcast.models.linear import LinearSettings, train_linear
from cohortcast.models.network import (
    NetworkSettings,
    get_max_concurrent_networks,
    train_network,
)
from cohortcast.models.storage import ModelStore
from cohortcast.models.training import FitResult, Trial
from cohortcast.operators.dense import assemble_features
from cohortcast.operators.devices import get_labelled_devices, union_train_test
from cohortcast.operators.joins import join_repartitioned
from cohortcast.operators.selection import (
    compute_anova_scores,
    select_percentile,
    build_selected_vocabulary,
)
from cohortcast.operators.splits import with_holdout, with_stratified_folds
from cohortcast.operators.tokens import LOCAL_HOUR
from cohortcast.operators.vectors import Vocabulary, with_sparse_vectors
from cohortcast.plans.events import localize_events
from cohortcast.plans.features import (
    DENSE_TABLES,
    TOKENS,
    dense_features,
    build_device_tokens,
)
from cohortcast.plans.presets import StratifiedKFold, Holdout, Preset
from cohortcast.session import map_concurrently, run_concurrently
from cohortcast.sources.submissions import (
    expand_class_probabilities,
    build_submission_name,
    write_submission,
)
from cohortcast.sources.tables import Tables, create_small_df

# Validation fold for jobs that train a single model.
HELD_OUT_FOLD = 0


def assign_folds(
    tables: Tables, validation: Holdout | StratifiedKFold | None
) -> DataFrame:
    """Return the labelled devices with their targets and `fold`. If `validation` is None, all are in fold 0."""
    labelled = get_labelled_devices(tables.train)
    if validation is None:
        return labelled.withColumn("fold", F.lit(0))
    if isinstance(validation, StratifiedKFold):
        return with_stratified_folds(
            labelled, validation.n_folds, validation.seed
        ).drop("class_size")
    holdout_split = with_holdout(labelled, validation.train_percent, validation.seed)
    return holdout_split.withColumn(
        "fold", F.when(F.col("held_out"), HELD_OUT_FOLD).otherwise(1)
    ).drop("held_out")


def load_labelled_and_tokens(
    tables: Tables, preset: Preset, output: Tables, features_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled devices with fold assignments and the tokens for the preset's families.

    Tokens are read from `features_dir` if given; otherwise they are built and written to `output` first.
    """
    spark = tables.spark

    def load_or_build_tokens() -> DataFrame:
        if features_dir is not None:
            return (
                Tables(spark, features_dir)
                .read(TOKENS)
                .where(token_family(F.col("feature")).isin(*preset.families))
            )
        localized = (
            localize_events(spark, tables.folder, output.folder)
            if LOCAL_HOUR in preset.families
            else None
        )
        return output.write(
            TOKENS, build_device_tokens(tables, preset.families, localized)
        )

    return tuple(
        run_concurrently(
            spark, lambda: assign_folds(tables, preset.validation), load_or_build_tokens
        )
    )


def build_fold_vocabularies(
    tokens: DataFrame, labelled: DataFrame, preset: Preset, folds: Sequence[int]
) -> list[Vocabulary]:
    """Build a vocabulary per validation fold. Feature selection excludes that fold's labels to avoid leakage.

    Without feature selection, all folds share one vocabulary that omits only tokens too rare to affect the model.
    """
    if preset.keep_percent == 100:
        labelled_tokens = join_repartitioned(
            tokens, labelled.select("device_id"), "device_id", "left_semi"
        )
        return [Vocabulary.fit(labelled_tokens, preset.settings.min_devices)] * len(
            folds
        )
    selection = select_percentile(
        compute_anova_scores(tokens, labelled, folds), preset.keep_percent
    )
    return map_concurrently(
        tokens.sparkSession,
        lambda fold: build_selected_vocabulary(selection, fold),
        folds,
    )


def build_token_examples(
    devices: DataFrame, tokens: DataFrame, vocabulary: Vocabulary
) -> Examples:
    return Examples.store(
        with_sparse_vectors(devices, tokens, vocabulary), vocabulary.size
    )


def build_holdout_examples(
    tables: Tables, preset: Preset, output: Tables, features_dir: str | None = None
) -> tuple[Examples, Vocabulary]:
    """Build train and test token vectors for a model validated on HELD_OUT_FOLD."""
    labelled, tokens = load_labelled_and_tokens(tables, preset, output, features_dir)
    (vocabulary,) = build_fold_vocabularies(tokens, labelled, preset, [HELD_OUT_FOLD])
    return (
        build_token_examples(
            union_train_test(labelled, tables.test), tokens, vocabulary
        ),
        vocabulary,
    )


def build_fold_examples(
    devices: DataFrame, labelled: DataFrame, tokens: DataFrame, preset: Preset
) -> list[tuple[Examples, Vocabulary]]:
    """Build token vectors of `devices` for each fold. Without feature selection, all folds share one table."""
    vocabularies = build_fold_vocabularies(
        tokens, labelled, preset, range(preset.validation.n_folds)
    )

    def build_examples(vocabulary: Vocabulary) -> tuple[Examples, Vocabulary]:
        return build_token_examples(devices, tokens, vocabulary), vocabulary

    if preset.keep_percent == 100:
        return [build_examples(vocabularies[0])] * len(vocabularies)
    return map_concurrently(tokens.sparkSession, build_examples, vocabularies)


def train_token_models(
    runs: Sequence[tuple[Examples, Trial]], keep_networks: bool = True
) -> list[FitResult]:
    """Fit token models of one type. Consecutive linear or boosted trials on the same examples share data passes.

    If `keep_networks` is False, each network's weights are released as soon as its losses are computed.
    """
    settings = runs[0][1].settings
    if isinstance(settings, NetworkSettings):
        return _train_networks(runs, keep_networks)
    train_func = {LinearSettings: train_linear, BoostingSettings: train_boosted}.get(
        type(settings)
    )
    if train_func is None:
        raise ValueError(f"{type(settings).__name__} does not describe a token model")
    fits = []
    for _, group in groupby(runs, key=lambda run: id(run[0])):
        shared_examples, trials = zip(*group)
        fits += train_func(shared_examples[0], trials)
    return fits


def _train_networks(
    runs: Sequence[tuple[Examples, Trial]], keep_networks: bool
) -> list[FitResult]:
    """Train similarly sized networks concurrently, so that large ones do not limit the parallelism of small ones."""

    def train(index: int) -> FitResult:
        fit = train_network(*runs[index])
        return fit if keep_networks else replace(fit, model=None)

    spark, fits = runs[0][0].frame.sparkSession, {}
    concurrency_limits = [
        get_max_concurrent_networks(examples, trial.settings)
        for examples, trial in runs
    ]
    for max_workers in set(concurrency_limits):
        indices = [
            index
            for index, limit in enumerate(concurrency_limits)
            if limit == max_workers
        ]
        fits.update(zip(indices, map_concurrently(spark, train, indices, max_workers)))
    return [fits[index] for index in range(len(runs))]


def build_dense_examples(
    tables: Tables, preset: Preset, output: Tables, features_dir: str | None
) -> Examples:
    """Build binned vectors from the dense tables in `features_dir`; if None, write those tables to `output` first."""
    if features_dir is None:
        dense_features(tables.spark, tables.folder, output.folder)
    features = Tables(tables.spark, features_dir or output.folder)
    train = features.read(DENSE_TABLES["train"])
    test = features.read(DENSE_TABLES["test"])
    train_features = assemble_features(train)
    bins, labelled = run_concurrently(
        tables.spark,
        lambda: Bins.fit(train_features, n_features=len(test.columns) - 1),
        lambda: assign_folds(tables, preset.validation),
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast too much data.
    train_vectors = labelled.join(
        bins.transform(train_features).hint("merge"), "device_id"
    )
    test_vectors = bins.transform(assemble_features(test)).withColumn(
        "split", F.lit("test")
    )
    vectors = train_vectors.withColumn("split", F.lit("train")).unionByName(
        test_vectors, allowMissingColumns=True
    )
    return Examples.store(vectors, bins.width)


def publish_predictions(
    scored: DataFrame, preset: Preset, output: Tables, *extra_columns: str
) -> DataFrame:
    """Compute the holdout log loss from the stored `probs` and write test predictions with it in the file name."""
    held_out = F.col("fold").eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    predictions = scored.select(
        "device_id", "split", "grp", *extra_columns, held_out, "probs", "label"
    )
    valid_loss = (
        predictions.where("held_out")
        .agg(F.avg(log_loss(F.col("probs"), F.col("label"))))
        .first()[0]
    )
    write_test_predictions(
        predictions, output, build_submission_name(preset.name, valid_loss)
    )
    return predictions.drop("label").withColumn(
        "valid_loss", F.lit(valid_loss).cast("double")
    )


def write_test_predictions(predictions: DataFrame, output: Tables, name: str) -> None:
    write_submission(
        expand_class_probabilities(predictions.where(F.col("split") == "test")),
        f"{output.folder}/{name}",
    )


def get_model_store(output: Tables, name: str) -> ModelStore:
    return ModelStore(output.spark, f"{output.folder}/{name}_model")


def write_loss_history(fit: FitResult, preset: Preset, output: Tables) -> None:
    """Write the training and validation log loss for every round."""
    history = create_small_df(
        output.spark, fit.history, "round_no int, train_loss double, valid_loss double"
    )
    output.write(f"{preset.name}_history", history)
