"""Jobs that index, score and select tokens and build design matrices from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.text import token_family
from cohortcast.operators.devices import get_labelled_devices, union_train_test
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.selection import (
    compute_anova_scores,
    select_percentile,
    build_selected_vocabulary,
)
from cohortcast.operators.splits import FOLD_SEED, with_stratified_folds
from cohortcast.operators.vectors import (
    Vocabulary,
    with_dense_vectors,
    with_sparse_vectors,
)
from cohortcast.plans.features import FAMILIES_WITH_HOURS, build_device_tokens
from cohortcast.sources.tables import Tables
from cohortcast.workspace import materialize


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct tokens indexed in sorted order, with the shape of the device-by-token matrix."""
    tokens = materialize(build_device_tokens(Tables(spark, data_dir)))
    vocabulary = Vocabulary.fit(tokens)
    return vocabulary.frame.select(
        "feature",
        "feature_index",
        token_family(F.col("feature")).alias("family"),
        "n_devices",
        F.lit(tokens.select("device_id").distinct().count())
        .cast("bigint")
        .alias("matrix_rows"),
        F.lit(vocabulary.size).cast("bigint").alias("matrix_columns"),
    )


def sparse_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector per train and test device over a shared vocabulary; fail if a device has no tokens."""
    tables = Tables(spark, data_dir)
    tokens = materialize(build_device_tokens(tables, FAMILIES_WITH_HOURS))
    vocabulary = Vocabulary.fit(tokens)
    return with_sparse_vectors(
        _build_matrix_rows(tables, vocabulary), tokens, vocabulary, required=True
    )


def prune_rare_tokens(
    spark: SparkSession, data_dir: str, min_devices: int = 5
) -> DataFrame:
    """Drop tokens that occur on fewer than `min_devices` devices and reindex the remaining features."""
    tokens = materialize(build_device_tokens(Tables(spark, data_dir)))
    frequent_tokens = join_skewed(
        tokens, Vocabulary.fit(tokens, min_devices).frame, "feature"
    )
    return frequent_tokens.select("device_id", "feature", "feature_index", "n_devices")


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ANOVA F-score of each token, including local hours, across the classes of labelled devices."""
    tables = Tables(spark, data_dir)
    scores = compute_anova_scores(
        build_device_tokens(tables, FAMILIES_WITH_HOURS),
        get_labelled_devices(tables.train),
    )
    return scores.select("feature", "n_devices", "status", "f_score")


def select_top_tokens(
    spark: SparkSession, data_dir: str, percent: int = 23
) -> DataFrame:
    """Score every token and assign a feature index to those in the top `percent`."""
    tables = Tables(spark, data_dir)
    selection = select_percentile(
        compute_anova_scores(
            build_device_tokens(tables), get_labelled_devices(tables.train)
        ),
        percent,
    )
    return selection.join(
        build_selected_vocabulary(selection).frame, "feature", "left"
    ).select(
        "feature",
        "score",
        "selected",
        F.col("feature_index").cast("int").alias("selected_index"),
    )


def selected_design_matrix(
    spark: SparkSession, data_dir: str, percent: int = 23, dense: bool = False
) -> DataFrame:
    """Build train and test vectors over the selected tokens. If `dense` is set, also add a dense `features` array."""
    tables = Tables(spark, data_dir)
    tokens = materialize(build_device_tokens(tables))
    vocabulary = build_selected_vocabulary(
        select_percentile(
            compute_anova_scores(tokens, get_labelled_devices(tables.train)), percent
        )
    )
    vectors = with_sparse_vectors(
        _build_matrix_rows(tables, vocabulary), tokens, vocabulary
    )
    return (with_dense_vectors(vectors, vocabulary.size) if dense else vectors).drop(
        "amounts"
    )


def fold_token_selection(
    spark: SparkSession,
    data_dir: str,
    percent: int = 27,
    n_folds: int = 7,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Select tokens for each fold with its own devices held out, and count how many folds select each token."""
    tables = Tables(spark, data_dir)
    labelled = with_stratified_folds(get_labelled_devices(tables.train), n_folds, seed)
    selection = select_percentile(
        compute_anova_scores(build_device_tokens(tables), labelled, range(n_folds)),
        percent,
    )
    selection_count = F.count("*").over(Window.partitionBy("feature")).cast("int")
    return selection.where("selected").select(
        "fold", "feature", "score", selection_count.alias("n_folds")
    )


def _build_matrix_rows(tables: Tables, vocabulary: Vocabulary) -> DataFrame:
    devices = union_train_test(get_labelled_devices(tables.train), tables.test)
    return devices.select(
        "device_id",
        "split",
        "grp",
        F.lit(vocabulary.size).cast("int").alias("n_features"),
    )
