"""Read and write prediction files: CSV with a header of device_id and the class names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import chain, count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_COLUMNS, COHORTS
from cohortcast.session import map_concurrently
from cohortcast.sources.csv_files import CSV_DIALECT
from cohortcast.workspace import exists

# A null marker that no file uses, to distinguish an empty-string ID ("") from a missing one.
_UNUSED_NULL_MARKER = "\x00"

_UNSAFE_PATH_CHARS = re.compile(r"[\x00-\x1f/\\:*?\[\]{}%]")


def build_submission_name(run_name: str, loss: float | None = None) -> str:
    """Return `submission_<run_name>_<loss>_<timestamp>`, escaping the run name to prevent path traversal."""
    timestamp = f"{datetime.now():%Y-%m-%d-%H-%M}"
    escaped_name = _UNSAFE_PATH_CHARS.sub(
        lambda match: quote(match[0], safe=""), run_name
    )
    parts = [
        "submission",
        escaped_name,
        None if loss is None else f"{loss:.6f}",
        timestamp,
    ]
    return "_".join(part for part in parts if part is not None)


def expand_class_probabilities(predictions_df: DataFrame) -> DataFrame:
    """Return device_id and the twelve class columns, expanded from a `probs` array in class order."""
    return predictions_df.selectExpr(
        "device_id", *[f"probs[{i}] AS {name}" for i, name in enumerate(CLASS_COLUMNS)]
    )


def write_submission(
    scores_df: DataFrame, path: str, single_file: bool = False, gzip: bool = False
) -> str:
    """Write device_id and the class columns present in `scores_df` to a new directory, and return its path.

    Existing predictions are never overwritten: if `path` exists, a numeric suffix is appended.
    `single_file` writes one sorted part file and is intended for uploads that are known to be small.
    """
    submission_df = scores_df.select(
        "device_id",
        *[
            F.col(c.column).alias(c.name)
            for c in COHORTS
            if c.column in scores_df.columns
        ],
    )
    if single_file:
        submission_df = submission_df.repartition(1).sortWithinPartitions("device_id")
    candidate_paths = chain([path], (f"{path}_{suffix}" for suffix in count(2)))
    output_path = next(
        candidate
        for candidate in candidate_paths
        if not exists(scores_df.sparkSession, candidate)
    )
    submission_df.write.options(
        **CSV_DIALECT, compression="gzip" if gzip else "none"
    ).csv(output_path)
    return output_path


def read_submissions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union prediction files as (file_no, device_id, twelve class columns).

    Each file is parsed using its own header, which may contain class names or column names. Missing classes
    and NaN values become null.
    """
    if not paths:
        raise ValueError("no prediction files were given")

    def read_file(indexed_path: tuple[int, str]) -> DataFrame:
        file_no, path = indexed_path
        raw_df = spark.read.options(
            **CSV_DIALECT, mode="FAILFAST", nullValue=_UNUSED_NULL_MARKER
        ).csv(str(path))
        if "device_id" not in raw_df.columns:
            raise ValueError(f"{path} has no device_id column")
        probability_cols = []
        for cohort in COHORTS:
            source_col = next(
                (
                    name
                    for name in (cohort.name, cohort.column)
                    if name in raw_df.columns
                ),
                None,
            )
            text = (
                F.nullif(raw_df[source_col], F.lit("")) if source_col else F.lit(None)
            )
            probability_cols.append(
                F.nanvl(text.cast("double"), F.lit(None)).alias(cohort.column)
            )
        return raw_df.select(
            F.lit(file_no).alias("file_no"), "device_id", *probability_cols
        )

    return reduce(DataFrame.union, map_concurrently(spark, read_file, enumerate(paths)))
