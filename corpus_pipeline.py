"""Turn raw documents into training sequences: quality filtering, deduplication, decontamination, redaction, packing.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. See the operator that
a stage calls for how it handles nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.decontamination import drop_contaminated
from cohortcast.llm.documents import unique_column_name
from cohortcast.llm.near_duplicates import drop_near_duplicates
from cohortcast.llm.packing import pack_documents
from cohortcast.llm.quality import filter_by_quality
from cohortcast.llm.secret_scan import mask_secrets
from cohortcast.sources.tables import Tables
from cohortcast.workspace import resolve_output_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on the `labels` table in `sf_dir`."""
    return filter_by_quality(docs, Tables(spark, sf_dir).read("labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and adjust `n_chars` by the change in text length. No documents are dropped."""
    original_length_col = unique_column_name(docs, "length_before")
    masked_df = mask_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return masked_df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, write each result as Parquet, and return the last.

    Pass the `output_dir` of an interrupted run to resume after the last fully written stage.
    """
    output_store = Tables(spark, resolve_output_dir(spark, output_dir))
    docs = Tables(spark, sf_dir).read("documents")
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and output_store.has(name)
        with scratch_scope(spark):
            docs = (
                output_store.read(name)
                if resuming
                else output_store.write(name, stage(spark, docs, sf_dir))
            )
    return docs
