"""Detect credentials and use corpus-wide ownership counts to distinguish live secrets from published examples.

A key from a tutorial appears in the repositories of many unrelated owners, whereas a leaked key has a single owner,
however often it is repeated. All logic is written as Spark SQL expressions, and only hashes of the values are shuffled
or stored. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.documents import (
    select_row_results,
    join_row_results,
    select_keyed_texts,
    unique_column_name,
)
from cohortcast.operators.joins import join_skewed
from cohortcast.workspace import materialize


@dataclass(frozen=True)
class Detector:
    """Regex rule. Capture `group` holds the value and must end the match. Values below `min_length` are dropped."""

    kind: str
    pattern: str
    group: int
    min_length: int


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 0, 16),
    Detector("hex", r"[0-9a-f]{32,}", 0, 32),
    # Matches any long token. Reported only if it looks random, has exactly one owner and overlaps no other kind.
    Detector("bare", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", 0, 24),
)
SECRET_KINDS = [detector.kind for detector in DETECTORS]

# Keywords that mark a value as a placeholder.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)
MIN_DISTINCT_CHARACTERS = 6

ROW_KEY_COLUMNS = ["doc_id", "row_hash"]


@dataclass(frozen=True)
class OwnershipSettings:
    """Repository and owner column names, and the minimum count of each for classifying a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


def find_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return one row per detected secret.

    The columns are doc_id, row_hash, kind, start, end, value_hash, n_repositories, n_owners, verdict and match_start.
    The value spans `start` to `end`. The full match begins at `match_start`, which for an assignment is the keyword.

    The verdict is `example` for a widely copied value, otherwise `placeholder` if it does not look real, otherwise
    `live`. Null and empty texts have no findings, and long texts are not truncated. Null owners or repositories count
    as a single unknown one. Findings are deduplicated across rows with the same id and text. Null ids are preserved.
    """
    keyed_texts = select_keyed_texts(
        docs,
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    )
    matches = materialize(_matches(keyed_texts))
    candidates = join_skewed(
        _resolve_spans(matches),
        materialize(_count_repositories_and_owners(matches)),
        "value_hash",
    )
    is_example = (F.col("n_repositories") >= ownership.example_repositories) & (
        F.col("n_owners") >= ownership.example_owners
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_real"), "live")
        .otherwise("placeholder")
    )
    findings = candidates.where((F.col("kind") != "bare") | (F.col("n_owners") == 1))
    return findings.withColumn("verdict", verdict).select(
        *ROW_KEY_COLUMNS,
        "kind",
        "start",
        "end",
        "value_hash",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )


def secrets_by_document(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return doc_id and `findings`, an array of (match_start, start, kind, end, verdict), for each row of `docs`.

    Findings are ordered by match_start, then kind.
    """
    kind_order = F.array_position(F.lit(SECRET_KINDS), F.col("kind")).alias("order")
    finding = F.struct("match_start", kind_order, "start", "kind", "end", "verdict")
    findings_by_row = (
        find_secrets(docs, ownership)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.array_sort(F.collect_list(finding)).alias("all"))
    )
    findings = F.transform("found.all", lambda entry: entry.dropFields("order"))
    return select_row_results(docs, findings_by_row).select(
        "doc_id", F.coalesce(findings, F.array()).alias("findings")
    )


def mask_secrets(
    docs: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace every finding except widely copied examples with `mask`, keeping all rows and columns of `docs`.

    Overlapping or adjacent findings are merged into one mask. Texts without findings, including nulls, are unchanged.
    """
    span_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.coalesce(prev_max_end, F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    unmasked_spans = materialize(
        find_secrets(docs, ownership)
        .where(F.col("verdict") != "example")
        .withColumn(
            "gap", F.when(prev_max_end.isNull() | (prev_max_end < F.col("start")), gap)
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.array_sort(F.collect_list("gap")).alias("gaps"),
            F.max("end").alias("tail"),
        )
    )
    temp_col_name = unique_column_name(docs, "kept")
    text = F.col("text").cast("string")
    row_spans = F.col(temp_col_name)
    tail = F.struct(
        row_spans["tail"].alias("start"), F.length(text).cast("bigint").alias("end")
    )
    masked = F.array_join(
        _extract_substrings(text, F.array_append(row_spans["gaps"], tail)), mask
    )
    joined = join_row_results(docs, unmasked_spans, temp_col_name)
    return joined.withColumn(
        "text", F.when(row_spans.isNull(), text).otherwise(masked)
    ).drop(temp_col_name)


def _matches(keyed_texts: DataFrame) -> DataFrame:
    """Return all regex matches. `advance` is a match's end offset relative to the previous match's end, per kind."""

    def extract_matches(detector: Detector) -> Column:
        pattern = F.lit(detector.pattern)
        parts = F.arrays_zip(
            F.split("text", detector.pattern).alias("before"),
            F.regexp_extract_all("text", pattern, 0).alias("whole"),
            F.regexp_extract_all("text", pattern, detector.group).alias("value"),
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_length).alias("min_length"),
            F.when(F.col("text").rlike(detector.pattern), parts).alias("parts"),
        )

    metadata_cols = [*ROW_KEY_COLUMNS, "owner", "repository"]
    value = F.col("part.value")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    looks_real = has_enough_distinct_chars & ~value.rlike(PLACEHOLDER_PATTERN)
    looks_random = (
        value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]") & looks_real
    )
    is_candidate = (F.length(value) >= F.col("min_length")) & (
        (F.col("kind") != "bare") | looks_random
    )
    return (
        keyed_texts.select(
            *metadata_cols, F.inline(F.array(*map(extract_matches, DETECTORS)))
        )
        .select(
            *metadata_cols,
            "kind",
            "min_length",
            F.posexplode("parts").alias("match_no", "part"),
        )
        .where(value.isNotNull())
        .select(
            *metadata_cols,
            "kind",
            "match_no",
            (F.length("part.before") + F.length("part.whole")).alias("advance"),
            F.length("part.whole").alias("match_length"),
            F.length(value).alias("length"),
            F.when(is_candidate, F.unhex(F.sha2(value, 256))).alias("value_hash"),
            looks_real.alias("looks_real"),
        )
    )


def _resolve_spans(matches: DataFrame) -> DataFrame:
    """Compute each candidate's offsets and drop bare tokens that overlap a candidate of another kind."""
    asc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "kind")
    desc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(
        F.desc("start"), F.desc("kind")
    )
    is_specific = F.col("kind") != "bare"
    is_overlapped = (
        F.max(F.when(is_specific, F.col("end"))).over(asc_window) > F.col("start")
    ) | (F.min(F.when(is_specific, F.col("start"))).over(desc_window) < F.col("end"))
    return (
        matches.drop("owner", "repository")
        .distinct()
        .repartition(*ROW_KEY_COLUMNS)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*ROW_KEY_COLUMNS, "kind").orderBy("match_no")
            ),
        )
        .where(F.col("value_hash").isNotNull())
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("overlapped", F.coalesce(is_overlapped, F.lit(False)))
        .where(is_specific | ~F.col("overlapped"))
        .select(
            *ROW_KEY_COLUMNS,
            "kind",
            "match_start",
            "start",
            "end",
            "value_hash",
            "looks_real",
        )
    )


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value. Partial aggregation before each shuffle avoids hot keys."""
    return (
        matches.where(F.col("value_hash").isNotNull())
        .select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substrings of `text` at `spans`. Fixed-width UTF-32 avoids rescanning the text for every span."""
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")

    def extract_span(utf32: Column, span: Column) -> Column:
        start = (span["start"] * 4 + 1).cast("int")
        length = ((span["end"] - span["start"]) * 4).cast("int")
        return F.decode(
            F.concat(byte_order_mark, F.substring(utf32, start, length)), "UTF-32"
        )

    encoded_once = F.array(F.encode(text, "UTF-32"))
    return F.transform(
        encoded_once,
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )[0]
