import numpy as np
import pytest

from cohortcast.llm.quality import CoTrainingSettings, filter_by_quality, score_quality
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


# Both kinds of low-quality text are synthetic.
def cluttered(seed):
    return prose(seed).replace(" ", "### ")


def make_uppercase_text(seed):
    return prose(seed).upper()


def test_scores_held_out_documents_accurately(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 3 > 0")
    test_labels = labels.where("doc_id % 3 = 0")
    scored = score_quality(docs, train_labels).join(test_labels, "doc_id").toPandas()
    assert ((scored.quality_score >= 0.5) == scored.quality).mean() > 0.95
    assert np.mean((scored.quality_score - scored.quality) ** 2) < 0.04
    assert np.mean((scored.toxic_score - scored.toxic) ** 2) < scored.toxic.var()
    assert scored.keep[(scored.quality == 1) & (scored.toxic == 0)].mean() > 0.95


def test_co_training_learns_unlabelled_low_quality_pattern_from_metadata(spark):
    rows = [(i, prose(i), "press") for i in range(300)] + [
        (i, cluttered(i), "farm") for i in range(300, 600)
    ]
    rows += [(i, make_uppercase_text(i), "farm") for i in range(600, 660)] + [
        (i, prose(i), "press") for i in range(660, 720)
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            (900, make_uppercase_text(900), "unknown"),
            (901, prose(901), "unknown"),
        ],
    )
    labels = spark.createDataFrame(
        [(i, int(i < 300), 0) for i in range(600)], LABEL_SCHEMA
    )
    variants = (
        CoTrainingSettings(metadata=["source"], rounds=rounds) for rounds in (0, 2)
    )
    baseline_df, co_trained_df = (
        score_quality(docs, labels, settings).where("doc_id >= 900")
        for settings in variants
    )
    assert collect_sorted_rows(baseline_df, "doc_id", "keep") == [
        (900, True),
        (901, True),
    ]
    assert collect_sorted_rows(co_trained_df, "doc_id", "keep") == [
        (900, False),
        (901, True),
    ]


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (i, (prose if i % 3 else cluttered)(i)) for i in range(100, 190)
    ]
    rows += [(None, cluttered(1)), (300, cluttered(2)), (300, cluttered(2))]
    labels = [(i, int(i % 3 > 0), None) for i in range(100, 190)] * 2
    labels += [(None, 0, 1), (4, 0, 7), (4, 1, None), (999, 0, 1)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    scored = score_quality(docs, labels).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.quality_score <= 1 and row.toxic_score is None for row in scored
    )
    filtered_df = filter_by_quality(docs.repartition(5), labels)
    texts = [row.text for row in filtered_df.collect()]
    assert filtered_df.dtypes == docs.dtypes and len(texts) == sum(
        row.keep for row in scored
    )
    assert (
        texts.count(prose(4)) == 2
        and prose(6) in texts
        and not any("###" in (text or "") for text in texts)
    )


@pytest.mark.parametrize("rows", [[], [(1, prose(1)), (2, cluttered(2))]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    assert filter_by_quality(
        create_documents_df(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    ).count() == len(rows)
