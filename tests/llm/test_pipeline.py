import pytest

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

# Synthetic test data; not a real credential.
LEAKED_KEY = "9b1f60c2d8a34e7f9b1f60c2d8a34e7f"
BENCHMARK_QUESTION = prose(999, 30)


def write_input_dir(spark, input_dir, rows, labels):
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_applies_every_stage_and_resumes_on_rerun(
    spark, tmp_path, plain_ids, monkeypatch
):
    rows = [
        (i, prose(i) if i % 3 else prose(i).replace(" ", " | "))
        for i in range(100, 190)
    ]
    rows += [
        (200, prose(100) + " more"),
        (201, f"{prose(201)} {BENCHMARK_QUESTION}"),
        (202, f"{prose(202, 200)} {LEAKED_KEY}"),
    ]
    input_dir = write_input_dir(
        spark,
        tmp_path,
        rows + make_edge_case_rows(),
        [(i, int(i % 3 > 0), 0) for i in range(100, 190)],
    )
    pieces = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{input_dir}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    clean_ids = {i for i in range(100, 190) if i % 3}
    ids_by_stage = [
        {row.doc_id for row in df.where("doc_id between 100 and 300").collect()}
        for df in stage_dfs
    ]
    assert ids_by_stage == [
        clean_ids | {200, 201, 202},
        clean_ids | {201, 202},
        clean_ids | {202},
        clean_ids | {202},
    ]
    redacted = stage_dfs[-1].where("doc_id = 202").first()
    assert redacted.text == f"{prose(202, 200)} <SECRET>" and redacted.n_chars == len(
        redacted.text
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(row.text)) + 1 for row in stage_dfs[-1].collect()
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").count() == len(
        pieces
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, [], [])).count()
        == 0
    )
