"""Run the jobs on the sample documents and compare the results with reference implementations."""

import hashlib
import zlib

import numpy as np
import pytest
from cohortcast.llm.__main__ import main
from tests.llm.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        sorted(
            spark.read.parquet(f"{small_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_cli_writes_shard_manifest(spark, small_dir, texts, tmp_path):
    main(["shard_documents", "--data", small_dir, "--result", f"{tmp_path}/manifest"])
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/manifest"), "doc_id", "size", "text_crc32"
    ) == sort_rows(expected)
