"""Directories on shared storage for outputs and intermediate tables.

Intermediate results are written under `spark.checkpoint.dir` rather than to executor-local storage, so losing an
executor only requires retrying its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from cohortcast.session import is_local

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all cluster nodes. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(sc.master):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cohortcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or a new unique path on shared storage."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when the enclosing `scratch_scope` or the application exits."""
    scratch_dir = f"{get_shared_root(spark)}/scratch-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the scope. Required for long-running streams."""
    scratch_dirs = []
    reset_token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(reset_token)
        for scratch_dir in scratch_dirs:
            fs, path = _get_fs_and_path(spark, scratch_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, the table has size statistics and supports column pruning.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint this run wrote for `rdd`. Call only once nothing depends on it."""
    if checkpoint_path := rdd.getCheckpointFile():
        fs, path = _get_fs_and_path(spark, checkpoint_path)
        fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, or an empty list if `directory` does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(path)
        if entry.isDirectory()
    )


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the inputs to `df`, using only file listings."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
