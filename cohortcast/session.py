"""SparkSession setup and helpers for running jobs concurrently."""

from __future__ import annotations

import os
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar

from pyspark import SparkConf, SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets a task keep one sketch per feature instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming queries never drop late rows, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    # Training runs hundreds of short jobs, and connecting to the Python worker over TCP adds latency to each.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
}

_shipping_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings, unless overridden by `settings` or the cluster config.

    Leave `master` unset under spark-submit. All jobs also work with an externally created session.
    """
    overrides = [
        *(settings or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # Settings from spark-submit and spark-defaults.conf are only available once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    defaults = RECOMMENDED_SETTINGS | (
        LOCAL_SETTINGS if is_local(conf.get("spark.master", "local")) else {}
    )
    for name, value in defaults.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName("cohortcast").getOrCreate()


def is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, which handles all collected and broadcast data."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which --py-files has already distributed.
    archive = Path(SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip")
    with _shipping_lock:
        if archive.exists():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.write(source, source.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
