"""Spark sessions for the command line and for tests."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on high-degree vertex ids rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Late data must not be dropped, so streams retain state for every change and window. RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down jobs that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs, streams and multi-table copies repeat the same stages. Cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of narrow rows a task can hold in a hash table or cache without spilling.
ROWS_PER_TASK = 500_000

# Maps (session, setting) to (number of active overrides, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("edgeloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and scales with ``row_count`` to bound the rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark clean up the shuffle files of each write in the block as soon as that write finishes.

    Otherwise they remain until the driver runs garbage collection, so a job with many writes needs enough disk space
    for all of their shuffle files at once.
    """
    return overridden(spark, SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a setting within the block. Blocks may overlap across threads; the last to exit restores it."""
    with _lock:
        ref_count, original_value = _overrides.get((spark, setting)) or (
            0,
            spark.conf.get(setting),
        )
        spark.conf.set(setting, value)
        _overrides[spark, setting] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _overrides.pop((spark, setting))
            if ref_count > 1:
                _overrides[spark, setting] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)
