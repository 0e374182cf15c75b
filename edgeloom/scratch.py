"""Materialize intermediate tables in the cluster's shared folder.

Writing a DataFrame out and reading it back truncates its lineage, so losing an executor reruns one task rather than
a whole iterative job. It also gives the planner accurate size statistics and enables column pruning downstream.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeloom.session import short_lived_shuffles
from edgeloom.sources.filesystem import NO_SUCCESS_FILE, Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each shared folder to the subfolder created for this run.
_run_folders: dict[str, str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. In local mode, fall back to the warehouse directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the application exits."""
    shared_folder = get_shared_folder(spark)
    with _lock:
        if shared_folder not in _run_folders:
            path = f"{shared_folder}/edgeloom-{uuid.uuid4().hex}"
            folder = Folder(spark, path)
            folder.create()
            folder.remove_at_exit()
            _run_folders[shared_folder] = path
    return f"{_run_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary folder for intermediate tables. When used as a context manager, it is deleted on exit.

    ``compression`` overrides the session's Parquet compression codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._path = new_folder(spark, "scratch")
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self._path).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that scans the result."""
        path = f"{self._path}/{uuid.uuid4().hex}"
        with short_lived_shuffles(df.sparkSession):
            df.write.options(**NO_SUCCESS_FILE).parquet(
                path, compression=self._compression
            )
        materialized = self._spark.read.schema(df.schema).parquet(path)
        self._tables[materialized] = path
        return materialized

    def combined(self, tables: Sequence[DataFrame]) -> DataFrame:
        """Union tables returned by :meth:`keep` in a single scan. They must share the same schema."""
        return self._spark.read.schema(tables[0].schema).parquet(
            *(self._tables[table] for table in tables)
        )

    def release(self, df: DataFrame) -> None:
        """Delete a materialized table that is no longer needed. Do nothing if this instance did not write it."""
        if path := self._tables.pop(df, None):
            Folder(self._spark, path).remove()

    def measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`keep`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        materialized = self.keep(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return materialized, observation.get

    def count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also return the row count observed during the write."""
        materialized, metrics = self.measure(df, rows_written=F.count("*"))
        return materialized, metrics["rows_written"]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that is retained until the application exits."""
    return Scratch(df.sparkSession).keep(df)
