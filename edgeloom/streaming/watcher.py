"""Discover new files in a folder and expose their metadata as a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgeloom.scratch import Scratch
from edgeloom.sources.filesystem import Folder
from edgeloom.sources.raw_folder import RawFolder

_LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


@dataclass(frozen=True)
class FolderWatcher:
    """Emits each file under ``root`` once, tracking it in a file log under ``path``. Files must arrive atomically.

    Spark's file source skips paths with a component that starts with ``_`` or ``.``. This watcher uses the same listing
    as the batch jobs, so both see the same files. An optional ``manifest`` overrides the files' ``modified_at``.
    """

    spark: SparkSession
    root: str
    path: str
    manifest: DataFrame | None = None

    def poll(self) -> None:
        """Append files that have arrived since the last poll to the file log."""
        folder = RawFolder.discover(self.spark, self.root)
        listed_files = (
            folder if self.manifest is None else folder.dated(self.manifest)
        ).files
        seen_files = self.spark.read.schema(_LISTING_SCHEMA).parquet(
            self._announcements()
        )
        with Scratch(self.spark) as scratch:
            new_files, count = scratch.count(
                listed_files.join(seen_files, "file_path", "anti")
            )
            # Write the first poll even if it is empty, so downstream jobs get a batch and create their outputs.
            if count or not seen_files.inputFiles():
                new_files.write.mode("append").parquet(self._announcements())

    def keep_polling(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll every ``interval`` until the returned query is stopped."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.poll()
        ).trigger(processingTime=interval)
        return writer.option("checkpointLocation", f"{self.path}/ticks").start()

    def stream(self) -> DataFrame:
        """Return a stream with the ``file_path``, ``size_bytes`` and ``modified_at`` of each discovered file."""
        return self.spark.readStream.schema(_LISTING_SCHEMA).parquet(
            self._announcements()
        )

    def _announcements(self) -> str:
        log_dir = f"{self.path}/announced"
        Folder(self.spark, log_dir).create()
        return log_dir
