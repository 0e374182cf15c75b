"""Replay of recorded tables through a streaming job, for backfills and recovery testing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.concurrency import run_concurrently
from edgeloom.operators.keyed import union_all
from edgeloom.streaming.job import StreamJob


def split_by_arrival(
    feeds: Sequence[DataFrame], arrival_column: str = "arrived_at", deliveries: int = 2
) -> list[list[DataFrame]]:
    """Split the feeds into equal arrival-time intervals, returning one DataFrame per feed for each interval."""
    arrival_ts = F.unix_seconds(arrival_column)
    min_ts, max_ts = (
        union_all(feed.select(arrival_column) for feed in feeds)
        .agg(F.min(arrival_ts), F.max(arrival_ts))
        .first()
    )
    interval_index = (
        F.floor((arrival_ts - min_ts) * deliveries / (max_ts - min_ts + 1))
        if min_ts is not None
        else F.lit(0)
    )
    return [
        [feed.where(F.coalesce(interval_index, F.lit(0)) == index) for feed in feeds]
        for index in range(deliveries)
    ]


def replay(job: StreamJob, *feeds: DataFrame, deliveries: int = 2) -> None:
    """Replay the feeds in chunks from :func:`split_by_arrival`, restarting the job's queries for each chunk."""
    spark = job.spark
    input_paths = [f"{job.path}/inbox-{index}" for index in range(len(feeds))]
    for chunks in split_by_arrival(feeds, deliveries=deliveries):
        writers = (chunk.write.mode("append") for chunk in chunks)
        run_concurrently(
            spark,
            *(
                partial(writer.parquet, path)
                for writer, path in zip(writers, input_paths, strict=True)
            ),
        )
        readers = (spark.readStream.schema(feed.schema) for feed in feeds)
        job.catch_up(
            *(
                reader.parquet(path)
                for reader, path in zip(readers, input_paths, strict=True)
            )
        )
