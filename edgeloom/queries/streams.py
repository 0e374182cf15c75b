"""Streaming queries over recorded feeds. Each stops and resumes its job during replay and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.audit.network import exposure_rule
from edgeloom.operators.documents import IS_EDGE, SINK, SINK_PARTITION, SOURCE
from edgeloom.operators.stored import KEY
from edgeloom.queries.inputs import table
from edgeloom.scratch import new_folder
from edgeloom.sources.archive import restore_files
from edgeloom.streaming.alerts import RuleAlerts
from edgeloom.streaming.collection import EdgeUpsert, FilesToGraph, VertexUpsert
from edgeloom.streaming.holding import PendingEdgeBuffer
from edgeloom.streaming.monitors import (
    BATCH_NO_COLUMN,
    FollowerCounts,
    RelationActivity,
    WriteBursts,
)
from edgeloom.streaming.replay import split_by_arrival, replay
from edgeloom.streaming.watcher import FolderWatcher


def stream_files_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert documents from each raw file as it arrives and return the collection with source file paths."""
    archive = table(spark, data_dir, "raw_files")
    raw_path = new_folder(spark, "raw")
    watcher = FolderWatcher(
        spark, raw_path, new_folder(spark, "watcher"), manifest=archive
    )
    job = FilesToGraph(spark, new_folder(spark, "stream"), raw_path)
    for (new_files,) in split_by_arrival([archive], "modified_at", deliveries=3):
        restore_files(new_files, raw_path)
        watcher.poll()
        job.catch_up(watcher.stream())
    return job.collection.read().select(
        *KEY, "age", "entity", "label", IS_EDGE, SOURCE, SINK, "file_path"
    )


def stream_vertex_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex documents after applying all person changes."""
    job = VertexUpsert(
        spark, new_folder(spark, "stream"), table(spark, data_dir, "persons")
    )
    replay(job, table(spark, data_dir, "person_changes"))
    return job.collection.read().select("id", "label", "name", "age", "change_id")


def stream_edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge documents, with partition keys, after applying all relation changes."""
    job = EdgeUpsert(
        spark, new_folder(spark, "stream"), table(spark, data_dir, "persons")
    )
    replay(job, table(spark, data_dir, "relation_changes"))
    return job.collection.read().select(
        *KEY, "label", IS_EDGE, SOURCE, SINK, SINK_PARTITION, "change_id"
    )


def stream_edges_await_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each new edge's unknown source vertex arrived within an hour, and when the edge was released."""
    job = PendingEdgeBuffer(
        spark, new_folder(spark, "stream"), table(spark, data_dir, "persons")
    )
    replay(
        job,
        table(spark, data_dir, "relation_changes"),
        table(spark, data_dir, "person_changes"),
    )
    job.close()
    return job.decisions().select("change_id", "fromid", "status", "released_at")


def stream_relation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edge upserts, deletes and late changes per hour and relation type."""
    job = RelationActivity(spark, new_folder(spark, "stream"))
    replay(job, table(spark, data_dir, "relation_changes"))
    return job.counts.read().drop(BATCH_NO_COLUMN)


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's followers before and after applying all relation changes."""
    job = FollowerCounts(
        spark, new_folder(spark, "stream"), table(spark, data_dir, "relations")
    )
    replay(job, table(spark, data_dir, "relation_changes"))
    return job.counts.read().drop(BATCH_NO_COLUMN)


def stream_write_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows (five-minute gap) with at least ten edge changes from the same source vertex."""
    job = WriteBursts(spark, new_folder(spark, "stream"))
    replay(job, table(spark, data_dir, "relation_changes"))
    return job.bursts(min_changes=10)


def stream_exposure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return databases that are exposed or unreadable after all requests, flagging changes from the initial verdict."""
    job = RuleAlerts(
        spark,
        new_folder(spark, "stream"),
        table(spark, data_dir, "resources"),
        exposure_rule(),
    )
    replay(job, table(spark, data_dir, "resource_requests"))
    return job.alerts.read().select("resource_id", "verdict", "request_id", "is_new")
