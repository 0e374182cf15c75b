"""Streaming jobs match the batch result despite out-of-order delivery and a mid-batch crash."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edgeloom.audit.network import exposure_rule
from edgeloom.queries import streams_sql
from edgeloom.queries.inputs import table
from edgeloom.sources.tables import TransactionId
from edgeloom.streaming.alerts import RuleAlerts
from edgeloom.streaming.collection import EdgeUpsert, FilesToGraph, VertexUpsert
from edgeloom.streaming.holding import PendingEdgeBuffer
from edgeloom.streaming.monitors import FollowerCounts, RelationActivity, WriteBursts
from edgeloom.streaming.replay import replay
from edgeloom.streaming.watcher import FolderWatcher
from tests.helpers import (
    PERSONS_SCHEMA,
    RELATIONS_SCHEMA,
    assert_matches_sql,
    bag,
    connect_duckdb,
    crash_before_commit,
    session_settings,
    write_files,
)
from tests.odd_rows import timestamp_at

CHANGE_FEED_SCHEMA = (
    "change_id long, changed_at timestamp, arrived_at timestamp, op string"
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, path, schema):
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self.deliver([])
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def deliver(self, data):
        data = (
            self._spark.createDataFrame(data, self._schema)
            if isinstance(data, list)
            else data
        )
        data.coalesce(1).write.mode("append").parquet(self._path)


@pytest.fixture
def run_scrambled(spark, odd_data, tmp_path, monkeypatch):
    """Deliver feeds in three random batches, recreating the job for each run and injecting a crash in the second."""
    monkeypatch.setattr("edgeloom.streaming.upserts.MAX_WRITES", 2)

    def run(make_job, feed_names, crash_at):
        feeds = [table(spark, odd_data, name) for name in feed_names]
        sources = [
            FileStreamSource(spark, tmp_path / name, feed.schema)
            for name, feed in zip(feed_names, feeds, strict=True)
        ]
        streams = [source.stream for source in sources]
        for batch_index in range(3):
            for feed, source in zip(feeds, sources, strict=True):
                source.deliver(feed.where(F.floor(F.rand(5) * 3) == batch_index))
            if batch_index == 1:
                failing_job = make_job(f"{tmp_path}/job")
                with crash_before_commit(crash_at):
                    failing_job.catch_up(*streams)
            job = make_job(f"{tmp_path}/job")
            job.catch_up(*streams)
        return job

    return run


def assert_final_state_matches_sql(df, sql, data_dir):
    assert_matches_sql(
        df.select(connect_duckdb(data_dir).sql(sql).columns), sql, data_dir
    )


def test_vertex_upsert(spark, odd_data, run_scrambled):
    persons = table(spark, odd_data, "persons")
    job = run_scrambled(
        lambda path: VertexUpsert(spark, path, persons),
        ["person_changes"],
        "quarantine",
    )
    assert_final_state_matches_sql(
        job.collection.read(), streams_sql.STREAM_VERTEX_UPSERT, odd_data
    )
    assert_final_state_matches_sql(
        job.quarantine.read(),
        "SELECT DISTINCT * FROM person_changes WHERE id IS NULL",
        odd_data,
    )
    assert job.collection.read_keys(["Ann", "Bea"]).count() == 0


def test_edge_upsert(spark, odd_data, run_scrambled):
    persons = table(spark, odd_data, "persons")
    job = run_scrambled(
        lambda path: EdgeUpsert(spark, path, persons),
        ["relation_changes"],
        "collection",
    )
    assert_final_state_matches_sql(
        job.collection.read(), streams_sql.STREAM_EDGE_UPSERT, odd_data
    )
    endpoints_exist = (
        "fromid IN (SELECT id FROM persons) AND toid IN (SELECT id FROM persons)"
    )
    dangling_edges_sql = (
        f"SELECT DISTINCT * FROM relation_changes WHERE ({endpoints_exist}) IS NOT TRUE"
    )
    assert_final_state_matches_sql(job.quarantine.read(), dangling_edges_sql, odd_data)


def test_pending_edge_buffer(spark, odd_data, run_scrambled):
    persons = table(spark, odd_data, "persons")
    feed_names = ["relation_changes", "person_changes"]
    job = run_scrambled(
        lambda path: PendingEdgeBuffer(spark, path, persons), feed_names, "expired"
    )
    job.close()
    assert_final_state_matches_sql(
        job.decisions(), streams_sql.STREAM_EDGES_AWAIT_VERTEX, odd_data
    )


def test_relation_activity(spark, odd_data, run_scrambled):
    job = run_scrambled(
        lambda path: RelationActivity(spark, path), ["relation_changes"], "counts"
    )
    assert_final_state_matches_sql(
        job.counts.read(), streams_sql.STREAM_RELATION_ACTIVITY, odd_data
    )
    late_events_sql = "SELECT DISTINCT * FROM relation_changes WHERE arrived_at > changed_at + INTERVAL 2 HOUR"
    assert_final_state_matches_sql(
        spark.read.parquet(job.late_path), late_events_sql, odd_data
    )


def test_follower_counts(spark, odd_data, run_scrambled):
    relations = table(spark, odd_data, "relations")
    job = run_scrambled(
        lambda path: FollowerCounts(spark, path, relations),
        ["relation_changes"],
        "follows",
    )
    assert_final_state_matches_sql(
        job.counts.read(), streams_sql.STREAM_FOLLOWER_COUNTS, odd_data
    )


def test_small_batch_reads_only_affected_state_buckets(spark, tmp_path):
    follows = [(f"fan{i}", f"star{i}", "follows") for i in range(200)]
    with session_settings(spark, {"spark.edgeloom.buckets": "16"}):
        job = FollowerCounts(
            spark, f"{tmp_path}/job", spark.createDataFrame(follows, RELATIONS_SCHEMA)
        )
    keys_by_file = {
        path: pq.ParquetFile(path).read(use_threads=False)[0].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    }
    unrelated_files = [
        path for path, keys in keys_by_file.items() if not {"fan1", "star1"} & set(keys)
    ]
    assert len(unrelated_files) == len(keys_by_file) - 2 > 20
    for path in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")

    source = FileStreamSource(
        spark, tmp_path / "inbox", f"{CHANGE_FEED_SCHEMA}, {RELATIONS_SCHEMA}"
    )
    source.deliver([(1, timestamp_at(0), timestamp_at(0), "delete", *follows[1])])
    job.catch_up(source.stream)
    assert bag(
        job.counts.read_keys(["star1"]).select("followers_before", "followers_now")
    ) == bag([(1, 0)])


def test_write_bursts(spark, odd_data, run_scrambled):
    job = run_scrambled(
        lambda path: WriteBursts(spark, path), ["relation_changes"], "sessions"
    )
    assert_final_state_matches_sql(
        job.bursts(), streams_sql.STREAM_WRITE_BURSTS, odd_data
    )


def test_alerts(spark, odd_data, run_scrambled):
    resources = table(spark, odd_data, "resources")
    rule = exposure_rule()
    job = run_scrambled(
        lambda path: RuleAlerts(spark, path, resources, rule),
        ["resource_requests"],
        "alerts",
    )
    assert_final_state_matches_sql(
        job.alerts.read(), streams_sql.STREAM_EXPOSURE_ALERTS, odd_data
    )


def test_horizon_causes_no_data_loss_for_feed_in_arrival_order(
    spark, odd_data, tmp_path
):
    job = WriteBursts(spark, str(tmp_path), horizon="1 hour")
    replay(job, table(spark, odd_data, "relation_changes"), deliveries=3)
    assert_final_state_matches_sql(
        job.bursts(), streams_sql.STREAM_WRITE_BURSTS, odd_data
    )


def test_pending_edge_expires_then_is_released_by_out_of_order_vertex(spark, tmp_path):
    edge_source = FileStreamSource(
        spark, tmp_path / "edges", f"{CHANGE_FEED_SCHEMA}, {RELATIONS_SCHEMA}"
    )
    person_source = FileStreamSource(
        spark, tmp_path / "people", f"{CHANGE_FEED_SCHEMA}, {PERSONS_SCHEMA}"
    )
    job = PendingEdgeBuffer(
        spark, f"{tmp_path}/job", spark.createDataFrame([], PERSONS_SCHEMA)
    )

    def upsert_person_and_get_statuses(person_id, seconds):
        person_source.deliver(
            [
                (
                    seconds,
                    timestamp_at(0),
                    timestamp_at(seconds),
                    "upsert",
                    person_id,
                    None,
                    None,
                )
            ]
        )
        job.catch_up(edge_source.stream, person_source.stream)
        return [
            [row.status for row in output.read().collect()]
            for output in (job.released, job.expired)
        ]

    edge_source.deliver(
        [(1, timestamp_at(0), timestamp_at(0), "upsert", "new", "x", "knows")]
    )
    assert upsert_person_and_get_statuses("other", 3600) == [[], []]
    assert upsert_person_and_get_statuses("other", 3601) == [[], ["expired"]]
    assert upsert_person_and_get_statuses("new", 3600) == [["waited"], []]


def test_watched_folder_is_ingested_continuously_and_invalid_rows_are_quarantined(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw zone 100%"
    # The truncated line and the missing id are synthetic.
    write_files(
        raw_dir,
        {"day 1/person.txt": "id,name,age\na,Ann,30\na,Ann,31\n,Nobody,1\ncut\n"},
    )
    job = FilesToGraph(spark, f"{tmp_path}/job", str(raw_dir))
    watcher = FolderWatcher(spark, str(raw_dir), f"{tmp_path}/watcher")
    queries = [
        watcher.keep_polling("1 second"),
        *job.start(watcher.stream(), interval="100 milliseconds"),
    ]

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not all(
            output.latest().includes(TransactionId("stream", batch_id))
            for output in (job.collection.table, job.quarantine)
        ):
            assert time.monotonic() < deadline and all(
                query.exception() is None for query in queries
            )
            time.sleep(0.1)

    try:
        await_batch(0)
        assert bag(job.collection.read().select("id", "age")) == bag([("a", "31")])
        new_files = {
            "_late/person.txt": "age,id,name\n29,a,Ann\n",
            ".drop/relation.txt": "fromid,toid\na,b\n",
        }
        write_files(tmp_path / "upload", new_files)
        (tmp_path / "upload").rename(raw_dir / "día 2+")
        await_batch(1)
    finally:
        for query in queries:
            query.stop()
    assert bag(job.collection.read().select("id", "age")) == bag(
        [("a", "29"), ("a_b", None)]
    )
    assert bag(job.quarantine.read().select("reason")) == bag(
        [("null_key",), ("too_few_fields",)]
    )
