from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edgeloom.scratch import Scratch, new_folder, get_shared_folder
from edgeloom.sources.filesystem import Folder
from edgeloom.sources.tables import TransactionId, Table, read_table
from edgeloom.streaming.upserts import UpsertTable
from tests.helpers import bag, with_failing_evaluation


def test_append_merges_compatible_schemas(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.sql("SELECT 'v' AS id, '34' AS age"))
    table.append(spark.sql("SELECT true AS _isEdge, 'e' AS id"))
    assert table.read().columns == ["id", "age", "_isEdge"]
    assert bag(read_table(spark, str(tmp_path))) == bag(
        [("v", "34", None), ("e", None, True)]
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }
    with pytest.raises(ValueError, match="doesn't fit"):
        table.append(spark.sql("SELECT 34 AS age"))


@pytest.mark.parametrize("snapshots", [False, True])
def test_replace_accepts_query_on_same_table(spark, tmp_path, snapshots):
    table = Table(spark, str(tmp_path), snapshots=snapshots)
    table.append(spark.range(3))
    original_df = table.read()
    for _ in range(5):
        table.replace(table.read().select((F.col("id") + 1).alias("id")))
    assert bag(table.read()) == bag([(5,), (6,), (7,)])
    assert len(table.unused_folders()) == 5
    if snapshots:
        assert bag(original_df) == bag([(0,), (1,), (2,)])
    else:
        assert bag(spark.read.parquet(str(tmp_path))) == bag(table.read())


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2, 3])
def test_table_recovers_from_interrupted_file_moves(spark, tmp_path, moves_before_stop):
    table = Table(spark, str(tmp_path), partition_key="id", buckets=2)
    original_move = Folder.move
    move_counter = count()
    table.append(spark.range(10))

    def move_or_fail(*args):
        if next(move_counter) == moves_before_stop:
            raise OSError("made to fail")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made to fail"
    ):
        patch.setattr(Folder, "move", move_or_fail)
        table.replace(spark.range(10, 20))
    assert bag(table.read()) == bag(spark.range(10, 20))
    table.append(spark.range(20, 30))
    assert (
        bag(spark.read.parquet(str(tmp_path)).select("id"))
        == bag(table.read())
        == bag(spark.range(10, 30))
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(Exception, match="made to fail"):
        write(table, with_failing_evaluation(spark.range(100)), TransactionId("job"))
    assert bag(table.read()) == bag([(0,)])
    assert not table.latest().includes(TransactionId("job"))


@pytest.mark.parametrize("layout", [{"partition_key": "id"}, {"format": "json"}])
def test_append_rejects_mismatched_storage_layout(spark, tmp_path, layout):
    Table(spark, str(tmp_path)).append(spark.range(1))
    with pytest.raises(ValueError, match="is stored as parquet"):
        Table(spark, str(tmp_path), **layout).append(spark.range(1))


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path)).replace(spark.range(1))


def test_append_is_idempotent_per_transaction_id(spark, tmp_path):
    for txn_id in (
        TransactionId("a", 0),
        TransactionId("a", 1),
        TransactionId("a", 1),
        TransactionId("a", 0),
        TransactionId("b", 0),
    ):
        Table(spark, str(tmp_path)).append(spark.range(1), txn_id)
    assert Table(spark, str(tmp_path)).read().count() == 3


def test_read_raises_for_missing_table_but_not_empty_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_key="name")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.createDataFrame([], "name string, id string"))
    assert (table.read().columns, table.read().count()) == (["name", "id"], 0)


def test_key_lookup_prunes_buckets(spark, tmp_path):
    names = [None, "", "a/b=c", "x" * 5000, *map(str, range(200))]
    rows = [(name, i) for name in names for i in range(2)]
    documents_df = spark.createDataFrame(rows, "name string, n int")
    Table(spark, str(tmp_path), partition_key="name", buckets=16).append(documents_df)
    for path in tmp_path.rglob("*.parquet"):
        if not set(pq.ParquetFile(path).read()["name"].to_pylist()) & set(names[:4]):
            # Corrupt the files that should be pruned so the test fails if they are read.
            path.write_bytes(b"not Parquet")
    assert bag(Table(spark, str(tmp_path)).read_keys(names[:4])) == bag(rows[:8])
    assert Table(spark, str(tmp_path)).read_keys([]).count() == 0
    keys_df = spark.createDataFrame(zip(names[:4]), "name string")
    assert bag(Table(spark, str(tmp_path)).read_for(keys_df)) == bag(rows[:8])


def test_upserts_keep_latest_version_and_tombstones_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("edgeloom.streaming.upserts.MAX_WRITES", 2)
    table = UpsertTable(
        Table(spark, str(tmp_path), snapshots=True), ["key"], ["version"]
    )
    batches = [
        [("a", 1, True), (None, 1, True)],
        [("a", 5, False)],
        [(None, 3, True)],
        [("a", 4, True), (None, 2, True)],
    ]
    for batch in batches:
        table.apply(
            spark.createDataFrame(batch, "key string, version int, _live boolean")
        )
    assert bag(table.read()) == bag([(None, 3)])
    assert len(table.table.latest().folders) == 2


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    scratch_root = Path(new_folder(spark, "unused")).parent
    assert scratch_root.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_root.iterdir())
    with Scratch(spark) as scratch:
        materialized_df, row_count = scratch.count(spark.range(5))
        assert row_count == 5
        assert all(str(scratch_root) in path for path in materialized_df.inputFiles())
    assert set(scratch_root.iterdir()) == initial_paths


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        "edgeloom.scratch.SHARED_FOLDER_SETTING", "spark.checkpoint.dir.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(spark) == spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_bucket_count_is_derived_from_first_write_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.unset("spark.edgeloom.buckets")
    session.range(0, 2_000, numPartitions=1).write.parquet(str(tmp_path / "source"))
    source_df = session.read.parquet(str(tmp_path / "source"))
    source_bytes = sum(
        file.stat().st_size for file in (tmp_path / "source").glob("part-*")
    )
    expected_buckets = 17 + spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "edgeloom.sources.tables.BYTES_PER_BUCKET",
        source_bytes / (expected_buckets - 0.5),
    )

    auto_bucket_table = Table(session, str(tmp_path / "sized"), partition_key="id")
    auto_bucket_table.append(source_df)
    auto_bucket_table.append(source_df.union(source_df))
    assert auto_bucket_table.latest().buckets == expected_buckets
    assert auto_bucket_table.read_keys([7]).count() == 3

    fixed_bucket_table = Table(
        session, str(tmp_path / "fixed"), partition_key="id", buckets=2
    )
    fixed_bucket_table.append(source_df)
    assert fixed_bucket_table.latest().buckets == 2
