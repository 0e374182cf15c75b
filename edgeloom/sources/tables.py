"""Tables and collections on shared storage.

Spark's built-in append and overwrite modes can leave a partially written table, and overwrite deletes its input if a
job reads the table that it replaces. Here every write is staged in a new hidden directory and becomes visible once a
small commit file references it. Its files then move to the table root, where any plain reader sees only current rows::

    people/part-....snappy.parquet
    people/_commits/0000000002.json
    people/_retired/2/part-....snappy.parquet
    people/_writes/_write=3-a41e.../

Replaced files are archived and never deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.functions.values import column
from edgeloom.operators.keyed import filter_by_keys, union_all
from edgeloom.session import short_lived_shuffles
from edgeloom.sources.filesystem import NO_SUCCESS_FILE, Folder, scanned_bytes

_log = logging.getLogger(__name__)

# Config key for a keyed table's bucket count, used when the writer doesn't specify one.
BUCKETS_SETTING = "spark.edgeloom.buckets"

_WRITE_COLUMN = "_write"
_BUCKET_COLUMN = "_bucket"
_WRITES = "_writes"
_RETIRED = "_retired"
# Marker created in an overwrite's staging directory once the replaced files have been archived.
_CLEARED = "_CLEARED"
BYTES_PER_BUCKET = 1 << 30
_MIN_BUCKETS = 16
# Small row groups let a keyed read skip most of a bucket, and let several tasks share the file of a hot key.
_KEYED_ROW_GROUP_ROWS = 50_000
RESERVED_COLUMNS = (_WRITE_COLUMN, _BUCKET_COLUMN)


class TransactionId(NamedTuple):
    """Idempotency key for a write: the writer's name and a monotonically increasing sequence number."""

    writer: str
    number: int = 0


@dataclasses.dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``progress`` maps each writer to its last :class:`TransactionId` number."""

    format: str
    partition_key: str | None
    buckets: int
    snapshots: bool
    number: int = 0
    # The staging directories that may contain data, and whether they replace the files in the table root.
    folders: Sequence[str] = ()
    replaces: bool = False
    fields: Sequence[dict[str, Any]] = ()
    progress: Mapping[str, int] = dataclasses.field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The merged schema of all data directories."""
        return StructType.fromJson({"type": "struct", "fields": list(self.fields)})

    def includes(self, txn: TransactionId) -> bool:
        """Return whether the transaction has been committed."""
        return txn.writer in self.progress and self.progress[txn.writer] >= txn.number


class Table:
    """A table with atomic writes.

    With a ``partition_key``, rows are hashed into ``buckets`` directories and sorted by that key, so each key's rows
    are colocated regardless of cardinality. The first write fixes the format and layout. Unless the caller or the
    session sets the bucket count, that write creates one bucket per gigabyte of input, and at least one per core.

    With ``snapshots``, files stay in their staging directories. Only this class can then read the table, but a
    DataFrame stays valid across later writes, and nothing is renamed, which suits streams and object stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_key: str | None = None,
        buckets: int | None = None,
        snapshots: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._options = dict(options or {})
        self._root = Folder(spark, self.path)
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._asked_buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "0"))
        default_buckets = max(_MIN_BUCKETS, spark.sparkContext.defaultParallelism)
        self._unwritten = Commit(
            format, partition_key, self._asked_buckets or default_buckets, snapshots
        )

    def latest(self) -> Commit:
        """Return the latest commit, which has number 0 before the first write."""
        # Commit numbers are contiguous, so an exponential search finds the last one without listing a long history.
        number, stride = 0, 1
        while stride:
            if self._commits.has(_commit_file_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return (
            Commit(**json.loads(self._commits.read_text(_commit_file_name(number))))
            if number
            else self._unwritten
        )

    def exists(self) -> bool:
        """Return whether the table has a commit and hasn't been retired since."""
        return bool(self.latest().fields)

    def declare(self, schema: StructType) -> None:
        """Create an empty table that can be read before the first write. No-op if the table exists."""
        if not self.exists():
            self._commit(self._settled(), (), _merge_schema_fields((), schema), None)

    def append(self, rows: DataFrame, txn: TransactionId | None = None) -> None:
        """Append rows, allowing new or missing columns. Skips transactions that are already committed."""
        self._write(rows, txn, keep_old=True)

    def replace(self, rows: DataFrame, txn: TransactionId | None = None) -> None:
        """Overwrite the table with ``rows``. Skips transactions that are already committed."""
        self._write(rows, txn, keep_old=False)

    def grouped(self, rows: DataFrame, keys: Sequence[str], tasks: int) -> GroupedData:
        """Group by ``keys``, which include any partition key, in a shuffle that also partitions for the write.

        Rows are range-partitioned by bucket and keys, so a hot partition key is split on the other keys. There is no
        map-side aggregation, so individual groups must not be very large.
        """
        layout = self._layout_for(self.latest(), rows)
        range_columns = [column(name) for name in keys]
        if layout.partition_key in keys:
            range_columns.insert(
                0, _bucket_id(column(layout.partition_key), layout.buckets)
            )
        return rows.repartitionByRange(tasks, *range_columns).groupBy(*range_columns)

    def replace_annotated(
        self, rows: DataFrame, notes: Sequence[str], is_placed: bool = False
    ) -> DataFrame:
        """Overwrite the table and read ``rows`` back. The ``notes`` columns are stored but left out of its schema.

        Set ``is_placed`` if the rows come from :meth:`grouped` and don't need another shuffle.
        """
        self._write(rows, None, keep_old=False, notes=notes, is_placed=is_placed)
        return self._scan(
            dataclasses.replace(
                self.latest(), fields=_merge_schema_fields((), rows.schema)
            )
        ).drop(_BUCKET_COLUMN)

    def retire(self) -> None:
        """Soft-delete the table, retaining its files. It no longer exists until it is written again."""
        self._settle(self._commit(self._settled(), (), (), None, True))

    def mark(self, txn: TransactionId) -> None:
        """Record a transaction as committed without changing any data."""
        current = self._settled()
        self._commit(current, current.folders, current.fields, txn)

    def read(self, write_time: str | None = None) -> DataFrame:
        """Read the current rows, optionally adding each row's file modification time as the column ``write_time``.

        Later appends don't affect the returned DataFrame. Without ``snapshots``, an overwrite invalidates it.
        """
        return self._scan(self.latest(), write_time).drop(_BUCKET_COLUMN)

    def read_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``lookup_keys`` on all its columns, using null-safe equality.

        If those columns include the partition key, only the matching buckets are scanned.
        """
        current = self.latest()
        rows = self._scan(current)
        if current.partition_key in lookup_keys.columns:
            key = column(current.partition_key).cast(
                current.schema[current.partition_key].dataType
            )
            buckets = lookup_keys.agg(
                F.collect_set(_bucket_id(key, current.buckets))
            ).first()[0]
            rows = rows.where(F.col(_BUCKET_COLUMN).isin(buckets))
        return filter_by_keys(rows.drop(_BUCKET_COLUMN), lookup_keys)

    def read_keys(self, keys: Sequence[Any]) -> DataFrame:
        """Read the rows for the given partition key values, which may include None. Scans only their buckets."""
        current = self.latest()
        if current.partition_key is None:
            raise ValueError(f"{self.path} has no partition key")
        rows = self._scan(current)
        key = column(current.partition_key)
        key_literals = [
            F.lit(value).cast(current.schema[current.partition_key].dataType)
            for value in keys
        ]
        in_bucket = F.col(_BUCKET_COLUMN).isin(
            [_bucket_id(value, current.buckets) for value in key_literals]
        )
        matches_key = (
            key.isin(key_literals) | key.isNull()
            if None in keys
            else key.isin(key_literals)
        )
        return rows.where(in_bucket & matches_key).drop(_BUCKET_COLUMN)

    def unused_folders(self) -> list[str]:
        """List the directories of replaced or failed writes, safe to delete once no reader uses an older version."""
        current = self.latest()
        writes = {
            f"{_WRITES}/{name}": re.match(rf"{_WRITE_COLUMN}=(\d+)-", name)
            for name in self._root.names(_WRITES)
        }
        finished = [
            name
            for name, match in writes.items()
            if match and int(match[1]) <= current.number
        ]
        retired = [f"{_RETIRED}/{name}" for name in self._root.names(_RETIRED)]
        return [
            f"{self.path}/{name}"
            for name in (*retired, *finished)
            if name not in current.folders
        ]

    def _scan(self, commit: Commit, write_time: str | None = None) -> DataFrame:
        if not commit.fields:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = (
            commit.schema.add(_BUCKET_COLUMN, "integer")
            if commit.partition_key
            else commit.schema
        )

        def load_folders(folders: Sequence[str], base_dir: str) -> DataFrame:
            reader = self.spark.read.format(commit.format).options(
                **self._options, basePath=f"{self.path}/{base_dir}"
            )
            rows = reader.schema(schema).load(
                [f"{self.path}/{folder}" for folder in folders]
            )
            time_columns = (
                [F.col("_metadata.file_modification_time").alias(write_time)]
                if write_time
                else []
            )
            return rows.select(*map(column, schema.names), *time_columns)

        # If a writer was interrupted while moving files to the table root, some are still in its staging directory.
        staging_dirs = (
            commit.folders
            if commit.snapshots
            else list(filter(self._root.has, commit.folders))
        )
        scans = [load_folders(staging_dirs, _WRITES)] if staging_dirs else []
        if not commit.snapshots and not self._is_stale(commit):
            scans.append(load_folders([""], ""))
        if scans:
            return union_all(scans)
        schema = schema.add(write_time, "timestamp") if write_time else schema
        return (
            self.spark.range(0)
            .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )

    def _layout_for(self, current: Commit, rows: DataFrame) -> Commit:
        """Return ``current`` with the bucket count to use when writing ``rows``."""
        if current.number or self._asked_buckets or not current.partition_key:
            return current
        buckets_by_size = math.ceil(scanned_bytes(rows) / BYTES_PER_BUCKET)
        return dataclasses.replace(
            current, buckets=max(current.buckets, buckets_by_size)
        )

    def _write(
        self,
        rows: DataFrame,
        txn: TransactionId | None,
        keep_old: bool,
        notes: Sequence[str] = (),
        is_placed: bool = False,
    ) -> None:
        current = self._settled()
        if txn and current.includes(txn):
            return
        requested = self._unwritten
        if requested.partition_key not in (
            None,
            current.partition_key,
        ) or requested.format not in ("parquet", current.format):
            raise ValueError(
                f"{self.path} is stored as {current.format} with partition key {current.partition_key}"
            )
        if unexpected := [
            name
            for name in self._root.names()
            if not _is_data_entry(name) and not name.startswith(("_", "."))
        ]:
            raise FileExistsError(
                f"a table needs a folder of its own, but {self.path} holds {unexpected[0]}"
            )
        fields = _merge_schema_fields(
            current.fields if keep_old else (), rows.drop(*notes).schema
        )
        staging_dir = (
            f"{_WRITES}/{_WRITE_COLUMN}={current.number + 1}-{uuid.uuid4().hex}"
        )
        writer = rows.write
        defaults = {"compression": "snappy"}
        if current.partition_key:
            current = self._layout_for(current, rows)
            key = column(current.partition_key)
            # Unlike a repartition, a rebalance spreads the bucket of a hot key over several tasks. Rows with a null key
            # are often the majority and need no sorting, so they stay grouped by input partition.
            shuffle_keys = {
                _BUCKET_COLUMN: _bucket_id(key, current.buckets),
                _WRITE_COLUMN: F.when(key.isNull(), F.spark_partition_id()),
            }
            partitioned = (
                rows.withColumns(shuffle_keys)
                if is_placed
                else rows.withColumns(shuffle_keys).hint("rebalance", *shuffle_keys)
            )
            writer = (
                partitioned.drop(_WRITE_COLUMN)
                .sortWithinPartitions(_BUCKET_COLUMN, key)
                .write.partitionBy(_BUCKET_COLUMN)
            )
            defaults["parquet.block.row.count.limit"] = str(_KEYED_ROW_GROUP_ROWS)
        options = (
            {**defaults, **self._options}
            if current.format == "parquet"
            else self._options
        )
        with short_lived_shuffles(rows.sparkSession):
            writer.format(current.format).options(**options, **NO_SUCCESS_FILE).save(
                f"{self.path}/{staging_dir}"
            )
        folders = (
            [*current.folders, staging_dir]
            if keep_old and current.snapshots
            else [staging_dir]
        )
        self._settle(self._commit(current, folders, fields, txn, not keep_old))
        if not current.snapshots:
            Folder(self.spark, f"{self.path}/{staging_dir}").remove()

    def _commit(
        self,
        base: Commit,
        folders: Sequence[str],
        fields: Sequence[dict],
        txn: TransactionId | None,
        replaces: bool = False,
    ) -> Commit:
        progress = {**base.progress, txn.writer: txn.number} if txn else base.progress
        updates = {
            "folders": folders,
            "replaces": replaces,
            "fields": fields,
            "progress": progress,
        }
        commit = dataclasses.replace(base, number=base.number + 1, **updates)
        self._commits.publish_text(
            _commit_file_name(commit.number), json.dumps(dataclasses.asdict(commit))
        )
        _log.info("%s is at commit %d", self.path, commit.number)
        return commit

    def _settled(self) -> Commit:
        """Return the latest commit after completing any of its pending file moves."""
        current = self.latest()
        self._settle(current)
        return current

    def _settle(self, commit: Commit) -> None:
        """Move files so the table root contains exactly the commit's data. Safe to retry after any interruption."""
        if commit.snapshots:
            return
        if self._is_stale(commit):
            if replaced := list(filter(_is_data_entry, self._root.names())):
                self._root.create(f"{_RETIRED}/{commit.number}")
            for name in replaced:
                self._root.move(name, f"{_RETIRED}/{commit.number}/{name}")
            for folder in commit.folders:
                self._root.create(f"{folder}/{_CLEARED}")
        for folder in filter(self._root.has, commit.folders):
            existing = set(self._root.names())
            for name in filter(_is_data_entry, self._root.names(folder)):
                # If the bucket directory already exists, move the new files into it individually.
                paths = (
                    [f"{name}/{file}" for file in self._root.names(f"{folder}/{name}")]
                    if name in existing
                    else [name]
                )
                for path in paths:
                    self._root.move(f"{folder}/{path}", path)

    def _is_stale(self, commit: Commit) -> bool:
        """Return whether the table root may still contain files that the commit replaces."""
        exists = self._root.has
        return commit.replaces and all(
            exists(folder) and not exists(f"{folder}/{_CLEARED}")
            for folder in commit.folders
        )


def _is_data_entry(name: str) -> bool:
    """Return whether a directory entry is a Spark part file or a bucket directory."""
    return name.startswith(("part-", f"{_BUCKET_COLUMN}="))


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _bucket_id(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _merge_schema_fields(
    existing_fields: Sequence[dict], schema: StructType
) -> list[dict]:
    """Return the existing fields followed by any new fields in ``schema``."""
    merged = {field["name"].lower(): field for field in existing_fields}
    for field in schema.toNullable().jsonValue()["fields"]:
        if field["name"].lower() in RESERVED_COLUMNS:
            raise ValueError(f"the column name {field['name']!r} is reserved")
        stored = merged.setdefault(field["name"].lower(), field)
        if (stored["name"], stored["type"]) != (field["name"], field["type"]):
            raise ValueError(
                f"column {field['name']!r} doesn't fit the stored {stored['name']!r} {stored['type']}"
            )
    return list(merged.values())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a :class:`Table` with its stored schema, falling back to plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.latest().number else spark.read.parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Snappy Parquet table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
