"""Helpers that load the tables in a data directory as job inputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.graph import PropertyGraph
from edgeloom.scratch import new_folder
from edgeloom.sources.archive import restore_files
from edgeloom.sources.filesystem import Folder
from edgeloom.sources.raw_folder import RawFolder
from edgeloom.sources.tables import Table


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_people_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Build a property graph from the ``persons`` and ``relations`` tables."""
    return PropertyGraph.from_tables(
        table(spark, data_dir, "persons"), table(spark, data_dir, "relations")
    )


def read_contact_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Read the people graph, keeping all vertices but only the ``knows`` edges."""
    return read_people_graph(spark, data_dir).with_label("knows")


def restore_archive(
    spark: SparkSession, data_dir: str, archive_name: str = "raw_files"
) -> str:
    """Restore the files in an archive table to a new folder and return its path."""
    return restore_files(
        table(spark, data_dir, archive_name), new_folder(spark, archive_name)
    )


def restore_raw_files(spark: SparkSession, data_dir: str) -> RawFolder:
    """Restore the ``raw_files`` archive to a new folder and discover its files."""
    return RawFolder.discover(spark, restore_archive(spark, data_dir))


@contextmanager
def mounted(spark: SparkSession, path: str) -> Iterator[str]:
    """Mount a folder through ViewFS and yield a URI valid only in this session and within the ``with`` block."""
    mount_table, (scheme, authority, folder_path) = (
        f"store-{uuid.uuid4().hex}",
        Folder(spark, path).location(),
    )
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./raw"
    spark.conf.set(link_key, f"{scheme}://{authority}{quote(folder_path)}")
    try:
        yield f"viewfs://{mount_table}/raw"
    finally:
        spark.conf.unset(link_key)


def create_stored_collection(spark: SparkSession, data_dir: str) -> Table:
    """Create a collection with partition key ``name`` and populate it from ``stored_documents``."""
    collection = Table(spark, new_folder(spark, "collection"), partition_key="name")
    collection.append(table(spark, data_dir, "stored_documents"))
    return collection
