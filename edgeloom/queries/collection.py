"""Queries that read, inspect and maintain the stored collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import inspection
from edgeloom.operators.keyed import union_all
from edgeloom.operators.stored import KEY
from edgeloom.plans import maintain
from edgeloom.queries.inputs import read_people_graph, create_stored_collection, table
from edgeloom.scratch import new_folder

FETCHED_NAMES = ("Velmo", "Greeter", "Orvane Bulletin")


def collection_keyed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents bucketed by name, then read ``FETCHED_NAMES`` without scanning the other buckets."""
    return create_stored_collection(spark, data_dir).read_keys(FETCHED_NAMES)


def collection_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored documents of every format back to person and relation rows with decoded ids."""
    paths = (
        new_folder(spark, output_name)
        for output_name in ("person", "relation", "quarantine")
    )
    persons, relations, _ = maintain.export_tables(
        table(spark, data_dir, "stored_documents"), *paths
    )
    return union_all(
        df.select("doc_no", F.lit(name).alias("table_name"), *df.columns[1:])
        for name, df in (("person", persons), ("relation", relations))
    )


def collection_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored edges with an endpoint that is missing or has a different partition key."""
    return inspection.find_broken_links(table(spark, data_dir, "stored_documents"))


def collection_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the collection's implicit schema by counting fields and JSON types per document kind."""
    return inspection.count_field_types(table(spark, data_dir, "stored_documents"))


def collection_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys to add, update or remove so that the collection matches the curated tables."""
    return inspection.diff_collection(
        table(spark, data_dir, "stored_documents"), read_people_graph(spark, data_dir)
    )


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and bytes per partition key (name) and rank by size to find hot partitions."""
    return inspection.compute_partition_sizes(
        table(spark, data_dir, "stored_documents")
    )


def collection_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the collection and return the latest document per key with its pre-compaction version count."""
    return maintain.compact(create_stored_collection(spark, data_dir)).select(
        *KEY, "doc_no", "written_at", "body", "versions"
    )


def collection_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing partition keys on stored edges and report the outcome for each."""
    return maintain.backfill_edge_keys(
        create_stored_collection(spark, data_dir), table(spark, data_dir, "persons")
    )


def person_rename_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's latest names to the collection and list documents whose partition keys changed."""
    return maintain.propagate_renames(
        create_stored_collection(spark, data_dir),
        table(spark, data_dir, "person_changes"),
    )


def person_erasure_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted people and their edges from the collection and list the removed documents."""
    return maintain.erase_people(
        create_stored_collection(spark, data_dir),
        table(spark, data_dir, "person_changes"),
    )
