"""Queries that validate, repair and update the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.analytics.degrees import edge_counts
from edgeloom.analytics.identity import DEFAULT_RULE, MatchRule
from edgeloom.operators import changes, quality
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.plans import curate
from edgeloom.queries.inputs import read_people_graph, table
from edgeloom.scratch import new_folder

# Manually re-entered accounts have typos in name and age and only a subset of their contacts. Unrelated people often
# share a bot and a popular page, so a match requires at least three shared contacts.
RETYPED_ACCOUNTS = MatchRule(
    contact_similarity=0.3, min_shared_contacts=3, name_similarity=0.6, max_age_gap=3
)


def curated_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each curated column: nulls, distinct values, maximum length, mode and values that need encoding."""
    return union_all(
        quality.profile_columns(table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("persons", "relations")
    )


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate vertices, edge id collisions and null keys."""
    return quality.build_integrity_report(read_people_graph(spark, data_dir))


def document_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document ids that a store would reject or that no edge could reference."""
    return quality.find_invalid_ids(read_people_graph(spark, data_dir))


def dangling_edge_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a relation table without dangling endpoints and report how each dangling edge was repaired."""
    paths = (
        new_folder(spark, output_name)
        for output_name in ("relations", "placeholders", "quarantine")
    )
    return curate.repair_dangling_edges(
        read_people_graph(spark, data_dir), *paths
    ).select(
        F.col("src").alias("fromid"),
        F.col("dst").alias("toid"),
        "relationtype",
        "copies",
        F.col("src_fix").alias("from_fix"),
        F.col("new_src").alias("new_fromid"),
        F.col("dst_fix").alias("to_fix"),
        F.col("new_dst").alias("new_toid"),
    )


def partition_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare id, name and age as candidate partition keys."""
    return quality.compare_partition_keys(
        read_people_graph(spark, data_dir), ["id", "name", "age"]
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, early and late changes per feed and day to detect a faulty producer or clock skew."""
    return union_all(
        changes.delivery_report(table(spark, data_dir, name)).select(
            F.lit(name).alias("feed"), "*"
        )
        for name in ("person_changes", "relation_changes")
    )


def relation_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts and deletes into the relation table, write the result and read it back."""
    relations = table(spark, data_dir, "relations")
    feed = table(spark, data_dir, "relation_changes")
    return curate.merge_relation_changes(
        relations, feed, new_folder(spark, "merged"), new_folder(spark, "quarantine")
    )


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each person with its validity period (SCD Type 2)."""
    return changes.validity_periods(
        table(spark, data_dir, "persons"), table(spark, data_dir, "person_changes")
    )


def edge_keys_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the partition keys of both endpoints as of the time of each edge change."""
    table_names = ("relation_changes", "persons", "person_changes")
    return changes.resolve_edge_keys_as_of(
        *(table(spark, data_dir, name) for name in table_names)
    )


def person_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ids that belong to the same person and return each id with its canonical id and merged edge counts.

    ``match_score`` is null for unmatched ids.
    """
    return _run_identity_resolution(read_people_graph(spark, data_dir), DEFAULT_RULE)


def imported_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import accounts from a second system, merging each with any existing person or other account it duplicates.

    Returns the ids of both systems in the format of :func:`person_identity_resolution`, plus an ``is_imported`` flag.
    """
    name_pairs = ([name, f"imported_{name}"] for name in ("persons", "relations"))
    graph = PropertyGraph.from_tables(
        *(
            union_all(table(spark, data_dir, name) for name in pair)
            for pair in name_pairs
        )
    )
    imported_ids = (
        table(spark, data_dir, "imported_persons")
        .select("id", F.lit(True).alias("is_imported"))
        .distinct()
    )
    return lookup_join(
        _run_identity_resolution(graph, RETYPED_ACCOUNTS), imported_ids, ["id"]
    ).fillna(False, ["is_imported"])


def _run_identity_resolution(graph: PropertyGraph, rule: MatchRule) -> DataFrame:
    paths = (
        new_folder(graph.edges.sparkSession, output_name)
        for output_name in ("person", "relation")
    )
    merged_graph, aliases = curate.resolve_identities(graph, *paths, rule)
    resolved_ids = (
        graph.ids()
        .join(aliases, "id", "left")
        .withColumn("person_id", F.coalesce("person_id", "id"))
    )
    return _with_edge_counts(resolved_ids, "person_id", merged_graph.edges)


def graph_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the graph for development and count each sampled vertex's edges."""
    graph = read_people_graph(spark, data_dir)
    sample = curate.sample_graph(
        graph, new_folder(spark, "person"), new_folder(spark, "relation")
    )
    return _with_edge_counts(sample.vertices.select("id", "drawn"), "id", sample.edges)


def _with_edge_counts(vertices: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    return lookup_join(vertices, edge_counts(edges), {key: "id"}).fillna(
        0, ["out_edges", "in_edges"]
    )
