"""Jobs that write new person and relation tables from existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.identity import (
    DEFAULT_RULE,
    MatchRule,
    find_aliases,
    merge_aliases,
)
from edgeloom.concurrency import run_concurrently
from edgeloom.functions.values import stable_random
from edgeloom.operators.changes import has_both_endpoints, merge_relations
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.operators.quality import repair_endpoints
from edgeloom.scratch import Scratch, materialize
from edgeloom.sources.tables import write_table


def write_graph(
    graph: PropertyGraph, person_path: str, relation_path: str
) -> PropertyGraph:
    """Write a graph to person and relation tables, and return a graph backed by those tables."""
    persons, relations = graph.to_tables()
    written_tables = run_concurrently(
        persons.sparkSession,
        lambda: write_table(persons, person_path),
        lambda: write_table(relations, relation_path),
    )
    return PropertyGraph.from_tables(*written_tables, label_column=graph.label_column)


def merge_relation_changes(
    relations: DataFrame, changes: DataFrame, merged_path: str, quarantine_path: str
) -> DataFrame:
    """Merge a batch of changes into the relations, then write and return the result.

    Rows with a null endpoint are quarantined. ``relations`` may be read from ``merged_path`` itself.
    """
    write_table(
        union_all([relations, changes]).where(~has_both_endpoints()), quarantine_path
    )
    return write_table(merge_relations(relations, changes), merged_path)


def repair_dangling_edges(
    graph: PropertyGraph,
    relation_path: str,
    placeholder_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write the relations with misspelled endpoints corrected, and a placeholder person for each one still unmatched.

    Edges with a null endpoint are quarantined. Returns the distinct dangling edges with the fix for each endpoint.
    """
    edges, unmatched = repair_endpoints(graph)
    corrected = edges.withColumns(
        {"src": F.col("new_src"), "dst": F.col("new_dst")}
    ).select(graph.edges.columns)
    repaired = PropertyGraph(
        union_all([graph.vertices.limit(0), unmatched]), corrected, graph.label_column
    )
    _, relations = graph.to_tables()
    write_table(relations.where(~has_both_endpoints()), quarantine_path)
    write_graph(repaired, placeholder_path, relation_path)
    return (
        edges.where((F.col("src_fix") != "none") | (F.col("dst_fix") != "none"))
        .groupBy("src", "dst", graph.label, "src_fix", "new_src", "dst_fix", "new_dst")
        .agg(F.count("*").alias("copies"))
    )


def resolve_identities(
    graph: PropertyGraph,
    person_path: str,
    relation_path: str,
    rule: MatchRule = DEFAULT_RULE,
) -> tuple[PropertyGraph, DataFrame]:
    """Merge ids that refer to the same person and remap their edges. Return the written graph and the aliases."""
    aliases = materialize(find_aliases(graph, rule))
    return (
        write_graph(merge_aliases(graph, aliases), person_path, relation_path),
        aliases,
    )


def sample_graph(
    graph: PropertyGraph,
    person_path: str,
    relation_path: str,
    probability: float = 0.1,
    seed: int = 0,
) -> PropertyGraph:
    """Write and return sampled vertices with their outgoing edges and destination vertices, without dangling edges.

    Sampling hashes the seed and id, so it is independent of row order and edges can be filtered before any join.
    The ``drawn`` column flags the people who were sampled directly.
    """
    if not 0 <= probability <= 1:
        raise ValueError("probability must be between 0 and 1")
    filtered_graph = graph.subgraph(
        F.lit(True), stable_random("src", seed=seed) < probability
    )
    people = graph.vertices.where(F.col("id").isNotNull())
    people = people.withColumn("drawn", stable_random("id", seed=seed) < probability)
    with Scratch(people.sparkSession) as scratch:
        edges = scratch.keep(filtered_graph.edges)
        dst_ids = edges.select(
            F.col("dst").alias("id"), F.lit(True).alias("reached")
        ).distinct()
        people = (
            lookup_join(people, dst_ids, ["id"])
            .where(F.col("drawn") | F.col("reached"))
            .drop("reached")
        )
        sample = PropertyGraph(people, edges, graph.label_column).with_unique_vertices()
        return write_graph(sample, person_path, relation_path)
