"""Analytics queries on the people graph."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.analytics import (
    cohesion,
    communities,
    components,
    degrees,
    paths,
    patterns,
    similarity,
    suggestions,
)
from edgeloom.analytics.pagerank import pagerank as rank
from edgeloom.analytics.sharding import assign_shards
from edgeloom.functions.values import parse_small_int
from edgeloom.queries.inputs import read_contact_graph, read_people_graph

START_NAME = "Velmo"
AGE_RANGE = (30, 45)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's out-degree, in-degree and distinct neighbour count."""
    return degrees.degrees(read_people_graph(spark, data_dir))


def top_vertices_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten people with the most in-neighbours for each relation type."""
    return degrees.top_targets(read_people_graph(spark, data_dir), limit=10)


def mutual_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of people with reciprocal relations of the same type."""
    return degrees.mutual_pairs(read_people_graph(spark, data_dir))


def neighbour_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age range, mean age and median age of each person's contacts."""
    return degrees.neighbour_ages(read_contact_graph(spark, data_dir))


def subgraph_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``knows`` edges between people aged 30 to 45, with each endpoint's name and age."""
    graph = read_people_graph(spark, data_dir).with_unique_vertices()
    graph = dataclasses.replace(
        graph, vertices=graph.vertices.withColumn("age", parse_small_int(F.col("age")))
    )
    subgraph = graph.subgraph(F.col("age").between(*AGE_RANGE), graph.label == "knows")
    edges = subgraph.triplets(
        {"name": "src_name", "age": "src_age"}, {"name": "dst_name", "age": "dst_age"}
    )
    return edges.drop(graph.label_column)


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new contacts per person, ranked by mutual contact count."""
    return suggestions.contact_suggestions(read_contact_graph(spark, data_dir), limit=5)


def approx_similar_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of people who share at least half their contacts. The candidate filter has no false negatives."""
    return similarity.similar_contacts(
        read_contact_graph(spark, data_dir), threshold=0.5, min_contacts=3
    )


def two_step_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, return the non-followers who know one of its followers."""
    return patterns.open_two_step_paths(
        read_people_graph(spark, data_dir), "knows", "follows"
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's triangle count and clustering coefficient."""
    return cohesion.triangle_counts(read_people_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's core number from the k-core decomposition."""
    return cohesion.core_numbers(read_people_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components, ignoring edge direction."""
    return components.connected_components(read_people_graph(spark, data_dir))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components whose vertices are all mutually reachable along directed edges."""
    return components.strongly_connected_components(read_people_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's PageRank after twenty iterations."""
    return rank(read_people_graph(spark, data_dir), iterations=20)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return personalized PageRank after twenty iterations, using the people named ``START_NAME`` as sources."""
    return rank(
        read_people_graph(spark, data_dir),
        iterations=20,
        start=F.col("name") == START_NAME,
    )


def landmark_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's shortest-path distance and next hop to each of the top three hubs."""
    return paths.landmark_paths(read_people_graph(spark, data_dir), landmarks=3)


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many shortest paths pass through each person, to identify people who bridge groups."""
    return paths.betweenness(read_people_graph(spark, data_dir))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph with ten iterations of label propagation."""
    return communities.label_propagation(
        read_contact_graph(spark, data_dir), iterations=10
    )


def locality_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign people to eight balanced shards that co-locate contacts, as a partition key for cheaper traversals."""
    return assign_shards(read_contact_graph(spark, data_dir), shards=8)
