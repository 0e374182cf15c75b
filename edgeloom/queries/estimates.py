"""Approximate queries for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.analytics.reach import reach
from edgeloom.operators import sketches
from edgeloom.queries.inputs import read_people_graph, table


def approx_active_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people affected by edge changes per day and over the trailing week."""
    return sketches.estimate_active_vertices(table(spark, data_dir, "relation_changes"))


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of document size, separately for vertices and edges."""
    return sketches.estimate_size_percentiles(
        table(spark, data_dir, "stored_documents")
    )


def approx_hot_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: ids that are the source or destination of at least 0.5% of all relations."""
    return sketches.find_heavy_hitters(
        table(spark, data_dir, "relations"), ["fromid", "toid"]
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people within one hop of each person and estimate the counts within two and three hops."""
    return reach(read_people_graph(spark, data_dir), steps=3)
