"""Count matches of a two-hop pattern without enumerating every path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import VertexIndex
from edgeloom.concurrency import run_concurrently
from edgeloom.operators.graph import PropertyGraph
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.operators.pairing import group_identical_sets, with_members
from edgeloom.scratch import Scratch

HIGH_DEGREE_THRESHOLD = 64


def open_two_step_paths(
    graph: PropertyGraph,
    first_label: str,
    second_label: str,
    degree_threshold: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """For each ``c``, count the paths ``a -first_label-> b -second_label-> c`` with no edge ``a -second_label-> c``.

    Returns ``id``, the number of ``paths`` and the number of distinct start vertices (``people``). Counts are exact.

    A middle vertex produces in-degree times out-degree paths, which is only expensive when both degrees exceed
    ``degree_threshold``. Paths through any number of such vertices are counted between equivalence classes of endpoints
    with the same high-degree neighbours. All other paths are enumerated.
    """
    spark = graph.edges.sparkSession
    vertex_index = VertexIndex.of(graph)
    scratch = Scratch(spark)
    in_edges, out_edges = run_concurrently(
        spark,
        lambda: scratch.keep(
            vertex_index.links(graph.with_label(first_label)).toDF("a", "b")
        ),
        lambda: scratch.keep(
            vertex_index.links(graph.with_label(second_label)).toDF("b", "c")
        ),
    )
    degrees = (
        in_edges.groupBy("b")
        .count()
        .toDF("b", "ins")
        .join(out_edges.groupBy("b").count().toDF("b", "outs"), "b")
    )
    hubs, hub_count = scratch.count(
        degrees.where(F.least("ins", "outs") > degree_threshold).select("b")
    )

    non_hub_edges = (
        lookup_join(in_edges, hubs, ["b"], "anti") if hub_count else in_edges
    )
    excluded_pairs = out_edges.toDF("a", "c").union(
        vertex_index.vertices.select("id", "id")
    )
    endpoint_pairs = (
        union_all(
            [lookup_join(non_hub_edges, out_edges, ["b"], "inner"), excluded_pairs]
        )
        .groupBy("a", "c")
        .agg(
            F.count("b").alias("listed"),
            (F.count("*") == F.count("b")).alias("is_open"),
        )
    )
    if hub_count:
        counts = _count_high_degree_paths(
            endpoint_pairs,
            *(
                lookup_join(edges, hubs, ["b"], "semi")
                for edges in (in_edges, out_edges)
            ),
            scratch,
        )
    else:
        counts = endpoint_pairs.where("is_open").select(
            "c", F.col("listed").alias("paths"), F.lit(1).alias("people")
        )
    totals = counts.groupBy(F.col("c").alias("id")).agg(
        F.sum("paths").alias("paths"), F.sum("people").alias("people")
    )
    return vertex_index.decode(totals.where(F.col("paths") > 0), "id")


def _count_high_degree_paths(
    endpoint_pairs: DataFrame,
    in_edges: DataFrame,
    out_edges: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return partial counts per ``c``: all paths through hubs, plus corrections for enumerated and excluded pairs."""

    def build_classes(edges: DataFrame, endpoint: str) -> DataFrame:
        classes = group_identical_sets(edges.select(endpoint, "b").toDF("id", "member"))
        return scratch.keep(
            classes.select("id", "class_id").toDF(endpoint, f"{endpoint}_class")
        )

    a_classes, c_classes = run_concurrently(
        endpoint_pairs.sparkSession,
        lambda: build_classes(in_edges, "a"),
        lambda: build_classes(out_edges, "c"),
    )
    # A class id is the id of a representative member, whose edges are the same as every other member's.
    a_edges = lookup_join(
        in_edges.toDF("a_class", "b"),
        a_classes.groupBy("a_class").count(),
        ["a_class"],
        "inner",
    )
    c_edges = lookup_join(
        out_edges.toDF("b", "c_class"),
        c_classes.where("c = c_class"),
        ["c_class"],
        "semi",
    )
    class_pairs = with_members(a_edges, c_edges, ["b"], ["c_class"]).groupBy(
        "a_class", "c_class", "count"
    )
    overlaps = scratch.keep(class_pairs.agg(F.count("*").alias("overlap")))

    overlap = F.coalesce("overlap", F.lit(0))
    is_open = F.col("is_open")
    aggregations = F.sum(overlap * F.col("count")).alias("paths"), F.sum("count").alias(
        "people"
    )
    class_totals = overlaps.groupBy("c_class").agg(*aggregations)
    endpoint_pairs = lookup_join(
        lookup_join(lookup_join(endpoint_pairs, a_classes, ["a"]), c_classes, ["c"]),
        overlaps,
        ["a_class", "c_class"],
    )
    corrections = endpoint_pairs.select(
        "c",
        F.when(is_open, F.col("listed")).otherwise(-overlap).alias("paths"),
        (is_open.cast("int") - (overlap > 0).cast("int")).alias("people"),
    )
    return corrections.unionByName(
        lookup_join(c_classes, class_totals, ["c_class"], "inner").drop("c_class")
    )
