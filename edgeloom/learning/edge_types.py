"""Binary classification of link types from graph structure."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.cohesion import compute_degrees, triangles
from edgeloom.analytics.degrees import ages, edge_counts
from edgeloom.analytics.iteration import VertexIndex
from edgeloom.learning.features import feature_vector
from edgeloom.operators.graph import PropertyGraph, canonicalize_edges
from edgeloom.operators.keyed import lookup_join, union_all
from edgeloom.scratch import Scratch
from edgeloom.session import ROWS_PER_TASK, num_partitions_for_rows

_TRIANGLE_SIDES = (("src", "dst"), ("src", "corner"), ("dst", "corner"))


def predict_types(
    graph: PropertyGraph, types: tuple[str, str], is_test: Column, seed: int = 0
) -> DataFrame:
    """Return a ``predicted_label`` for untyped links and for labelled links whose ``src``, ``dst`` match ``is_test``.

    A link has a ``label`` only if exactly one of the two types occurs among its edges. A decision tree is trained on
    degrees, reciprocity, common neighbours and ages. No feature uses edge types, so there is no target leakage.
    """
    vertex_index = VertexIndex.of(graph)
    scratch = Scratch(graph.edges.sparkSession)
    has_type = [F.bool_or(graph.label.eqNullSafe(name)) for name in types]
    target = F.when(has_type[0] != has_type[1], has_type[1].cast("int"))
    split = F.when(F.count(graph.label) == 0, "unknown").when(
        target.isNotNull() & F.bool_or("is_test"), "test"
    )
    edges_df = graph.edges.where(F.col("src") != F.col("dst")).select(
        "src", "dst", graph.label, is_test.alias("is_test")
    )
    edges_df = vertex_index.encode(edges_df, "src", "dst")
    links_df = edges_df.groupBy("src", "dst").agg(
        target.alias("target"), split.alias("split")
    )

    is_training = F.col("split").isNull() & F.col("target").isNotNull()
    features_df = _with_link_features(
        scratch.keep(links_df), vertex_index.encode(ages(graph), "id"), scratch
    )
    features_df, metrics = scratch.measure(
        features_df, training=F.count_if(is_training)
    )
    if metrics["training"]:
        train_df = features_df.where(is_training).drop("src", "dst", "split")
        if metrics["training"] > ROWS_PER_TASK:
            # Repartition because fit() caches the training data, which is far larger than Spark's file splits assume.
            train_df = train_df.repartition(
                num_partitions_for_rows(train_df.sparkSession, metrics["training"])
            )
        classifier = DecisionTreeClassifier(
            labelCol="target", maxDepth=6, minInstancesPerNode=5, seed=seed
        )
        model = classifier.fit(train_df.withColumn("features", _build_features()))
        predictions_df = model.transform(
            features_df.withColumn("features", _build_features())
        )
    else:
        predictions_df = features_df.withColumn("prediction", F.lit(0))
    type_names = F.lit(list(types))
    result_df = predictions_df.where(F.col("split").isNotNull()).select(
        "src",
        "dst",
        "split",
        F.when(F.col("target").isNotNull(), F.get(type_names, "target")).alias("label"),
        F.get(type_names, F.col("prediction").cast("int")).alias("predicted_label"),
    )
    return vertex_index.decode(result_df, "src", "dst")


def _with_link_features(
    links_df: DataFrame, people_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add endpoint degrees and ages, reciprocity (``directions``) and the common neighbour count (``shared``)."""
    pairs_df = scratch.keep(
        canonicalize_edges(links_df)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("directions"))
    )
    triangles_df = triangles(pairs_df, compute_degrees(pairs_df)).withColumn(
        "corner", F.explode("corners")
    )
    sides = (
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))
        for a, b in _TRIANGLE_SIDES
    )
    triangle_edges_df = canonicalize_edges(
        triangles_df.select(F.inline(F.array(*sides)))
    ).withColumn("shared", F.lit(1))
    pair_stats_df = (
        union_all([pairs_df, triangle_edges_df])
        .groupBy("src", "dst")
        .agg(F.max("directions"), F.count("shared"))
    )

    vertices_df = (
        edge_counts(links_df)
        .join(people_df, "id")
        .select("id", F.struct("out_edges", "in_edges", "age"))
    )
    links_df = links_df.withColumns(
        {"low": F.least("src", "dst"), "high": F.greatest("src", "dst")}
    )
    links_df = links_df.join(
        pair_stats_df.toDF("low", "high", "directions", "shared"), ["low", "high"]
    ).drop("low", "high")
    return lookup_join(
        lookup_join(links_df, vertices_df.toDF("src", "source"), ["src"]),
        vertices_df.toDF("dst", "sink"),
        ["dst"],
    )


def _build_features() -> Column:
    degrees = (
        F.col(f"{endpoint}.{field}")
        for endpoint in ("source", "sink")
        for field in ("out_edges", "in_edges")
    )
    age_gap = F.coalesce(F.abs(F.col("source.age") - F.col("sink.age")), F.lit(-1))
    return feature_vector([F.col("directions"), F.col("shared"), age_gap, *degrees])
