"""Age imputation from the ages of neighbouring vertices."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.degrees import ages
from edgeloom.functions.values import MAX_PLAUSIBLE_AGE
from edgeloom.learning.features import feature_vector, linear_score
from edgeloom.operators.graph import PropertyGraph, symmetrize_edges
from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import Scratch


def impute_ages(graph: PropertyGraph, is_test: Column) -> DataFrame:
    """Return a ``predicted_age`` for vertices with an unknown age and for labelled vertices whose id matches ``is_test``.

    Fits a linear regression on the ages of one-hop and two-hop neighbours. To prevent target leakage, test ages are
    masked up front and each training vertex's own age is excluded from its features, so both splits are comparable.
    """
    scratch = Scratch(graph.edges.sparkSession)
    people_df = ages(graph).withColumn("label", F.when(~is_test, F.col("age")))
    people_df, label_stats = scratch.measure(
        people_df, mean=F.avg("label"), vary=F.min("label") < F.max("label")
    )
    if label_stats["vary"]:
        people_df = scratch.keep(
            _with_neighbour_age_stats(people_df, scratch.keep(graph.pairs()))
        )
        features = _build_features(label_stats["mean"])
        train_df = people_df.where(F.col("label").isNotNull()).withColumn(
            "features", feature_vector(features)
        )
        prediction = linear_score(
            LinearRegression(solver="normal", regParam=0.01).fit(train_df), features
        )
    else:
        prediction = F.lit(
            MAX_PLAUSIBLE_AGE / 2
            if label_stats["mean"] is None
            else label_stats["mean"]
        )
    return people_df.where(F.col("label").isNull()).select(
        "id",
        F.nvl2("age", F.lit("test"), F.lit("unknown")).alias("split"),
        "age",
        F.greatest(F.lit(0.0), F.least(prediction, F.lit(MAX_PLAUSIBLE_AGE))).alias(
            "predicted_age"
        ),
    )


def _with_neighbour_age_stats(people_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add training age statistics for one-hop (``near``) and two-hop (``far``) neighbours."""
    edges_df = symmetrize_edges(pairs_df)
    one_hop_df = (
        lookup_join(edges_df, people_df.select("id", "label"), {"dst": "id"})
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count("label").alias("near_count"),
            F.sum("label").alias("near_sum"),
            F.median("label").alias("near_median"),
        )
    )
    two_hop_df = (
        lookup_join(edges_df, one_hop_df, {"dst": "id"})
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count("*").alias("contacts"),
            F.sum("near_count").alias("far_count"),
            F.sum("near_sum").alias("far_sum"),
        )
    )
    # The two-hop totals include the vertex's own age once per neighbour, so subtract it.
    self_count = F.col("contacts") * F.col("label").isNotNull().cast("int")
    return (
        people_df.join(one_hop_df, "id", "left")
        .join(two_hop_df, "id", "left")
        .withColumn("far_count", F.col("far_count") - self_count)
        .withColumn(
            "far_sum", F.col("far_sum") - self_count * F.coalesce("label", F.lit(0))
        )
    )


def _build_features(mean_age: float) -> list[Column]:
    """Return mean-centred age estimates, both unweighted and weighted by confidence from the labelled neighbour count."""
    confidence = F.col("near_count") / (F.col("near_count") + 2)
    estimates = (
        F.col("near_median"),
        F.try_divide("near_sum", "near_count"),
        F.try_divide("far_sum", "far_count"),
    )
    return [
        (estimate - mean_age) * weight
        for estimate in estimates
        for weight in (1, confidence)
    ]
