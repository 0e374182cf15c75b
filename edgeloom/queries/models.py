"""Machine learning queries that enrich the graph. Each result includes the data needed to evaluate its accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.learning.ages import impute_ages
from edgeloom.learning.edge_types import predict_types
from edgeloom.learning.embeddings import embed
from edgeloom.learning.features import held_out
from edgeloom.learning.links import flag_connected_pairs, predict_contacts
from edgeloom.operators.changes import is_delete
from edgeloom.operators.graph import ENDPOINT_NAMES
from edgeloom.queries.inputs import read_contact_graph, read_people_graph, table


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five new contacts per person from the current graph and flag those confirmed by later changes."""
    predictions = predict_contacts(read_contact_graph(spark, data_dir), limit=5)
    future_edges = table(spark, data_dir, "relation_changes").where(
        (F.col("relationtype") == "knows") & ~is_delete()
    )
    return flag_connected_pairs(
        predictions, future_edges.withColumnsRenamed(ENDPOINT_NAMES), "came_true"
    )


def age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages for people whose age is missing or invalid, and for a held-out test set."""
    return impute_ages(
        read_contact_graph(spark, data_dir), is_test=held_out(F.col("id"))
    )


def relation_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``knows`` or ``follows`` for untyped edges and for a held-out test set."""
    predictions = predict_types(
        read_people_graph(spark, data_dir),
        ("knows", "follows"),
        is_test=held_out(F.col("src")),
    )
    return predictions.withColumnsRenamed({"src": "fromid", "dst": "toid"})


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding of each person with contacts, for similarity search."""
    return embed(read_contact_graph(spark, data_dir), dimensions=32)
