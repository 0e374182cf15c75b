"""A directed, labelled property graph backed by two lazily evaluated DataFrames."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.operators.columns import (
    replace_in_column_names,
    require_columns,
    require_distinct,
    tag,
)
from edgeloom.operators.keyed import max_row_per_key, lookup_join

# Maps the endpoint column names of relation tables to those of the graph.
ENDPOINT_NAMES = {"fromid": "src", "toid": "dst"}


@dataclasses.dataclass(frozen=True)
class PropertyGraph:
    """A graph whose ``vertices`` have an ``id`` and whose ``edges`` have ``src``, ``dst`` and a type in ``label_column``.

    The input tables are not cleaned: ids may be null or duplicated, and edges may be duplicated or dangling. The
    methods below provide cleaned views for jobs that need them.
    """

    vertices: DataFrame
    edges: DataFrame
    label_column: str = "relationtype"

    def __post_init__(self):
        require_columns(self.vertices, ["id"], "the vertex table")
        require_columns(self.edges, ["src", "dst", self.label_column], "the edge table")

    @classmethod
    def from_tables(
        cls,
        persons: DataFrame,
        relations: DataFrame,
        entity: str = "person",
        label_column: str = "relationtype",
    ) -> PropertyGraph:
        """Build a graph by tagging each person with an ``entity`` and renaming the relations' endpoint columns."""
        return cls(
            tag(persons, "entity", entity),
            replace_in_column_names(relations, ENDPOINT_NAMES),
            label_column,
        )

    def to_tables(self) -> tuple[DataFrame, DataFrame]:
        """Convert the graph to person and relation tables. This is the inverse of :meth:`from_tables`."""
        column_mapping = {
            edge_column: relation_column
            for relation_column, edge_column in ENDPOINT_NAMES.items()
        }
        return self.vertices.drop("entity"), self.edges.withColumnsRenamed(
            column_mapping
        )

    @property
    def label(self) -> Column:
        """The edge type column."""
        return column(self.label_column)

    def with_label(self, label: str) -> PropertyGraph:
        """Filter the edges by label, keeping all vertices."""
        return dataclasses.replace(self, edges=self.edges.where(self.label == label))

    def with_unique_vertices(self) -> PropertyGraph:
        """Drop null ids and deduplicate vertices by id, keeping the greatest row by the other columns in schema order."""
        vertices = max_row_per_key(self.vertices.where(F.col("id").isNotNull()), ["id"])
        return dataclasses.replace(self, vertices=vertices)

    def subgraph(
        self, vertex_condition: Column, edge_condition: Column
    ) -> PropertyGraph:
        """Return the matching vertices, including isolated ones, and the distinct matching edges between them."""
        filtered = PropertyGraph(
            self.vertices.where(vertex_condition),
            self.edges.where(edge_condition),
            self.label_column,
        )
        return dataclasses.replace(filtered, edges=filtered.attached_edges().distinct())

    def ids(self) -> DataFrame:
        """Return the distinct non-null vertex ids."""
        return self.vertices.select("id").where(F.col("id").isNotNull()).distinct()

    def attached_edges(self) -> DataFrame:
        """Return the edges whose endpoints both exist. Duplicate vertices don't cause join fan-out."""
        ids = self.ids()
        return lookup_join(
            lookup_join(self.edges, ids, {"src": "id"}, "semi"),
            ids,
            {"dst": "id"},
            "semi",
        )

    def dangling_edges(self) -> DataFrame:
        """Return the edges with an endpoint that is null or missing from the vertex table."""
        ids = self.ids()
        edges = lookup_join(
            self.edges, ids.withColumn("_has_src", F.lit(True)), {"src": "id"}
        )
        edges = lookup_join(
            edges, ids.withColumn("_has_dst", F.lit(True)), {"dst": "id"}
        )
        return edges.where(
            F.col("_has_src").isNull() | F.col("_has_dst").isNull()
        ).drop("_has_src", "_has_dst")

    def links(self) -> DataFrame:
        """Return the distinct ``(src, dst)`` pairs, excluding self-loops and dangling edges."""
        return self._between_others().distinct()

    def pairs(self) -> DataFrame:
        """Return the distinct undirected pairs of adjacent vertices, with ``src`` less than ``dst``."""
        return canonicalize_edges(self._between_others()).distinct()

    def triplets(
        self, src_properties: dict[str, str], dst_properties: dict[str, str]
    ) -> DataFrame:
        """Join the properties of both endpoints onto the edges. Each dict maps vertex columns to output names.

        An edge appears once per pair of vertex rows that match its endpoints, so dangling edges are dropped.
        """
        require_distinct(
            [*self.edges.columns, *src_properties.values(), *dst_properties.values()],
            "the edges",
        )
        edges = self.edges
        for endpoint, properties in (("src", src_properties), ("dst", dst_properties)):
            require_columns(self.vertices, properties, "the vertex table")
            renamed = (
                column(name).alias(new_name) for name, new_name in properties.items()
            )
            edges = lookup_join(
                edges,
                self.vertices.select(F.col("id").alias(endpoint), *renamed),
                [endpoint],
                "inner",
            )
        return edges

    def _between_others(self) -> DataFrame:
        return (
            self.attached_edges()
            .select("src", "dst")
            .where(F.col("src") != F.col("dst"))
        )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its smaller endpoint id to its larger one."""
    return edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over the input."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )
