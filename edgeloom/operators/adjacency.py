"""Build paginated adjacency list documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.operators.ordered import add_window_columns

_ADJACENCY_KEY = ("id", "direction", "label")


def adjacency_pages(
    edges: DataFrame, label_column: str = "relationtype", page_size: int = 1000
) -> DataFrame:
    """Return each id's distinct neighbours per direction and label, sorted and paginated.

    A high-degree vertex's neighbours are numbered in blocks across tasks, so no task holds more than one page of them.
    """
    src, dst = F.col("src"), F.col("dst")
    directions = F.array(
        F.struct(
            src.alias("id"), F.lit("out").alias("direction"), dst.alias("neighbour")
        ),
        F.struct(
            dst.alias("id"), F.lit("in").alias("direction"), src.alias("neighbour")
        ),
    )
    valid_edges = edges.where(src.isNotNull() & dst.isNotNull()).select(
        src, dst, column(label_column).alias("label")
    )
    entries = valid_edges.distinct().select(F.inline(directions), "label")
    numbered = add_window_columns(
        entries, _ADJACENCY_KEY, ["neighbour"], sum_before={"index": F.lit(1)}
    )
    page_no = (F.floor(F.col("index") / page_size) + 1).cast("int")
    return numbered.groupBy(*_ADJACENCY_KEY, page_no.alias("page_no")).agg(
        F.count("*").cast("int").alias("neighbour_count"),
        F.sort_array(F.collect_list("neighbour")).alias("neighbours"),
    )
