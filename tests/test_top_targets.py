"""Test that the task count for counting distinct sources scales with the edge count, using synthetic data."""

import re

from edgeloom.analytics.degrees import top_targets
from edgeloom.operators.graph import PropertyGraph
from edgeloom.scratch import materialize
from tests.helpers import get_executed_plan, build_numbered_graph


def test_edge_deduplication_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("edgeloom.session.ROWS_PER_TASK", 500, raising=False)
    graph = build_numbered_graph(spark, 20_000, "0", "0", "id + 1")
    top_targets_df = top_targets(
        PropertyGraph(graph.vertices, materialize(graph.edges)), limit=1
    )
    [num_partitions] = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(top_targets_df)
    )
    assert int(num_partitions) >= 20_000 / 500
    assert [(row.id, row.sources) for row in top_targets_df.collect()] == [
        ("0", 19_999)
    ]
