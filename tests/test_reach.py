"""Neighbourhood sizes in a graph with a hub vertex. The test data is synthetic."""

import pytest

from edgeloom.analytics.reach import reach
from tests.helpers import build_numbered_graph, shuffled_bytes

PEOPLE, KNOWN = 6_000, 5


@pytest.mark.usefixtures("everything_is_large")
def test_hub_neighbourhood_is_not_shuffled_for_every_edge(spark, monkeypatch):
    target_exprs = (f"hash(id, {salt})" for salt in range(KNOWN))
    graph = build_numbered_graph(spark, PEOPLE, "if(id % 10 = 0, id, 0)", *target_exprs)
    with shuffled_bytes(spark) as shuffled:
        actual = {row.id: row[1:] for row in reach(graph).collect()}
        optimized_bytes = shuffled()

    monkeypatch.setattr(
        "edgeloom.analytics.reach._crowds", lambda *args: [], raising=False
    )
    with shuffled_bytes(spark) as shuffled:
        expected = {row.id: row[1:] for row in reach(graph).collect()}
        assert optimized_bytes < 0.6 * shuffled()
    assert actual.keys() == expected.keys()
    for key, (one_hop, two_hop, three_hop) in expected.items():
        # When a sketch is built only by merging small sketches, its estimate depends on the merge order.
        assert actual[key] == (
            one_hop,
            two_hop if int(key) % 10 else pytest.approx(two_hop, rel=0.1),
            three_hop,
        )
