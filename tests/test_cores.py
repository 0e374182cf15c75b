"""Test that core numbers are exact across blocks and state read amplification stays low. All data is synthetic."""

import random

from edgeloom.analytics.cohesion import core_numbers
from edgeloom.scratch import Scratch
from tests.brute_force import ReferenceGraph
from tests.helpers import bag, build_graph


def test_stale_state_versions_do_not_accumulate(spark, monkeypatch):
    rng = random.Random(1)
    ids = [f"p{i:03}" for i in range(128)]
    relations = [(*rng.sample(ids[:112], 2), "knows") for _ in range(400)]
    relations += [(ids[i], ids[i + 1], "knows") for i in range(111, 127)]
    original_combined = Scratch.combined
    rows_read = []

    def combine_and_count_rows(scratch, tables):
        rows_read.append(original_combined(scratch, tables).count())
        return original_combined(scratch, tables)

    monkeypatch.setattr(Scratch, "combined", combine_and_count_rows)
    monkeypatch.setattr("edgeloom.analytics.iteration.MAX_CHANGE_TABLES", 4)
    monkeypatch.setattr("edgeloom.analytics.cohesion.BLOCK_VERTICES", 8, raising=False)
    assert bag(core_numbers(build_graph(spark, ids, relations))) == bag(
        ReferenceGraph(ids, relations).core_numbers()
    )
    assert max(rows_read) < len(ids) / 2
