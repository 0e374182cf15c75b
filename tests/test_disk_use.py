"""Tests that multi-step jobs keep only one step's shuffle files on disk at a time. The data is synthetic."""

import numpy as np
import pytest

from edgeloom.learning.embeddings import embed
from edgeloom.scratch import materialize
from tests.helpers import (
    with_failing_evaluation,
    build_numbered_graph,
    session_settings,
    shuffle_files,
    wait_until,
)


def test_chunked_embeddings_match_unchunked_and_clean_up_shuffle_files(
    spark, monkeypatch
):
    graph = build_numbered_graph(spark, 2_000, "id + 1", "hash(id)", "0")
    expected = embed(graph, iterations=2).orderBy("id").collect()
    monkeypatch.setattr("edgeloom.analytics.iteration.MAX_BROADCAST_EDGES", 0)
    with shuffle_files(spark) as get_file_sizes:
        chunked = embed(graph, iterations=2)
        assert wait_until(lambda: sum(get_file_sizes()) < 2_000 * 32 * 8)
    chunked = chunked.orderBy("id").collect()
    assert [row[:2] for row in chunked] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row.embedding for row in chunked],
        [row.embedding for row in expected],
        atol=1e-7,
    )


def test_failed_write_restores_shuffle_cleanup_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session_settings(spark, {conf_key: "false"}):
        with pytest.raises(Exception, match="made to fail"):
            materialize(with_failing_evaluation(spark.range(3)))
        assert spark.conf.get(conf_key) == "false"
