"""Tests that diffing a collection against its sources is distributed across enough tasks. The data is synthetic."""

import hashlib
import re

from edgeloom.operators.inspection import diff_collection
from tests.helpers import get_executed_plan, build_numbered_graph


def test_diff_repartitions_keys_before_aggregating(spark):
    stale_rows = [(1, None, hashlib.md5(b"0").hexdigest(), "0", "{}")]
    stored_df = spark.createDataFrame(
        stale_rows,
        "doc_no long, written_at timestamp, name string, id string, body string",
    )
    diff_df = diff_collection(
        stored_df, build_numbered_graph(spark, 50, "id + 1", "id + 1")
    )
    assert (
        "REPARTITION_BY_NUM" in re.search("Exchange .*", get_executed_plan(diff_df))[0]
    )
    assert sorted(row.action for row in diff_df.collect()) == ["add"] * 99 + ["update"]
