"""Tests that core operators return exact results and distribute work under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edgeloom.analytics.iteration import routes
from edgeloom.operators.keyed import max_row_per_key, lookup_join, top_n_per_key
from edgeloom.operators.ordered import add_window_columns
from edgeloom.sources.tables import Table
from tests.helpers import bag, get_executed_plan, session_settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have the key ``hot`` and a ninth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 9 != 1, (row_id % 500).cast("string")
    )
    value = F.when(row_id % 1700 == 0, row_id)
    return (
        spark.range(30_000, numPartitions=8)
        .select(key, F.xxhash64("id"), value)
        .toDF("key", "place", "value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_lookup_join_between_aggregations_splits_skewed_partitions(
    spark, skewed, how, key_type
):
    skewed = skewed.replace("hot", "999").withColumn("key", F.col("key").cast(key_type))
    lookup_df = (
        skewed.where(F.col("key") > "3")
        .groupBy("key")
        .agg(F.max("place").alias("last"))
    )
    max_row_hash = F.max(F.hash("*"))
    with session_settings(spark, SKEW_JOIN_CONF):
        result_df = (
            lookup_join(skewed, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(max_row_hash)
        )
        assert "skew=true" in get_executed_plan(result_df)
    assert bag(result_df) == bag(
        skewed.join(lookup_df, "key", how).groupBy("key").agg(max_row_hash)
    )


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(None,), ("",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "other string, found int")
    assert bag(lookup_join(df, lookup_df, {"key": "other"})) == bag(
        [(None, None), ("", 2)]
    )
    assert bag(lookup_join(df, lookup_df, {"key": "other"}, match_nulls=True)) == bag(
        [(None, 1), ("", 2)]
    )


def test_max_row_per_key_returns_full_row_and_breaks_ties_by_content(spark):
    rows = [
        (None, 1, "z"),
        (None, 2, None),
        ("k", None, "z"),
        ("k", 1, "a"),
        ("k", 1, "b"),
    ]
    result_df = max_row_per_key(
        spark.createDataFrame(rows, "key string, time int, `a.b` string"),
        ["key"],
        ["time"],
    )
    assert bag(result_df) == bag([(None, 2, None), ("k", 1, "b")])


def test_per_key_operators_reduce_before_shuffle(skewed):
    assert "partial_max" in get_executed_plan(
        max_row_per_key(skewed, ["key"], ["place"])
    )
    assert "3, Partial" in get_executed_plan(
        top_n_per_key(skewed, ["key"], ["place"], 3)
    )


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_window_columns_match_native_window(skewed, keys):
    value = F.col("value")
    result_df = add_window_columns(
        skewed,
        keys,
        ["place"],
        sum_before={"index": F.lit(1), "total": value},
        last_before={"previous": value},
        first_after={"following": value},
    )
    window = Window.partitionBy(*keys).orderBy("place")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window) - 1,
        F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last(value, True).over(
            window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert bag(result_df) == bag(expected_df)
    assert "_block" in get_executed_plan(result_df)


@pytest.mark.usefixtures("everything_is_large")
def test_hub_split_across_partitions_sends_to_all_neighbours(spark):
    row_id = F.col("id")
    edges_df = spark.range(9000).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id).alias("src"), row_id.alias("dst")
    )
    with routes(edges_df) as router:
        assert (
            router.edges.where("src = -1")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 2
        )
        state_df = edges_df.select(
            F.col("src").alias("id"), (F.col("src") * 2).alias("value")
        ).distinct()
        assert bag(router.send(state_df)) == bag(
            edges_df.withColumn("value", F.col("src") * 2)
        )


@pytest.mark.usefixtures("everything_is_large")
def test_iteration_shuffles_state_but_not_edges(spark):
    edges_df = spark.range(1000).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
    )
    with routes(edges_df) as router:
        plan = get_executed_plan(router.send(spark.range(1000, numPartitions=3)))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_hot_partition_key_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table(spark, str(tmp_path), partition_key="key")
    with session_settings(spark, SKEW_JOIN_CONF):
        table.append(skewed)
    assert table.read_keys(["hot"]).select(F.input_file_name()).distinct().count() > 2
    assert table.read_keys(["hot"]).count() == 10_000
