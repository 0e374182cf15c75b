import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from edgeloom.llm.mixing import mix_sources, poisson_quantile
from tests.helpers import bag, get_executed_plan, session_settings
from tests.llm.corpus import documents, with_conflicting_columns


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        [("big", 10)] * 4_000
        + [("long", 40)] * 500
        + [(None, 10)] * 500
        + [("tiny", 10)] * 2
    )
    return documents(
        spark,
        [
            (doc_id, "x" * size, None, source)
            for doc_id, (source, size) in enumerate(sources)
        ],
    )


def sizes(df) -> dict:
    return dict(df.groupBy("source").sum("n_chars").collect())


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(value * math.log(mean) - mean - math.lgamma(value + 1))
            for value in count()
        )
        return next(
            value for value, cdf in enumerate(accumulate(pmf)) if cdf > probability
        )

    means = (0.001, 0.7, 1.0, 30.0, 120.0, 900.0, 50_000.0)
    cases = [
        (p, mean, compute_quantile(p, mean))
        for p in (1e-9, 0.1, 0.5, 0.93, 0.99999)
        for mean in means
    ]
    df = spark.createDataFrame(
        [*cases, (0.9, 0.0, 0), (0.0, 1.0, 0)],
        "share double, mean double, expected long",
    )
    assert bag(
        df.select("share", "mean", poisson_quantile(F.col("share"), F.col("mean")))
    ) == bag(df)


def test_source_sizes_match_weights(docs):
    mixed = mix_sources(docs, {"big": 1, None: 1, "tiny": 2, "absent": 5}, epochs=2)
    assert sizes(mixed) == pytest.approx(
        {"big": 32_510, None: 32_510, "tiny": 65_020}, rel=0.06
    )
    copies = (
        mixed.groupBy("doc_id").agg(F.sort_array(F.collect_list("copy_no"))).collect()
    )
    assert all(
        copy_numbers == list(range(len(copy_numbers))) for _, copy_numbers in copies
    )


def test_copy_counts_are_poisson_and_default_weights_follow_exponent(docs):
    counts = Counter(row.doc_id for row in mix_sources(docs, exponent=1).collect())
    frequencies = {
        k: num_docs / 5_002
        for k, num_docs in Counter(counts.values()).items()
        if k <= 3
    }
    assert frequencies == pytest.approx(
        {k: 1 / math.e / math.factorial(k) for k in (1, 2, 3)}, abs=0.02
    )
    source_sizes = sizes(mix_sources(docs, exponent=0.5))
    assert source_sizes["big"] / source_sizes[None] == pytest.approx(
        math.sqrt(8), rel=0.1
    )


def test_order_is_global_and_depends_only_on_seed(spark, docs, monkeypatch):
    rows = mix_sources(docs).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({row.source for row in rows[:50]}) >= 3
    assert rows != mix_sources(docs, seed=1).collect()
    monkeypatch.setattr("edgeloom.llm.rows.MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows == mix_sources(docs.repartition(3)).collect()


def test_plan_has_one_shuffle_and_no_python_udfs(docs):
    plan = get_executed_plan(mix_sources(docs))
    assert plan.count("+- Exchange") == 1 and "Python" not in plan


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "y" * 500_000),
        (4, "twice"),
        (4, "twice"),
        (None, "a"),
        (None, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = mix_sources(docs.withColumn("copy_no", F.lit("old")), epochs=12)
    assert mixed.columns == [*docs.columns, "copy_no", "shuffle_key"]
    assert set(bag(mixed.drop("copy_no", "shuffle_key"))) == set(bag(docs))
    assert set(bag(mixed.where("doc_id = 4")).values()) == {2}


def test_handles_empty_input_and_non_positive_weights(docs):
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, {"absent": 1, "big": 0}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"big": -1})
