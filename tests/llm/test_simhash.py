import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from edgeloom.llm.hamming import spanning_links
from edgeloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from edgeloom.scratch import Scratch
from tests.helpers import bag
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "É a b\x1fc",
        "A  b\vC\fd\re",
        "a b c d " * 9,
        generate_text(40_000, 1),
    ]
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(F.col("text"))
    )
    assert bag(result_df) == bag(enumerate(map(plain_fingerprint, texts)))


@pytest.mark.parametrize(
    ("radius", "bucket_variants"),
    [(0, 2**20), (1, 2**20), (3, 2**20), (4, 2**20), (4, 4_000)],
)
def test_spanning_links_yield_same_components_as_all_pairs(
    spark, monkeypatch, radius, bucket_variants
):
    monkeypatch.setattr("edgeloom.llm.hamming.BUCKET_VARIANTS", bucket_variants)
    rng = random.Random(radius)

    def flip_random_bits(value: int, max_bits: int) -> int:
        return to_signed_int64(
            value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits)))
        )

    fingerprints = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(40))]
    for _ in range(250):
        fingerprints.append(flip_random_bits(rng.choice(fingerprints), radius + 2))
    fingerprints = sorted(
        {*fingerprints, *(flip_random_bits(fingerprints[2], 5) for _ in range(150))}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = spanning_links(
        fingerprints_df, len(fingerprints), radius, Scratch(spark)
    ).collect()
    similar_pairs = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if distance(left, right) <= radius
    ]
    assert reference_connected_components(
        fingerprints, links
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        f"{generate_text(500, doc_id % 12)} {generate_text(doc_id % 7, doc_id)}"
        for doc_id in range(100)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    similar_pairs = [
        (left, right)
        for left in range(100)
        for right in range(left)
        if distance(fingerprints[left], fingerprints[right]) <= 4
    ]
    expected = reference_connected_components(range(100), similar_pairs)
    assert len(set(expected.values())) < len(set(fingerprints))
    result_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert bag(result_df) == bag(
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in range(100)
    )


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    first_text, second_text, third_text = (generate_text(60, seed) for seed in range(3))
    expected_rows = [(1, None), (3, first_text), (3, second_text), (None, third_text)]
    duplicate_rows = [
        (2, ""),
        (3, first_text),
        (4, first_text),
        (None, second_text),
        (None, third_text),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    assert bag(drop_near_duplicates(docs_df)) == bag(
        with_conflicting_columns(documents(spark, expected_rows))
    )
    assert bag(near_duplicate_groups(docs_df).select("component_id")) == {
        (1,): 3,
        (3,): 5,
        (None,): 2,
    }


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
