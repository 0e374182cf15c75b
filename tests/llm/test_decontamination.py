import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgeloom.llm.decontamination import drop_leaks, find_leaks
from edgeloom.llm.edit_distance import (
    character_masks,
    substring_distance,
    substring_distances,
)
from tests.helpers import bag
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_substring_edit_distance(pattern: str, text: str) -> int:
    """Compute the minimum edit distance from ``pattern`` to any substring of ``text`` by dynamic programming."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, character in enumerate(pattern, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt test text with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "ж" + text[position]])
            + text[position + 1 :]
        )
    return text


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


@given(
    st.lists(st.text("ab", min_size=1, max_size=64) | st.just("ab" * 32), min_size=1),
    st.text("abc", max_size=80),
)
def test_vectorized_distances_match_reference(patterns, text):
    masks = list(map(character_masks, patterns))
    columns = (
        np.array([mask.get(character, 0) for mask in masks], np.uint64)
        for character in text
    )
    distances = substring_distances(np.array(list(map(len, patterns))), columns)
    assert distances.tolist() == [
        reference_substring_edit_distance(pattern, text) for pattern in patterns
    ]


@pytest.mark.parametrize(
    ("error_rate", "block_chars"), [(0.0, 10_000), (0.1, 400), (0.3, 10_000)]
)
def test_finds_exactly_the_pairs_within_max_edit_distance(
    spark, error_rate, block_chars
):
    rng = random.Random(1)
    items = [(i, generate_text(rng.randint(6, 25), i)) for i in range(10)]
    docs = []
    for i in range(120):
        item = rng.choice(items)[1]
        passage = apply_random_edits(
            item, max(0, int(len(item) * error_rate) + rng.randint(-2, 4)), rng
        )
        padding = [
            generate_text(rng.choice([0, 20]), 1_000 + 2 * i + side) for side in (0, 1)
        ]
        docs.append((i, " ".join(f"{padding[0]} {passage} {padding[1]}".split())))
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in docs
        for item_id, item in items
        if (distance := reference_substring_edit_distance(item, text))
        <= int(len(item) * error_rate)
    ]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = find_leaks(
        documents(spark, docs),
        benchmark,
        error_rate=error_rate,
        block_chars=block_chars,
    )
    assert 20 < len(expected) < 120
    assert bag(leaks) == bag(expected)


def test_handles_edge_case_rows(spark):
    item = generate_text(20, 1)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "ka"),
        (5, "?" * 50),
    ]
    unnormalized = item.upper().replace(" ", "!!\n")
    contaminated_rows = [
        (1, unnormalized),
        (1, unnormalized),
        (None, item),
        (2, f"{generate_text(200_000, 2)} {item}"),
    ]
    midpoint = len(item) // 2
    clean_rows = [
        (3, None),
        (4, ""),
        (5, item[:midpoint]),
        (6, item[midpoint:]),
        (6, item[midpoint:]),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated_rows + clean_rows)
    ).coalesce(1)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert bag(find_leaks(docs, benchmark)) == bag(
        (doc_id, item_id, 0) for doc_id in (1, 2, None) for item_id in (1, None)
    )
    assert bag(drop_leaks(docs, benchmark)) == bag(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, generate_text(9, 1))])
    benchmark = spark.createDataFrame([(1, generate_text(9, 1))], ITEMS_SCHEMA)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert bag(drop_leaks(docs, benchmark.limit(0))) == bag(docs)
