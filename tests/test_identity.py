"""Tests that name matching uses only the similarity threshold, with no edit distance cap. The data is synthetic."""

import random
import string
from itertools import combinations

import pytest

from edgeloom.analytics.identity import MatchRule, find_aliases
from tests.brute_force import ReferenceGraph
from tests.helpers import build_graph


def name_similarity(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    max_length = max(len(left), len(right))
    return (max_length - row[-1]) / max_length


def generate_misspelled_names(threshold):
    """Generate random names, plus variants with about as many evenly spaced edits as the threshold allows."""
    rng, names = random.Random(0), set()
    for length in (1, 2, 3, 4, 5, 7, 8, 10, 12, 15, 16, 20, 30, 35):
        for edit_types in ("r", "d", "i", "rdi"):
            for extra_edits in (0, 1):
                letters = rng.choices(string.ascii_lowercase + "éßж", k=length)
                names.add("".join(letters))
                num_edits = min(
                    length, int(length * (1 - threshold) + 1e-9) + extra_edits
                )
                for pos in (
                    int((edit + 0.5) * length / num_edits) for edit in range(num_edits)
                ):
                    typo = rng.choice(string.digits)
                    letters[pos] = {"r": typo, "d": "", "i": typo + letters[pos]}[
                        rng.choice(edit_types)
                    ]
                names.add("".join(letters))
    return sorted(names - {""})


@pytest.mark.parametrize(
    ("threshold", "at_hubs"), [(0.8, True), (0.6, True), (0.6, False)]
)
def test_aliases_match_all_pairs_name_comparison(
    spark, monkeypatch, threshold, at_hubs
):
    names = generate_misspelled_names(threshold)
    monkeypatch.setattr(
        "edgeloom.analytics.similarity.COMMON_MEMBER", 1 if at_hubs else len(names)
    )
    graph = build_graph(
        spark,
        [*((name, name, "30") for name in names), *"GH"],
        [(n, hub) for n in names for hub in "GH"],
    )
    aliases = find_aliases(graph, MatchRule(name_similarity=threshold)).collect()

    reference = ReferenceGraph(
        names,
        [
            (*pair, None)
            for pair in combinations(names, 2)
            if name_similarity(*pair) >= threshold
        ],
    )
    expected_ids = {
        key: min_id
        for key, min_id, size in reference.components(reference.around)
        if size > 1
    }
    expected_scores = {
        key: (1 + max(name_similarity(key, other) for other in reference.around[key]))
        / 2
        for key in expected_ids
    }
    assert {row.id: row.person_id for row in aliases} == expected_ids
    assert {row.id: row.match_score for row in aliases} == pytest.approx(
        expected_scores
    )
