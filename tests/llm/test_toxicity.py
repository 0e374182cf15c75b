import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgeloom.llm.segments import maximal_segments
from edgeloom.llm.toxicity import MAX_E_VALUE, fit_toxicity, score_toxicity
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words that stand in for real insults.
INSULTS = ["blorf", "grunk", "snerd"]


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment by brute force (shortest on ties), then recurse on both sides of it."""
    spans = [
        (sum(scores[low:high]), low - high, low, high)
        for low, high in combinations(range(start, end + 1), 2)
    ]
    total, _, low, high = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, low),
        (low, high, total),
        *reference_maximal_segments(scores, high, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_maximal_segments_runs_in_linear_time_when_prefix_sums_trend_down():
    assert len(maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)

    def generate_training_text(doc_id: int) -> str:
        words = generate_text(100, doc_id).split() + (
            rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else []
        )
        return " ".join(rng.sample(words, len(words)))

    rows = [(doc_id, generate_training_text(doc_id)) for doc_id in range(600)] + [
        (601, None),
        (None, "blorf"),
        (1, generate_training_text(1)),
    ]
    duplicate_rows = [(1_000 + 5 * i, f"bystander {rows[0][1]}") for i in range(50)]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:601] + duplicate_rows
    ] + [(None, 1), (2, None), (0, 0)]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows + duplicate_rows)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_learns_insults_without_overfitting_to_duplicate_documents(model):
    assert {word for word, score in model.lexicon.scores.items() if score > 3} == set(
        INSULTS
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    passages = ["Blorf, grunk! Snerd blorf", "GRUNK snerd blorf grunk"]
    text = f"😀 İ {generate_text(50_000, 1, 'south')} {passages[0]}. {generate_text(50_000, 2, 'south')} {passages[1]}"
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.9 and all(
        passage.e_value < MAX_E_VALUE for passage in row.passages
    )


def test_non_toxic_and_edge_case_rows_score_low(spark, model):
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "?!"),
        (3, generate_text(100, 9_000)),
        (4, generate_text(100_000, 9_001)),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score < 0.2 and row.passages == [] for row in scored_rows)


def test_handles_empty_and_single_row_training_sets(spark):
    docs_df = documents(spark, [(1, "blorf")])
    empty_model = fit_toxicity(
        docs_df.limit(0), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, empty_model).first().score == pytest.approx(0.25)
    assert score_toxicity(docs_df.limit(0), empty_model).count() == 0
    assert (
        fit_toxicity(
            docs_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).lexicon.scores
        == {}
    )
