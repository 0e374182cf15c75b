"""Toxic passage detection using maximal-scoring segments of token log-odds.

Each word is scored by its log-odds of occurring in toxic versus clean text, under a Dirichlet prior. A passage's score
is the sum of its word scores. In a clean text of n words, the expected number of passages that reach a score S by
chance is about K n exp(-S), so the top score follows an extreme-value distribution (Karlin and Altschul, 1990). This
expectation, the *E-value*, gives a length-adjusted significance test: a short insult in a long text is not diluted,
and a long clean text doesn't accumulate false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.llm.segments import maximal_segments
from edgeloom.llm.text import (
    SPACE,
    TextNormalizer,
    decode,
    shingle_hashes,
    from_code_points,
    make_batch_udf,
    encode_utf8,
)
from edgeloom.scratch import Scratch

# Significance threshold on the expected number of passages scoring at least as high in a clean text of equal length.
MAX_E_VALUE = 0.1

_NUM_FOLDS = 4
_DEDUP_SHINGLE_WORDS = 5
# A word is scored individually if its likelihood-ratio statistic and absolute log-odds both reach these thresholds.
_MIN_STATISTIC = 12.0
_MIN_LOG_ODDS = 1.0
_NEWTON_STEPS = 50

Passage = tuple[int, int, float, float]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds scores for discriminative words, with a shared ``background`` score for all other words."""

    scores: dict[str, float]
    background: float
    # The Karlin-Altschul constant K. Passages start at positive-scoring words, so the share of those words in toxic
    # text is an upper bound on K.
    passage_rate: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic calibration that maps a text's evidence to the probability of a toxic label."""

    lexicon: Lexicon
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_words: int = 200_000,
    prior_count: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full texts of up to ``max_examples`` labelled ids, sampled by id hash.

    The prior adds a pseudocount of ``prior_count`` to every word, split between the classes in proportion to their
    sizes. The ``max_words`` most discriminative words are scored individually and the rest are pooled. Words count
    once per text, and duplicate and near-duplicate texts are approximately deduplicated so that repetition doesn't
    inflate the evidence. The logistic calibration is fitted on out-of-fold evidence.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If either class has no
    examples, the lexicon is empty and every text gets the smoothed toxic base rate (0.25 if there are no labels).
    """
    valid_labels = labels.select(
        column(id_column).alias("id"),
        (column(label_column).cast("int") > 0).alias("toxic"),
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_column).alias("id"), encode_utf8(column(text_column)).alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = _deduplicate_examples(
            texts.join(F.broadcast(sampled_labels), "id"), scratch
        )
        *fold_lexicons, lexicon = _fit_fold_lexicons(
            examples, max_words, prior_count, scratch
        )
        evidence_udf = make_batch_udf(
            partial(_held_out_evidence, fold_lexicons), "double"
        )
        scored = examples.select(
            evidence_udf(F.col("text"), F.col("fold")), F.col("toxic").cast("double")
        ).collect()
    evidence, is_toxic = np.array(sorted(scored)).reshape(-1, 2).T
    return ToxicityModel(
        lexicon, *_fit_logistic_regression(np.log1p(evidence), is_toxic)
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of the text's toxicity probability (``score``) and its significant ``passages``.

    Each passage has a ``start`` and exclusive ``end`` in code points, its ``log_odds`` and an ``e_value``. Null and
    empty texts have no passages and get the minimum score, as does any text without a discriminative word.
    """
    passage_ddl = "struct<start: int, end: int, log_odds: double, e_value: double>"
    return make_batch_udf(
        partial(_assess, model),
        f"struct<score: double, passages: array<{passage_ddl}>>",
    )(encode_utf8(text))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``score`` and ``passages`` of every row, including duplicates. See :func:`predict_toxicity`."""
    scored = docs.select(
        column(id_column).alias("id"),
        predict_toxicity(column(text_column), model).alias("found"),
    )
    return scored.select(F.col("id").alias(id_column), "found.*")


def _deduplicate_examples(sample: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep one example per label and MinHash signature, and return its ``text``, ``toxic`` and ``fold``.

    The signature is the minimum shingle hash, which near-duplicates are likely to share.
    """

    def compute_signatures(texts: Iterable[bytes]) -> Iterator[int]:
        return (
            int(
                shingle_hashes(text, _DEDUP_SHINGLE_WORDS)
                .view(np.int64)
                .min(initial=2**63 - 1)
            )
            for text in texts
        )

    deduped_by_id = sample.groupBy("id", "toxic").agg(F.min("text").alias("text"))
    hashed = deduped_by_id.withColumn(
        "signature", make_batch_udf(compute_signatures, "bigint")(F.col("text"))
    )
    hashed = scratch.keep(hashed)
    canonical_ids = scratch.keep(
        hashed.groupBy("signature", "toxic").agg(F.min("id").alias("id")).select("id")
    )
    fold = F.pmod("signature", F.lit(_NUM_FOLDS)).cast("int").alias("fold")
    return hashed.join(F.broadcast(canonical_ids), "id", "semi").select(
        "text", "toxic", fold
    )


def _fit_fold_lexicons(
    examples: DataFrame, max_words: int, prior_count: float, scratch: Scratch
) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by a final lexicon on all examples."""

    def extract_distinct_words(texts: Iterable[bytes]) -> Iterator[str]:
        normalizer = TextNormalizer()
        return (
            " ".join(set(from_code_points(normalizer.aligned(decode(text))).split()))
            for text in texts
        )

    tokenized = examples.select(
        "toxic",
        "fold",
        make_batch_udf(extract_distinct_words, "string")(F.col("text")).alias("words"),
    )
    words = tokenized.select(
        "toxic", "fold", F.explode_outer(F.split("words", " ")).alias("word")
    )
    agg_exprs = {
        f"{label}_{held_out_fold}": F.count_if(
            (F.col("toxic") == (label == "toxic")) & (F.col("fold") != held_out_fold)
        )
        for label in ("toxic", "clean")
        for held_out_fold in range(_NUM_FOLDS + 1)
    }
    counts = (
        words.where(F.col("word") != "")
        .groupBy("word")
        .agg(*(agg_exprs[name].alias(name) for name in agg_exprs))
    )
    counts, totals = scratch.measure(
        counts, **{name: F.sum(name) for name in agg_exprs}
    )
    lexicons = []
    for held_out_fold in range(_NUM_FOLDS + 1):
        toxic_column = f"toxic_{held_out_fold}"
        clean_column = f"clean_{held_out_fold}"
        doc_freqs = counts.select(
            "word",
            F.col(toxic_column).alias("toxic"),
            F.col(clean_column).alias("clean"),
        )
        lexicons.append(
            _build_lexicon(
                doc_freqs,
                totals[toxic_column],
                totals[clean_column],
                max_words,
                prior_count,
            )
        )
    return lexicons


def _build_lexicon(
    doc_freqs: DataFrame,
    toxic_total: int,
    clean_total: int,
    max_words: int,
    prior_count: float,
) -> Lexicon:
    """Build a lexicon from the ``toxic`` and ``clean`` document frequencies of each ``word``."""
    if not toxic_total or not clean_total:
        return Lexicon({}, 0.0, 1.0)
    toxic_share = toxic_total / (toxic_total + clean_total)
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0,
            2 * count * F.log(F.try_divide(count, (toxic + clean) * expected_share)),
        ).otherwise(0.0)

    word_stats = doc_freqs.select(
        "word",
        ((toxic + prior_count * toxic_share) / toxic_total).alias("in_toxic"),
        ((clean + prior_count * (1 - toxic_share)) / clean_total).alias("in_clean"),
        (g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)).alias(
            "statistic"
        ),
    ).withColumn("log_odds", F.log(F.col("in_toxic") / F.col("in_clean")))
    is_discriminative = (F.col("statistic") >= _MIN_STATISTIC) & (
        F.abs("log_odds") >= _MIN_LOG_ODDS
    )
    top_words = (
        word_stats.where(is_discriminative)
        .orderBy(F.desc("statistic"), "word")
        .take(max_words)
    )

    # The pseudocounts, including the one for the pooled background words, add equal mass to both classes' rates.
    mass = 1 + prior_count * (len(top_words) + 1) / (toxic_total + clean_total)
    background_toxic, background_clean = (
        mass - sum(row[rate] for row in top_words) for rate in ("in_toxic", "in_clean")
    )
    positive_share = sum(row.in_toxic for row in top_words if row.log_odds > 0) / mass
    scores = {row.word: row.log_odds for row in top_words}
    return Lexicon(
        scores, min(math.log(background_toxic / background_clean), 0.0), positive_share
    )


def _scan(lexicon: Lexicon, code_points: np.ndarray) -> tuple[float, list[Passage]]:
    """Return the evidence and significant passages for a normalized text.

    A passage's evidence is -log(p), where p is the probability that a clean text contains a passage scoring at least
    as high. A text's evidence is the sum over its significant passages, or that of its top passage if there are none.
    """
    words = from_code_points(code_points).split()
    scores = np.fromiter(
        map(lexicon.scores.get, words, repeat(lexicon.background)), float, len(words)
    )
    segments = maximal_segments(scores)
    if not segments:
        return 0.0, []
    log_search_space = math.log(max(lexicon.passage_rate * len(words), 1.0))
    significant = [
        segment
        for segment in segments
        if log_search_space - segment[2] <= math.log(MAX_E_VALUE)
    ]
    evidence_segments = significant or [max(segments, key=lambda segment: segment[2])]
    evidence = sum(
        _minus_log_p_value(log_search_space - score)
        for _, _, score in evidence_segments
    )
    word_bounds = np.flatnonzero(
        np.diff(code_points != SPACE, prepend=False, append=False)
    ).tolist()
    return evidence, [
        (
            word_bounds[2 * start],
            word_bounds[2 * end - 1],
            score,
            math.exp(log_search_space - score),
        )
        for start, end, score in significant
    ]


def _minus_log_p_value(log_e_value: float) -> float:
    """Return -log(p) for the Gumbel p-value p = 1 - exp(-E), approximating p as E when E is very small."""
    return (
        -log_e_value
        if log_e_value < -30
        else -math.log(-math.expm1(-math.exp(log_e_value)))
    )


def _held_out_evidence(
    lexicons: Sequence[Lexicon], texts: Iterable[bytes], folds: Iterable[int]
) -> Iterator[float]:
    normalizer = TextNormalizer()
    for text, fold in zip(texts, folds, strict=True):
        yield _scan(lexicons[fold], normalizer.aligned(decode(text)))[0]


def _assess(
    model: ToxicityModel, texts: Iterable[bytes]
) -> Iterator[tuple[float, list[Passage]]]:
    normalizer = TextNormalizer()
    for text in texts:
        evidence, passages = _scan(model.lexicon, normalizer.aligned(decode(text)))
        yield float(
            _sigmoid(model.slope * math.log1p(evidence) + model.intercept)
        ), passages


def _sigmoid(value):
    return (1 + np.tanh(value / 2)) / 2


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with a capped step size, and return its slope and intercept.

    A weak Gaussian prior, centred on a positive slope and the smoothed base rate, keeps the weights finite on
    separable data.
    """
    design = np.column_stack([values, np.ones(len(values))])
    prior = np.array([1.0, math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1.5))])
    weights, precision = prior.copy(), 0.1
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (predicted - labels) + precision * (weights - prior)
        hessian = (
            design.T * predicted * (1 - predicted)
        ) @ design + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return max(float(weights[0]), 0.0), float(weights[1])
