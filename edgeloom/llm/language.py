"""Nearest-centroid language identification with multiple centroids per language.

Each text is a unit TF-IDF vector over hashed character n-grams. Each language's examples are clustered to cover
multiple scripts or registers, and a text is assigned the language of the centroid with the highest cosine similarity.
A text is *rejected* if it scores far below that language's training texts of similar length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column, stable_random
from edgeloom.llm.text import TextNormalizer, decode, make_batch_udf, encode_utf8
from edgeloom.operators.keyed import top_n_per_key

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CLUSTERING_PASSES = 15
_EXAMPLES_PER_CENTROID = 20
# Texts are grouped into power-of-two length bands and compared within their band.
_LENGTH_BANDS = 33
_SCORE_STEPS = 100


@dataclass(frozen=True)
class LanguageModel:
    """The model fitted by :func:`fit_languages`. Its size depends only on the number of languages."""

    languages: list[str]
    idf: np.ndarray
    # One column per centroid, and each centroid's index into ``languages``.
    centroids: np.ndarray
    centroid_language: np.ndarray
    # Rejection thresholds by language and length band. Texts scoring at or below the threshold are rejected.
    floors: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    examples_per_language: int = 1_000,
    tolerance: float = 0.5,
    max_languages: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. Return an empty model if there are none.

    Centroids are fitted on at most ``examples_per_language`` full texts per language, sampled by a hash of the id.
    Document frequencies and rejection thresholds use all rows, including duplicates. A text is rejected if its cosine
    similarity is an extreme outlier for its language and length band, and below ``tolerance`` times their median.

    The model is copied to every task, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    labelled_df = docs.select(
        column(label_column).cast("string").alias("label"),
        column(text_column).alias("text"),
        stable_random(column(id_column)).alias("lot"),
    ).where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    label_stats = (
        labelled_df.groupBy("label")
        .agg(F.count("*"), F.min("lot"))
        .orderBy("label")
        .take(max_languages + 1)
    )
    if len(label_stats) > max_languages:
        raise ValueError(
            f"{label_column} has more than max_languages={max_languages} values"
        )
    languages = [label for label, _, _ in label_stats]
    thresholds = np.zeros((len(languages), _LENGTH_BANDS))
    if not languages:
        return LanguageModel(
            [],
            np.ones(_FEATURES),
            np.zeros((_FEATURES, 0)),
            np.zeros(0, int),
            thresholds,
        )

    def lookup_by_label(values: list[float]) -> Column:
        return F.map_from_arrays(F.lit(languages), F.lit(values))[F.col("label")]

    total = sum(count for _, count, _ in label_stats)
    idf = _compute_idf(
        labelled_df,
        lookup_by_label(
            [total / len(label_stats) / count for _, count, _ in label_stats]
        ),
        total,
    )
    sample_fractions = [
        max(examples_per_language / count, min_random)
        for _, count, min_random in label_stats
    ]
    sampled_df = labelled_df.where(F.col("lot") <= lookup_by_label(sample_fractions))
    centroid_table = _fit_centroids(
        sampled_df, idf, centroids_per_language, examples_per_language
    )
    centroids = np.ascontiguousarray(np.stack(centroid_table["centroid"].to_numpy()).T)
    centroid_language = np.array(
        [languages.index(label) for label in centroid_table["label"].to_pylist()]
    )
    model = LanguageModel(languages, idf, centroids, centroid_language, thresholds)
    return replace(
        model, floors=_fit_rejection_thresholds(labelled_df, model, tolerance)
    )


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``language``, cosine ``score``, ``length_band`` and ``rejected`` flag.

    Texts are never truncated. Ties go to the language that sorts first. Null texts and texts without letters are
    rejected as ``und`` with score 0, as is every text if the model is empty.
    """
    return_type = (
        "struct<language: string, score: double, length_band: int, rejected: boolean>"
    )
    return make_batch_udf(partial(_predict, model), return_type)(encode_utf8(text))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``language``, ``score`` and ``rejected`` via :func:`detect_language`. Keeps duplicates."""
    scored_df = docs.select(
        column(id_column).alias("id"),
        detect_language(column(text_column), model).alias("found"),
    )
    return scored_df.select(
        F.col("id").alias(id_column), "found.language", "found.score", "found.rejected"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`detect_language` rejects."""
    return docs.where(~detect_language(column(text_column), model)["rejected"])


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash each character n-gram to a feature index."""
    hashes = [code_points * _HASH_FACTOR]
    for length in range(2, _LONGEST_NGRAM + 1):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ prefix_hashes >> 16 ^ code_points[length - 1 :])
            * _HASH_FACTOR
        )
    return (np.concatenate(hashes) >> 32 - _FEATURE_BITS).astype(np.uint16)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute L2-normalized TF-IDF, using square-root term frequencies so that common letters don't dominate."""
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _predict(
    model: LanguageModel, texts: Iterable[bytes]
) -> Iterator[tuple[str, float, int, bool]]:
    normalizer = TextNormalizer(keep_digits=False)
    for text in map(decode, texts):
        if not model.languages or not any(map(str.isalpha, text)):
            yield UNDETERMINED, 0.0, 0, True
            continue
        code_points = normalizer.words(text)
        features, counts = np.unique(_hash_ngrams(code_points), return_counts=True)
        similarities = _normalized_tfidf(
            features, counts, model.idf
        ) @ model.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        language_index = model.centroid_language[nearest]
        band = len(code_points).bit_length()
        score = min(float(similarities[nearest]), 1.0)
        yield model.languages[language_index], score, band, bool(
            score <= model.floors[language_index, band]
        )


def _compute_idf(labelled_df: DataFrame, weight: Column, num_docs: int) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency, pre-aggregating counts per partition.

    ``weight`` balances the languages. Without it, the majority language's n-grams would get the lowest IDF, and
    a short quotation in another language could dominate a text's prediction.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(keep_digits=False)
        partition_counts = np.zeros(_FEATURES)
        for batch in batches:
            for text, doc_weight in zip(*batch.columns, strict=True):
                is_present = np.zeros(_FEATURES, bool)
                is_present.put(
                    _hash_ngrams(normalizer.words(decode(text.as_py()))), True
                )
                partition_counts[np.flatnonzero(is_present)] += doc_weight.as_py()
        seen_features = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"feature": seen_features, "holders": partition_counts[seen_features]}
        )

    weighted_df = labelled_df.select(
        encode_utf8(F.col("text")).alias("text"), weight.alias("weight")
    )
    partial_counts_df = weighted_df.mapInArrow(
        count_doc_frequencies, "feature bigint, holders double"
    )
    feature_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_frequencies = np.zeros(_FEATURES)
    doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "holders"
    ].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _fit_centroids(
    sampled_df: DataFrame,
    idf: np.ndarray,
    centroids_per_language: int,
    max_examples: int,
) -> pa.Table:
    """Return each cluster's ``label`` and ``centroid``. Texts are shuffled as n-gram counts to bound the row size."""

    def count_ngrams(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        normalizer = TextNormalizer(keep_digits=False)
        for text in texts:
            features, counts = np.unique(
                _hash_ngrams(normalizer.words(decode(text))), return_counts=True
            )
            yield features.astype(np.int32), counts

    def cluster_examples(examples: pa.Table) -> pa.Table:
        rows = examples.sort_by("position")["ngrams"].to_pylist()
        vocab = np.unique(np.concatenate([row["features"] for row in rows]))
        vectors = np.zeros((len(rows), len(vocab)), np.float32)
        for vector, row in zip(vectors, rows, strict=True):
            vector[np.searchsorted(vocab, row["features"])] = _normalized_tfidf(
                row["features"], row["counts"], idf
            )
        centres = _spherical_k_means(vectors, centroids_per_language)
        centroids = np.zeros((len(centres), _FEATURES), np.float32)
        centroids[:, vocab] = centres
        labels = examples["label"][: len(centres)]
        return pa.table(
            {
                "label": labels,
                "cluster": np.arange(len(centres)),
                "centroid": list(centroids),
            }
        )

    ngram_udf = make_batch_udf(
        count_ngrams, "struct<features: array<int>, counts: array<bigint>>"
    )
    ngrams_df = sampled_df.select(
        "label",
        "lot",
        F.xxhash64("text").alias("tie"),
        ngram_udf(encode_utf8(F.col("text"))).alias("ngrams"),
    )
    examples_df = top_n_per_key(ngrams_df, ["label"], ["lot", "tie"], max_examples)
    clusters_df = examples_df.groupBy("label").applyInArrow(
        cluster_examples, "label string, cluster bigint, centroid array<float>"
    )
    return clusters_df.toArrow().sort_by(
        [("label", "ascending"), ("cluster", "ascending")]
    )


def _spherical_k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster unit vectors and return unit-length centroids. The input must be in random order.

    Clusters under a quarter of the average size are dropped, so that a few noisy texts don't get their own centroid.
    """
    num_clusters = max(1, min(num_clusters, len(vectors) // _EXAMPLES_PER_CENTROID))
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_CLUSTERING_PASSES):
        large_clusters = np.flatnonzero(
            np.bincount(assignments) * 4 * num_clusters >= len(vectors)
        )
        centroids = (assignments == large_clusters[:, None]).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _fit_rejection_thresholds(
    labelled_df: DataFrame, model: LanguageModel, tolerance: float
) -> np.ndarray:
    """Compute :attr:`LanguageModel.floors` from score histograms of all correctly classified texts."""
    scored_df = labelled_df.select(
        "label", detect_language(F.col("text"), model).alias("found")
    ).select("label", "found.*")
    correct_label = F.when(F.col("label") == F.col("language"), F.col("label"))
    bin_counts_df = scored_df.groupBy(
        correct_label, "length_band", F.floor(F.col("score") * _SCORE_STEPS)
    ).count()
    histograms = defaultdict(lambda: defaultdict(lambda: np.zeros(_SCORE_STEPS + 1)))
    for label, band, score_bin, count in bin_counts_df.collect():
        histograms[label][band][score_bin] = count

    thresholds = np.zeros_like(model.floors)
    for language_index, language in enumerate(model.languages):
        fitted = {
            band: _threshold_from_histogram(counts, tolerance)
            for band, counts in histograms[language].items()
        }
        for band in range(_LENGTH_BANDS if fitted else 0):
            # Empty bands use the nearest shorter fitted band, or else the shortest one's threshold, halved per band.
            nearest_band = max(
                (fitted_band for fitted_band in fitted if fitted_band <= band),
                default=min(fitted),
            )
            thresholds[language_index, band] = fitted[nearest_band] / 2 ** max(
                nearest_band - band, 0
            )
    return thresholds


def _threshold_from_histogram(histogram: np.ndarray, tolerance: float) -> float:
    """Return the smaller of Tukey's lower outer fence and ``tolerance`` times the median, clipped at zero."""
    cdf = np.cumsum(histogram) / histogram.sum()
    q1, median, q3 = np.searchsorted(cdf, [0.25, 0.5, 0.75]) / _SCORE_STEPS
    return max(0.0, min(q1 - 3 * (q3 - q1), tolerance * median))
