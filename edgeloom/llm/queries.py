"""LLM corpus queries, each run as ``query(spark, data_dir)`` against a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.chat import format_chats
from edgeloom.llm.decontamination import find_leaks
from edgeloom.llm.extraction import extract_articles
from edgeloom.llm.language import fit_languages, identify_languages
from edgeloom.llm.mixing import mix_sources
from edgeloom.llm.neighbours import nearest_neighbours
from edgeloom.llm.secrets import ENTROPY_KIND, SECRET_PATTERNS, find_secrets
from edgeloom.llm.simhash import near_duplicate_groups
from edgeloom.llm.toxicity import fit_toxicity, score_toxicity
from edgeloom.queries.inputs import table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    docs = table(spark, data_dir, "documents")
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.distance",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(table(spark, data_dir, "documents"), exponent=0.5, epochs=1.0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    preds = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return preds.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping duplicates and snapshots of other conversations."""
    return format_chats(table(spark, data_dir, "conversations"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a fifth of the labels from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    scored = score_toxicity(
        docs, fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), neighbours=20
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a SHA-256 of those spans, and all spans as a string."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span.kind != ENTROPY_KIND)
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
