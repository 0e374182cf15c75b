"""Pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained rows. All but the last preserve the input columns.
See the underlying operators for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.decontamination import drop_leaks
from edgeloom.llm.language import drop_unidentified, fit_languages
from edgeloom.llm.mixing import mix_sources
from edgeloom.llm.secrets import redact_secrets
from edgeloom.llm.simhash import drop_near_duplicates
from edgeloom.queries.inputs import table
from edgeloom.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are classified like any other;
    if no document has a label, all are dropped.
    """
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its remaining size."""
    return mix_sources(docs, exponent=0.5, epochs=1.0)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage reads the previous one's Parquet output."""
    scratch = Scratch(spark)
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(previous)
    return docs
