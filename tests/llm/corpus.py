"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "ka ki ku ta ti tu ra ri ru sa si su".split(),
    "south": "mo me lo le bo be no ne do de vo ve".split(),
    "east": "да ди ла ли ма ми на ни ва ви".split(),
    "west": "phy why gyp chy wyg hyph zyg chw jyx qyc".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row found fingerprint root listed spans score rate size part label host rule cell a.b".split()


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples, each optionally followed by language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
