"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.analytics.components import component_roots
from edgeloom.functions.values import column
from edgeloom.llm.hamming import BITS, spanning_links
from edgeloom.llm.rows import broadcast_if_small, exclude_ids
from edgeloom.llm.text import shingle_hashes, make_batch_udf, encode_utf8
from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import Scratch

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: each bit is set if it is set in over half the shingle hashes, counting duplicates.

    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_batch_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        encode_utf8(text)
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``. Texts are
    read once, in full, and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Empty input returns an empty result.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return members.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each group from :func:`near_duplicate_groups`.

    Ties on id, including null ids, are broken by keeping one row with the lexicographically smallest text.
    """
    scratch = Scratch(docs.sparkSession)
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    id_stats = members.groupBy("id").agg(
        F.bool_or(is_canonical).alias("leads"), F.count("*").alias("uses")
    )
    excluded_ids = id_stats.where(~F.col("leads") | (F.col("uses") > 1))
    excluded_ids, metrics = scratch.measure(excluded_ids, ambiguous=F.count_if("leads"))
    deduped = exclude_ids(docs, excluded_ids.select(F.col("id").alias(id_column)))
    if not metrics["ambiguous"]:
        return deduped

    # A non-unique id doesn't identify which row to keep, so disambiguate those rows by fingerprint.
    ambiguous_ids = broadcast_if_small(
        excluded_ids.where("leads").select("id"), metrics["ambiguous"]
    )
    row_struct = F.struct(*map(column, docs.columns)).alias("row")
    rows = docs.select(
        row_struct,
        column(id_column).alias("id"),
        encode_utf8(column(text_column)).cast("string").alias("text"),
    )
    rows = lookup_join(rows, ambiguous_ids, ["id"], "semi", match_nulls=True)
    rows = rows.withColumn("fingerprint", fingerprint(F.col("text"), shingle_words))
    candidates = lookup_join(
        rows,
        members.where(is_canonical).distinct(),
        ["id", "fingerprint"],
        "inner",
        match_nulls=True,
    )
    return deduped.union(
        candidates.groupBy("root")
        .agg(F.min_by("row", "text").alias("row"))
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint``, ``component_id`` and the ``root`` fingerprint of its group."""
    result_scratch = Scratch(docs.sparkSession)
    fingerprint_col = fingerprint(column(text_column), shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = result_scratch.keep(
        docs.select(column(id_column).alias("id"), fingerprint_col)
    )
    with Scratch(docs.sparkSession) as scratch:
        unique_fingerprints, num_unique = scratch.count(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
        )
        roots = component_roots(
            spanning_links(unique_fingerprints, num_unique, max_distance, scratch)
        )

        def add_root(df: DataFrame) -> DataFrame:
            return lookup_join(df, roots, {"fingerprint": "id"}).withColumn(
                "root", F.coalesce("root", "fingerprint")
            )

        component_ids = result_scratch.keep(
            add_root(unique_fingerprints)
            .groupBy("root")
            .agg(F.min("id").alias("component_id"))
        )
    return lookup_join(add_root(doc_fingerprints), component_ids, ["root"])


def _compute_fingerprints(shingle_words: int, texts: Iterable[bytes]) -> Iterator[int]:
    for text in texts:
        hashes = shingle_hashes(text, shingle_words)
        bit_counts = np.zeros(BITS, np.int64)
        for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        yield int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )
