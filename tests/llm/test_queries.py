"""Tests for the predefined corpus queries against the sample tables."""

import hashlib
import re
import zlib
from html import unescape

import numpy as np
from pyspark.sql import functions as F

from edgeloom.llm import queries
from edgeloom.queries.inputs import table


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, small_data):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize_text(row.text)
        for row in table(spark, small_data, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in table(spark, small_data, "documents").collect()
    }
    result = dict(
        queries.benchmark_leaks(spark, small_data)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert result == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(result.values())


def test_exact_duplicates_share_simhash_group(spark, small_data):
    groups = (
        queries.simhash_groups(spark, small_data)
        .join(table(spark, small_data, "documents"), "doc_id")
        .collect()
    )
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= row.doc_id
        for row in groups
    )
    assert (
        len({(row.text, row.component_id) for row in groups})
        == len({row.text for row in groups})
        < len(groups)
    )


def test_page_articles_match_article_elements(spark, small_data):
    for row in (
        queries.page_articles(spark, small_data)
        .join(table(spark, small_data, "pages"), "page_id")
        .collect()
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        assert row.text == " ".join(unescape(article).split())


def test_held_out_language_accuracy(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).join(
        table(spark, medium_data, "documents"), "doc_id"
    )
    rows = predictions.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_held_out_toxicity_f1_score(spark, medium_data):
    predictions = queries.document_toxicity(spark, medium_data).join(
        table(spark, medium_data, "labels"), "doc_id"
    )
    toxic, predicted = np.array(
        predictions.where("held_out").select("toxic", "predicted").collect()
    ).T
    assert 2 * (toxic & predicted).sum() / (toxic.sum() + predicted.sum()) >= 0.7


def test_embedding_recall(spark, medium_data):
    matrix = np.array(
        [
            row.embedding
            for row in table(spark, medium_data, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_neighbours = np.argsort(-dot_products)[:, :20]
    result = queries.embedding_neighbours(spark, medium_data).collect()
    assert len(result) == 20 * len(matrix[::20])
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in result]) >= 0.9
    )


def test_secret_digests_match_spans(spark, medium_data):
    rows = queries.document_secrets(spark, medium_data).collect()
    for row in rows:
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(pattern_spans)
    assert any("entropy" in row.spans for row in rows)


def test_source_mix_and_chat_transcripts_have_expected_counts(spark, medium_data):
    assert 900 < queries.source_mix(spark, medium_data).count() < 1_100
    total_turns = (
        queries.chat_transcripts(spark, medium_data)
        .agg(F.sum(F.col("n_turns") * F.col("n_copies")))
        .first()[0]
    )
    assert total_turns == table(spark, medium_data, "conversations").count()
