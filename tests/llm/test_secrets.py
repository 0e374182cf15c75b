import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgeloom.llm.secrets import (
    ENTROPY_KIND,
    SecretScanner,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.helpers import bag, get_executed_plan
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

# All credentials in this module are fake.
SECRET_KEY = "q8Zr2LmX0vT7bNc4Wy9KdF3h"
HEX_SECRET = "9f3c1a7be04d58c26f1b0e9a7d43"
AWS_ACCESS_KEY_ID = "AKIA" + "ZZ77" * 4


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def jumbled(spark):
    rng = random.Random(0)
    fragments = [
        SECRET_KEY,
        HEX_SECRET,
        HEX_SECRET[:12],
        AWS_ACCESS_KEY_ID,
        "AKIA",
        "Token",
        "api_key",
        "ſecret",
        "abc",
        *"==::\"'   \n😀é",
    ]
    return documents(
        spark,
        [(doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)],
    )


def test_known_patterns_match_regex_reference(jumbled):
    secrets_df = find_secrets(jumbled)
    pattern_spans = {
        row.doc_id: [tuple(span) for span in row.spans if span.kind != ENTROPY_KIND]
        for row in secrets_df.collect()
    }
    assert pattern_spans == {
        row.doc_id: reference_secret_spans(row.text) for row in jumbled.collect()
    }
    assert not re.search("Python|Exchange", get_executed_plan(secrets_df))


def test_redaction_replaces_exactly_the_detected_spans(jumbled):
    spans = dict(find_secrets(jumbled).collect())
    expected = {}
    for row in jumbled.collect():
        secret_offsets = {
            offset
            for span in spans[row.doc_id]
            for offset in range(span.start, span.end)
        }
        masked_text = "".join(
            "\0" if offset in secret_offsets else character
            for offset, character in enumerate(row.text)
        )
        expected[row.doc_id] = re.sub("\0+", "#", masked_text)
    assert (
        dict(
            redact_secrets(jumbled, placeholder="#").select("doc_id", "text").collect()
        )
        == expected
    )


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(1)
    runs = [
        (
            "".join(
                rng.choices(string.digits[: rng.randint(1, 10)], k=rng.randint(8, 40))
            ),
        )
        for _ in range(100)
    ]
    runs_df = spark.createDataFrame(runs, "run string")
    for run, actual in runs_df.select(
        "run", peak_entropy(F.col("run"), string.digits, 8).alias("peak")
    ).collect():
        assert actual == pytest.approx(
            max(entropy(run[offset : offset + 8]) for offset in range(len(run) - 7)),
            abs=1e-6,
        )


def test_entropy_scan_detects_unknown_keys_and_skips_allow_listed_values(spark):
    padded_keys = [
        "x" * padding + SECRET_KEY[:20] + "z" * 900 for padding in range(490, 514)
    ]
    keys = [SECRET_KEY, HEX_SECRET.upper(), SECRET_KEY * 100_000, *padded_keys]
    uuid = "3f2504e0-4f89-41d3-9a7c-b6e5e82c1d0b"
    non_secrets = [
        "QuickBrownFoxJumpsOverLazyDog",
        uuid,
        f"sha256-{SECRET_KEY}",
        f"{SECRET_KEY}EXAMPLE",
    ]
    docs_df = documents(
        spark,
        [(doc_id, f"é {value}.") for doc_id, value in enumerate(keys + non_secrets)],
    )
    actual = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in find_secrets(docs_df).collect()
        if row.spans
    }
    assert actual == {
        doc_id: [(ENTROPY_KIND, 2, 2 + len(key))] for doc_id, key in enumerate(keys)
    }
    assert (
        find_secrets(docs_df, SecretScanner(allow_list=()))
        .where(F.size("spans") > 0)
        .count()
        > len(keys) + 2
    )


def test_handles_edge_case_rows(spark):
    sentence = generate_text(8, 0)
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, f"{sentence} token=abcdef " * 20_000),
        (3, AWS_ACCESS_KEY_ID),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    span_counts_df = find_secrets(docs_df).select("doc_id", F.size("spans"))
    assert bag(span_counts_df) == {(1, 0): 2, (None, 0): 1, (2, 20_000): 1, (3, 1): 1}
    redacted_df = redact_secrets(docs_df)
    assert bag(redacted_df.drop("text")) == bag(docs_df.drop("text"))
    expected_texts = [None, None, "", f"{sentence} [REDACTED] " * 20_000, "[REDACTED]"]
    assert [row.text for row in redacted_df.collect()] == expected_texts
    assert redact_secrets(docs_df.limit(0)).count() == 0
