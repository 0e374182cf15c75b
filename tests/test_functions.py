import base64
import ipaddress
from datetime import UTC, date, datetime
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgeloom.functions.addresses import address_range, count_covered_addresses
from edgeloom.functions.encoding import (
    base64url_encode,
    percent_decode,
    percent_encode,
    python_encoder,
)
from edgeloom.functions.values import plausible_age, utc_date

few_examples = settings(max_examples=5, deadline=None, database=None)
texts = st.lists(st.text(), min_size=30, max_size=60)


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, apply(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_percent_encoding_keeps_only_unreserved_characters(spark):
    cases = {
        "a b": "a%20b",
        "a+b": "a%2Bb",
        "*": "%2A",
        "_.-~": "_.-~",
        "/?#": "%2F%3F%23",
        "%7E": "%257E",
    }
    assert_maps(spark, percent_encode, {**cases, "é": "%C3%A9", "": "", None: None})


def test_percent_encoding_accepts_integers(spark):
    assert_maps(spark, percent_encode, {7: "7", -1: "-1"}, "int")


def test_percent_encoding_matches_urllib_and_round_trips_all_unicode(spark):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    chunks = [
        characters[start : start + 100_000]
        for start in range(0, len(characters), 100_000)
    ]
    encoded = apply(spark, percent_encode, chunks)
    assert encoded == [quote(chunk, safe="") for chunk in chunks]
    assert apply(spark, percent_decode, encoded) == chunks


def test_percent_decoding_is_strict(spark):
    assert_maps(
        spark,
        percent_decode,
        {"a+b": "a+b", "+%2b%c3%A9": "++é", "%2541": "%41", "%EF%BF%BD": "\ufffd"},
    )
    # Synthetic inputs: truncated or malformed escapes, and invalid UTF-8 byte sequences.
    malformed = [
        "%",
        "%4",
        "%zz",
        "%+1",
        "%-1",
        "%C3",
        "%C3x%A9",
        "%80",
        "%C0%80",
        "%ED%A0%80",
        "%F4%90%80%80",
    ]
    assert_maps(spark, percent_decode, dict.fromkeys(malformed))


@few_examples
@given(texts)
def test_base64_encoder_matches_stdlib(spark, values):
    values = [*values, "", "?" * 500]
    expected = [
        base64.urlsafe_b64encode(value.encode()).decode().rstrip("=")
        for value in values
    ]
    assert apply(spark, base64url_encode, values) == expected


def test_python_encoder_skips_nulls(spark):
    assert_maps(spark, python_encoder(str.upper), {"a b": "A B", "": "", None: None})


def test_plausible_age(spark):
    rejected = dict.fromkeys(
        [" 41", "41.0", "41\n", "-1", "121", "４１", "", "1" * 20, None]
    )
    assert_maps(spark, plausible_age, {"041": 41, "0": 0, "120": 120, **rejected})


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 3, 1, 23, 59, 59, tzinfo=UTC): date(2025, 3, 1),
        datetime(1969, 12, 31, 23, 0, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_maps(spark, utc_date, cases, "timestamp")


@few_examples
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2047), st.integers(20, 32))),
        min_size=10,
        max_size=30,
    )
)
def test_covered_addresses_count_overlaps_once(spark, range_lists):
    cidr_lists = [
        [
            f"{ipaddress.ip_address(address)}/{prefix_len}"
            for address, prefix_len in ranges
        ]
        for ranges in range_lists
    ]
    networks = (
        [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]
        for cidrs in cidr_lists
    )
    expected = [
        sum(block.num_addresses for block in ipaddress.collapse_addresses(blocks))
        for blocks in networks
    ]

    def count_addresses(cidrs):
        return count_covered_addresses(
            F.transform(F.array_append(cidrs, "malformed"), address_range)
        )

    assert apply(spark, count_addresses, cidr_lists, "array<string>") == expected
