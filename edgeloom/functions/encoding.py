"""Encoders that make any string safe to use as a document id."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Encoder = Callable[[Column], Column]

# Differences between Spark's HTML form encoding and RFC 3986, as (form encoding, RFC encoding) pairs.
FORM_TO_RFC_3986 = (("+", "%20"), ("*", "%2A"), ("%7E", "~"))

# Patterns for percent-encoded, well-formed UTF-8 byte sequences (RFC 3629).
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTERS = (
    "%[0-7][0-9A-F]",
    f"%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}",
    f"%E0%[AB][0-9A-F]{_CONTINUATION_BYTE}",
    f"%E[1-9ABCEF]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    f"%ED%[89][0-9A-F]{_CONTINUATION_BYTE}",
    f"%F0%[9AB][0-9A-F]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    f"%F[1-3]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    f"%F4%8[0-9A-F]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
)
_DECODABLE = rf"(?i)\A(?:[^%]++|{'|'.join(_ESCAPED_CHARACTERS)})*+\z"


def percent_encode(text: Column) -> Column:
    """Encode every UTF-8 byte except ASCII letters, digits and ``-._~`` as ``%XX``. The input is cast to string."""
    encoded = F.url_encode(text.cast("string"))
    for form_encoding, rfc_encoding in FORM_TO_RFC_3986:
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(rfc_encoding))
    return encoded


def percent_decode(text: Column) -> Column:
    """Reverse :func:`percent_encode`, preserving ``+``. Return null for a malformed escape or invalid UTF-8."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(~text.contains("%"), text).when(text.rlike(_DECODABLE), decoded)


def needs_encoding(text: Column) -> Column:
    """Return whether :func:`percent_encode` would change the string."""
    return percent_encode(text) != text


def base64url_encode(text: Column) -> Column:
    """Encode the string's UTF-8 bytes as URL-safe Base64, without padding or line breaks."""
    return F.translate(F.base64(text.cast("string").cast("binary")), "+/=\r\n", "-_")


def python_encoder(encode: Callable[[str], str]) -> Encoder:
    """Wrap a Python function as a pandas UDF encoder. Values are transferred in Arrow batches and nulls are skipped."""

    @F.pandas_udf("string")
    def encode_batch(values: pd.Series) -> pd.Series:
        return values.map(encode, na_action="ignore")

    return lambda text: encode_batch(text.cast("string"))
