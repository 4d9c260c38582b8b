"""Review bodies: standard base64 text holding UTF-8 bytes.

A body is usable when it is standard, padded base64 without white space
(alphabet ``A-Z a-z 0-9 + /``, ``=`` padding). Spark's own decoder also
accepts unpadded input and embedded spaces, so the alphabet and length are
checked first. An empty body decodes to zero bytes. Everything runs as
built-in expressions, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions._util import col

# Standard base64 alphabet with up to two '=' characters of padding at the end.
BASE64_ALPHABET_PATTERN = "^[A-Za-z0-9+/]*={0,2}\\z"


def is_strict_base64(c: str | Column) -> Column:
    """True for padded standard base64 (empty included), False otherwise, null for null."""
    c = col(c)
    return (F.length(c) % 4 == 0) & c.rlike(BASE64_ALPHABET_PATTERN)


def body_bytes(c: str | Column) -> Column:
    """Decoded bytes of a body; null when the body is null or not strict base64."""
    c = col(c)
    return F.when(is_strict_base64(c), F.try_to_binary(c, F.lit("base64")))


def body_byte_length(c: str | Column) -> Column:
    """Decoded byte count as BIGINT; 0 for an empty body, null when undecodable."""
    return F.octet_length(body_bytes(c)).cast("bigint")


def body_text(c: str | Column) -> Column:
    """Decoded text when the bytes are valid UTF-8, else null."""
    return F.try_validate_utf8(body_bytes(c).cast("string"))


def body_char_length(c: str | Column) -> Column:
    """Number of Unicode code points of the decoded text; null when there is no text."""
    return F.char_length(body_text(c)).cast("bigint")
