"""Table schemas and the names of their columns, in file order."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BUSINESS_COLUMNS = (
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "stars",
    "review_count",
    "categories",
)
REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "review_text", "review_date")
FRIENDSHIP_COLUMNS = ("src_user_id", "dst_user_id")
FEED_LINE_COLUMNS = ("source_file", "line_no", "line")

_S, _D, _L = StringType(), DoubleType(), LongType()

BUSINESS_SCHEMA = StructType(
    [
        StructField("business_id", _S),
        StructField("name", _S),
        StructField("address", _S),
        StructField("city", _S),
        StructField("state", _S),
        StructField("postal_code", _S),
        StructField("latitude", _D),
        StructField("longitude", _D),
        StructField("stars", _D),
        StructField("review_count", _L),
        StructField("categories", _S),
    ]
)
REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", _S),
        StructField("user_id", _S),
        StructField("business_id", _S),
        StructField("review_text", _S),
        StructField("review_date", _D),
    ]
)
FRIENDSHIP_SCHEMA = StructType(
    [StructField("src_user_id", _S), StructField("dst_user_id", _S)]
)
FEED_LINE_SCHEMA = StructType(
    [StructField("source_file", _S), StructField("line_no", _L), StructField("line", _S)]
)

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "friendships": FRIENDSHIP_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
}

# Field separator of each delivered file kind.
SEPARATORS = {"businesses": "\t", "reviews": "\t", "friendships": ","}

# Columns of each kind, in the order the delivered files carry them.
KIND_COLUMNS = {
    "businesses": BUSINESS_COLUMNS,
    "reviews": REVIEW_COLUMNS,
    "friendships": FRIENDSHIP_COLUMNS,
}


def header_line(kind: str) -> str:
    """The header line of a delivered file: quoted field names joined by its separator."""
    return SEPARATORS[kind].join(f'"{c}"' for c in KIND_COLUMNS[kind])


__all__ = [
    "BUSINESS_COLUMNS",
    "BUSINESS_SCHEMA",
    "FEED_LINE_COLUMNS",
    "FEED_LINE_SCHEMA",
    "FRIENDSHIP_COLUMNS",
    "FRIENDSHIP_SCHEMA",
    "KIND_COLUMNS",
    "REVIEW_COLUMNS",
    "REVIEW_SCHEMA",
    "SCHEMAS",
    "SEPARATORS",
    "header_line",
]
