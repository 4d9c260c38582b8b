"""Delivered files: raw lines to typed rows, quarantine, and merges into tables.

A delivered file arrives as rows of (source_file, line_no, line). Its kind
is the part of source_file before the first '/': businesses and reviews are
tab-separated, friendships comma-separated, each with a quoted header on
line 1 that may repeat later. Parsing is one pass of column expressions over
the lines (split with CSV quoting, validate, cast), so it runs in the scan
stage and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import split_delimited, strip_carriage_return
from revlens.schemas import (
    BUSINESS_COLUMNS,
    FRIENDSHIP_COLUMNS,
    KIND_COLUMNS,
    REVIEW_COLUMNS,
    SEPARATORS,
    header_line,
)

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Columns that must be numbers when present, per kind, with their type.
NUMERIC_FIELDS = {
    "businesses": {"latitude": "double", "longitude": "double", "stars": "double", "review_count": "bigint"},
    "reviews": {"review_date": "double"},
    "friendships": {},
}
# Columns that must be non-empty, per kind.
REQUIRED_FIELDS = {
    "businesses": ("business_id",),
    "reviews": ("review_id", "user_id", "business_id"),
    "friendships": ("src_user_id", "dst_user_id"),
}

QUARANTINE_COLUMNS = ("source_file", "line_no", "line", "reason")


def file_kind(source_file: str | Column = "source_file") -> Column:
    """The part of source_file before the first '/'."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "/", 1)


def raw_line_counts(feed_lines: DataFrame) -> DataFrame:
    """(source_file, kind, n_lines): every delivered line counted, headers and blanks included."""
    return feed_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "source_file", file_kind().alias("kind"), "n_lines"
    )


RAW_LINE_COUNTS_SQL = """
SELECT source_file, split_part(source_file, '/', 1) AS kind, CAST(count(*) AS BIGINT) AS n_lines
FROM feed_lines GROUP BY source_file
"""


def _is_header_line(text: Column, kind: Column) -> Column:
    cond = F.lit(False)
    for k in KIND_COLUMNS:
        cond = cond | ((kind == F.lit(k)) & (text == F.lit(header_line(k))))
    return cond


def feed_data_lines(feed_lines: DataFrame) -> DataFrame:
    """Delivered lines without header lines and blank lines, otherwise unchanged."""
    text = strip_carriage_return("line")
    drop = (text == F.lit("")) | _is_header_line(text, file_kind())
    return feed_lines.where(~drop).select("source_file", "line_no", "line")


def _header_in(lines_sql_kind: str) -> str:
    return " OR ".join(
        f"(split_part(source_file, '/', 1) = '{k}' AND t = '{header_line(k)}')" for k in KIND_COLUMNS
    )


FEED_DATA_LINES_SQL = f"""
SELECT source_file, line_no, line FROM (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t FROM feed_lines)
WHERE NOT (t = '' OR {_header_in('')})
"""


def parse_feed(feed_lines: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of one file kind.

    Returns every non-blank, non-header line of that kind with the typed
    columns of the kind, source_file, line_no, the raw ``line`` and
    ``reason``: null for a valid line, else the first problem found of
    ``field_count``, ``missing_field`` or ``bad_number``.
    """
    columns = KIND_COLUMNS[kind]
    sep = SEPARATORS[kind]
    numeric = NUMERIC_FIELDS[kind]
    lines = feed_lines.where(F.col("source_file").startswith(f"{kind}/"))
    text = strip_carriage_return("line")
    fields = split_delimited(text, sep)
    staged = lines.select("source_file", "line_no", "line", text.alias("_t"), fields.alias("_f"))
    first = F.get(F.col("_f"), 0)
    staged = staged.where((F.col("_t") != F.lit("")) & (first != F.lit(columns[0])))

    def field(i: int) -> Column:
        # get() yields null past the end of a short line instead of raising.
        return F.get(F.col("_f"), i)

    missing = F.lit(False)
    for name in REQUIRED_FIELDS[kind]:
        missing = missing | (F.coalesce(field(columns.index(name)), F.lit("")) == F.lit(""))
    bad_number = F.lit(False)
    for name, typ in numeric.items():
        v = field(columns.index(name))
        pattern = INTEGER_PATTERN if typ == "bigint" else DECIMAL_PATTERN
        ok = (v == F.lit("")) | (v.rlike(pattern) & v.try_cast(typ).isNotNull())
        bad_number = bad_number | ~ok
    reason = (
        F.when(F.size("_f") != len(columns), F.lit("field_count"))
        .when(missing, F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
    )
    typed = []
    for i, name in enumerate(columns):
        v = F.nullif(field(i), F.lit(""))
        if name in numeric:
            v = v.try_cast(numeric[name])
        typed.append(v.alias(name))
    return staged.select(*typed, "source_file", "line_no", "line", reason.alias("reason"))


def valid_feed_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Valid parsed lines: the kind's columns plus source_file and line_no."""
    return parsed.where(F.col("reason").isNull()).select(
        *KIND_COLUMNS[kind], "source_file", "line_no"
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid parsed lines: (source_file, line_no, line, reason)."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def load_business_feed(feed_lines: DataFrame) -> DataFrame:
    """Typed business rows of the valid business lines."""
    return valid_feed_rows(parse_feed(feed_lines, "businesses"), "businesses")


def load_review_feed(feed_lines: DataFrame) -> DataFrame:
    """Typed review rows of the valid review lines."""
    return valid_feed_rows(parse_feed(feed_lines, "reviews"), "reviews")


def load_friendship_feed(feed_lines: DataFrame) -> DataFrame:
    """Edges of the valid friendship lines."""
    return valid_feed_rows(parse_feed(feed_lines, "friendships"), "friendships")


def upsert_businesses(businesses: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge valid delivered business rows into the business table.

    For each business_id the delivered row with the greatest (source_file,
    line_no) wins; ids never delivered keep their table row. The latest
    version is picked with a keyed ``max`` over (source_file, line_no, row),
    which combines partially in every map task like any other aggregate.
    """
    cols = list(BUSINESS_COLUMNS)
    latest = (
        delivered.groupBy("business_id")
        .agg(F.max(F.struct("source_file", "line_no", F.struct(*cols).alias("row"))).alias("m"))
        .select("m.row.*")
    )
    kept = businesses.join(latest.select("business_id"), "business_id", "left_anti")
    return kept.select(*cols).unionByName(latest.select(*cols))


def new_reviews(reviews: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered reviews whose review_id is not yet in the table, one row per id.

    Among several deliveries of a new id the one with the smallest
    (source_file, line_no) is kept. Only the review_id column of the table
    takes part in the anti join.
    """
    cols = list(REVIEW_COLUMNS)
    first = (
        delivered.groupBy("review_id")
        .agg(F.min(F.struct("source_file", "line_no", F.struct(*cols).alias("row"))).alias("m"))
        .select("m.row.*")
    )
    return first.join(reviews.select("review_id"), "review_id", "left_anti").select(*cols)


def append_reviews(reviews: DataFrame, delivered: DataFrame) -> DataFrame:
    """The review table followed by one row per newly delivered review_id."""
    return reviews.select(*REVIEW_COLUMNS).unionByName(new_reviews(reviews, delivered))


def _parse_sql(kind: str) -> str:
    """DuckDB statement yielding (columns..., source_file, line_no, reason) for one kind."""
    cols = KIND_COLUMNS[kind]
    sep = SEPARATORS[kind]
    sep_sql = "chr(9)" if sep == "\t" else "','"
    numeric = NUMERIC_FIELDS[kind]
    typed = []
    for i, c in enumerate(cols):
        v = f"nullif(f[{i + 1}], '')"
        if c in numeric:
            v = f"TRY_CAST({v} AS {'BIGINT' if numeric[c] == 'bigint' else 'DOUBLE'})"
        typed.append(f"{v} AS {c}")
    missing = " OR ".join(f"coalesce(f[{cols.index(c) + 1}], '') = ''" for c in REQUIRED_FIELDS[kind])
    bad = []
    for c, typ in numeric.items():
        i = cols.index(c) + 1
        pat = INTEGER_PATTERN if typ == "bigint" else DECIMAL_PATTERN
        cast = "BIGINT" if typ == "bigint" else "DOUBLE"
        bad.append(
            f"NOT (f[{i}] = '' OR (regexp_full_match(f[{i}], '{pat}') AND TRY_CAST(f[{i}] AS {cast}) IS NOT NULL))"
        )
    bad_sql = " OR ".join(bad) if bad else "false"
    # Fields: CSV-quoted split, then unquote. DuckDB's regex dialect (RE2)
    # has no lookahead, which only matters for malformed quoting.
    sep_re = "\\t" if sep == "\t" else ","
    field_re = f'{sep_re}("[^"]*(?:""[^"]*)*"|[^{sep_re}]*)'
    return f"""
WITH l AS (
  SELECT source_file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM feed_lines WHERE starts_with(source_file, '{kind}/')
), s AS (
  SELECT *, list_transform(regexp_extract_all({sep_sql} || t, '{field_re}', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                          THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM l
), p AS (
  SELECT *, CASE WHEN len(f) <> {len(cols)} THEN 'field_count'
                 WHEN {missing} THEN 'missing_field'
                 WHEN {bad_sql} THEN 'bad_number' END AS reason
  FROM s WHERE t <> '' AND f[1] <> '{cols[0]}'
)
SELECT {', '.join(typed)}, source_file, line_no, line, reason FROM p
"""


def load_feed_sql(kind: str) -> str:
    """Reference statement for the valid rows of one kind."""
    cols = ", ".join(KIND_COLUMNS[kind])
    return f"SELECT {cols}, source_file, line_no FROM ({_parse_sql(kind)}) WHERE reason IS NULL"


LOAD_BUSINESS_FEED_SQL = load_feed_sql("businesses")
LOAD_REVIEW_FEED_SQL = load_feed_sql("reviews")
LOAD_FRIENDSHIP_FEED_SQL = load_feed_sql("friendships")

UPSERT_BUSINESS_FEED_SQL = f"""
WITH v AS ({LOAD_BUSINESS_FEED_SQL}),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY source_file DESC, line_no DESC) AS rn FROM v)
  WHERE rn = 1)
SELECT {', '.join(BUSINESS_COLUMNS)} FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM latest)
UNION ALL
SELECT {', '.join(BUSINESS_COLUMNS)} FROM latest
"""

APPEND_REVIEW_FEED_SQL = f"""
WITH v AS ({LOAD_REVIEW_FEED_SQL}),
first AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY source_file, line_no) AS rn FROM v)
  WHERE rn = 1)
SELECT {', '.join(REVIEW_COLUMNS)} FROM reviews
UNION ALL
SELECT {', '.join(REVIEW_COLUMNS)} FROM first WHERE review_id NOT IN (SELECT review_id FROM reviews)
"""
