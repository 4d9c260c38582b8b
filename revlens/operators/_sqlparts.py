"""DuckDB expressions reused by the reference SQL of several operators.

Each operator module states its reference SQL as a constant; these fragments
spell the shared definitions (decoded byte length, decoded text, UTC time)
once so that every constant uses the same definition.
"""

# Decoded byte length of review_text: strict padded base64, empty = 0, else null.
SQL_BODY_BYTES = (
    "(CASE WHEN length(review_text) % 4 = 0 "
    "AND regexp_full_match(review_text, '[A-Za-z0-9+/]*={0,2}') "
    "THEN CAST(octet_length(try(from_base64(review_text))) AS BIGINT) END)"
)

# Decoded text of review_text when it is valid UTF-8, else null.
SQL_BODY_TEXT = (
    "(CASE WHEN length(review_text) % 4 = 0 "
    "AND regexp_full_match(review_text, '[A-Za-z0-9+/]*={0,2}') "
    "THEN try(decode(try(from_base64(review_text)))) END)"
)

# UTC wall-clock time of review_date seconds, rounded to the microsecond.
SQL_REVIEWED_AT = "make_timestamp(CAST(round(review_date * 1000000) AS BIGINT))"

# UTC calendar year of review_date.
SQL_YEAR = f"CAST(year({SQL_REVIEWED_AT}) AS BIGINT)"

# Category labels: split on commas, ASCII white space trimmed, empty labels dropped.
SQL_CATEGORY_TOKENS = (
    "list_filter(list_transform(string_split(categories, ','), "
    "lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), lambda t: t <> '')"
)


def round_half_away_sql(total: str, count: str, digits: int) -> str:
    """DuckDB form of the half-away-from-zero rounded mean."""
    scale = 10**digits
    return (
        f"(CASE WHEN {count} > 0 THEN sign({total}) * floor(abs({total}) * {scale}.0 / {count} + 0.5)"
        f" / {scale}.0 END)"
    )
