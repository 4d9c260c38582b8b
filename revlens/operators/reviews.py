"""Review statistics.

Every operator takes the review table (review_id, user_id, business_id,
review_text, review_date) and returns a lazy DataFrame. Keyed counts are
planned as partial plus final hash aggregates, so a very popular business or
a very active reviewer is pre-counted inside each map task and never lands in
one task as raw rows. Whole-table statistics are single aggregates, so each
needs one scan.

Each ``*_SQL`` constant is the DuckDB statement that states the same result
over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import (
    body_byte_length,
    body_char_length,
    body_text,
    clamp_unit,
    pearson,
    utc_timestamp,
    utc_year,
)
from revlens.functions.codec import is_strict_base64
from revlens.operators._sqlparts import (
    SQL_BODY_BYTES,
    SQL_BODY_TEXT,
    SQL_REVIEWED_AT,
    SQL_YEAR,
)
from revlens.operators.topk import top_k
from revlens.schemas import REVIEW_COLUMNS

# --------------------------------------------------------------------------
# Row-level enrichment
# --------------------------------------------------------------------------


def decode_reviews(reviews: DataFrame) -> DataFrame:
    """Each review with its decoded ``text``, ``n_bytes`` and ``n_chars``."""
    return reviews.select(
        *REVIEW_COLUMNS,
        body_text("review_text").alias("text"),
        body_byte_length("review_text").alias("n_bytes"),
        body_char_length("review_text").alias("n_chars"),
    )


DECODE_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, review_text, review_date,
       {SQL_BODY_TEXT} AS text, {SQL_BODY_BYTES} AS n_bytes,
       CAST(length({SQL_BODY_TEXT}) AS BIGINT) AS n_chars
FROM reviews
"""


def timestamp_reviews(reviews: DataFrame) -> DataFrame:
    """Each review with ``reviewed_at`` (UTC TIMESTAMP_NTZ) and its UTC ``year``."""
    return reviews.select(
        *REVIEW_COLUMNS,
        utc_timestamp("review_date").alias("reviewed_at"),
        utc_year("review_date").alias("year"),
    )


TIMESTAMP_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, review_text, review_date,
       {SQL_REVIEWED_AT} AS reviewed_at, {SQL_YEAR} AS year
FROM reviews
"""

# --------------------------------------------------------------------------
# Whole-table statistics
# --------------------------------------------------------------------------


def distinct_users(reviews: DataFrame) -> DataFrame:
    """(n_users): number of distinct authors, compared exactly."""
    return reviews.agg(F.count_distinct("user_id").alias("n_users"))


DISTINCT_USERS_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users FROM reviews"


def body_length(unit: str = "bytes"):
    """Decoded body length in ``unit``: 'bytes' (decoded bytes) or 'chars' (code points)."""
    if unit == "bytes":
        return body_byte_length("review_text")
    if unit == "chars":
        return body_char_length("review_text")
    raise ValueError("unit must be 'bytes' or 'chars'")


def _mean(total, count, truncate: bool):
    """total / count as a double, floored when ``truncate``; null when count is 0."""
    q = F.try_divide(total.cast("double"), count)
    return F.floor(q).cast("double") if truncate else q


def avg_review_length(reviews: DataFrame, unit: str = "bytes", truncate: bool = False) -> DataFrame:
    """(avg_bytes) or (avg_chars): mean body length over rows that have one.

    ``truncate=True`` floors the mean, giving the project's own whole-number
    figure.
    """
    n = body_length(unit)
    name = "avg_bytes" if unit == "bytes" else "avg_chars"
    if not truncate:
        return reviews.agg(F.avg(n).alias(name))
    return reviews.agg(_mean(F.sum(n), F.count(n), True).alias(name))


AVG_REVIEW_LENGTH_SQL = f"SELECT CAST(avg({SQL_BODY_BYTES}) AS DOUBLE) AS avg_bytes FROM reviews"


def avg_review_length_chars(reviews: DataFrame) -> DataFrame:
    """(avg_chars): mean number of code points over rows with valid UTF-8 text."""
    return avg_review_length(reviews, unit="chars")


AVG_REVIEW_LENGTH_CHARS_SQL = (
    f"SELECT CAST(avg(length({SQL_BODY_TEXT})) AS DOUBLE) AS avg_chars FROM reviews"
)


def avg_reviews_per_user(reviews: DataFrame, truncate: bool = False) -> DataFrame:
    """(avg_reviews): review rows divided by distinct users; null on empty input."""
    return reviews.agg(
        _mean(F.count(F.lit(1)), F.count_distinct("user_id"), truncate).alias("avg_reviews")
    )


AVG_REVIEWS_PER_USER_SQL = """
SELECT CASE WHEN count(DISTINCT user_id) > 0
            THEN count(*) / count(DISTINCT user_id) END::DOUBLE AS avg_reviews
FROM reviews
"""


def review_time_range(reviews: DataFrame) -> DataFrame:
    """(first_review, last_review) as UTC wall-clock times; dates compared as numbers."""
    bounds = reviews.agg(F.min("review_date").alias("lo"), F.max("review_date").alias("hi"))
    return bounds.select(
        utc_timestamp("lo").alias("first_review"), utc_timestamp("hi").alias("last_review")
    )


REVIEW_TIME_RANGE_SQL = """
SELECT make_timestamp(CAST(round(min(review_date) * 1000000) AS BIGINT)) AS first_review,
       make_timestamp(CAST(round(max(review_date) * 1000000) AS BIGINT)) AS last_review
FROM reviews
"""

# --------------------------------------------------------------------------
# Keyed counts
# --------------------------------------------------------------------------


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """(business_id, n_reviews): review rows per reviewed business."""
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))


REVIEWS_PER_BUSINESS_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews GROUP BY business_id
"""


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """(user_id, n_reviews): review rows per author."""
    return reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))


REVIEWS_PER_USER_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews GROUP BY user_id
"""


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """(year, n_reviews): reviews per UTC calendar year; undated rows form a null year."""
    return reviews.groupBy(utc_year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


REVIEWS_PER_YEAR_SQL = f"""
SELECT {SQL_YEAR} AS year, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews GROUP BY 1
"""


def reviews_per_business_year(reviews: DataFrame) -> DataFrame:
    """(business_id, year, n_reviews) for each business and UTC year with reviews."""
    return reviews.groupBy("business_id", utc_year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


REVIEWS_PER_BUSINESS_YEAR_SQL = f"""
SELECT business_id, {SQL_YEAR} AS year, CAST(count(*) AS BIGINT) AS n_reviews
FROM reviews GROUP BY 1, 2
"""


def review_length_per_user(reviews: DataFrame, unit: str = "bytes") -> DataFrame:
    """(user_id, total_bytes | total_chars): summed body length per author, 0 when none has one."""
    name = "total_bytes" if unit == "bytes" else "total_chars"
    return reviews.groupBy("user_id").agg(
        F.coalesce(F.sum(body_length(unit)), F.lit(0)).cast("bigint").alias(name)
    )


REVIEW_LENGTH_PER_USER_SQL = f"""
SELECT user_id, CAST(coalesce(sum({SQL_BODY_BYTES}), 0) AS BIGINT) AS total_bytes
FROM reviews GROUP BY user_id
"""


REVIEW_LENGTH_PER_USER_CHARS_SQL = f"""
SELECT user_id, CAST(coalesce(sum(length({SQL_BODY_TEXT})), 0) AS BIGINT) AS total_chars
FROM reviews GROUP BY user_id
"""


def user_review_profile(
    reviews: DataFrame, unit: str = "bytes", truncate: bool = False
) -> DataFrame:
    """(user_id, n_reviews, total_bytes, avg_bytes) in one keyed aggregate.

    With ``unit='chars'`` the last two are total_chars and avg_chars;
    ``truncate=True`` floors the mean.
    """
    n = body_length(unit)
    suffix = "bytes" if unit == "bytes" else "chars"
    mean = F.avg(n) if not truncate else _mean(F.sum(n), F.count(n), True)
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(f"total_{suffix}"),
        mean.alias(f"avg_{suffix}"),
    )


USER_REVIEW_PROFILE_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(coalesce(sum({SQL_BODY_BYTES}), 0) AS BIGINT) AS total_bytes,
       CAST(avg({SQL_BODY_BYTES}) AS DOUBLE) AS avg_bytes
FROM reviews GROUP BY user_id
"""


def user_activity_span(reviews: DataFrame) -> DataFrame:
    """(user_id, n_reviews, first_review, last_review, n_years) per author.

    Counted in two keyed steps: (user, year) first, then user. The second step
    sees at most one row per user and year, so counting distinct years needs
    no distinct aggregate over raw rows.
    """
    per_year = reviews.groupBy("user_id", utc_year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("review_date").alias("lo"),
        F.max("review_date").alias("hi"),
    )
    per_user = per_year.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_reviews"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.count("year").alias("n_years"),
    )
    return per_user.select(
        "user_id",
        "n_reviews",
        utc_timestamp("lo").alias("first_review"),
        utc_timestamp("hi").alias("last_review"),
        "n_years",
    )


USER_ACTIVITY_SPAN_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews,
       make_timestamp(CAST(round(min(review_date) * 1000000) AS BIGINT)) AS first_review,
       make_timestamp(CAST(round(max(review_date) * 1000000) AS BIGINT)) AS last_review,
       CAST(count(DISTINCT {SQL_YEAR}) AS BIGINT) AS n_years
FROM reviews GROUP BY user_id
"""


def review_length_histogram(reviews: DataFrame, bucket: int = 100) -> DataFrame:
    """(bucket_start, n_reviews): decoded lengths in buckets of ``bucket`` bytes."""
    n_bytes = body_byte_length("review_text")
    return (
        reviews.select(n_bytes.alias("n_bytes"))
        .where(F.col("n_bytes").isNotNull())
        .groupBy((F.floor(F.col("n_bytes") / bucket) * bucket).cast("bigint").alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )


REVIEW_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(100 * floor(n / 100) AS BIGINT) AS bucket_start, CAST(count(*) AS BIGINT) AS n_reviews
FROM (SELECT {SQL_BODY_BYTES} AS n FROM reviews) WHERE n IS NOT NULL GROUP BY 1
"""

# --------------------------------------------------------------------------
# Activity versus length
# --------------------------------------------------------------------------


def activity_length_correlation(
    reviews: DataFrame, center: str = "users", unit: str = "bytes", truncate: bool = False
) -> DataFrame:
    """(r): correlation across users of review count and mean body length.

    The default is Pearson's r over users. ``center='reviews'`` centres the
    per-user mean lengths on the mean over all reviews instead, as the
    project's own coefficient does; with ``truncate=True`` as well it is
    exactly that coefficient (see ``activity_length_correlation_legacy``).
    """
    if center == "reviews":
        return _review_centred_coefficient(reviews, unit, truncate)
    if center != "users":
        raise ValueError("center must be 'users' or 'reviews'")
    suffix = "bytes" if unit == "bytes" else "chars"
    profile = user_review_profile(reviews, unit, truncate).where(F.col(f"avg_{suffix}").isNotNull())
    return profile.agg(pearson("n_reviews", f"avg_{suffix}").alias("r"))


ACTIVITY_LENGTH_CORRELATION_SQL = f"""
WITH p AS (
  SELECT user_id, count(*)::DOUBLE AS x, avg({SQL_BODY_BYTES})::DOUBLE AS y
  FROM reviews GROUP BY user_id
)
SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END
       ::DOUBLE AS r
FROM p WHERE y IS NOT NULL
"""


def activity_length_regression(reviews: DataFrame) -> DataFrame:
    """(n_users, slope, intercept) of the least-squares line of mean length on count."""
    p = user_review_profile(reviews).where(F.col("avg_bytes").isNotNull())
    x, y = F.col("n_reviews").cast("double"), F.col("avg_bytes")
    stats = p.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.when(F.col("n_users") >= 2, F.try_divide("cxy", "vx"))
    return stats.select(
        "n_users",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


ACTIVITY_LENGTH_REGRESSION_SQL = f"""
WITH p AS (
  SELECT user_id, count(*)::DOUBLE AS x, avg({SQL_BODY_BYTES})::DOUBLE AS y
  FROM reviews GROUP BY user_id
), s AS (
  SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my
  FROM p WHERE y IS NOT NULL
)
SELECT CAST(n AS BIGINT) AS n_users,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END::DOUBLE AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END::DOUBLE AS intercept
FROM s
"""


def activity_length_correlation_legacy(reviews: DataFrame) -> DataFrame:
    """(r): the project's own activity-length coefficient.

    Only rows with a decoded length take part. For user u with n_u rows of
    L_u bytes, U users, N = sum n_u and L = sum L_u::

        dx_u = n_u - (N div U)
        dy_u = (L_u div n_u) - (L div N)
        r    = sum(dx*dy) / (sqrt(sum dx^2) * sqrt(sum dy^2))
    """
    return _review_centred_coefficient(reviews, "bytes", True)


def _review_centred_coefficient(reviews: DataFrame, unit: str, truncate: bool) -> DataFrame:
    """The review-centred coefficient, floored (exact integers) or not (doubles).

    The sums are expanded into power sums over users (sum n, sum n^2, sum q,
    sum q^2, sum n*q with q the user's mean length), so the coefficient is
    one keyed aggregate and one global aggregate and needs no join of the
    per-user table with its totals.
    """
    num = "decimal(38,0)" if truncate else "double"
    per_user = (
        reviews.select("user_id", body_length(unit).alias("n_bytes"))
        .where(F.col("n_bytes").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").cast("bigint").alias("len"))
        .select("n", "len", (F.expr("len div n") if truncate else F.col("len") / F.col("n")).alias("q"))
    )
    n, q = F.col("n").cast(num), F.col("q").cast(num)
    s = per_user.agg(
        F.count(F.lit(1)).alias("U"),
        F.sum("n").alias("sn"),
        F.sum("len").alias("sl"),
        F.sum("q").alias("sq"),
        F.sum(n * n).alias("snn"),
        F.sum(q * q).alias("sqq"),
        F.sum(n * q).alias("snq"),
    )
    if truncate:
        a = F.when(F.col("U") > 0, F.expr("sn div U"))
        b = F.when(F.col("sn") > 0, F.expr("sl div sn"))
    else:
        a = F.try_divide(F.col("sn").cast("double"), F.col("U"))
        b = F.try_divide(F.col("sl").cast("double"), F.col("sn"))
    with_ab = s.select("*", a.cast(num).alias("a"), b.cast(num).alias("b"))
    U, sn, sq = (F.col(c).cast(num) for c in ("U", "sn", "sq"))
    A, B = F.col("a"), F.col("b")
    sxy = F.col("snq") - B * sn - A * sq + U * A * B
    sxx = F.col("snn") - 2 * A * sn + U * A * A
    syy = F.col("sqq") - 2 * B * sq + U * B * B
    den = F.sqrt(sxx.cast("double")) * F.sqrt(syy.cast("double"))
    r = F.when((F.col("U") > 0) & (den > 0), sxy.cast("double") / den)
    return with_ab.select(clamp_unit(r).alias("r"))


ACTIVITY_LENGTH_CORRELATION_LEGACY_SQL = f"""
WITH b AS (SELECT user_id, {SQL_BODY_BYTES} AS nb FROM reviews),
u AS (SELECT user_id, count(*)::HUGEINT AS n, sum(nb)::HUGEINT AS l FROM b WHERE nb IS NOT NULL GROUP BY user_id),
t AS (SELECT count(*)::HUGEINT AS uu, sum(n) AS sn, sum(l) AS sl FROM u),
c AS (SELECT u.n - (t.sn // t.uu) AS dx, (u.l // u.n) - (t.sl // t.sn) AS dy FROM u, t),
s AS (SELECT sum(dx * dy)::DOUBLE AS sxy, sum(dx * dx)::DOUBLE AS sxx, sum(dy * dy)::DOUBLE AS syy FROM c)
SELECT CASE WHEN sqrt(sxx) * sqrt(syy) > 0 THEN sxy / (sqrt(sxx) * sqrt(syy)) END::DOUBLE AS r FROM s
"""

# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """(rank, business_id, n_reviews): the k businesses with most review rows."""
    return top_k(reviews_per_business(reviews), "n_reviews", "business_id", k)


TOP_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS BIGINT) AS rank,
       business_id, n_reviews
FROM (SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews GROUP BY business_id)
ORDER BY n_reviews DESC, business_id LIMIT 10
"""


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """(rank, user_id, n_reviews): the k users with most review rows."""
    return top_k(reviews_per_user(reviews), "n_reviews", "user_id", k)


TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS BIGINT) AS rank,
       user_id, n_reviews
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews GROUP BY user_id)
ORDER BY n_reviews DESC, user_id LIMIT 20
"""

# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Each distinct review row once; rows equal in every column (nulls equal) merge."""
    return reviews.select(*REVIEW_COLUMNS).distinct()


DEDUPE_REVIEWS_SQL = "SELECT DISTINCT review_id, user_id, business_id, review_text, review_date FROM reviews"


def invalid_review_bodies(reviews: DataFrame) -> DataFrame:
    """(review_id, user_id, business_id, reason) for rows whose body or date is unusable.

    The reason is the first that applies of null_body, bad_base64, bad_utf8,
    null_date.
    """
    t = F.col("review_text")
    reason = (
        F.when(t.isNull(), F.lit("null_body"))
        .when(~is_strict_base64(t) | body_byte_length(t).isNull(), F.lit("bad_base64"))
        .when(body_text(t).isNull(), F.lit("bad_utf8"))
        .when(F.col("review_date").isNull(), F.lit("null_date"))
    )
    return (
        reviews.select("review_id", "user_id", "business_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


INVALID_REVIEW_BODIES_SQL = f"""
SELECT review_id, user_id, business_id, reason FROM (
  SELECT review_id, user_id, business_id,
         CASE WHEN review_text IS NULL THEN 'null_body'
              WHEN {SQL_BODY_BYTES} IS NULL THEN 'bad_base64'
              WHEN {SQL_BODY_TEXT} IS NULL THEN 'bad_utf8'
              WHEN review_date IS NULL THEN 'null_date' END AS reason
  FROM reviews) WHERE reason IS NOT NULL
"""


def sample_reviews(reviews: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A uniform Bernoulli sample of review rows: each row kept with ``fraction``.

    Sampling runs inside every partition with a per-partition seed derived from
    ``seed``, so the same input partitioning and seed give the same sample.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return reviews.sample(withReplacement=False, fraction=fraction, seed=seed)


def reviews_per_month(reviews: DataFrame) -> DataFrame:
    """(year, month, n_reviews): reviews per UTC calendar month; undated rows form nulls."""
    ts = utc_timestamp("review_date")
    return reviews.groupBy(
        F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_reviews"))


REVIEWS_PER_MONTH_SQL = f"""
SELECT CAST(year({SQL_REVIEWED_AT}) AS BIGINT) AS year, CAST(month({SQL_REVIEWED_AT}) AS BIGINT) AS month,
       CAST(count(*) AS BIGINT) AS n_reviews
FROM reviews GROUP BY 1, 2
"""
