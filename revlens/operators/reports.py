"""Combined statistics that several reports share.

``review_rollup`` computes the per-user, per-business and per-year review
aggregates in one scan with grouping sets: the review table is read and
decoded once, each row is expanded into its three keys inside the map task,
and partial aggregation shrinks the expansion before the one shuffle. The
report and its companion tables are then cheap reads of that rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import body_byte_length, pearson, utc_timestamp, utc_year
from revlens.operators._sqlparts import SQL_BODY_BYTES, SQL_CATEGORY_TOKENS
from revlens.operators.topk import top_k

ROLLUP_LEVELS = {"user": 0, "business": 1, "year": 2}


def review_rollup(reviews: DataFrame) -> DataFrame:
    """(level, key, year, n_reviews, n_with_bytes, total_bytes, first_date, last_date).

    ``level`` is 'user', 'business' or 'year'; ``key`` holds the user or
    business id, ``year`` the UTC year.
    """
    rows = reviews.select(
        "user_id",
        "business_id",
        utc_year("review_date").alias("year"),
        "review_date",
        body_byte_length("review_text").alias("n_bytes"),
    )
    agg = rows.groupingSets(
        [["user_id"], ["business_id"], ["year"]], "user_id", "business_id", "year"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("n_bytes").alias("n_with_bytes"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    # grouping_id bits follow (user_id, business_id, year); a set keeps its own column.
    level = (
        F.when(F.col("gid") == 3, F.lit("user"))
        .when(F.col("gid") == 5, F.lit("business"))
        .otherwise(F.lit("year"))
    )
    return agg.select(
        level.alias("level"),
        F.coalesce(F.col("user_id"), F.col("business_id")).alias("key"),
        "year",
        "n_reviews",
        "n_with_bytes",
        "total_bytes",
        "first_date",
        "last_date",
    )


def review_report_from_rollup(rollup: DataFrame) -> DataFrame:
    """(n_users, avg_review_bytes, first_review, last_review, activity_length_r)."""
    users = rollup.where(F.col("level") == "user")
    avg_bytes = F.col("total_bytes") / F.col("n_with_bytes")
    stats = users.agg(
        F.count("key").alias("n_users"),
        F.try_divide(F.sum("total_bytes").cast("double"), F.sum("n_with_bytes")).alias(
            "avg_review_bytes"
        ),
        F.min("first_date").alias("lo"),
        F.max("last_date").alias("hi"),
        pearson(
            F.when(F.col("n_with_bytes") > 0, F.col("n_reviews").cast("double")),
            F.when(F.col("n_with_bytes") > 0, avg_bytes),
        ).alias("activity_length_r"),
    )
    return stats.select(
        "n_users",
        "avg_review_bytes",
        utc_timestamp("lo").alias("first_review"),
        utc_timestamp("hi").alias("last_review"),
        "activity_length_r",
    )


def top_businesses_from_rollup(rollup: DataFrame, k: int = 10) -> DataFrame:
    """(rank, business_id, n_reviews) from the business level of the rollup."""
    per_business = rollup.where(F.col("level") == "business").select(
        F.col("key").alias("business_id"), "n_reviews"
    )
    return top_k(per_business, "n_reviews", "business_id", k)


def reviews_per_year_from_rollup(rollup: DataFrame) -> DataFrame:
    """(year, n_reviews) from the year level of the rollup."""
    return rollup.where(F.col("level") == "year").select("year", "n_reviews")


REVIEW_STATISTICS_REPORT_SQL = f"""
WITH u AS (
  SELECT user_id, count(*)::DOUBLE AS n, avg({SQL_BODY_BYTES})::DOUBLE AS y FROM reviews GROUP BY user_id
)
SELECT (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM reviews) AS n_users,
       (SELECT CAST(avg({SQL_BODY_BYTES}) AS DOUBLE) FROM reviews) AS avg_review_bytes,
       (SELECT make_timestamp(CAST(round(min(review_date) * 1000000) AS BIGINT)) FROM reviews) AS first_review,
       (SELECT make_timestamp(CAST(round(max(review_date) * 1000000) AS BIGINT)) FROM reviews) AS last_review,
       (SELECT CASE WHEN stddev_pop(n) > 0 AND stddev_pop(y) > 0
                    THEN greatest(-1.0, least(1.0, covar_pop(n, y) / (stddev_pop(n) * stddev_pop(y)))) END
        FROM u WHERE y IS NOT NULL)::DOUBLE AS activity_length_r
"""

BUSINESS_STATISTICS_EXPORT_SQL = f"""
SELECT 'city_ratings' AS export_name,
       CAST(count(DISTINCT coalesce(city, chr(0))) AS BIGINT) AS n_rows
FROM businesses WHERE stars IS NOT NULL
UNION ALL
SELECT 'top_categories', CAST(least(10, count(DISTINCT category)) AS BIGINT)
FROM (SELECT unnest({SQL_CATEGORY_TOKENS}) AS category FROM businesses)
UNION ALL
SELECT 'postal_centroids', CAST(count(DISTINCT coalesce(postal_code, chr(0))) AS BIGINT) FROM businesses
"""

REGISTER_VIEWS_AND_COUNT_SQL = """
SELECT 'businesses' AS view_name, CAST(count(*) AS BIGINT) AS n_rows FROM businesses
UNION ALL SELECT 'reviewers', CAST(count(*) AS BIGINT) FROM reviews
UNION ALL SELECT 'friendshipGraph', CAST(count(*) AS BIGINT) FROM friendships
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT) FROM reviews
UNION ALL SELECT 'friendships', CAST(count(*) AS BIGINT) FROM friendships
"""

ROW_COUNTS_SQL = """
SELECT 'businesses' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM businesses
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT) FROM reviews
UNION ALL SELECT 'friendships', CAST(count(*) AS BIGINT) FROM friendships
"""

JOIN_AND_TOP_REVIEWERS_EXPORT_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews
GROUP BY user_id ORDER BY n_reviews DESC, user_id LIMIT 20
"""
