"""Businesses next to what is known of their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.timeutil import utc_timestamp
from revlens.operators.feeds import APPEND_REVIEW_FEED_SQL, UPSERT_BUSINESS_FEED_SQL


def business_summary(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """(business_id, name, city, state, stars, n_reviews, n_reviewers, last_review) per business.

    Reviews are summed up per business before the join, so only one row of a
    much reviewed business is moved. Reviews of unknown businesses don't count.
    """
    # Reviewers are counted in two steps, of which the first spreads a busy business over its users.
    visits = reviews.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.max("review_date").alias("last"))
    totals = visits.groupBy("business_id").agg(
        F.sum("n").alias("n_reviews"), F.count("user_id").alias("n_reviewers"), utc_timestamp(F.max("last")).alias("last_review")
    )
    joined = businesses.select("business_id", "name", "city", "state", "stars").join(totals, "business_id", "left")
    return joined.fillna(0, ["n_reviews", "n_reviewers"])


REFRESH_BUSINESS_SUMMARY_SQL = f"""
WITH b AS ({UPSERT_BUSINESS_FEED_SQL}), r AS (SELECT DISTINCT * FROM ({APPEND_REVIEW_FEED_SQL}))
SELECT b.business_id, b.name, b.city, b.state, b.stars,
       (SELECT count(*) FROM r WHERE r.business_id = b.business_id) AS n_reviews,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.business_id = b.business_id) AS n_reviewers,
       (SELECT make_timestamp(CAST(round(max(review_date) * 1000000) AS BIGINT)) FROM r WHERE r.business_id = b.business_id) AS last_review
FROM b
"""
