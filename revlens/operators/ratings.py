"""Ratings that reviewers gave, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def business_rating_trends(rated_reviews: DataFrame) -> DataFrame:
    """(business_id, month, n_ratings, avg_stars, avg_stars_to_date) per month with a rating.

    Months are UTC calendar months of the review date, given as their first
    day. Repeated rows count once; rows without stars or date don't count.
    Ratings are summed up per month first, so the running means only pass over
    a business's months.
    """
    day = F.date_from_unix_date(F.floor(F.col("review_date") / 86400).cast("int"))
    months = (
        rated_reviews.where(F.col("stars").isNotNull() & F.col("review_date").isNotNull())
        .distinct()
        .groupBy("business_id", F.trunc(day, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("stars").alias("total"))
    )
    sofar = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "business_id",
        "month",
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("avg_stars"),
        (F.sum("total").over(sofar) / F.sum("n_ratings").over(sofar)).alias("avg_stars_to_date"),
    )


BUSINESS_RATING_TRENDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rated_reviews WHERE stars IS NOT NULL AND review_date IS NOT NULL),
d AS (SELECT business_id, stars, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(review_date / 86400) AS INTEGER)) AS DATE) AS month FROM r),
m AS (SELECT DISTINCT business_id, month FROM d)
SELECT m.business_id, m.month,
       count(*) FILTER (d.month = m.month) AS n_ratings,
       avg(d.stars) FILTER (d.month = m.month) AS avg_stars,
       avg(d.stars) AS avg_stars_to_date
FROM m JOIN d ON d.business_id = m.business_id AND d.month <= m.month GROUP BY 1, 2
"""


def rating_known_at_delivery(rated_reviews: DataFrame) -> DataFrame:
    """Each review with the ratings of its business and its author that came in earlier deliveries.

    Columns: review_id, delivered_at, n_business_ratings, avg_business_stars, n_user_ratings,
    avg_user_stars. Ratings are summed up per delivery first, so the running sums only pass over a
    business's or an author's deliveries, and reviews then look up theirs.
    """
    reviews = rated_reviews.select("review_id", "business_id", "user_id", "stars", "delivered_at").distinct()

    def known(key: str, name: str) -> DataFrame:
        earlier = Window.partitionBy(key).orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
        deliveries = reviews.groupBy(key, "delivered_at").agg(F.count("stars").alias("n"), F.sum("stars").alias("total"))
        n = F.coalesce(F.sum("n").over(earlier), F.lit(0))
        return deliveries.select(key, "delivered_at", n.alias(f"n_{name}_ratings"), (F.sum("total").over(earlier) / F.when(n > 0, n)).alias(f"avg_{name}_stars"))

    both = reviews.join(known("business_id", "business"), ["business_id", "delivered_at"]).join(known("user_id", "user"), ["user_id", "delivered_at"])
    return both.select("review_id", "delivered_at", "n_business_ratings", "avg_business_stars", "n_user_ratings", "avg_user_stars")


RATING_KNOWN_AT_DELIVERY_SQL = """
WITH r AS (SELECT DISTINCT * FROM rated_reviews),
b AS (SELECT r.review_id, count(k.stars) AS n, avg(k.stars) AS a FROM r LEFT JOIN r k ON k.business_id = r.business_id AND k.delivered_at < r.delivered_at GROUP BY 1),
u AS (SELECT r.review_id, count(k.stars) AS n, avg(k.stars) AS a FROM r LEFT JOIN r k ON k.user_id = r.user_id AND k.delivered_at < r.delivered_at GROUP BY 1)
SELECT r.review_id, r.delivered_at, b.n, b.a, u.n, u.a FROM r JOIN b USING (review_id) JOIN u USING (review_id)
"""
