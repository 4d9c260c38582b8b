"""Spells of activity of each user, kept current as reviews arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longest time between two reviews of one session, in seconds.
GAP = 7 * 86_400


def spell_updates(reviews: DataFrame) -> DataFrame:
    """Streaming (user_id, part, first, last, n_reviews): each user's dated reviews by half a gap of time.

    Reviews of one such part of time always belong to one session, so the state is a small row
    for each part, and no review is ever too late. A repeated row counts once.
    """
    dated = reviews.where(F.col("review_date").isNotNull())
    return dated.groupBy("user_id", F.floor(F.col("review_date") / (GAP / 2)).alias("part")).agg(
        F.min("review_date").alias("first"), F.max("review_date").alias("last"),
        F.size(F.collect_set(F.xxhash64(*reviews.columns))).cast("long").alias("n_reviews"),
    )


def joined_sessions(spells: DataFrame) -> DataFrame:
    """(user_id, session_start, session_end, n_reviews): the current parts, joined where no gap lies between."""
    in_order = Window.partitionBy("user_id").orderBy("part")
    starts = F.coalesce((F.col("first") - F.lag("last").over(in_order) > GAP).cast("int"), F.lit(1))
    numbered = spells.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n_reviews").alias("n_reviews")
    ).drop("session")


USER_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM rated_reviews WHERE review_date IS NOT NULL),
g AS (SELECT *, row_number() OVER w = 1 OR review_date - lag(review_date) OVER w > {GAP} AS starts
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY review_date)),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY review_date) AS session FROM g)
SELECT user_id, min(review_date) AS session_start, max(review_date) AS session_end, count(*) AS n_reviews
FROM s GROUP BY user_id, session
"""
