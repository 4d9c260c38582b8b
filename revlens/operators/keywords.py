"""Words that set a review apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import body_text
from revlens.sources.workspace import workspace_root

#: Most words whose counts are sent to every task.
COMMON_WORDS = 100_000


def review_keywords(reviews: DataFrame, k: int = 5) -> DataFrame:
    """(review_id, rank, word, score): the ``k`` most telling words of each review.

    A word is a run of letters, lower-cased. Its score is how often the review
    has it, times the logarithm of all reviews over those that have it, rounded
    to six decimals; ties go by word. Repeated rows count once, bodies that
    can't be decoded don't count, and reviews without words are absent.

    Reviews are dealt out by id once, for dropping repeats as well as for counting words. Most
    words of a text are common ones. Their counts are broadcast, at most ``COMMON_WORDS`` of them,
    so that only rare words are shuffled to meet theirs.
    """
    workspace_root(reviews.sparkSession)
    body = body_text("review_text")
    texts = reviews.repartition("review_id").distinct().select("review_id", body.alias("text")).where("text IS NOT NULL")
    words = texts.select("review_id", F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("review_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("t")).checkpoint()
    having = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")).checkpoint()
    is_common = F.col("d") > (having.agg(F.sum("d")).first()[0] or 0) / COMMON_WORDS
    common = F.broadcast(having.where(is_common))
    known = counts.join(common, "word").unionByName(counts.join(common, "word", "left_anti").join(having.where(~is_common), "word"))
    # Whole texts aren't needed to tell reviews apart.
    others = [c for c in reviews.columns if c != "review_text"]
    n = reviews.where(body.isNotNull()).select(*others, F.md5("review_text").alias("text")).distinct().count()
    scored = known.select("review_id", "word", F.round(F.col("t") * F.log(F.lit(n) / F.col("d")), 6).alias("score"))
    best = Window.partitionBy("review_id").orderBy(F.desc("score"), "word")
    return (
        scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("review_id", F.col("rank").cast("bigint").alias("rank"), "word", "score")
    )


REVIEW_KEYWORDS_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM reviews
           WHERE regexp_full_match(review_text, '[A-Za-z0-9+/]*={0,2}') AND length(review_text) % 4 = 0),
t AS (SELECT review_id, TRY(decode(from_base64(review_text))) AS text FROM b),
v AS (SELECT * FROM t WHERE text IS NOT NULL),
w AS (SELECT review_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM v),
c AS (SELECT review_id, word, count(*) AS t FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS d FROM c GROUP BY 1),
s AS (SELECT review_id, word, round(t * ln((SELECT count(*) FROM v) / d), 6) AS score FROM c JOIN d USING (word))
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY score DESC, word) AS rank, word, score
FROM s QUALIFY rank <= 5
"""
