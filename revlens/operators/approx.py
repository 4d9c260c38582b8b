"""Approximate statistics with stated error bounds.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) whose
registers merge associatively, so every map task sketches its own rows and
only fixed-size sketches are shuffled. Quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``), merged the same way;
with accuracy A the rank error is at most 1/A of the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import body_byte_length

# Relative standard deviation of the HyperLogLog++ sketches: 1%, well inside
# a 5% bound on the estimate.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_users(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(n_users_est): estimated distinct user_id; 0 on empty input."""
    return reviews.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_est"))


def approx_distinct_reviewers_per_business(
    reviews: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """(business_id, n_users_est): estimated distinct reviewers of each business.

    The sketches start small and grow with what they have seen, which suits the
    many businesses with a few reviews.
    """
    bits = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("bigint").alias("n_users_est")
    )


def approx_review_length_quantiles(
    reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(q, length_est) for q = 0.1 ... 0.9 over decoded body lengths."""
    lengths = reviews.select(body_byte_length("review_text").alias("n")).where(
        F.col("n").isNotNull()
    )
    qs = F.array(*[F.lit(q) for q in DECILES])
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("est"))
    return est.select(F.posexplode("est").alias("i", "v")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("v").cast("bigint").alias("length_est"),
    )


def approx_median_degree(degrees: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(direction, median_est) from a (direction, node, degree) table."""
    return degrees.groupBy("direction").agg(
        F.percentile_approx("degree", F.lit(0.5), accuracy).cast("bigint").alias("median_est")
    )
