"""Review-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import approx, keywords
from revlens.operators import reviews as ops
from revlens.sources import load_table, run_folder, write_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reviews")


def decode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with decoded text, byte length and character length."""
    return ops.decode_reviews(_reviews(spark, data_dir))


def timestamp_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with their UTC time and UTC year."""
    return ops.timestamp_reviews(_reviews(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct review authors."""
    return ops.distinct_users(_reviews(spark, data_dir))


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decoded byte length of review bodies."""
    return ops.avg_review_length(_reviews(spark, data_dir))


def avg_review_length_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean character length of review bodies."""
    return ops.avg_review_length_chars(_reviews(spark, data_dir))


def avg_reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of reviews per reviewing user."""
    return ops.avg_reviews_per_user(_reviews(spark, data_dir))


def review_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last review time."""
    return ops.review_time_range(_reviews(spark, data_dir))


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per business."""
    return ops.reviews_per_business(_reviews(spark, data_dir))


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per user."""
    return ops.reviews_per_user(_reviews(spark, data_dir))


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per UTC year."""
    return ops.reviews_per_year(_reviews(spark, data_dir))


def reviews_per_business_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per business and UTC year."""
    return ops.reviews_per_business_year(_reviews(spark, data_dir))


def review_length_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total decoded bytes per user."""
    return ops.review_length_per_user(_reviews(spark, data_dir))


def review_length_per_user_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total characters per user."""
    return ops.review_length_per_user(_reviews(spark, data_dir), unit="chars")


def user_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user review count, total bytes and mean bytes."""
    return ops.user_review_profile(_reviews(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user first and last review, count and active years."""
    return ops.user_activity_span(_reviews(spark, data_dir))


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded body lengths in 100-byte buckets."""
    return ops.review_length_histogram(_reviews(spark, data_dir))


def activity_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of per-user review count and mean length."""
    return ops.activity_length_correlation(_reviews(spark, data_dir))


def activity_length_correlation_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's own activity-length coefficient."""
    return ops.activity_length_correlation_legacy(_reviews(spark, data_dir))


def activity_length_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of mean length on review count."""
    return ops.activity_length_regression(_reviews(spark, data_dir))


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed businesses."""
    return ops.top_businesses(_reviews(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most active reviewers."""
    return ops.top_reviewers(_reviews(spark, data_dir))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% uniform sample of review rows."""
    return ops.sample_reviews(_reviews(spark, data_dir), fraction=0.1)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table without repeated rows and return it."""
    out = run_folder(spark, "dedupe_reviews") + "/reviews"
    write_table(ops.dedupe_reviews(_reviews(spark, data_dir)), out)
    return spark.read.parquet(out)


def invalid_review_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined review rows to a side table and return them."""
    out = run_folder(spark, "invalid_review_bodies") + "/quarantine"
    write_table(ops.invalid_review_bodies(_reviews(spark, data_dir)), out)
    return spark.read.parquet(out)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers."""
    return approx.approx_distinct_users(_reviews(spark, data_dir))


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return approx.approx_distinct_reviewers_per_business(_reviews(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated deciles of decoded body length."""
    return approx.approx_review_length_quantiles(_reviews(spark, data_dir))


def reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per UTC calendar month."""
    return ops.reviews_per_month(_reviews(spark, data_dir))


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words that most set each review apart from all others."""
    return keywords.review_keywords(_reviews(spark, data_dir))
