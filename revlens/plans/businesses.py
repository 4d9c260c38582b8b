"""Business-table jobs and jobs joining businesses with reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import businesses as ops
from revlens.operators import competitors, joins
from revlens.operators import ratings as rating_ops
from revlens.sources import load_table, run_folder, write_table


def _b(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "businesses")


def _r(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reviews")


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category label of each business."""
    return ops.business_categories(_b(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each trimmed category label."""
    return ops.category_counts(_b(spark, data_dir))


def category_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each untrimmed category token."""
    return ops.category_counts_raw(_b(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent category labels."""
    return ops.top_categories(_b(spark, data_dir))


def avg_rating_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed stars per city, one decimal."""
    return ops.avg_rating_per_city(_b(spark, data_dir))


def avg_rating_per_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed stars per state and normalised city."""
    return ops.avg_rating_per_city_state(_b(spark, data_dir))


def postal_code_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates per postal code, three decimals."""
    return ops.postal_code_centroids(_b(spark, data_dir))


def business_geo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with missing or impossible coordinates."""
    return ops.business_geo_check(_b(spark, data_dir))


def city_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per state, city and category label."""
    return ops.city_category_counts(_b(spark, data_dir))


def business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of businesses and reviews."""
    return joins.business_reviews(_b(spark, data_dir), _r(spark, data_dir))


def business_reviews_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty joined rows by review_id, business_id."""
    return joins.business_reviews_preview(_b(spark, data_dir), _r(spark, data_dir))


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed versus counted reviews per business."""
    return joins.review_count_reconciliation(_b(spark, data_dir), _r(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews of unlisted businesses to a side table and return them."""
    out = run_folder(spark, "orphan_reviews") + "/orphans"
    write_table(joins.orphan_reviews(_b(spark, data_dir), _r(spark, data_dir)), out)
    return spark.read.parquet(out)


def reviews_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched reviews and reviewed businesses per state and city."""
    return joins.reviews_per_city(_b(spark, data_dir), _r(spark, data_dir))


def top_businesses_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed businesses with their details."""
    return joins.top_businesses_with_details(_b(spark, data_dir), _r(spark, data_dir))


def category_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and reviewed businesses per category label."""
    return joins.category_review_counts(_b(spark, data_dir), _r(spark, data_dir))


def rating_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of listed stars with review rows across businesses."""
    return joins.rating_activity_correlation(_b(spark, data_dir), _r(spark, data_dir))


def business_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's star rating month by month, next to its mean so far."""
    return rating_ops.business_rating_trends(spark.read.parquet(f"{data_dir}/rated_reviews.parquet"))


def rating_known_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each delivered review's business and author before it came."""
    return rating_ops.rating_known_at_delivery(spark.read.parquet(f"{data_dir}/rated_reviews.parquet"))


def local_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many businesses compete with each one within a kilometre, and how well they are rated."""
    return competitors.local_competitors(_b(spark, data_dir))
