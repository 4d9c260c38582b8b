"""Model jobs over businesses and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import models
from revlens.sources import load_table


def business_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic k-means clusters of businesses."""
    return models.business_location_clusters(load_table(spark, data_dir, "businesses"))


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars of held-out businesses."""
    return models.star_rating_model(
        load_table(spark, data_dir, "businesses"), load_table(spark, data_dir, "reviews")
    )
