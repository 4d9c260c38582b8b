"""Models over businesses: geographic clusters and a star-rating regression.

Both are Spark ML estimators, so fitting is distributed: k-means runs its
k-means|| initialisation and Lloyd iterations as aggregates over the
partitions, and linear regression solves from distributed summary statistics
(normal equations or L-BFGS). Only k centres or one coefficient vector reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import body_byte_length, category_tokens
from revlens.operators.businesses import business_geo_check, city_key
from revlens.sources.workspace import workspace_root


def _unit_vector(lat: str = "latitude", lon: str = "longitude"):
    """Point on the unit sphere, so that nearby places are close in Euclidean distance."""
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return (
        (F.cos(phi) * F.cos(lam)).alias("x"),
        (F.cos(phi) * F.sin(lam)).alias("y"),
        F.sin(phi).alias("z"),
    )


def business_location_clusters(
    businesses: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 50
) -> DataFrame:
    """(business_id, latitude, longitude, cluster, center_latitude, center_longitude).

    Businesses whose coordinates are missing, impossible or (0, 0) are left
    out. Coordinates are mapped onto the unit sphere before k-means, so
    clusters do not tear at the antimeridian and longitude degrees are not
    over-weighted near the poles. Each centre is reported as the latitude and
    longitude of its members' mean direction.
    """
    bad = business_geo_check(businesses).select("business_id")
    points = (
        businesses.select("business_id", "latitude", "longitude")
        .join(bad, "business_id", "left_anti")
        .select("business_id", "latitude", "longitude", *_unit_vector())
    )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(
        features
    )
    assigned = model.transform(features).select(
        "business_id", "latitude", "longitude", "x", "y", "z", F.col("cluster").cast("int")
    )
    centres = assigned.groupBy("cluster").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz")
    )
    centres = centres.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"),
    )
    # At most k centres, so the table is broadcast to the assignments.
    return assigned.join(F.broadcast(centres), "cluster").select(
        "business_id", "latitude", "longitude", "cluster", "center_latitude", "center_longitude"
    )


def business_features(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per business: labels, normalised city, review activity and listed stars.

    Review activity is aggregated per business before it meets the business
    table, so the popular business is one row, not a tenth of the reviews.
    """
    activity = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(body_byte_length("review_text")).alias("avg_bytes"),
    )
    return businesses.select(
        "business_id",
        "stars",
        F.coalesce(category_tokens("categories"), F.array().cast("array<string>")).alias("labels"),
        F.when(F.coalesce(city_key(), F.lit("")) == "", F.lit("(no city)"))
        .otherwise(city_key())
        .alias("city_key"),
    ).join(activity, "business_id", "left").select(
        "business_id",
        "stars",
        "labels",
        "city_key",
        F.log1p(F.coalesce(F.col("n_reviews"), F.lit(0))).alias("log_reviews"),
        (F.coalesce(F.col("avg_bytes"), F.lit(0.0)) / 1000.0).alias("avg_kbytes"),
    )


#: Length of the hashed vector of labels and cities, far more than there are of them, so that
#: hardly any two share a weight.
HASHED_FEATURES = 1 << 18


def held_out(business_id: str = "business_id", percent: int = 20):
    """Deterministic split: a business is held out when its id hashes into the first ``percent``."""
    return F.pmod(F.xxhash64(F.col(business_id)), F.lit(100)) < F.lit(percent)


def star_rating_model(
    businesses: DataFrame, reviews: DataFrame, test_percent: int = 20, reg: float = 1.0
) -> DataFrame:
    """(business_id, stars, predicted_stars, abs_error) for held-out businesses.

    A ridge regression on category labels and city, both hashed so that no
    vocabulary is gathered or cut, log review count and mean review length is
    fitted on the businesses outside the
    held-out hash range that have listed stars, then scores the held-out
    ones. Predictions are clipped to the 1-5 star range.
    """
    workspace_root(businesses.sparkSession)
    tokens = F.concat("labels", F.array(F.concat(F.lit("city: "), "city_key")))
    feats = business_features(businesses, reviews).withColumn("tokens", tokens).checkpoint()
    test_flag = held_out(percent=test_percent)
    train = feats.where(~test_flag & F.col("stars").isNotNull())
    test = feats.where(test_flag & F.col("stars").isNotNull())
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="token_vec", numFeatures=HASHED_FEATURES),
            VectorAssembler(inputCols=["token_vec", "log_reviews", "avg_kbytes"], outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol="stars", predictionCol="raw", regParam=reg,
                elasticNetParam=0.0, solver="l-bfgs",
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    pred = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("raw")))
    return scored.select(
        "business_id",
        "stars",
        pred.alias("predicted_stars"),
        F.abs(pred - F.col("stars")).alias("abs_error"),
    )


def rmse(scored: DataFrame) -> float | None:
    """Root mean squared error of a scored table (a driver-side scalar)."""
    row = scored.agg(F.avg(F.col("abs_error") ** 2).alias("mse")).first()
    return None if row["mse"] is None else math.sqrt(row["mse"])
