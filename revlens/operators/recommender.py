"""Businesses that users may like, learnt from their star ratings.

A rating is the mean, plus how generous the user is, plus how good the business is, plus how
well the two match. The first parts are damped means; the match is the product of short taste
vectors, fitted by alternating least squares to what the first parts leave unexplained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.numbering import with_positions
from revlens.sources.workspace import workspace_root

#: Length of the taste vectors.
TASTES = 4
#: Ratings that a user's or a business's mean must outweigh.
USER_DAMPING, BUSINESS_DAMPING = 2, 1
#: Businesses that all users are compared with at a time.
COMPARED_AT_ONCE = 10_000
#: Users whose scores are held at a time.
_USERS_AT_ONCE = 500


@dataclass
class Tastes:
    """``users`` and ``businesses``: ``id``, ``number``, ``bias`` and ``taste``; ``ratings``: numbers of who rated what."""

    mean: float
    users: DataFrame
    businesses: DataFrame
    ratings: DataFrame


def _numbered(ids: DataFrame) -> DataFrame:
    """Different ids with numbers from 0 without gaps."""
    return with_positions(ids.distinct(), "number").withColumn("number", F.col("number").cast("int")).checkpoint()


def learn_tastes(ratings: DataFrame) -> Tastes:
    """Fit users and businesses to ``user_id``, ``business_id`` and ``stars`` (not null)."""
    workspace_root(ratings.sparkSession)
    users = _numbered(ratings.select(F.col("user_id").alias("id")))
    businesses = _numbered(ratings.select(F.col("business_id").alias("id")))
    # Written first, so that joins can split the ratings of a very popular business.
    rows = (
        ratings.join(users.toDF("user_id", "user"), "user_id").join(businesses.toDF("business_id", "business"), "business_id")
        .select("user", "business", F.col("stars").cast("double").alias("stars")).checkpoint()
    )
    mean = rows.agg(F.avg("stars")).first()[0] or 0.0

    def damped(side: str, other: str, known: DataFrame | None, damping: int) -> DataFrame:
        left = F.col("stars") - mean
        given = rows if known is None else rows.join(known, other)
        left = left if known is None else left - F.col(f"{other}_bias")
        return given.groupBy(side).agg((F.sum(left) / (F.count(F.lit(1)) + damping)).alias(f"{side}_bias")).checkpoint()

    of_users = None
    for _ in range(2):
        of_businesses = damped("business", "user", of_users, BUSINESS_DAMPING)
        of_users = damped("user", "business", of_businesses, USER_DAMPING)
    left = F.col("stars") - mean - F.col("user_bias") - F.col("business_bias")
    unexplained = rows.join(of_users, "user").join(of_businesses, "business").select("user", "business", left.cast("float").alias("left"))
    sides = [users, businesses]
    tastes: list[DataFrame | None] = [None, None]
    if not rows.isEmpty():
        fitted = ALS(rank=TASTES, maxIter=10, regParam=0.2, userCol="user", itemCol="business", ratingCol="left", seed=7).fit(unexplained)
        tastes = [fitted.userFactors, fitted.itemFactors]
    for i, (biases, taste) in enumerate(zip((of_users, of_businesses), tastes)):
        full = sides[i].join(biases.toDF("number", "bias"), "number")
        none = F.array_repeat(F.lit(0.0), TASTES)
        if taste is not None:
            full = full.join(taste.select(F.col("id").alias("number"), F.col("features").cast("array<double>").alias("taste")), "number", "left")
            none = F.coalesce("taste", none)
        sides[i] = full.select("id", "number", "bias", none.alias("taste")).checkpoint()
    return Tastes(mean, *sides, rows.select("user", "business"))


def _stars(score: Column) -> Column:
    return F.greatest(F.lit(1.0), F.least(F.lit(5.0), score))


def predict_stars(tastes: Tastes, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``predicted_stars`` for their ``user_id`` and ``business_id``; strangers count as average."""
    users = tastes.users.select(F.col("id").alias("user_id"), F.col("bias").alias("_generous"), F.col("taste").alias("_user"))
    businesses = tastes.businesses.select(F.col("id").alias("business_id"), F.col("bias").alias("_good"), F.col("taste").alias("_business"))
    match = F.aggregate(F.zip_with("_user", "_business", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    score = tastes.mean + sum((F.coalesce(c, F.lit(0.0)) for c in (F.col("_good"), match)), F.coalesce("_generous", F.lit(0.0)))
    both = pairs.join(users, "user_id", "left").join(businesses, "business_id", "left")
    return both.select(*pairs.columns, _stars(score).alias("predicted_stars"))


def suggest_businesses(tastes: Tastes, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest prediction for each user, without those already rated.

    Columns: ``user_id``, ``business_id``, ``predicted_stars``; fewer rows where there are fewer
    businesses. All users are compared with some businesses at a time, the best prospects
    first. A user is done once no business that is left could beat the suggestions.
    """
    longest = tastes.users.agg(F.max(_length("taste"))).first()[0] or 0.0
    prospect = F.col("bias") + longest * _length("taste")
    n_slices = -(-tastes.businesses.count() // COMPARED_AT_ONCE) or 1
    ordered = tastes.businesses.withColumn("prospect", prospect).repartitionByRange(n_slices, F.desc("prospect"))
    ordered = ordered.withColumn("slice", F.spark_partition_id()).checkpoint()
    best = {r["slice"]: r["best"] for r in ordered.groupBy("slice").agg(F.max("prospect").alias("best")).collect()}
    slices = sorted(best, key=best.get, reverse=True)

    found = "array<struct<score:double,business:int>>"
    asked = tastes.users.select(F.col("number").alias("user"), "taste", F.array().cast(found).alias("found"))
    done = None
    for nth, part in enumerate(slices):
        some = ordered.where(F.col("slice") == part).select("number", "bias", "taste").toArrow()
        known = tastes.ratings.join(F.broadcast(ordered.where(F.col("slice") == part).select(F.col("number").alias("business"))), "business", "left_semi")
        known = known.groupBy("user").agg(F.collect_set("business").alias("known"))  # at most one slice
        compared = asked.join(known, "user", "left").mapInArrow(
            _comparison(some["number"].to_numpy(), some["bias"].to_numpy(), _matrix(some["taste"].combine_chunks()), k), f"user int, taste array<double>, found {found}"
        ).checkpoint()
        rest = best[slices[nth + 1]] if nth + 1 < len(slices) else -float("inf")
        is_done = (F.size("found") == k) & (F.element_at("found", -1)["score"] >= rest) if nth + 1 < len(slices) else F.lit(True)
        ready = compared.where(is_done).select("user", "found")
        done = ready if done is None else done.unionByName(ready)
        asked = compared.where(~is_done)
        if asked.isEmpty():
            break
    if done is None:
        done = asked.select("user", "found")
    rows = done.select("user", F.explode("found").alias("one")).select("user", "one.*")
    users = tastes.users.select(F.col("number").alias("user"), F.col("id").alias("user_id"), "bias")
    businesses = tastes.businesses.select(F.col("number").alias("business"), F.col("id").alias("business_id"))
    score = _stars(tastes.mean + F.col("bias") + F.col("score"))
    return rows.join(users, "user").join(businesses, "business").select("user_id", "business_id", score.alias("predicted_stars"))


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), TASTES)


def _comparison(numbers: np.ndarray, biases: np.ndarray, tastes: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``user``, ``taste``, ``found`` and ``known`` after comparing them with some businesses."""
    order = np.argsort(numbers)
    numbers, biases, tastes = numbers[order], biases[order], tastes[order]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, _USERS_AT_ONCE):
                batch = whole.slice(first, _USERS_AT_ONCE)
                scores = _matrix(batch.column(1)) @ tastes.T + biases
                found = []
                for own, before, known in zip(scores, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                    own[np.searchsorted(numbers, known or [])] = -np.inf
                    top = np.argpartition(-own, k)[:k] if len(own) > k else np.arange(len(own))
                    new = [{"score": float(own[i]), "business": int(numbers[i])} for i in top if own[i] > -np.inf]
                    found.append(sorted(before + new, key=lambda x: (-x["score"], x["business"]))[:k])
                kind = pa.list_(pa.struct([("score", pa.float64()), ("business", pa.int32())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["user", "taste", "found"])

    return compare


def is_held_out() -> Column:
    """The ratings that teach nothing, to measure predictions: review ids that begin with a digit."""
    return F.col("review_id").rlike("^[0-9]")


def usable_ratings(rated_reviews: DataFrame) -> DataFrame:
    """Each review with stars once: ``review_id``, ``user_id``, ``business_id``, ``stars``."""
    return rated_reviews.where(F.col("stars").isNotNull()).select("review_id", "user_id", "business_id", "stars").dropDuplicates(["review_id"])
