"""Models on invented data with known structure, approximate statistics, and plan shape."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from revlens.operators import approx, models
from revlens.operators import graph as go
from revlens.operators import reviews as ro
from revlens.plans import reviews as rj
from revlens.schemas import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_SCHEMA
from revlens.sources import load_table


def test_location_clusters_recover_separated_cities(spark):
    rng = random.Random(3)
    centres = [(40.7, -74.0), (34.0, -118.2), (51.5, -0.1), (-33.9, 151.2)]
    rows = []
    for c, (lat, lon) in enumerate(centres):
        for i in range(25):
            rows.append((f"c{c}-{i}", "x", None, None, None, None,
                         lat + rng.uniform(-0.3, 0.3), lon + rng.uniform(-0.3, 0.3), 3.0, 1, None))
    rows.append(("bad", "x", None, None, None, None, 0.0, 0.0, 3.0, 1, None))
    df = spark.createDataFrame(rows, BUSINESS_SCHEMA)
    out = models.business_location_clusters(df, k=4).collect()
    assert "bad" not in {r.business_id for r in out}
    by_group = {}
    for r in out:
        by_group.setdefault(r.business_id.split("-")[0], set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 4
    for r in out:
        lat, lon = centres[int(r.business_id[1])]
        assert abs(r.center_latitude - lat) < 0.5 and abs(r.center_longitude - lon) < 0.5


def test_star_model_beats_the_mean_on_held_out_businesses(spark):
    rng = random.Random(4)
    labels = ["Bars", "Cafes", "Food", "Thai", "Gyms"]
    effect = {"Bars": -1.0, "Cafes": 0.5, "Food": 0.0, "Thai": 1.0, "Gyms": -0.5}
    rows = []
    for i in range(600):
        picked = rng.sample(labels, 2)
        stars = min(5.0, max(1.0, round((3.0 + sum(effect[x] for x in picked) + rng.gauss(0, 0.3)) * 2) / 2))
        rows.append((f"b{i}", "x", None, "Town", "AZ", None, None, None, stars, 1, ", ".join(picked)))
    b = spark.createDataFrame(rows, BUSINESS_SCHEMA)
    r = spark.createDataFrame([("r1", "u", "b1", "", 1.0)], REVIEW_SCHEMA)
    scored = models.star_rating_model(b, r)
    held = scored.collect()
    assert len(held) > 60
    train_mean = statistics.mean(x[8] for x in rows)
    baseline = (sum((h.stars - train_mean) ** 2 for h in held) / len(held)) ** 0.5
    assert models.rmse(scored) < 0.6 * baseline


def test_star_model_tells_labels_apart_that_a_short_vector_would_mix(spark):
    from pyspark.ml.feature import HashingTF

    short, at = HashingTF(numFeatures=512), {}
    for label in (f"label{i}" for i in range(513)):
        good, bad = at.setdefault(short.indexOf(label), label), label
        if good != bad:
            break
    rows = [(f"b{i}", "x", None, "Town", "AZ", None, None, None, (4.5, 1.5)[i % 2], 1, (good, bad)[i % 2]) for i in range(400)]
    r = spark.createDataFrame([("r1", "u", "b1", "", 1.0)], REVIEW_SCHEMA)
    held = models.star_rating_model(spark.createDataFrame(rows, BUSINESS_SCHEMA), r).collect()
    means = {stars: statistics.mean(h.predicted_stars for h in held if h.stars == stars) for stars in (4.5, 1.5)}
    assert means[4.5] - means[1.5] > 1


def test_approximations_within_their_bounds(spark, sf001):
    reviews = load_table(spark, sf001, "reviews")
    exact = ro.distinct_users(reviews).first()[0]
    est = approx.approx_distinct_users(reviews).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_b = {
        r.business_id: r.n
        for r in reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    est_b = {r.business_id: r.n_users_est for r in approx.approx_distinct_reviewers_per_business(reviews).collect()}
    assert set(est_b) == set(exact_b)
    assert all(abs(est_b[k] - v) <= 0.2 * v for k, v in exact_b.items())
    lengths = sorted(r.n_bytes for r in ro.decode_reviews(reviews).collect() if r.n_bytes is not None)
    m = len(lengths)
    for row in approx.approx_review_length_quantiles(reviews).collect():
        lo = sum(1 for x in lengths if x < row.length_est)
        hi = sum(1 for x in lengths if x <= row.length_est)
        assert row.length_est in lengths
        assert lo - 0.01 * m <= row.q * m <= hi + 0.01 * m
    edges = load_table(spark, sf001, "friendships")
    degrees = go.node_degrees(edges)
    for row in approx.approx_median_degree(degrees).collect():
        ds = sorted(r.degree for r in degrees.where(degrees.direction == row.direction).collect())
        n = len(ds)
        assert sum(1 for d in ds if d <= row.median_est) >= 0.49 * n
        assert sum(1 for d in ds if d >= row.median_est) >= 0.49 * n


def test_sample_is_a_subset_of_about_the_right_size(spark, sf001):
    sample = rj.sample_reviews(spark, sf001)
    whole = rj.reviews_per_business(spark, sf001)
    total = whole.groupBy().sum("n_reviews").first()[0]
    n = sample.count()
    assert 0.05 * total < n < 0.15 * total
    assert sample.exceptAll(load_table(spark, sf001, "reviews")).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [ro.decode_reviews, ro.user_review_profile, ro.activity_length_correlation_legacy, ro.reviews_per_year],
)
def test_review_plans_stay_in_the_jvm(spark, build):
    r = spark.createDataFrame([("1", "u", "b", "Z29vZA==", 1.0)], REVIEW_SCHEMA)
    plan = _plan(build(r))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_degrees_scan_edges_once(spark, sf001):
    plan = _plan(go.node_degrees(load_table(spark, sf001, "friendships")))
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan


def test_degree_sequence_positions_are_a_permutation(spark):
    rng = random.Random(9)
    edges = [(f"u{rng.randrange(30)}", f"u{rng.randrange(30)}") for _ in range(200)]
    df = spark.createDataFrame(edges, FRIENDSHIP_SCHEMA)
    seq = go.degree_sequence(df, buckets=4).collect()
    for direction in ("out", "in"):
        part = sorted((r.position, r.degree) for r in seq if r.direction == direction)
        assert [p for p, _ in part] == list(range(len(part)))
        assert [d for _, d in part] == sorted(d for _, d in part)


def test_degree_sequence_positions_match_sorted_degrees_at_sf001(spark, sf001):
    from helpers import duckdb_rows

    from revlens.operators.graph import NODE_DEGREES_SQL

    seq = go.degree_sequence(load_table(spark, sf001, "friendships"))
    got = sorted((r.direction, r.position, r.degree) for r in seq.collect())
    sql = f"""
    SELECT direction, CAST(row_number() OVER (PARTITION BY direction ORDER BY degree) - 1 AS BIGINT), degree
    FROM ({NODE_DEGREES_SQL})
    """
    assert got == sorted(duckdb_rows(sql, sf001))
