"""Suggestions, competitors, cores and steps on small tables invented for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from revlens.operators import acquaintances, competitors, ratings, recommender

EDGES = "src_user_id string, dst_user_id string"


def friends_graph(seed: int, n: int, m: int) -> list[tuple[str, str]]:
    """Random edges, with repeats and self-loops, and a hub that lists everyone and whom most list."""
    draw = random.Random(seed)
    edges = [(f"u{draw.randrange(n)}", f"u{draw.randrange(n)}") for _ in range(m)]
    return edges + edges[:5] + [("u0", f"u{i}") for i in range(n)] + [(f"u{i}", "u0") for i in range(0, n, 2)]


def test_suggestions_around_a_hub(spark):
    edges = friends_graph(3, 60, 150)
    lists = defaultdict(set)
    for a, b in edges:
        if a != b:
            lists[a].add(b)
    expected = set()
    for u, friends in lists.items():
        common = Counter(w for v in friends for w in lists.get(v, ()) if w != u and w not in friends)
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected |= {(u, w, n, i + 1) for i, (w, n) in enumerate(best)}
    found = acquaintances.friend_suggestions(spark.createDataFrame(edges, EDGES)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_steps_along_a_chain(spark):
    popular = [(f"fan{i}_{j}", f"star{i}") for i in range(10) for j in range(3)]
    chain = [(f"c{i + 1:02}", f"c{i:02}") for i in range(25)] + [("c00", "star4"), ("star4", "dead end")]
    found = {r["node"]: r["n_steps"] for r in acquaintances.steps_to_popular_users(spark.createDataFrame(popular + chain, EDGES)).collect()}
    assert all(found[f"c{i:02}"] == i + 1 for i in range(26))
    assert (found["star3"], found["fan1_2"], found["dead end"]) == (0, 1, None)


def test_competitors_across_seams_of_the_map(spark):
    places = {  # a kilometre is 0.008993 degrees of latitude
        "east": (10.0, 179.9999), "west": (10.0, -179.9999), "pole a": (89.9999, 0.0), "pole b": (89.9999, 180.0),
        "within": (20.008990, 30.0), "centre": (20.0, 30.0), "beyond": (19.991, 30.0), "mall": (20.0, 30.0), "nowhere": (0.0, 0.0), "lost": (95.0, 0.0),
    }
    rows = [(name, lat, lon, 3.0 + i % 3, "Food, Bars ,Food" if i % 2 else "Bars,Shops") for i, (name, (lat, lon)) in enumerate(places.items())]
    rows += [("no label", 20.0, 30.0, 1.0, None), ("other trade", 20.0, 30.0, 1.0, "Banks"), ("unplaced", None, 1.0, 1.0, "Bars")]
    businesses = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double, categories string")
    found = {r["business_id"]: r["n_competitors"] for r in competitors.local_competitors(businesses).collect()}
    assert found == {"east": 1, "west": 1, "pole a": 1, "pole b": 1, "within": 2, "centre": 2, "beyond": 0, "mall": 2, "no label": 0, "other trade": 0}


def test_competitors_are_never_broadcast(spark):
    rows = [(f"b{i}", 20 + i % 7 / 1000, 30.0, 3.0, "Food,Bars") for i in range(50)]
    found = competitors.local_competitors(spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double, categories string"))
    assert {r["n_competitors"] for r in found.collect()} == {49}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_late_reviews_count_from_their_delivery(spark):
    rows = [("a", "u", "b", 5.0, 9.0, 10.0), ("b", "u", "b", 1.0, 1.0, 20.0), ("c", "v", "b", None, 2.0, 20.0), ("d", "u", "x", 3.0, 3.0, 30.0), ("d", "u", "x", 3.0, 3.0, 30.0)]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, review_date double, delivered_at double")
    found = {r["review_id"]: tuple(r)[2:] for r in ratings.rating_known_at_delivery(reviews).collect()}
    assert found == {"a": (0, None, 0, None), "b": (1, 5.0, 1, 5.0), "c": (1, 5.0, 0, None), "d": (0, None, 2, 3.0)}


def test_recommender_learns_tastes(spark, monkeypatch):
    """Users of two camps like opposite businesses; some users are strict."""
    monkeypatch.setattr(recommender, "COMPARED_AT_ONCE", 15)
    draw = random.Random(2)

    def stars(u: int, b: int) -> float:
        return 3.0 + (1 if u % 2 == b % 2 else -1) + (0.5 if u % 3 else -0.5)

    pairs = [(u, b) for u in range(40) for b in range(50)]
    draw.shuffle(pairs)
    rows = [(f"{'7' if i % 8 == 0 else 'r'}{i}", f"u{u}", f"b{b}", stars(u, b)) for i, (u, b) in enumerate(pairs[:1200])]
    table = spark.createDataFrame([*rows, ("8new", "stranger", "nowhere", 4.0), ("rx", "u1", "b1", None)], "review_id string, user_id string, business_id string, stars double")
    usable = recommender.usable_ratings(table)
    tastes = recommender.learn_tastes(usable.where(~recommender.is_held_out()))
    found = recommender.predict_stars(tastes, usable.where(recommender.is_held_out())).collect()
    error = math.sqrt(sum((r["stars"] - r["predicted_stars"]) ** 2 for r in found) / len(found))
    spread = math.sqrt(sum((r["stars"] - tastes.mean) ** 2 for r in found) / len(found))
    assert error < 0.5 * spread and all(1 <= r["predicted_stars"] <= 5 for r in found)
    suggested = recommender.suggest_businesses(tastes).collect()
    every = tastes.users.select(F.col("id").alias("user_id")).crossJoin(tastes.businesses.select(F.col("id").alias("business_id")))
    scores = {(r["user_id"], r["business_id"]): r["predicted_stars"] for r in recommender.predict_stars(tastes, every).collect()}
    rated = {(u, b) for i, u, b, _ in rows if not i[0].isdigit()}
    of_user = defaultdict(list)
    for r in suggested:
        of_user[r["user_id"]].append(r["predicted_stars"])
        assert (r["user_id"], r["business_id"]) not in rated
    for u, best in of_user.items():
        expected = sorted((s for (v, b), s in scores.items() if v == u and (v, b) not in rated), reverse=True)[:10]
        assert [round(s, 6) for s in sorted(best, reverse=True)] == [round(s, 6) for s in expected]
    assert len(of_user) == 40
