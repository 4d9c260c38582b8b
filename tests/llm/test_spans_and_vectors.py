"""Secrets, personal data and nearest neighbours. All credentials and contacts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from revlens.llm import neighbours, personal_data, secrets

DRAW = random.Random(1)
KEY = "".join(DRAW.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=44))


def test_secrets_of_known_form_and_random_ones(spark):
    texts = [
        None, "", "é password='hunter22x' and token: short", "AKIA" + "Z9" * 8, "ab" * 16, "id " + KEY + " end",
        "internationalisation2024updateversion getElementByIdentifier", "secret=token=abcdefgh", "API_KEY = " + KEY, "secret=token:abcdefgh",
    ]
    rows = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == [
        "", "", "assign:2:21", "access:0:20", "hex:0:32", "random:3:47", "", "assign:0:21", "assign:0:54", "",
    ]
    assert (rows[2]["n_assign"], rows[3]["n_access"], rows[4]["n_hex"], rows[5]["n_random"]) == (1, 1, 1, 1)


def test_personal_data(spark):
    texts = [
        None, "", "é a.b@mail.example.com, c@d", "1.2.3.4.5 256.1.1.1 10.0.0.255", "4111 1111 1111 1111 and 4111111111111112",
        "+1 (555) 010-9999 +12", "x@y.z@w.v", "7" * 50_000, "a." * 50_000 + "@",
    ]
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in rows] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0),
    ]
    assert rows[2]["spans"].startswith("email:2:22") and rows[5]["spans"].startswith("phone:0:17")


def test_agreeing_labelers_are_trusted(spark):
    rows = [(1, 1, 1, 40), (0, 0, 0, 40), (1, 1, 0, 10), (0, 0, 1, 10), (1, 1, None, 5)]
    patterns = spark.createDataFrame(rows, "form int, listing int, context int, n long")
    share, right = personal_data.reliabilities(patterns)
    assert 0.4 < share < 0.65 and right["form"] > right["context"] and right["listing"] > right["context"]


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(0)
    points = draw.normal(size=(600, 16)).astype(np.float32) * draw.uniform(0.5, 2, size=(600, 1)).astype(np.float32)
    points[100:200] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(1000, None, "x"), (1020, [0.0] * 16, "x"), (1040, [float("nan")] * 16, "x"), (1060, [None] * 16, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = points.astype(np.float64)
    hits = 0
    for query, got in found.items():
        scores = np.round(exact @ exact[query], 9)
        others = [i for i in np.lexsort([np.arange(600), -scores]) if i != query]
        hits += len(set(others[:10]) & set(got))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0
