"""Hard negatives against comparing every anchor with all vectors, which are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label string, score string"


def by_brute_force(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    rows = [(i, np.array(v), label) for i, v, label, *_ in rows]
    found = set()
    for i, v, label in rows:
        if i not in anchors:
            continue
        near = sorted(((-float(v @ w), j, other) for j, w, other in rows if j != i))
        for s, p, _ in [x for x in near if x[2] == label][:5]:
            hard = [x for x in near if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            found |= {(i, p, k + 1, j, -s, -t) for k, (t, j, _) in enumerate(hard)}
    return found


@pytest.mark.parametrize(("leaf", "block"), [(4_000, 20_000), (40, 30)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(hn, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    draw = np.random.default_rng(4)
    middles = draw.integers(-30, 30, (6, 8))
    rows = [(i, [float(x) for x in middles[i % 6] + draw.integers(-6, 7, 8)], "ab c"[draw.integers(0, 4)], "x") for i in range(400)]
    rows += [(400 + i, rows[0][1], "ab"[i % 2], None) for i in range(120)] + [(900, [0.0] * 8, "a", "x")]  # ties, and a vector without direction
    odd = [(901, None, "a", "x"), (902, [1.0] * 8, None, "x"), (903, [float("nan")] * 8, "a", "x"), (904, [None] + [1.0] * 7, "a", "x"), (905, [float("inf")] * 8, "b", "x"), (None, [1.0] * 8, "b", "x")]
    anchors = F.col("vec_id") % 20 == 0
    found = hn.hard_negatives(spark.createDataFrame(rows + odd + rows[:3], SCHEMA), anchors).collect()
    expected = by_brute_force(rows, set(range(0, 901, 20)))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0], "a", "x"), (1, [1.0, 2.5], "a", "x")], SCHEMA)
    assert hn.hard_negatives(rows, F.col("vec_id") == 0).count() == 0
    assert hn.hard_negatives(rows, F.col("vec_id") == 7).count() == 0
    assert hn.hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_rings_leave_out_far_subtrees_only():
    draw = np.random.default_rng(1)
    points = draw.standard_normal((12, 5)).repeat(200, axis=0) * 5 + draw.standard_normal((2400, 5)) * 0.1
    tree = hn.HyperplaneTree(points, np.linalg.norm(points, axis=1).max(), 50)
    ranges = {}

    def seen(node, away, nearest):
        for j in set(nearest.tolist()):
            ranges[node, j] = away[nearest == j]

    leaves = tree.filed(points, seen)
    for (node, j), away in ranges.items():
        tree.low[node, : away.shape[1], j], tree.high[node, : away.shape[1], j] = away.min(axis=0), away.max(axis=0)
    anchors = points[::100]
    scores = anchors @ points.T
    most = scores.max(axis=1)
    least = most - 1
    anchor, leaf = tree.reached(anchors, least, most)
    opened = set(zip(anchor.tolist(), leaf.tolist()))
    needed = {(i, int(leaves[j])) for i, j in zip(*np.nonzero((scores >= least[:, None]) & (scores <= most[:, None])))}
    assert needed <= opened and len(opened) < 0.5 * len(anchors) * tree.n_leaves
