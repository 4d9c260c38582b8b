"""Graph algorithms against brute-force answers on small invented graphs."""

from __future__ import annotations

import itertools
import random

import pytest

from revlens.operators import graph_algorithms as ga
from revlens.schemas import FRIENDSHIP_SCHEMA, REVIEW_SCHEMA


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple[str, str]]:
    """Invented edges with repeats, self-loops, reciprocal pairs and a hub."""
    rng = random.Random(seed)
    names = [f"n{i:03d}" for i in range(n_nodes)]
    edges = []
    for _ in range(n_edges):
        a = names[0] if rng.random() < 0.2 else rng.choice(names)
        b = rng.choice(names)
        edges.append((a, b))
    edges += edges[:5]  # repeated edges
    edges += [(b, a) for a, b in edges[5:12]]  # reciprocal pairs
    edges += [("n001", "n001")]  # self-loop
    edges += [("iso_a", "iso_b"), ("iso_b", "iso_c")]  # a separate component
    return edges


@pytest.fixture(scope="module", params=[1, 2])
def graph(spark, request):
    edges = random_edges(request.param, 40, 90)
    return edges, spark.createDataFrame(edges, FRIENDSHIP_SCHEMA)


def undirected(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set())
        adj.setdefault(b, set())
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_components(graph):
    edges, df = graph
    adj = undirected(edges)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        root = min(seen)
        for x in seen:
            comp[x] = root
    got = {r.node: r.component for r in ga.friendship_components(df).collect()}
    assert got == comp


def test_pagerank(graph):
    edges, df = graph
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = {v: [] for v in nodes}
    for a, b in edges:
        out[a].append(b)
    p = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(p[v] for v in nodes if not out[v])
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                nxt[b] += 0.85 * p[a] / len(out[a])
        p = nxt
    got = {r.node: r.rank for r in ga.friendship_pagerank(df).collect()}
    assert set(got) == set(p)
    for v in nodes:
        assert got[v] == pytest.approx(p[v], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_triangles(graph):
    edges, df = graph
    adj = undirected(edges)
    expected = {v: 0 for v in adj if adj[v]}
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            for v in (a, b, c):
                expected[v] += 1
    got = {r.node: r.n_triangles for r in ga.triangle_counts(df).collect()}
    assert got == expected


def test_two_hop(graph):
    edges, df = graph
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    expected = {}
    for u, targets in out.items():
        one = targets - {u}
        two = set(targets)
        for v in targets:
            two |= out.get(v, set())
        expected[u] = (len(one), len(two - {u}))
    got = {r.node: (r.n_one_hop, r.n_two_hop) for r in ga.two_hop_reach(df).collect()}
    assert got == expected


def test_friends_shared_businesses(spark, graph):
    edges, df = graph
    rng = random.Random(5)
    nodes = sorted({x for e in edges for x in e})
    # Invented reviews: a heavy reviewer plus a few reviews for others.
    reviews = [(f"r{i}", "n000", f"b{i % 15}", "", 1.0) for i in range(30)]
    reviews += [(f"s{i}", rng.choice(nodes), f"b{rng.randrange(15)}", "", 1.0) for i in range(80)]
    rdf = spark.createDataFrame(reviews, REVIEW_SCHEMA)
    visits = {}
    for _, u, b, _, _ in reviews:
        visits.setdefault(u, set()).add(b)
    expected = {}
    for a, b in set(edges):
        if a != b:
            n = len(visits.get(a, set()) & visits.get(b, set()))
            if n:
                expected[(a, b)] = n
    got = {(r.src_user_id, r.dst_user_id): r.n_shared for r in ga.friends_shared_businesses(df, rdf).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "edges",
    [
        [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)],  # a long path
        [("c", "a"), ("c", "b")],  # one node under two smaller ones
        [("z", "y"), ("y", "x"), ("w", "x"), ("v", "v")],
    ],
)
def test_components_on_awkward_shapes(spark, edges):
    df = spark.createDataFrame(edges, FRIENDSHIP_SCHEMA)
    got = {r.node: r.component for r in ga.friendship_components(df).collect()}
    adj = undirected(edges)
    for node, comp in got.items():
        seen, stack = {node}, [node]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        assert comp == min(seen)
    assert set(got) == set(adj)


def test_pagerank_on_stored_graph_within_bound(spark, sf001):
    import numpy as np

    from revlens.sources import load_table

    edges = load_table(spark, sf001, "friendships")
    pairs = [(r.src_user_id, r.dst_user_id) for r in edges.collect()]
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _ in pairs])
    dst = np.array([idx[b] for _, b in pairs])
    out = np.bincount(src, minlength=n).astype(float)
    p = np.full(n, 1.0 / n)
    for _ in range(400):
        flow = np.bincount(dst, weights=p[src] / out[src], minlength=n)
        p = 0.15 / n + 0.85 * (flow + p[out == 0].sum() / n)
    got = {r.node: r.rank for r in ga.friendship_pagerank(edges).collect()}
    assert len(got) == n
    worst = max(abs(got[v] - p[idx[v]]) / p[idx[v]] for v in nodes)
    assert worst < 1e-4


def test_pagerank_rounds_carry_numbers_instead_of_ids(spark, monkeypatch):
    edges = spark.createDataFrame([("a" * 99, "b"), ("b", "a" * 99), ("c", "b")], "src_user_id string, dst_user_id string")
    dealt, repartition = [], type(edges).repartition
    monkeypatch.setattr(type(edges), "repartition", lambda df, *by: dealt.append(dict(df.dtypes)["node"]) or repartition(df, *by))
    ranks = {r["node"]: r["rank"] for r in ga.friendship_pagerank(edges, tol=0.9, rounds_per_job=1).collect()}
    assert set(ranks) == {"a" * 99, "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-9
    assert set(dealt) == {"bigint"}
