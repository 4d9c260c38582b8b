"""Graph algorithms on the friendship graph, written as DataFrame joins.

* Connected components: the alternating large-star / small-star rounds of
  Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
  which finish in O(log^2 n) rounds whatever the graph's diameter.
* PageRank: power iteration of the normalised linear system (Langville and
  Meyer, "Deeper Inside PageRank", 2004), several rounds per Spark job, with
  the edges of very large sources split into hash buckets of the target.
* Triangles: edges are oriented from the lower to the higher node in
  (degree, id) order, which bounds every node's out-neighbourhood by
  sqrt(2E) (Suri and Vassilvitskii, "Counting Triangles and the Curse of the
  Last Reducer", WWW 2011); each oriented edge then intersects the two
  out-neighbour lists, so hubs never meet as the centre of a wedge.
* Two-hop reach unites friends' lists in memory, in a grid of groups of users
  and members; friends' shared businesses expand, per edge, the endpoint with
  fewer businesses, so the larger list is never multiplied.

Iterative algorithms cut their lineage with reliable checkpoints written to
the session's checkpoint directory (every round for components, every few
rounds for PageRank), so a lost executor recomputes little work. Derived
tables used by several steps are written once as checkpoints too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import pearson
from revlens.operators.friend_lists import numbered_friendships, reach, through_friends
from revlens.operators.graph import node_degrees
from revlens.operators.numbering import with_positions
from revlens.operators.reviews import reviews_per_user
from revlens.sources.workspace import workspace_root


def _undirected_simple(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a < b) of different nodes."""
    s, d = F.col("src_user_id"), F.col("dst_user_id")
    return (
        edges.where(s != d)
        .select(F.least(s, d).alias("a"), F.greatest(s, d).alias("b"))
        .distinct()
    )


def _all_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array(F.col("src_user_id"), F.col("dst_user_id"))).alias("node")
    ).distinct()


# ---------------------------------------------------------------------------
# Connected components
# ---------------------------------------------------------------------------


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest id among itself and its neighbours."""
    both = e.select(F.col("u"), F.col("v")).unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # A star centre has every node of its component as a larger neighbour, so
    # this join meets hot keys. Adaptive execution splits their partitions, but
    # only if neither side is an aggregate, so the minima are written first.
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    oriented = e.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when the (child u > parent v) edges form stars.

    That is: no node is both a child and a parent, and no child has two
    parents. One job finds the first violation of either.
    """
    parents = e.select(F.col("v").alias("node"))
    children = e.select(F.col("u").alias("node"))
    both = parents.join(children, "node", "left_semi")
    two_parents = e.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("k")).where(
        F.col("k") > 1
    )
    return both.unionByName(two_parents.select("node")).limit(1).count() == 0


def friendship_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component): component = smallest node id of its undirected component.

    Every edge the rounds produce points from a larger id to a smaller one.
    Rounds stop as soon as the edges form stars: every child has one parent
    and no parent is a child. Each star's centre is then its component's
    smallest id, and the rounds would leave the edges unchanged.
    """
    spark = edges.sparkSession
    workspace_root(spark)
    nodes = _all_nodes(edges)
    e = _undirected_simple(edges).select(F.col("b").alias("u"), F.col("a").alias("v")).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge is (node, root) with root the smallest id of the component.
    labels = e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    labels = labels.groupBy("node").agg(F.min("component").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


# ---------------------------------------------------------------------------
# PageRank
# ---------------------------------------------------------------------------


def friendship_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 2e-6,
    max_iter: int = 300,
    rounds_per_job: int = 4,
) -> DataFrame:
    """(node, rank): stationary PageRank of the directed multigraph.

    Repeated edges carry their multiplicity, self-loops count, and the rank of
    nodes without outgoing edges is spread evenly over all nodes.

    The ranks are found as the solution of x = d * M x + (1 - d) / N, where
    M holds the edge weights and nodes without outgoing edges have no
    column, normalised to sum 1 at the end; that is exactly PageRank with
    the dangling rank spread evenly (Langville and Meyer, "Deeper Inside
    PageRank", 2004). A round therefore needs no global sum, and reads the
    previous vector once, so ``rounds_per_job`` rounds run as one Spark job
    before a reliable checkpoint cuts the lineage; a lost executor costs at
    most that many rounds. The weighted edges are hash-partitioned once by
    (source, salt): a source with more distinct targets than one partition's
    share has its edges split into hash buckets of the target and its value
    repeated per bucket, so the user who is the source of a tenth of all
    edges is spread over many tasks. Rounds stop when no value changed by more than
    ``tol`` of itself across the last job, which leaves each rank within
    about 6 * tol of the fixed point, relative.
    """
    spark = edges.sparkSession
    workspace_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each round shuffles all nodes, so they go by short numbers and get their ids back at the end.
    ids = with_positions(_all_nodes(edges), "number").checkpoint()
    edges = (
        edges.select("src_user_id", "dst_user_id").join(ids.toDF("src_user_id", "s"), "src_user_id").join(ids.toDF("dst_user_id", "d"), "dst_user_id")
        .select(F.col("s").alias("src_user_id"), F.col("d").alias("dst_user_id")).checkpoint()
    )
    pairs = edges.groupBy("src_user_id", "dst_user_id").agg(F.count(F.lit(1)).alias("mult"))
    outdeg = pairs.groupBy("src_user_id").agg(
        F.sum("mult").alias("outdeg"), F.count(F.lit(1)).alias("fanout")
    ).checkpoint()
    # A source whose distinct targets exceed one partition's share is split
    # into hash buckets of its targets; at most `parts` sources qualify.
    share = max(1, -(-(outdeg.agg(F.sum("fanout")).first()[0] or 0) // parts))
    salts = outdeg.where(F.col("fanout") > share).select(
        F.col("src_user_id").alias("node"),
        F.ceil(F.col("fanout") / F.lit(share)).cast("int").alias("s"),
    ).checkpoint()
    weighted = (
        pairs.join(outdeg, "src_user_id")
        .join(F.broadcast(salts.withColumnRenamed("node", "src_user_id")), "src_user_id", "left")
        .select(
            F.col("src_user_id").alias("node"),
            F.pmod(F.xxhash64("dst_user_id"), F.coalesce(F.col("s"), F.lit(1))).cast("int").alias("salt"),
            F.col("dst_user_id").alias("dst"),
            (F.col("mult") / F.col("outdeg")).alias("w"),
        )
        .repartition(parts, "node", "salt")
        .checkpoint()
    )
    # Every node with its bucket count (1 unless it is a split source).
    nodes = (
        _all_nodes(edges)
        .join(F.broadcast(salts), "node", "left")
        .select("node", F.coalesce(F.col("s"), F.lit(1)).alias("s"))
        .repartition(parts, "node")
        .checkpoint()
    )
    n_nodes = nodes.count()
    if n_nodes == 0:
        return ids.select("node", F.lit(None).cast("double").alias("rank"))
    base = F.lit((1.0 - damping) / n_nodes)

    def step(x: DataFrame) -> DataFrame:
        spread = x.select("node", "x", F.explode(F.sequence(F.lit(0), F.col("s") - 1)).alias("salt"))
        inflow = (
            weighted.join(spread, ["node", "salt"])
            .groupBy("dst")
            .agg(F.sum(F.col("w") * F.col("x")).alias("inflow"))
            .withColumnRenamed("dst", "node")
        )
        return nodes.join(inflow, "node", "left").select(
            "node", "s", (base + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x")
        )

    x = nodes.select("node", "s", F.lit(1.0 / n_nodes).alias("x")).checkpoint()
    done = 0
    while done < max_iter:
        previous = x
        for _ in range(rounds_per_job):
            x = step(x)
        x = x.checkpoint()
        done += rounds_per_job
        change = (
            x.join(previous.select("node", F.col("x").alias("old")), "node")
            .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")))
            .first()[0]
        )
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.join(ids.toDF("id", "node"), "node").select(F.col("id").alias("node"), (F.col("x") / F.lit(total)).alias("rank"))


# ---------------------------------------------------------------------------
# Triangles
# ---------------------------------------------------------------------------


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(node, n_triangles) for every node that ends a non-loop edge; direction ignored.

    The simple graph and its oriented edges are each used twice and are
    written once as checkpoints.
    """
    workspace_root(edges.sparkSession)
    simple = _undirected_simple(edges).checkpoint()
    ends = simple.select(F.explode(F.array("a", "b")).alias("node"))
    # Joins with a hub can only be split if no side is an aggregate.
    deg = ends.groupBy("node").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    # Orient every edge from the lower to the higher node in (degree, id) order.
    with_deg = (
        simple.join(deg.withColumnRenamed("node", "a").withColumnRenamed("deg", "da"), "a")
        .join(deg.withColumnRenamed("node", "b").withColumnRenamed("deg", "db"), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
    ).checkpoint()
    # Out-neighbour lists are bounded by sqrt(2E) under this orientation.
    out_lists = oriented.groupBy("x").agg(F.collect_set("y").alias("nx")).checkpoint()
    edge_lists = oriented.join(out_lists, "x").join(
        out_lists.withColumnRenamed("x", "y").withColumnRenamed("nx", "ny"), "y"
    )
    triangles = edge_lists.select(
        "x", "y", F.explode(F.array_intersect("nx", "ny")).alias("z")
    )
    corners = triangles.select(F.explode(F.array("x", "y", "z")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles"))
    return deg.select("node").join(counts, "node", "left").select(
        "node", F.coalesce(F.col("n_triangles"), F.lit(0)).cast("bigint").alias("n_triangles")
    )


TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT least(src_user_id, dst_user_id) AS a, greatest(src_user_id, dst_user_id) AS b
           FROM friendships WHERE src_user_id <> dst_user_id),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z
      FROM e e1 JOIN e e2 ON e1.b = e2.a JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
c AS (SELECT x AS node FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t),
n AS (SELECT a AS node FROM e UNION SELECT b FROM e)
SELECT n.node, CAST(count(c.node) AS BIGINT) AS n_triangles
FROM n LEFT JOIN c ON n.node = c.node GROUP BY n.node
"""

# ---------------------------------------------------------------------------
# Reach and overlap
# ---------------------------------------------------------------------------


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """(node, n_one_hop, n_two_hop) for every source node; itself excluded.

    Friends' lists are united in groups of users and members, so no table has a row for each
    way of two steps.
    """
    workspace_root(edges.sparkSession)
    users, links = numbered_friendships(edges)
    counts = through_friends(links, reach, "u long, one long, two long").groupBy("u")
    counts = counts.agg(F.sum("one").alias("n_one_hop"), F.sum("two").alias("n_two_hop"))
    return counts.join(users.toDF("node", "u"), "u").select("node", "n_one_hop", "n_two_hop")


TWO_HOP_REACH_SQL = """
WITH d AS (SELECT DISTINCT src_user_id AS u, dst_user_id AS v FROM friendships),
r AS (SELECT u, v FROM d UNION SELECT p.u, q.v FROM d p JOIN d q ON p.v = q.u)
SELECT s.u AS node,
       CAST((SELECT count(*) FROM d WHERE d.u = s.u AND d.v <> s.u) AS BIGINT) AS n_one_hop,
       CAST((SELECT count(*) FROM r WHERE r.u = s.u AND r.v <> s.u) AS BIGINT) AS n_two_hop
FROM (SELECT DISTINCT u FROM d) s
"""


def friends_shared_businesses(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """(src_user_id, dst_user_id, n_shared) for distinct non-loop edges sharing >= 1 business.

    For each edge the endpoint with fewer reviewed businesses is expanded and
    its businesses are probed against the other endpoint's, so a heavy
    reviewer's list is never multiplied by its number of friends. The
    distinct (user, business) table is used four times, so it is written
    once as a checkpoint instead of rescanning the reviews.
    """
    workspace_root(edges.sparkSession)
    visits = reviews.select(F.col("user_id").alias("user"), "business_id").distinct().checkpoint()
    # Written first, so that joins can split the edges of a very active user.
    n_visits = visits.groupBy("user").agg(F.count(F.lit(1)).alias("nb")).checkpoint()
    e = (
        edges.where(F.col("src_user_id") != F.col("dst_user_id"))
        .select("src_user_id", "dst_user_id")
        .distinct()
        .join(n_visits.withColumnRenamed("user", "src_user_id").withColumnRenamed("nb", "ns"), "src_user_id")
        .join(n_visits.withColumnRenamed("user", "dst_user_id").withColumnRenamed("nb", "nd"), "dst_user_id")
    )
    src_smaller = (F.col("ns") < F.col("nd")) | ((F.col("ns") == F.col("nd")) & (F.col("src_user_id") <= F.col("dst_user_id")))
    plan = e.select(
        "src_user_id",
        "dst_user_id",
        F.when(src_smaller, F.col("src_user_id")).otherwise(F.col("dst_user_id")).alias("expand"),
        F.when(src_smaller, F.col("dst_user_id")).otherwise(F.col("src_user_id")).alias("probe"),
    )
    expanded = plan.join(visits.withColumnRenamed("user", "expand"), "expand")
    shared = expanded.join(
        visits.withColumnRenamed("user", "probe"), ["probe", "business_id"], "left_semi"
    )
    return shared.groupBy("src_user_id", "dst_user_id").agg(
        F.count(F.lit(1)).alias("n_shared")
    )


FRIENDS_SHARED_BUSINESSES_SQL = """
WITH e AS (SELECT DISTINCT src_user_id, dst_user_id FROM friendships WHERE src_user_id <> dst_user_id),
v AS (SELECT DISTINCT user_id, business_id FROM reviews)
SELECT e.src_user_id, e.dst_user_id, CAST(count(*) AS BIGINT) AS n_shared
FROM e JOIN v a ON a.user_id = e.src_user_id JOIN v b ON b.user_id = e.dst_user_id AND b.business_id = a.business_id
GROUP BY 1, 2
"""


def reviewer_degree_correlation(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """(n_users, r): Pearson's r across reviewers of review count and out-degree (0 if none)."""
    x = reviews_per_user(reviews)
    out = (
        node_degrees(edges)
        .where(F.col("direction") == "out")
        .select(F.col("node").alias("user_id"), F.col("degree"))
    )
    joined = x.join(out, "user_id", "left").select(
        F.col("n_reviews").cast("double").alias("x"),
        F.coalesce(F.col("degree"), F.lit(0)).cast("double").alias("y"),
    )
    return joined.agg(F.count(F.lit(1)).alias("n_users"), pearson("x", "y").alias("r"))


REVIEWER_DEGREE_CORRELATION_SQL = """
WITH x AS (SELECT user_id, count(*)::DOUBLE AS x FROM reviews GROUP BY 1),
o AS (SELECT src_user_id, count(*)::DOUBLE AS y FROM friendships GROUP BY 1),
j AS (SELECT x.x, coalesce(o.y, 0)::DOUBLE AS y FROM x LEFT JOIN o ON o.src_user_id = x.user_id)
SELECT CAST(count(*) AS BIGINT) AS n_users,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END::DOUBLE AS r
FROM j
"""
