"""Friendship-graph degrees and degree-sequence statistics.

Edges are (src_user_id, dst_user_id) rows; repeats and self-loops count.
Degrees come from one scan: each edge is turned into an ('out', src) and an
('in', dst) row inside the scan stage and counted with a partial plus final
aggregate, so the user who is the source of a tenth of all edges is
pre-counted in every map task.

Order statistics (positions, medians, the k-th degree) never sort nodes.
They work on the degree histogram, (direction, degree, n_nodes), which has at
most sqrt(2E) rows per direction for E edges, and number positions with a
running sum over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.topk import top_k

DIRECTIONS = ("out", "in")


def node_degrees(edges: DataFrame) -> DataFrame:
    """(direction, node, degree): out- and in-degree of every node with degree >= 1."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("src_user_id").alias("node")),
                F.struct(F.lit("in").alias("direction"), F.col("dst_user_id").alias("node")),
            )
        ).alias("e")
    ).select("e.direction", "e.node")
    return ends.groupBy("direction", "node").agg(F.count(F.lit(1)).alias("degree"))


NODE_DEGREES_SQL = """
SELECT 'out' AS direction, src_user_id AS node, CAST(count(*) AS BIGINT) AS degree FROM friendships GROUP BY 2
UNION ALL
SELECT 'in', dst_user_id, CAST(count(*) AS BIGINT) FROM friendships GROUP BY 2
"""


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """(direction, degree, n_nodes, first_pos, last_pos) from a node_degrees table.

    Positions number the ascending degree sequence of each direction from 0.
    """
    hist = degrees.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_nodes"))
    w = Window.partitionBy("direction").orderBy("degree").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = F.sum("n_nodes").over(w)
    return hist.select(
        "direction",
        "degree",
        "n_nodes",
        (upto - F.col("n_nodes")).cast("bigint").alias("first_pos"),
        (upto - 1).cast("bigint").alias("last_pos"),
    )


def degree_positions(edges: DataFrame) -> DataFrame:
    """(direction, degree, n_nodes, first_pos, last_pos) for every degree that occurs."""
    return degree_histogram(node_degrees(edges))


DEGREE_POSITIONS_SQL = f"""
WITH d AS ({NODE_DEGREES_SQL}),
h AS (SELECT direction, degree, count(*) AS n_nodes FROM d GROUP BY 1, 2)
SELECT direction, degree, CAST(n_nodes AS BIGINT) AS n_nodes,
       CAST(sum(n_nodes) OVER (PARTITION BY direction ORDER BY degree) - n_nodes AS BIGINT) AS first_pos,
       CAST(sum(n_nodes) OVER (PARTITION BY direction ORDER BY degree) - 1 AS BIGINT) AS last_pos
FROM h
"""


def _value_at(position, hist_cols=("first_pos", "last_pos")) -> Column:
    """Aggregate over a histogram group: the degree whose position range holds ``position``."""
    first, last = hist_cols
    return F.max(F.when(position.between(F.col(first), F.col(last)), F.col("degree")))


def _with_direction_size(hist: DataFrame) -> DataFrame:
    n = F.sum("n_nodes").over(Window.partitionBy("direction"))
    return hist.withColumn("n", n)


def degree_at_position(edges: DataFrame, k: int = 0) -> DataFrame:
    """(direction, degree): the k-th smallest degree (from 0) where the direction has > k nodes."""
    hist = degree_positions(edges)
    return hist.where(F.lit(k).between(F.col("first_pos"), F.col("last_pos"))).select(
        "direction", "degree"
    )


def degree_at_position_sql(k: int = 0) -> str:
    """Reference statement for ``degree_at_position``."""
    return f"""
SELECT direction, degree FROM ({DEGREE_POSITIONS_SQL}) WHERE {k} BETWEEN first_pos AND last_pos
"""


DEGREE_AT_POSITION_SQL = degree_at_position_sql(0)


def degrees(edges: DataFrame) -> DataFrame:
    """(direction, node, degree); the same table as ``node_degrees``."""
    return node_degrees(edges)


def mean_degree(edges: DataFrame, truncate: bool = False) -> DataFrame:
    """(direction, mean_degree): edges over nodes with degree >= 1 in that direction.

    ``truncate=True`` floors the mean, giving the project's own whole-number
    figure.
    """
    mean = F.avg("degree")
    if truncate:
        mean = F.floor(mean).cast("double")
    return node_degrees(edges).groupBy("direction").agg(mean.alias("mean_degree"))


MEAN_DEGREE_SQL = f"""
SELECT direction, CAST(avg(degree) AS DOUBLE) AS mean_degree FROM ({NODE_DEGREES_SQL}) GROUP BY 1
"""


def median_degree(edges: DataFrame, method: str = "exact") -> DataFrame:
    """(direction, median_degree): middle degree, or mean of the two middle ones.

    ``method='positional'`` applies the project's own rule instead (see
    ``median_degree_legacy``), whose result is a whole number.
    """
    if method == "positional":
        return median_degree_legacy(edges)
    if method != "exact":
        raise ValueError("method must be 'exact' or 'positional'")
    hist = _with_direction_size(degree_positions(edges))
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    return hist.groupBy("direction").agg(
        ((_value_at(lo) + _value_at(hi)) / 2.0).alias("median_degree")
    )


MEDIAN_DEGREE_SQL = f"""
SELECT direction, CAST(median(degree) AS DOUBLE) AS median_degree FROM ({NODE_DEGREES_SQL}) GROUP BY 1
"""


def median_degree_legacy(edges: DataFrame) -> DataFrame:
    """(direction, median_degree) by the project's own rule, with the parity cases swapped.

    For n sorted degrees s[0..n-1]: odd n gives (s[(n-1)/2] + s[(n+1)/2]) div 2
    (null when n = 1); even n gives s[n/2].
    """
    hist = _with_direction_size(degree_positions(edges))
    n = F.col("n")
    a = _value_at(F.floor((n - 1) / 2))
    b = _value_at(F.floor((n + 1) / 2))
    c = _value_at(F.floor(n / 2))
    agg = hist.groupBy("direction").agg(
        F.max(n).alias("n"), a.alias("a"), b.alias("b"), c.alias("c")
    )
    odd = (F.col("n") % 2) == 1
    value = F.when(odd, F.when(F.col("b").isNotNull(), F.expr("(a + b) div 2"))).otherwise(F.col("c"))
    return agg.select("direction", value.cast("bigint").alias("median_degree"))


MEDIAN_DEGREE_LEGACY_SQL = f"""
WITH d AS ({NODE_DEGREES_SQL}),
s AS (SELECT direction, degree, row_number() OVER (PARTITION BY direction ORDER BY degree) - 1 AS pos,
             count(*) OVER (PARTITION BY direction) AS n FROM d),
g AS (SELECT direction, max(n) AS n,
             max(CASE WHEN pos = (n - 1) // 2 THEN degree END) AS a,
             max(CASE WHEN pos = (n + 1) // 2 THEN degree END) AS b,
             max(CASE WHEN pos = n // 2 THEN degree END) AS c
      FROM s GROUP BY direction)
SELECT direction, CAST(CASE WHEN n % 2 = 1 THEN (a + b) // 2 ELSE c END AS BIGINT) AS median_degree FROM g
"""


def degree_sequence(edges: DataFrame, buckets: int = 256) -> DataFrame:
    """(direction, position, degree, node): every node degree in ascending order.

    Numbering a sorted sequence one row at a time would send every node to
    one task. Instead the nodes of each degree are split into ``buckets``
    hash buckets. A bucket's first position is its degree's first position
    (from the degree histogram, at most sqrt(2E) rows per direction) plus the
    sizes of the lower buckets of the same degree (a window over at most
    ``buckets`` rows). Nodes are then numbered only within their own bucket,
    so a degree held by a billion nodes is numbered by ``buckets`` tasks.
    """
    degrees = node_degrees(edges).withColumn(
        "bucket", F.pmod(F.xxhash64("node"), F.lit(buckets))
    )
    counts = degrees.groupBy("direction", "degree", "bucket").agg(F.count(F.lit(1)).alias("m"))
    within = Window.partitionBy("direction", "degree").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = counts.groupBy("direction", "degree").agg(F.sum("m").alias("n_nodes"))
    by_degree = Window.partitionBy("direction").orderBy("degree").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    firsts = hist.select(
        "direction", "degree", (F.sum("n_nodes").over(by_degree) - F.col("n_nodes")).alias("first")
    )
    starts = counts.select(
        "direction", "degree", "bucket", (F.sum("m").over(within) - F.col("m")).alias("offset")
    ).join(firsts, ["direction", "degree"])
    inner = Window.partitionBy("direction", "degree", "bucket").orderBy("node")
    numbered = degrees.withColumn("i", F.row_number().over(inner) - 1)
    return numbered.join(starts, ["direction", "degree", "bucket"]).select(
        "direction",
        (F.col("first") + F.col("offset") + F.col("i")).cast("bigint").alias("position"),
        "degree",
        "node",
    )


def top_out_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """(rank, node, degree): the k nodes with most outgoing edges."""
    out = node_degrees(edges).where(F.col("direction") == "out").select("node", "degree")
    return top_k(out, "degree", "node", k)


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """(rank, node, degree): the k nodes with most incoming edges."""
    inn = node_degrees(edges).where(F.col("direction") == "in").select("node", "degree")
    return top_k(inn, "degree", "node", k)


def _top_degree_sql(col: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, node) AS BIGINT) AS rank, node, degree
FROM (SELECT {col} AS node, CAST(count(*) AS BIGINT) AS degree FROM friendships GROUP BY 1)
ORDER BY degree DESC, node LIMIT 10
"""


TOP_OUT_DEGREE_SQL = _top_degree_sql("src_user_id")
TOP_IN_DEGREE_SQL = _top_degree_sql("dst_user_id")


def degree_summary(edges: DataFrame) -> DataFrame:
    """(direction, n_nodes, n_edges, mean_degree, median_degree, max_degree)."""
    return degree_summary_from_degrees(node_degrees(edges))


def degree_summary_from_degrees(degrees: DataFrame) -> DataFrame:
    """``degree_summary`` from an existing (direction, node, degree) table."""
    hist = _with_direction_size(degree_histogram(degrees))
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    return hist.groupBy("direction").agg(
        F.sum("n_nodes").cast("bigint").alias("n_nodes"),
        F.sum(F.col("degree") * F.col("n_nodes")).cast("bigint").alias("n_edges"),
        (F.sum(F.col("degree") * F.col("n_nodes")) / F.sum("n_nodes")).alias("mean_degree"),
        ((_value_at(lo) + _value_at(hi)) / 2.0).alias("median_degree"),
        F.max("degree").cast("bigint").alias("max_degree"),
    )


GRAPH_DEGREE_REPORT_SQL = f"""
SELECT direction, CAST(count(*) AS BIGINT) AS n_nodes, CAST(sum(degree) AS BIGINT) AS n_edges,
       CAST(avg(degree) AS DOUBLE) AS mean_degree, CAST(median(degree) AS DOUBLE) AS median_degree,
       CAST(max(degree) AS BIGINT) AS max_degree
FROM ({NODE_DEGREES_SQL}) GROUP BY 1
"""


def _canonical_pairs(edges: DataFrame) -> DataFrame:
    """Per unordered pair {lo, hi}: rows, and whether lo->hi and hi->lo occur."""
    s, d = F.col("src_user_id"), F.col("dst_user_id")
    return (
        edges.select(
            F.least(s, d).alias("lo"),
            F.greatest(s, d).alias("hi"),
            (s <= d).alias("fwd"),
            (s >= d).alias("bwd"),
        )
        .groupBy("lo", "hi")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.col("fwd").cast("int")).alias("fwd"),
            F.max(F.col("bwd").cast("int")).alias("bwd"),
        )
    )


def mutual_friendships(edges: DataFrame) -> DataFrame:
    """(user_a, user_b), user_a < user_b, for pairs with edges both ways.

    Both directions of a pair meet in one group keyed by the unordered pair,
    so no self-join of the edge table is needed.
    """
    pairs = _canonical_pairs(edges)
    return pairs.where((F.col("lo") != F.col("hi")) & (F.col("fwd") == 1) & (F.col("bwd") == 1)).select(
        F.col("lo").alias("user_a"), F.col("hi").alias("user_b")
    )


MUTUAL_FRIENDSHIPS_SQL = """
SELECT DISTINCT a.src_user_id AS user_a, a.dst_user_id AS user_b
FROM friendships a JOIN friendships b ON a.src_user_id = b.dst_user_id AND a.dst_user_id = b.src_user_id
WHERE a.src_user_id < a.dst_user_id
"""


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """(n_edges, n_distinct_edges, n_repeated, n_self_loops, n_reciprocal_pairs, n_nodes).

    Edge counts come from one aggregate over unordered pairs; the node count
    is a second aggregate over both ends. The two one-row results are merged
    by a union and a final aggregate rather than a join.
    """
    pairs = _canonical_pairs(edges)
    selfloop = F.col("lo") == F.col("hi")
    edge_stats = pairs.agg(
        F.sum("rows").alias("n_edges"),
        F.sum(F.when(selfloop, 1).otherwise(F.col("fwd") + F.col("bwd"))).alias("n_distinct_edges"),
        F.sum(F.when(selfloop, 1).otherwise(0)).alias("n_self_loops"),
        F.sum(F.when(~selfloop & (F.col("fwd") == 1) & (F.col("bwd") == 1), 1).otherwise(0)).alias(
            "n_reciprocal_pairs"
        ),
    )
    nodes = edges.select(
        F.explode(F.array(F.col("src_user_id"), F.col("dst_user_id"))).alias("node")
    ).agg(F.count_distinct("node").alias("n_nodes"))
    merged = edge_stats.unionByName(nodes, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("n_edges", "n_distinct_edges", "n_self_loops", "n_reciprocal_pairs", "n_nodes")]
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return merged.select(
        z("n_edges").alias("n_edges"),
        z("n_distinct_edges").alias("n_distinct_edges"),
        (z("n_edges") - z("n_distinct_edges")).alias("n_repeated"),
        z("n_self_loops").alias("n_self_loops"),
        z("n_reciprocal_pairs").alias("n_reciprocal_pairs"),
        z("n_nodes").alias("n_nodes"),
    )


EDGE_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT src_user_id AS s, dst_user_id AS t FROM friendships)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM friendships) AS n_edges,
       (SELECT CAST(count(*) AS BIGINT) FROM d) AS n_distinct_edges,
       (SELECT CAST(count(*) AS BIGINT) FROM friendships) - (SELECT count(*) FROM d) AS n_repeated,
       (SELECT CAST(count(*) AS BIGINT) FROM d WHERE s = t) AS n_self_loops,
       (SELECT CAST(count(*) AS BIGINT) FROM d a JOIN d b ON a.s = b.t AND a.t = b.s WHERE a.s < a.t)
         AS n_reciprocal_pairs,
       (SELECT CAST(count(DISTINCT n) AS BIGINT)
          FROM (SELECT src_user_id AS n FROM friendships UNION ALL SELECT dst_user_id FROM friendships))
         AS n_nodes
"""
