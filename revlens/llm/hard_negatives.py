"""Hard negatives for contrastive training, found exactly with a multiway hyperplane tree.

Each node of the tree has a few split points and gives every vector to the nearest one, so its
subtrees are parted by the hyperplanes between them. A split point also knows how near and how
far the vectors of each sibling's subtree lie. A search asks for vectors within a ring around
the anchor; a subtree whose distances from any split point can't meet that ring is left out,
and the leaves that remain are compared in full. The largest inner products become smallest
distances by giving every vector one more coordinate that makes all lengths equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import hashed_share, saved

#: About so many vectors are read to choose the split points and to narrow the rings beforehand.
SAMPLE = 10_000
#: Split points of a node.
WAYS = 16
#: A subtree of about so many vectors is a leaf.
LEAF_ROWS = 4_000
#: Most vectors of a leaf, and most anchors, that meet in one task; more are split.
BLOCK_ROWS = 20_000
#: Distances are compared with this margin for rounding, in units of the greatest length.
MARGIN = 1e-6


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", others, others) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


class HyperplaneTree:
    """Split points for all nodes; children are nodes (from 0) or leaves (``~leaf``)."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_points: float, seed: int = 23):
        self.longest = max(longest, 1e-300)
        self.centres: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.n_leaves = 0
        draw, points = np.random.default_rng(seed), self.lengthened(sample)
        self.root = self._grown(points, leaf_points, draw)
        shape = (len(self.centres), WAYS, WAYS)
        #: Least and greatest distance from a node's split point (second place) to a subtree (third).
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    def _grown(self, points: np.ndarray, leaf_points: float, draw: np.random.Generator) -> int:
        chosen = points[:0]
        if len(points) > max(leaf_points, 2 * WAYS):
            tried = points[draw.choice(len(points), min(len(points), 4 * WAYS), replace=False)]
            chosen, away = tried[:1], _distances(tried, tried[:1])[:, 0]
            while len(chosen) < WAYS and away.max() > MARGIN:  # each time the point farthest from all others
                chosen = np.vstack([chosen, tried[away.argmax()]])
                away = np.minimum(away, _distances(tried, chosen[-1:])[:, 0])
        if len(chosen) < 2:
            self.n_leaves += 1
            return ~(self.n_leaves - 1)
        node = len(self.centres)
        nearest = _distances(points, chosen).argmin(axis=1)
        self.centres.append(chosen)
        self.children.append(np.zeros(0, np.int64))
        self.children[node] = np.array([self._grown(points[nearest == j], leaf_points, draw) for j in range(len(chosen))])
        return node

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with a coordinate that brings all to the same length, and that length as 1."""
        vectors = vectors / self.longest
        return np.column_stack([vectors, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", vectors, vectors), 0))])

    def filed(self, vectors: np.ndarray, seen: Callable[[int, np.ndarray, np.ndarray], None] = lambda *_: None) -> np.ndarray:
        """The leaf of every vector; ``seen`` is told each node's distances and choices."""
        points, leaf = self.lengthened(vectors), np.full(len(vectors), ~self.root)
        todo = [(self.root, np.arange(len(points)))] if self.root >= 0 else []
        while todo:
            node, own = todo.pop()
            away = _distances(points[own], self.centres[node])
            nearest = away.argmin(axis=1)
            seen(node, away, nearest)
            for j, child in enumerate(self.children[node]):
                if child < 0:
                    leaf[own[nearest == j]] = ~child
                elif (nearest == j).any():
                    todo.append((child, own[nearest == j]))
        return leaf

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, leaf) such that the leaf may hold inner products between ``least`` and ``most``."""
        points = np.column_stack([anchors / self.longest, np.zeros(len(anchors))])
        squares = np.einsum("ij,ij->i", points, points) + 1
        far, near = (np.sqrt(np.maximum(squares - 2 * s / self.longest**2, 0)) for s in (least, most))
        asked = np.flatnonzero(least <= most)
        found = [(asked, np.full(len(asked), ~self.root))] if self.root < 0 else []
        todo = [(self.root, asked)] if self.root >= 0 else []
        while todo:
            node, own = todo.pop()
            n = len(self.centres[node])
            away = _distances(points[own], self.centres[node])[:, :, None]
            low, high = self.low[node][None, :n, :n], self.high[node][None, :n, :n]
            nearest = np.maximum(away - high, low - away).max(axis=1)
            farthest = (away + high).min(axis=1)
            open_ = (nearest <= far[own, None] + MARGIN) & (farthest >= near[own, None] - MARGIN)
            for j, child in enumerate(self.children[node]):
                rest = own[open_[:, j]]
                if child < 0:
                    found.append((rest, np.full(len(rest), ~child)))
                elif len(rest):
                    todo.append((child, rest))
        return np.concatenate([a for a, _ in found] or [asked]), np.concatenate([b for _, b in found] or [asked])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores in order; ties go to the smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort([ids[some], -scores[some]])[:k]]
    return np.lexsort([ids, -scores])


def _in_window(scores: np.ndarray, ids: np.ndarray, most: float, percent: int, k: int) -> np.ndarray:
    """Places of the first ``k`` scores that are at most ``most`` and at least ``percent`` % of it."""
    some = np.flatnonzero((scores <= most) & (100 * scores >= percent * most))
    return some[_first(scores[some], ids[some], k)]


def _bounds(scores: np.ndarray, k: int, otherwise: float) -> float:
    """A score that at least ``k`` vectors reach, as far as a sample tells."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else otherwise


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
    vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its own kind.

    Closeness is the inner product in double precision, so it is exact for whole numbers below
    2^53 in sum. An anchor's positives are the ``positives`` closest other vectors of its label.
    For each of them, the result has the ``negatives`` closest vectors of other labels whose
    score is at most the positive's and at least ``percent`` % of it: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``. Ties go to
    the smaller id; where there are fewer, all are given. The search is exact, over all vectors.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Of rows that repeat an id, the one with the smallest label and vector counts. Vectors must
    have the same length. ``is_anchor`` is a condition on the columns of ``vectors``.
    """
    spark = vectors.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = saved(rows.select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.is_anchor"), "negatives-rows")

    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, n_anchors, longest = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.sqrt(F.max(squared))).first()
    if not n_anchors:
        return spark.createDataFrame([], result)
    sample = rows.where(hashed_share(F.col("id"), 31) < SAMPLE / n).select("id", "label", "vector").toArrow()
    sample = sample.sort_by("id")
    points = _matrix(sample["vector"]) if len(sample) else np.zeros((0, 1))
    tree = HyperplaneTree(points, longest, LEAF_ROWS * len(points) / n) if len(sample) else HyperplaneTree(points, longest, 1)

    filed = saved(rows.mapInArrow(_filing(spark.sparkContext.broadcast(tree)), "id long, label long, vector array<double>, is_anchor boolean, leaf int"), "negatives-leaves")
    ranges = filed.select("vector").mapInArrow(_ranging(spark.sparkContext.broadcast(tree)), "node int, i int, j int, low double, high double")
    for r in ranges.groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow().to_pylist():
        tree.low[r["node"], r["i"], r["j"]], tree.high[r["node"], r["i"], r["j"]] = r["low"], r["high"]
    known = spark.sparkContext.broadcast((tree, sample["id"].to_numpy(), sample["label"].to_numpy(), points))

    # Full leaves are cut into blocks; every block of anchors meets every block of its leaves.
    counts = filed.groupBy("leaf").count().where(F.col("count") > BLOCK_ROWS).collect()  # at most the tree's leaves
    full = F.create_map(*[F.lit(x) for r in counts for x in (r["leaf"], -(-r["count"] // BLOCK_ROWS))]) if counts else None
    blocks = F.lit(1) if full is None else F.coalesce(full[F.col("leaf")], F.lit(1))
    packs = -(-n_anchors // BLOCK_ROWS)
    key = ["leaf", "block", "pack"]
    dealt = filed.select(
        "id", "label", "vector", "leaf", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack")
    )

    def searched(anchors: DataFrame, k: int) -> DataFrame:
        """The first ``k`` matches of each anchor for each of its ``windows`` (upper ends; null: its positives)."""
        asked = anchors.mapInArrow(_asking(known, k, percent), "id long, label long, vector array<double>, windows array<double>, leaf int")
        asked = asked.select("*", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias("pack"))
        found = dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_comparing(k, percent), "anchor_id long, nth int, found_id long, score double")
        order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = filed.where("is_anchor").select("id", "label", "vector")
    near = searched(anchors.withColumn("windows", F.lit(None).cast("array<double>")), positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("positives")
    )
    near = saved(near, "negatives-positives")
    windows = anchors.join(near, "id").select("id", "label", "vector", F.transform("positives", lambda p: p["score"]).alias("windows"))
    found = searched(windows, negatives).join(near.withColumnRenamed("id", "anchor_id"), "anchor_id")
    own = F.element_at("positives", F.col("nth") + 1)
    return found.select(
        "anchor_id", own["found_id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), own["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )


def _filing(tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.value.filed(_matrix(batch.column(2)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], ["id", "label", "vector", "is_anchor", "leaf"])

    return file


def _ranging(tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Least and greatest distances from each split point to its siblings' vectors, for a task's rows."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = tree.value.low.copy(), tree.value.high.copy()

        def seen(node: int, away: np.ndarray, nearest: np.ndarray) -> None:
            for j in np.unique(nearest):
                own, n = away[nearest == j], away.shape[1]
                low[node, :n, j] = np.minimum(low[node, :n, j], own.min(axis=0))
                high[node, :n, j] = np.maximum(high[node, :n, j], own.max(axis=0))

        for batch in batches:
            if batch.num_rows:
                tree.value.filed(_matrix(batch.column(0)), seen)
        at = np.nonzero(high >= 0)
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in at), pa.array(low[at]), pa.array(high[at])], ["node", "i", "j", "low", "high"])

    return measure


def _asking(known, k: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per anchor and leaf that it must be compared with."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, labels, points = known.value
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, windows = _matrix(batch.column(2)), batch.column(3).to_pylist()
            anchor, least, most = [], [], []
            for i, (own_id, own_label, vector, tops) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), vectors, windows)):
                scores = points @ vector if len(points) else np.zeros(0)
                if tops is None:
                    alike = scores[(labels == own_label) & (ids != own_id)]
                    anchor, least, most = [*anchor, i], [*least, _bounds(alike, k, -np.inf)], [*most, np.inf]
                else:
                    others = scores[labels != own_label]
                    anchor, most = anchor + [i] * len(tops), most + tops
                    least += [_bounds(others[(others <= top) & (100 * others >= percent * top)], k, percent * top / 100) for top in tops]
            anchor = np.array(anchor, dtype=np.int64)
            least = np.array(least) - MARGIN * np.abs(np.nan_to_num(least, neginf=0))
            row, leaf = tree.reached(vectors[anchor], least, np.array(most))
            pairs = np.unique(np.stack([anchor[row], leaf]), axis=1)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(pairs[0])) for c in batch.columns), pa.array(pairs[1], pa.int32())], ["id", "label", "vector", "windows", "leaf"])

    return ask


def _comparing(k: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """All vectors of a block against all anchors that reach it."""

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            asked = zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"]), anchors["windows"].to_pylist())
            for own_id, own_label, vector, tops in asked:
                some = np.flatnonzero((labels == own_label) & (ids != own_id) if tops is None else labels != own_label)
                # One order of summation for all, so equal vectors tie.
                scores = np.einsum("ij,j->i", vectors[some], vector)
                chosen = [_first(scores, ids[some], k)] if tops is None else [_in_window(scores, ids[some], top, percent, k) for top in tops]
                found += [(np.full(len(c), own_id), np.full(len(c), nth), ids[some[c]], scores[c]) for nth, c in enumerate(chosen)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 4
        kinds = {"anchor_id": pa.int64(), "nth": pa.int32(), "found_id": pa.int64(), "score": pa.float64()}
        return pa.table([pa.array(c, t, from_pandas=False) if len(c) else pa.array([], t) for c, t in zip(columns, kinds.values())], list(kinds))

    return compare
