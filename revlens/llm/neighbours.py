"""Nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again by random hyperplanes, fitted to a bounded sample.
Every vector is filed in one leaf per tree. A query walks all trees with one shared queue, in
order of how close it passes to the hyperplanes, until it has seen enough leaves; the vectors
in them are then compared with it exactly. Largest inner products become nearest directions by
giving every vector one more coordinate that makes all lengths equal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tables import hashed_share, saved

#: About so many vectors are read to fit the trees.
SAMPLE = 20_000
#: Vectors or queries of a leaf that are compared in one task; a fuller leaf is split.
BLOCK = 5_000


class Forest:
    """Random-projection trees of equal depth; a leaf's number spells the way to it."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, longest: float, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.depth, self.longest = depth, longest
        size = (trees, (1 << depth) - 1)
        self.planes = draw.standard_normal((*size, sample.shape[1] + 1)).astype(np.float64)
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros(size)
        points = self.lengthened(sample)
        for tree in range(trees):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(depth):
                heights = np.einsum("ij,ij->i", points, self.planes[tree, node])
                order = np.lexsort([heights, node])
                nodes, first, n = np.unique(node[order], return_index=True, return_counts=True)
                self.cuts[tree, nodes] = (heights[order[first + (n - 1) // 2]] + heights[order[first + n // 2]]) / 2
                node = 2 * node + 1 + (heights > self.cuts[tree, node])

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with a coordinate that brings all to the same length, and that length as 1."""
        rest = np.sqrt(np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.column_stack([vectors, rest]) / self.longest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree, numbered across trees."""
        points, out = self.lengthened(vectors), np.empty((len(vectors), len(self.planes)), dtype=np.int64)
        for tree in range(len(self.planes)):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", points, self.planes[tree, node]) > self.cuts[tree, node])
            out[:, tree] = (tree << self.depth) + node - ((1 << self.depth) - 1)
        return out

    def search(self, query: np.ndarray, most: int) -> list[int]:
        """The ``most`` leaves that a query comes closest to, over all trees."""
        point = np.append(query / max(np.linalg.norm(query), 1e-300), 0.0)
        heights = self.planes @ point - self.cuts
        queue, found = [(0.0, tree, 0) for tree in range(len(self.planes))], []
        inner = (1 << self.depth) - 1
        while queue and len(found) < most:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                height = heights[tree, node]
                heapq.heappush(queue, (max(far, abs(height)), tree, 2 * node + 1 + (height <= 0)))
                node = 2 * node + 1 + (height > 0)
            found.append((tree << self.depth) + node - inner)
        return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, depth: int = 7, leaves: int = 128,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Products are computed in double precision; ties go to the smaller id, and a query isn't
    its own neighbour. All vectors are candidates. More ``leaves`` per query find more of the
    true neighbours and cost more. Vectors that are null, zero or hold null or non-finite
    components take no part, as queries neither; the others must have the same length.
    """
    spark = vectors.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    rows = valid(vectors)
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, longest = rows.agg(F.count(F.lit(1)), F.sqrt(F.max(squared))).first()
    result = "query_id long, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.where(hashed_share(F.col("id"), 11) < SAMPLE / n).select("vector") if n > SAMPLE else rows.select("vector")
    points = np.array([r["vector"] for r in sample.collect()], dtype=np.float64)
    # A small table needs fewer leaves.
    depth = min(depth, max(0, (n // 8).bit_length() - 1))
    forest = spark.sparkContext.broadcast(Forest(points, trees, depth, longest))

    def placed(search: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                points = np.array(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                found = [forest.value.search(p, leaves) for p in points] if search else forest.value.leaves(points)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))], ["id", "vector", "leaves"])

        return place

    schema = "id long, vector array<double>, leaves array<long>"
    filed, asked = saved(rows.mapInArrow(placed(False), schema), "ann-leaves"), saved(valid(queries).mapInArrow(placed(True), schema), "ann-queries")

    # Full leaves are cut into blocks, and every block of queries meets every block of vectors.
    blocks = []
    for side in (filed, asked):
        counts = side.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > BLOCK)
        blocks.append({r["leaf"]: -(-r["count"] // BLOCK) for r in counts.collect()})  # at most the forest's leaves

    def dealt(side: DataFrame, own: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        def parts(of: dict[int, int]):
            full = F.create_map(*[F.lit(x) for pair in of.items() for x in pair]) if of else None
            return F.lit(1) if full is None else F.coalesce(full[F.col("leaf")], F.lit(1))

        return (
            side.select("id", "vector", F.explode("leaves").alias("leaf"))
            .withColumn(names[0], F.pmod(F.xxhash64("id"), parts(own)).cast("int"))
            .withColumn(names[1], F.explode(F.sequence(F.lit(0), (parts(other) - 1).cast("int"))))
        )

    def compared(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        candidates = candidates.sort_values("id")
        ids, points = candidates["id"].to_numpy(), np.stack(candidates["vector"])
        names, found, scores = [], [], []
        for query, point in zip(queries["id"], queries["vector"]):
            rough = points @ point
            rough[ids == query] = -np.inf
            last = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            near = np.flatnonzero((rough >= last - 1e-9 * abs(last)) & (ids != query)) if last > -np.inf else np.flatnonzero(ids != query)
            # One order of summation for all, so equal vectors tie.
            exact = np.einsum("ij,j->i", points[near], point)
            best = np.argsort(-exact, kind="stable")[:k]
            names.append(np.full(len(best), query))
            found.append(ids[near[best]])
            scores.append(exact[best])
        return pd.DataFrame({"query_id": np.concatenate(names), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    key = ["leaf", "part", "query_part"]
    found = (
        dealt(filed, *blocks, ("part", "query_part")).groupBy(*key)
        .cogroup(dealt(asked, *blocks[::-1], ("query_part", "part")).groupBy(*key))
        .applyInPandas(compared, result)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
