"""Exact top-k search by inner product with M-trees.

Candidates are dealt into slices of bounded size, queries into blocks, and every pair of a
slice and a block is one task's work: it builds the slice's M-tree and searches it for each
query. Vectors get one more component that makes all norms equal, so the largest inner
product is the smallest distance and the triangle inequality holds. A node keeps its pivot,
its covering radius and the distance to its parent's pivot. The search opens the most
promising node first and skips nodes and vectors whose stored distances already rule them
out, most of them without a new distance. Scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a slice and queries in a block, about.
SLICE_ROWS, BLOCK_ROWS = 4096, 2048
#: Vectors in a leaf page, and children of an inner node.
PAGE, FANOUT = 128, 12
#: Largest square of a vector's norm that the tree takes: 64-bit integers then hold all products.
LARGEST_SQUARE = 2.0**62


@dataclass
class Node:
    pivot: np.ndarray
    radius: float
    to_parent: float
    rows: np.ndarray | None  # of a leaf
    row_distances: np.ndarray | None  # from its pivot
    children: list[Node]


class MTree:
    """Metric tree over integer vectors, for exact search by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors * vectors).sum(axis=1)
        self.top = int(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.top - squares)]).astype(float)
        self.root = self._build(np.arange(len(ids)), None)

    def _build(self, rows: np.ndarray, parent: np.ndarray | None) -> Node:
        pivot = self.points[rows].mean(axis=0)
        far = np.linalg.norm(self.points[rows] - pivot, axis=1)
        node = Node(pivot, float(far.max(initial=0)), 0.0 if parent is None else float(np.linalg.norm(pivot - parent)), None, None, [])
        if len(rows) <= PAGE:
            node.rows, node.row_distances = rows, far
            return node
        seeds = self.points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        nearest = ((self.points[rows] ** 2).sum(axis=1)[:, None] - 2 * self.points[rows] @ seeds.T + (seeds**2).sum(axis=1)).argmin(axis=1)
        parts = [rows[nearest == i] for i in range(FANOUT)]
        if max(map(len, parts)) == len(rows):  # equal vectors, which no pivot tells apart
            parts = np.array_split(rows, FANOUT)
        node.children = [self._build(part, pivot) for part in parts if len(part)]
        return node

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """Scores and ids of the ``k`` best vectors but ``own``; ties go to the smaller id."""
        point = np.append(query, 0).astype(float)
        square = int((query * query).sum()) + self.top
        slack = 1e-6 * (1 + math.sqrt(square))
        best: list[tuple[int, int]] = []  # heap of (score, -id)
        reach = math.inf  # no vector farther away can be among the best
        to_root = float(np.linalg.norm(point - self.root.pivot))
        waiting = [(max(0.0, to_root - self.root.radius), 0, to_root, self.root)]
        count = 0
        while waiting and waiting[0][0] <= reach:
            _, _, distance, node = heapq.heappop(waiting)
            if node.rows is None:
                near = [c for c in node.children if abs(distance - c.to_parent) - c.radius <= reach]
                for child in near:
                    to_child = float(np.linalg.norm(point - child.pivot))
                    if (least := max(0.0, to_child - child.radius)) <= reach:
                        count += 1
                        heapq.heappush(waiting, (least, count, to_child, child))
                continue
            rows = node.rows[np.abs(distance - node.row_distances) <= reach]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for score, i in zip(scores.tolist(), self.ids[rows].tolist()):
                if i == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
            if len(best) == k:
                reach = math.sqrt(max(0, square - 2 * best[0][0])) + slack
        return [(score, -i) for score, i in best]


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table[column].combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(flat), -1)


def _in_range(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(float) ** 2).sum(axis=1) <= LARGEST_SQUARE


def _scan(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """Scores and ids of the ``k`` best vectors but ``own``, in integers of any size, clipped to 64 bits."""
    scores = (min(max(int(s), -2**63), 2**63 - 1) for s in vectors.astype(object) @ query.astype(object))
    return heapq.nsmallest(k, ((s, i) for s, i in zip(scores, ids.tolist()) if i != own), key=lambda f: (-f[0], f[1]))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own id left out.

    Both tables have ``vec_id`` (unique integers) and ``vector`` (array of integers); other
    columns are ignored. Vectors that are null, empty or hold nulls take no part; vectors are
    compared with those of equal length. Very long vectors (see ``LARGEST_SQUARE``) are compared
    one by one instead of by the tree; a score beyond 64 bits counts as the last one within. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    A query without candidates has no rows.
    """
    sound = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    vectors, queries = (t.select("vec_id", "vector", F.size("vector").alias("n")).where(sound) for t in (vectors, queries))
    slices = max(1, math.ceil(vectors.count() / SLICE_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tile = ["n", "slice", "block"]

    def searched(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if candidates.num_rows and asked.num_rows:
            ids, points, wanted = candidates["vec_id"].to_numpy(), _matrix(candidates, "vector"), _matrix(asked, "vector")
            near = _in_range(points)
            tree = MTree(ids[near], points[near]) if near.any() else None
            for own, query, fits in zip(asked["vec_id"].to_pylist(), wanted, _in_range(wanted)):
                by_tree = tree.search(query, own, k) if tree and fits else []
                rest = ~near if fits else near | True
                others = _scan(ids[rest], points[rest], query, own, k) if rest.any() else []
                found += [(own, i, score) for score, i in [*by_tree, *others]]
        columns = zip(*found) if found else ((), (), ())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    left = vectors.select("*", part(slices).alias("slice"), every(blocks).alias("block")).groupBy(*tile)
    right = queries.select("*", part(blocks).alias("block"), every(slices).alias("slice")).groupBy(*tile)
    found = left.cogroup(right).applyInArrow(searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
