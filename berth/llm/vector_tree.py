"""Approximate nearest vectors by inner product: k-means trees searched best bin first.

Vectors get one more component that makes them equally long, so that the nearest
points of a tree are those with the largest inner product.  An upper tree,
fitted on a bounded sample, deals the vectors into cells of a size that one task
can hold; each cell has a lower tree of its own.  A query walks down a tree and
keeps the branches it passes in a priority queue; it visits leaves in the order
of that queue.  How many is calibrated: visits are widened until sample queries
find the asked share of their true neighbours.  A query is sent once to each
cell that it visits and brings back its best rows from there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from berth.llm.shared import Steps

SAMPLE_ROWS = 20_000
LEAST_SAMPLED = 20
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95
BRANCHES = 8
LEAF_ROWS = 256
CELL_ROWS = 8_192
CELL_MOST = 20_000
QUERIES_MOST = 20_000
QUERY_SLICE = 256
EXACT_PAIRS = 65_536


@dataclass
class KMeansTree:
    """Nodes by number; ``children`` is empty for leaves."""

    centres: list[np.ndarray]
    children: list[list[int]]

    @classmethod
    def fit(cls, points: np.ndarray, leaf_rows: int = LEAF_ROWS, seed: int = 3) -> KMeansTree:
        """Split every node of more than ``leaf_rows`` points into up to ``BRANCHES`` by k-means."""
        draw, tree = np.random.default_rng(seed), cls([points.mean(0)], [[]])
        queue = [(0, points)]
        while queue:
            node, own = queue.pop()
            if len(own) <= leaf_rows:
                continue
            centres = np.unique(own[draw.choice(len(own), BRANCHES, replace=False)], axis=0)
            for _ in range(8):
                nearest = cls._distances(own, centres).argmin(1)
                centres = np.stack([own[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
            nearest = cls._distances(own, centres).argmin(1)
            if len(np.unique(nearest)) < 2:
                continue
            for k in np.unique(nearest):
                tree.children[node].append(len(tree.centres))
                queue.append((len(tree.centres), own[nearest == k]))
                tree.centres.append(centres[k])
                tree.children.append([])
        return tree

    @staticmethod
    def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (centres ** 2).sum(1) - 2 * points @ centres.T

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point."""
        out, queue = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while queue:
            node, rows = queue.pop()
            if not self.children[node]:
                out[rows] = node
                continue
            below = self.children[node]
            nearest = self._distances(points[rows], np.stack([self.centres[c] for c in below])).argmin(1)
            queue += [(child, rows[nearest == k]) for k, child in enumerate(below) if (nearest == k).any()]
        return out

    def visits(self, points: np.ndarray, most: int) -> list[list[int]]:
        """For every point, the first ``most`` leaves of a best-bin-first walk."""
        return [self._walk(distance, most) for distance in self._distances(points, np.stack(self.centres)).tolist()]

    def _walk(self, distance: list[float], most: int) -> list[int]:
        found, queue = [], [(0.0, 0)]
        while queue and len(found) < most:
            node = heapq.heappop(queue)[1]
            while self.children[node]:
                best = min(self.children[node], key=distance.__getitem__)
                for child in self.children[node]:
                    if child != best:
                        heapq.heappush(queue, (distance[child], child))
                node = best
            found.append(node)
        return found

    def calibrate(self, points: np.ndarray, queries: np.ndarray, k: int, target: float) -> int:
        """The fewest leaf visits with which the queries find ``target`` of their ``k`` nearest points, on average."""
        leaf, total = self.leaves(points), sum(not c for c in self.children)
        reached = np.zeros(total)
        for query, walk in zip(queries, self.visits(queries, total)):
            near = np.argpartition(self._distances(query[None], points)[0], min(k, len(points) - 1))[:k]
            order = {node: at for at, node in enumerate(walk)}
            np.add.at(reached, [order[node] for node in leaf[near]], 1 / len(near))
        return int(np.searchsorted(np.cumsum(reached) / len(queries), min(target, 1) - 1e-9)) + 1


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(1)))])


def _with_zero(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries, np.zeros(len(queries))])


def _usable(table: DataFrame, vector: str, is_query: Column) -> DataFrame:
    """(vec_id, vector, is_query) of the rows whose vector is finite, not zero, and of the commonest length."""
    x = F.col("vector")
    kind = table.schema[vector].dataType.elementType
    rows = (table.where("vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                    F.col(vector).cast(ArrayType(kind if isinstance(kind, FloatType) else DoubleType())).alias("vector"))
            .where(x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
                   & F.exists(x, lambda v: v != 0)).groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0))


def _matrix(vectors: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows in the order of their ids, without those that have ``most`` equal vectors before them."""
    order = np.argsort(ids, kind="stable")
    same = np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * 8}").ravel()
    _, group = np.unique(same, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    rank = np.arange(len(ids)) - np.searchsorted(group[by_group], group[by_group])
    return order[np.sort(by_group[rank < most])]


def _nearest(query_ids, queries, ids, vectors, rough, k: int):
    """The k best of the candidates whose ``rough`` score is finite for every query, ties to smaller ids."""
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    cut = np.partition(rough, max(0, rough.shape[1] - k), axis=1)[:, max(0, rough.shape[1] - k)]
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
    q, v = np.nonzero((rough >= (cut - slack)[:, None]) & np.isfinite(rough))
    exact = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + EXACT_PAIRS]], vectors[v[i:i + EXACT_PAIRS]])
                            for i in range(0, max(len(q), 1), EXACT_PAIRS)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], exact[rank < k]


def search_cell(ids, vectors, query_ids, queries, k: int, longest: float, target: float) -> Iterator[tuple]:
    """(query ids, ids, scores) of the ``k`` nearest vectors of one cell, found through a k-means tree of its own."""
    kept = _first_copies(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    points = _lifted(vectors, longest)
    tree = KMeansTree.fit(points, LEAF_ROWS)
    most = tree.calibrate(points, _with_zero(queries[:CALIBRATION_QUERIES]), k, target)
    leaf = tree.leaves(points)
    rows = {node: np.flatnonzero(leaf == node) for node in np.unique(leaf)}
    for first in range(0, len(queries), QUERY_SLICE):
        own = queries[first:first + QUERY_SLICE]
        walks = tree.visits(_with_zero(own), most)
        visitors: dict[int, list[int]] = {}
        for query, walk in enumerate(walks):
            for node in walk:
                visitors.setdefault(node, []).append(query)
        rough = np.full((len(own), len(ids)), -np.inf)
        for node, asking in visitors.items():
            if node in rows:
                rough[np.ix_(asking, rows[node])] = own[asking] @ vectors[rows[node]].T
        yield _nearest(query_ids[first:first + QUERY_SLICE], own, ids, vectors, rough, k)


def _cells(rows: DataFrame, tree: KMeansTree, visits: int, longest: float) -> DataFrame:
    """(cell, asked, slot, vec_id, vector): every vector in its cell, every query in each cell that it visits.

    Vectors of a cell with more than ``CELL_MOST`` of them are dealt to several
    tasks, and so are its queries; then each part meets each part.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches):
        for batch in batches:
            if len(batch):
                vectors, asks = _matrix(batch.column("vector"), len(batch)), batch.column("is_query").to_numpy(zero_copy_only=False)
                own = shared.value.leaves(_lifted(vectors, longest))
                walks = iter(shared.value.visits(_with_zero(vectors[asks]), visits) if asks.any() else ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(own.astype(np.int32)),
                     pa.array([next(walks) if ask else None for ask in asks], pa.list_(pa.int32()))],
                    names=["vec_id", "vector", "own", "visited"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"vec_id long, vector {kind}, own int, visited array<int>")
    held = placed.select(F.col("own").alias("cell"), F.lit(False).alias("asked"), "vec_id", "vector")
    asking = placed.where("visited is not null").select(F.explode("visited").alias("cell"), F.lit(True).alias("asked"), "vec_id", "vector")
    return held.unionByName(asking)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding",
                    target_recall: float = TARGET_RECALL, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query``: (query_id, rank, vec_id, score).

    ``table`` has a column vec_id and a vector column; ``is_query`` may use any
    of its columns.  Nearest means the largest inner product in double precision,
    ties go to the smaller vec_id, and a row is no neighbour of its own id.  The
    upper tree is fitted on at most ``sample_rows`` rows, those with the smallest
    id hashes; the lower ones on all rows of their cells.

    Rows with a null id take no part, nor do vectors that are null, zero, of an
    unusual length, or hold null or non-finite components.  Exact repeats of a
    row count once.  Queries without candidates and empty tables give no rows.
    """
    steps = Steps(table.sparkSession, "vector-tree")
    rows = steps.keep(_usable(table, vector, is_query), "rows")
    square = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, v: s + v * v)
    total, longest = rows.select(F.count("*"), F.max(F.sqrt(square))).first()
    if not total:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]).astype(np.float64)
    points, each = _lifted(sample, longest), target_recall ** 0.5
    tree = KMeansTree.fit(points, max(LEAST_SAMPLED, len(sample) * CELL_ROWS // total))
    visits = tree.calibrate(points, _with_zero(sample[:CALIBRATION_QUERIES]), k, each)
    cells = steps.keep(_cells(rows, tree, visits, longest), "cells")
    sizes = {(r["cell"], r["asked"]): r["count"] for r in cells.groupBy("cell", "asked").count().collect()}
    parts = [[-(-sizes.get((node, asked), 1) // most) for node in range(len(tree.centres))]
             for asked, most in ((False, CELL_MOST), (True, QUERIES_MOST))]
    dealt = cells.select("*", *(F.get(F.lit(counts), "cell").alias(name) for counts, name in zip(parts, ("held_parts", "asked_parts"))))
    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    met = dealt.select("cell", "asked", "vec_id", "vector", F.explode(
        F.when(F.col("asked"), F.transform(every("held_parts"), lambda part: F.struct(part.alias("held"), number("asked_parts").alias("asking"))))
        .otherwise(F.transform(every("asked_parts"), lambda part: F.struct(number("held_parts").alias("held"), part.alias("asking"))))).alias("part"))

    def search(group: pa.Table) -> pa.Table:
        asked = group.column("asked").to_numpy()
        ids, vectors = group.column("vec_id").to_numpy(), _matrix(group.column("vector"), len(group))
        found = list(search_cell(ids[~asked], vectors[~asked], ids[asked], vectors[asked], k, longest, each)) if 0 < asked.sum() < len(asked) else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = met.groupBy("cell", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return steps.finish(near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                        .select("query_id", "rank", "vec_id", "score"))
