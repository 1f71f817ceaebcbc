"""Ranked lexical search: an exact inner-product search in ball trees of sparse document vectors.

A document's vector holds the saturated frequency of each query term in it, a
query's vector the terms' weights.  The score is their inner product in 64-bit
integers.  Every task arranges its documents in balls around centroids.  No
document in a ball scores more than the query's product with the centroid plus
the query's length times the ball's radius, so balls are opened in the order of
that bound until none can beat the scores already found.  Bounds are rounded up,
and documents in an opened leaf are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.llm.shared import Steps, hash_spans, text_batches, word_spans

LENGTH_SHARE = 75
BLOCK_TERMS = 400_000
LEAF_DOCUMENTS = 64
BLOCK_DOCUMENTS = 8192
QUERY_TERMS = 20_000
QUERY_ITEMS = 256
_ROUNDING = 1e-9
_GAPS = np.ones(256, bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all terms, number of the first term of each text) for runs of whole texts."""
    for first, _, data, offsets in text_batches(texts):
        starts, ends, where = word_spans(data, offsets, _GAPS)
        yield first, hash_spans(data, starts, ends), where


def query_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, uses) for every distinct term of every item; terms are hashes."""
    def count(batches):
        for batch in batches:
            for first, hashes, where in _term_hashes(batch.column("text")):
                row = np.repeat(np.arange(len(where) - 1), np.diff(where))
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                new = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | np.diff(hashes, prepend=hashes[:1] + np.uint64(1)).astype(bool))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(first + row[new])), pa.array(hashes[new].view(np.int64)),
                     pa.array(np.diff(new, append=len(row)))], names=["item_id", "term", "uses"])

    texts = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return texts.mapInArrow(count, "item_id long, term long, uses long").groupBy("item_id", "term").agg(F.sum("uses").alias("uses"))


def _document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, uses) for every document with a term: how many it has, and which of ``vocabulary`` how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in batches:
            for first, hashes, where in _term_hashes(batch.column("text")):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                met = known[at] == hashes
                row = np.repeat(np.arange(len(where) - 1), np.diff(where))[met]
                cells, uses = np.unique(row * len(known) + at[met], return_counts=True)
                rows = np.flatnonzero(np.diff(where))
                edges = np.searchsorted(cells // len(known), np.append(rows, len(where) - 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(values.astype(np.int32)))
                         for values in (cells % len(known), uses)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + rows)), pa.array(np.diff(where)[rows].astype(np.int64)), *lists],
                    names=["doc_id", "n", "terms", "uses"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, uses array<int>")


def _document_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], names=["term", "df"])

    rows = found.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(size, np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["df"].to_numpy(np.int64)
    return out


@dataclass
class Documents:
    """Sparse document vectors: the cells of document i are those from edges[i] to edges[i + 1]."""

    ids: np.ndarray
    edges: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def sums(self, cells: np.ndarray) -> np.ndarray:
        """The sum of a value per cell over each document."""
        total = np.concatenate([[0], np.cumsum(cells)])
        return total[self.edges[1:]] - total[self.edges[:-1]]

    def take(self, order: np.ndarray) -> Documents:
        sizes = np.diff(self.edges)[order]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        cells = np.repeat(self.edges[:-1][order] - edges[:-1], sizes) + np.arange(edges[-1])
        return Documents(self.ids[order], edges, self.terms[cells], self.values[cells])


class BallTree:
    """Balls over documents, which are reordered so that each ball is a range of them; ``below`` names its two halves."""

    def __init__(self, docs: Documents, scale: np.ndarray, leaf_documents: int = LEAF_DOCUMENTS) -> None:
        self.ranges, self.below, leaves = [], [], []
        self._grow(docs, scale, leaf_documents, leaves)
        self.docs = Documents(*(np.concatenate([getattr(leaf, name) for leaf in leaves]) for name in ("ids", "edges", "terms", "values")))
        self.docs.edges = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(leaf.edges) for leaf in leaves]))])
        self._enclose(scale)

    def _grow(self, docs: Documents, scale: np.ndarray, leaf_documents: int, leaves: list[Documents]) -> int:
        """Add a ball of these documents and all below it; returns its number."""
        node, first = len(self.below), sum(len(leaf.ids) for leaf in leaves)
        self.below.append(())
        self.ranges.append((first, first + len(docs.ids)))
        if len(docs.ids) <= leaf_documents:
            leaves.append(docs)
            return node
        points = docs.values * scale[docs.terms]
        squares = docs.sums(points ** 2)

        def distances(pivot: int) -> np.ndarray:
            dense, cells = np.zeros(len(scale)), slice(docs.edges[pivot], docs.edges[pivot + 1])
            dense[docs.terms[cells]] = points[cells]
            return squares - 2 * docs.sums(dense[docs.terms] * points) + squares[pivot]

        to_one = distances(int(distances(0).argmax()))
        lean = to_one - distances(int(to_one.argmax()))
        order = np.argsort(lean, kind="stable")
        quarter = len(order) // 4
        middle = min(max(int(np.count_nonzero(lean < 0)), quarter), len(order) - quarter)
        self.below[node] = tuple(self._grow(docs.take(side), scale, leaf_documents, leaves)
                                 for side in (order[:middle], order[middle:]))
        return node

    def _enclose(self, scale: np.ndarray) -> None:
        """Centroid and radius of every ball."""
        docs, size = self.docs, len(scale)
        points = docs.values * scale[docs.terms]
        squares = docs.sums(points ** 2)
        self.centres, self.radii = np.zeros((len(self.ranges), size)), np.zeros(len(self.ranges))
        for node in reversed(range(len(self.ranges))):
            first, end = self.ranges[node]
            cells = slice(docs.edges[first], docs.edges[end])
            if self.below[node]:
                a, b = self.below[node]
                spans = [self.ranges[n][1] - self.ranges[n][0] for n in (a, b)]
                centre = (self.centres[a] * spans[0] + self.centres[b] * spans[1]) / (end - first)
            else:
                centre = np.bincount(docs.terms[cells], points[cells], size) / (end - first)
            part = np.concatenate([[0], np.cumsum(centre[docs.terms[cells]] * points[cells])])
            near = part[docs.edges[first + 1:end + 1] - docs.edges[first]] - part[docs.edges[first:end] - docs.edges[first]]
            square = squares[first:end] - 2 * near + centre @ centre
            # Sums of squares are rounded; the slack keeps every document inside.
            self.radii[node] = math.sqrt(max(0.0, square.max()) + _ROUNDING * (squares[first:end].max() + centre @ centre))
            self.centres[node] = centre

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every ball and query, a number that no score in the ball exceeds."""
        lengths = np.sqrt((queries ** 2).sum(1))
        return (self.centres @ queries.T + self.radii[:, None] * lengths) * (1 + _ROUNDING) + 1

    def search(self, weights: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put the best documents for one query into the heap ``best`` of (score, -doc_id), of at most ``k``."""
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                return
            for child in self.below[node]:
                heapq.heappush(queue, (-bounds[child], child))
            if not self.below[node]:
                first, end = self.ranges[node]
                edges = self.docs.edges[first:end + 1]
                cells = slice(edges[0], edges[-1])
                total = np.concatenate([[0], np.cumsum(weights[self.docs.terms[cells]] * self.docs.values[cells])])
                scores = total[edges[1:] - edges[0]] - total[edges[:-1] - edges[0]]
                least, last = (best[0][0], -best[0][1]) if len(best) == k else (0, -1)
                for at in np.flatnonzero((scores > least) | ((scores == least) & (self.docs.ids[first:end] < last))):
                    found = (int(scores[at]), -int(self.docs.ids[first + at]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    else:
                        heapq.heappushpop(best, found)


def _blocks(batches: Iterator[pa.RecordBatch], saturated) -> Iterator[Documents]:
    """The documents of a task in blocks of a bounded number of cells and documents."""
    for batch in batches:
        edges = batch.column("terms").offsets.to_numpy().astype(np.int64)
        terms, uses = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "uses"))
        edges, ids, n = edges - edges[0], batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
        first = 0
        while first < len(ids):
            end = int(np.searchsorted(edges, edges[first] + BLOCK_TERMS, "right")) - 1
            end = min(len(ids), max(first + 1, end), first + BLOCK_DOCUMENTS)
            cells = slice(edges[first], edges[end])
            own = edges[first:end + 1] - edges[first]
            yield Documents(ids[first:end], own, terms[cells], saturated(uses[cells], np.repeat(n[first:end], np.diff(own))))
            first = end


def _ranked(docs: DataFrame, terms: list, k: int, steps: Steps, label: str) -> DataFrame:
    """(item_id, doc_id, score) of the ``k`` best documents of every task for some items, given their (item_id, term, uses)."""
    items, item = np.unique([row["item_id"] for row in terms], return_inverse=True)
    vocabulary, term = np.unique(np.array([row["term"] for row in terms], np.int64).view(np.uint64), return_inverse=True)
    found = steps.keep(_document_terms(docs, vocabulary), label)
    documents, total = found.agg(F.count("*"), F.sum("n")).first()
    frequency = _document_frequencies(found, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    uses = np.zeros((len(items), len(vocabulary)), np.int64)
    uses[item, term] = [row["uses"] for row in terms]
    shared = docs.sparkSession.sparkContext.broadcast((items, uses, weight))

    def saturated(tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // total
        return 1_000_000_000 * tf // (1000 * tf + 8 * length)

    def search(batches):
        items, uses, weight = shared.value
        scale, best = np.sqrt(weight), [[] for _ in items]
        for block in _blocks(batches, saturated):
            tree = BallTree(block, scale)
            bounds = tree.bounds(uses * scale)
            for at, heap in enumerate(best):
                tree.search(uses[at] * weight, bounds[:, at], heap, k)
        rows = [(int(i), -doc, score) for i, heap in zip(items, best) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([],) * 3)],
                                         names=["item_id", "doc_id", "score"])

    return found.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every item: (item_id, rank, doc_id, score), best first, ties by smaller doc_id.

    ``docs`` has columns doc_id and text, ``items`` item_id and text; others are
    ignored.  Terms are runs of ASCII letters, digits and any other characters
    outside ASCII, with A-Z read as a-z.  A term weighs more the fewer documents
    hold it, and its repeats in a document count less and less, the longer the
    document the less.  All documents with terms are ranked; a score of 0 is left
    out.  The items are searched in blocks with a bounded number of terms.

    Null and empty texts, and items or documents without an id, find nothing and
    are not found.  Items that share an id are one item with all their distinct
    texts.  Repeated documents each take a rank.  Empty tables give no rows.
    """
    steps = Steps(docs.sparkSession, "term-ball-tree")
    terms = steps.keep(query_terms(items), "items").orderBy("item_id")
    parts, block, inside = [], [], 0

    def search() -> None:
        parts.append(steps.keep(_ranked(docs, block, k, steps, f"documents-{len(parts)}"), f"ranked-{len(parts)}"))
        steps.discard(f"documents-{len(parts) - 1}")

    for row in terms.toLocalIterator():
        new = not block or row["item_id"] != block[-1]["item_id"]
        if new and (len(block) >= QUERY_TERMS or inside >= QUERY_ITEMS):
            search()
            block, inside = [], 0
        block.append(row)
        inside += new
    if block:
        search()
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return steps.finish(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                        .select("item_id", "rank", "doc_id", "score"))
