"""Near-duplicate documents: an exact word-shingle Jaccard join with adaptive multi-match prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``threshold``.  The join is exact up to collisions of
64-bit hashes.  Its parts:

* **Order.** All shingles are counted in a fixed-size sketch.  Those that stand
  out from the sketch's noise are common; every set is read rarest first.
* **Prefix.** A set of n shingles shares at least ceil(threshold * n) with any
  partner, so among its first n - ceil(threshold * n) + m shingles at least m
  are shared.  Each document picks the m with the least estimated cost: a
  longer prefix costs more postings, but at most (postings read) / m documents
  reach m matches and need verification.
* **Star pass.** The centre of a postings list is its document whose own lists
  are longest on average: the original, where others are edited copies of it.
  Each document is verified against the centre of most of its lists.  Links are
  linear in the number of documents, however many copies a group holds.
* **Rest.** Only postings lists that still span several components are paired,
  and only across components.  What a pair shares is at most its matches plus
  what lies behind the prefixes; pairs that cannot reach the threshold are
  dropped, the others verified on their whole sets.  The sketch overlooks
  passages that a few dozen documents share.  Prefixes therefore ask for a tenth
  of a set in matches: a document that has fewer tokens in such longer lists
  meets its partners in the short ones.  The others, which consist mostly of
  such passages, are joined apart in the order of their true list sizes, after a
  second star pass that those sizes guide.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.functions.lookup import look_up
from berth.llm.components import connected_components
from berth.llm.shared import WORD_WIDTH, Steps, in_bits, membership_bits, shingles, text_batches

SKETCH_BITS = 20
SKETCH_BLOCK = 4096
MATCH_SHARE = 10
MOST_MATCHES = 7
USUAL_PARTNERS = 0.05
LONG_LIST_LEVEL = 17
SHORT_LIST = 8
THRESHOLD = Fraction(4, 5)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """(batch, row, sorted distinct shingle hashes) for every text."""
    for batch in batches:
        for first, end, data, offsets in text_batches(batch.column("text")):
            hashes, where = shingles(data, offsets, width)
            for row in range(first, end):
                yield batch, row, np.unique(hashes[where[row - first]:where[row - first + 1]])


def _node(shingle_set: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingle_set.tobytes(), digest_size=8).digest(), "little", signed=True)


def common_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Per sketch slot, log2 of how many documents its shingles have beyond the noise of all others (0: none)."""
    def count(batches):
        table = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            for _, _, data, offsets in text_batches(batch.column("text")):
                table += np.bincount((shingles(data, offsets, width)[0] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                     minlength=len(table)).astype(np.int32)
        blocks = table.reshape(-1, SKETCH_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()),
                                          "counts": [zlib.compress(b.tobytes(), 1) for b in blocks]})

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(SKETCH_BLOCK, np.int64)
        for counts in rows.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.int32)
        return pa.table({"block": rows.column("block")[:1], "counts": [total.tobytes()]})

    parts = docs.select("text").mapInArrow(count, "block int, counts binary")
    sums = parts.groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(sums, key=lambda r: r["block"])]
                            or [np.zeros(1 << SKETCH_BITS, np.int64)])
    usual = float(np.median(counts))
    return np.ceil(np.log2(1 + np.maximum(0, counts - usual - 6 * np.sqrt(usual) - 6))).astype(np.uint8)


def _prefix(shingle_set: np.ndarray, levels: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray, int]:
    """The cheapest multi-match prefix of a set, which of it is very common, and how many matches it asks for."""
    n = len(shingle_set)
    level = levels[(shingle_set >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    ordered = np.lexsort((shingle_set, level))
    base = n - -(-threshold.numerator * n // threshold.denominator)
    least = max(1, n // MATCH_SHARE)
    most = min(least + MOST_MATCHES, n - base)
    partners = np.cumsum(2.0 ** level[ordered[:base + most]] - 1 + USUAL_PARTNERS)[base + least - 1:]
    matches = np.arange(least, most + 1)
    best = int(matches[np.argmin(matches + partners + partners / matches * n / 16)])
    chosen = ordered[:base + best]
    return shingle_set[chosen], level[chosen] >= LONG_LIST_LEVEL, best


def _documents(docs: DataFrame, levels: np.ndarray, threshold: Fraction, width: int) -> DataFrame:
    """Per document a hash of its row, its set's node, size, prefix size, and (once per node and task) its prefix.

    Shingles with very long postings lists are kept apart, in ``common``.
    """
    def rows(batches):
        seen: set[int] = set()
        out: dict[str, list] = {k: [] for k in ("row", "doc_id", "node", "n", "prefix_n", "prefix", "common")}

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(out["row"], pa.int64()), pa.array(out["doc_id"], pa.int64()), pa.array(out["node"], pa.int64()), pa.array(out["n"], pa.int64()),
                 pa.array(out["prefix_n"], pa.int64()), pa.array(out["prefix"], pa.list_(pa.int64())),
                 pa.array(out["common"], pa.list_(pa.int64()))], names=list(out))
            for values in out.values():
                values.clear()
            return batch

        for batch, row, found in _sets(batches, width):
            node = _node(found) if len(found) else None
            prefix, common, _ = _prefix(found, levels, threshold) if len(found) else (found, found > 0, 0)
            fresh = node is not None and node not in seen
            out["row"].append(batch.column("row")[row].as_py())
            out["doc_id"].append(batch.column("doc_id")[row].as_py())
            out["node"].append(node)
            out["n"].append(len(found))
            out["prefix_n"].append(len(prefix))
            out["prefix"].append(prefix[~common].view(np.int64) if fresh else None)
            out["common"].append(prefix[common].view(np.int64) if fresh else None)
            seen.add(node)
            if len(out["n"]) >= 2000:
                yield flush()
        yield flush()

    doc_id = F.col("doc_id").cast("long")
    return docs.select(F.xxhash64(doc_id, "text").alias("row"), doc_id.alias("doc_id"), "text").mapInArrow(
        rows, "row long, doc_id long, node long, n long, prefix_n long, prefix array<long>, common array<long>")


def _whole_sets(nodes: DataFrame, docs: DataFrame, width: int, steps: Steps, label: str) -> DataFrame:
    """(node, shingles) with the whole set of every one of ``nodes`` (and of a few more), read from the texts again."""
    wanted = nodes.sparkSession.sparkContext.broadcast(membership_bits(nodes, "node"))

    def whole_sets(batches):
        seen: set[int] = set()
        for _, _, found in _sets(batches, width):
            node = _node(found) if len(found) else None
            if node is not None and node not in seen and in_bits(wanted.value, np.array([node]))[0]:
                seen.add(node)
                yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()),
                                                  pa.array([found.view(np.int64)], pa.list_(pa.int64()))],
                                                 names=["node", "shingles"])

    sets = steps.keep(docs.select("text").mapInArrow(whole_sets, "node long, shingles array<long>")
                      .dropDuplicates(["node"]), label)
    wanted.unpersist()
    return sets


def _verified(pairs: DataFrame, docs: DataFrame, threshold: Fraction, width: int, steps: Steps, label: str) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    sets = _whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, width, steps, f"{label}-sets")
    both = (pairs.join(sets.withColumnsRenamed({"node": "b", "shingles": "right"}), "b")
            .join(sets.withColumnsRenamed({"node": "a", "shingles": "left"}), "a"))
    shared = F.size(F.array_intersect("left", "right"))
    links = both.where(shared * (threshold.numerator + threshold.denominator)
                       >= (F.size("left") + F.size("right")) * threshold.numerator).select("a", "b")
    kept = steps.keep(links, f"{label}-links")
    steps.discard(f"{label}-sets")
    return kept


def _likely_originals(shared: DataFrame) -> DataFrame:
    """(a, b): for every node the centre b of most of its postings lists, if it has a third of its prefix in them."""
    hubs = shared.groupBy("token").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    return (shared.join(hubs, "token").where("node <> hub").groupBy("node", "hub")
            .agg(F.count("*").alias("hits"), F.first(F.col("n") - F.col("behind")).alias("prefix_n"))
            .groupBy("node").agg(F.max_by("hub", F.struct("hits", -F.col("hub"))).alias("hub"), F.max("hits").alias("hits"),
                                 F.first("prefix_n").alias("prefix_n"))
            .where(F.col("hits") * 3 >= F.col("prefix_n")).select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _enough(tokens, behind, sizes, threshold: Fraction):
    return (tokens + behind) * (threshold.numerator + threshold.denominator) >= sizes * threshold.numerator


def _open_lists(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """The rows of ``placed`` where a node may still meet one of another group.

    Adds the list's ``main`` group and the sizes between which its nodes that
    need long lists are, ``needy_from`` and ``needy_to``.
    """
    needy = F.when(F.col("needs"), F.col("n"))
    mixed = (placed.groupBy("token", "root").agg(
        F.count("*").alias("members"), F.min("n").alias("n"), F.max("behind").alias("behind"),
        F.min(needy).alias("needy_from"), F.max(needy).alias("needy_to"))
        .groupBy("token").agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.count("*").alias("roots"),
                              F.min("n").alias("least_n"), F.max("behind").alias("most_behind"),
                              F.min("needy_from").alias("needy_from"), F.max("needy_to").alias("needy_to"))
        .where("roots > 1").drop("roots"))
    return placed.join(mixed, "token").where(
        _enough(F.col("tokens"), F.greatest("behind", "most_behind"), F.col("n") + F.col("least_n"), threshold))


def _needy_and_partners(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Nodes that need long lists, and those they may meet there."""
    large, small = threshold.denominator, threshold.numerator
    return _open_lists(placed.where(F.col("size") > SHORT_LIST), threshold).where(
        (F.col("n") * large >= F.col("needy_from") * small) & (F.col("n") * small <= F.col("needy_to") * large)).select("node").distinct()


def _pairs_across_groups(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that meet in a short list and may still be similar enough.

    ``placed`` has a row per token of a prefix that other prefixes hold too,
    with the ``size`` of its postings list, the node's set size ``n``, how many
    such ``tokens`` it has from this one on (shortest list first), the part of
    its set ``behind`` the prefix, and its group's ``root``.  Two sets share at
    most their common prefix tokens and the longer part behind.  At the first
    token that a pair shares, enough tokens must be left in both.  What is found
    is then counted on the whole prefixes.
    """
    open_lists = _open_lists(placed, threshold).where(F.col("size") <= SHORT_LIST)
    side = ["node", "root", "n", "tokens", "behind"]
    left = open_lists.where("root <> main").select("token", *(F.col(c).alias(f"a_{c}") for c in side))
    right = open_lists.select("token", "main", *(F.col(c).alias(f"b_{c}") for c in side))
    behind, sizes = F.greatest("a_behind", "b_behind"), F.col("a_n") + F.col("b_n")
    alike = F.least("a_n", "b_n") * threshold.denominator >= F.greatest("a_n", "b_n") * threshold.numerator
    met = (left.join(right, "token")
           .where(F.expr("a_root <> b_root and (b_root = main or a_node < b_node)") & alike
                  & _enough(F.least("a_tokens", "b_tokens"), behind, sizes, threshold)))
    pairs = (met.groupBy(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
             .agg(F.first(behind).alias("behind"), F.first(sizes).alias("sizes")))
    prefixes = placed.groupBy("node").agg(F.collect_list("token").alias("prefix"))
    return (pairs.join(prefixes.toDF("a", "a_prefix"), "a").join(prefixes.toDF("b", "b_prefix"), "b")
            .where(_enough(F.size(F.array_intersect("a_prefix", "b_prefix")), F.col("behind"), F.col("sizes"), threshold))
            .select("a", "b"))


def _exactly_ordered(members: DataFrame, docs: DataFrame, groups: DataFrame, threshold: Fraction, width: int, steps: Steps) -> DataFrame:
    """A table like ``placed`` for ``members`` alone, from their whole sets and true postings lists.

    Passages that several of them share now stand behind everything of their
    own, so most of them meet no more.  The prefixes ask for a tenth of a set in
    matches, which leaves little of it behind them.
    """
    sets = (_whole_sets(members, docs, width, steps, "crowded-sets").join(members, "node", "left_semi")
            .join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.size("shingles").alias("n"), "shingles"))
    rows = steps.keep(sets.select("node", "root", "n", F.explode("shingles").alias("token")), "crowded-tokens")
    sizes = steps.keep(rows.groupBy("token").agg(F.count("*").alias("size")).where("size > 1"), "crowded-sizes")
    listed = look_up(rows, sizes.withColumn("uses", F.col("size")), "token", "uses", rows.count())
    of_node = Window.partitionBy("node")
    prefix_n = F.expr(f"n - cast(ceil(n * {threshold.numerator} / {threshold.denominator}) as int) + cast(ceil(n / 10) as int)")
    ordered = (listed.withColumn("size", F.coalesce("size", F.lit(1))).withColumn("prefix_n", prefix_n)
               .withColumn("place", F.row_number().over(of_node.orderBy("size", "token"))).where("place <= prefix_n and size > 1"))
    placed = steps.keep(ordered.select("token", "node", "n", F.row_number().over(of_node.orderBy(F.desc("size"), F.desc("token"))).alias("tokens"), F.lit(0).alias("size"),
                                       (F.col("n") - F.col("prefix_n")).alias("behind"), F.lit(False).alias("needs"), "root",
                                       (F.sum("size").over(of_node) / F.col("prefix_n")).alias("weight")), "crowded-placed")
    steps.discard("crowded-sets", "crowded-tokens", "crowded-sizes")
    return placed


def _grouped(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, root) per document; row is a hash of its id and text."""
    steps = Steps(docs.sparkSession, "ngram-join")
    levels = common_levels(docs, width)
    rows = steps.keep(_documents(docs, levels, threshold, width), "documents")
    nodes = steps.keep(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("prefix_n").alias("prefix_n")), "nodes")

    fresh = rows.where("prefix is not null")
    in_list = Window.partitionBy("token")
    several = (fresh.select(F.explode("prefix").alias("token"), "node")
               .select("token", "node", F.min("node").over(in_list).alias("low"), F.max("node").over(in_list).alias("high"))
               .where("low < high").select("token", "node"))
    shared = steps.keep(several.unionByName(fresh.select(F.explode("common").alias("token"), "node")).distinct(), "postings")

    listed = shared.join(shared.groupBy("token").agg(F.count("*").alias("size")), "token")
    of_node = Window.partitionBy("node")
    least = F.expr(f"(n * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}")
    shared = steps.keep(
        listed.select("token", "node", "size", F.sum("size").over(of_node).alias("sizes"),
                      F.sum((F.col("size") > SHORT_LIST).cast("int")).over(of_node).alias("crowded"),
                      F.row_number().over(of_node.orderBy(F.desc("size"), "token")).alias("tokens"))
        .join(nodes.select("node", "n", "prefix_n"), "node")
        .select("token", "node", "size", "n", "tokens", (F.col("n") - F.col("prefix_n")).alias("behind"),
                (F.col("crowded") >= F.col("prefix_n") - F.col("n") + least).alias("needs"),
                (F.col("sizes") / F.col("prefix_n")).alias("weight")), "weighted")
    star = steps.keep(_likely_originals(shared), "star")
    star_links = _verified(star, docs, threshold, width, steps, "star")
    groups = steps.keep(connected_components(star_links, steps, "star-groups"), "groups")

    placed = steps.keep(shared.join(groups, "node", "left").select(
        "token", "node", "size", "n", "tokens", "behind", "needs", F.coalesce("root", "node").alias("root")), "placed")
    needy = steps.keep(_needy_and_partners(placed, threshold), "needy")
    exact = _exactly_ordered(needy, docs, groups, threshold, width, steps)
    star_links = star_links.unionByName(_verified(steps.keep(_likely_originals(exact), "second-star"), docs, threshold, width, steps, "second"))
    groups = steps.keep(connected_components(star_links, steps, "second-groups"), "joined-groups")
    exact = steps.keep(exact.drop("root").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "exact")
    rest = steps.keep(_pairs_across_groups(placed, threshold).unionByName(_pairs_across_groups(exact, threshold)).distinct(), "rest")
    links = star_links.unionByName(_verified(rest, docs, threshold, width, steps, "rest"))

    grouped = nodes.join(connected_components(links, steps), "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = steps.keep(grouped.join(grouped.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
                     .select("node", "copies", "component_id", "root"), "ids")
    plain = rows.select("row", "doc_id", "node", F.col("n").alias("n_shingles"))
    named = look_up(plain.where("node is not null"), ids, "node", "copies", plain.count())
    empty = plain.where("node is null").select("*", F.col("doc_id").alias("component_id"), F.lit(None).cast("long").alias("root"))
    return steps.finish(named.unionByName(empty).drop("node"))


def ngram_jaccard_groups(docs: DataFrame, threshold: Fraction = THRESHOLD, width: int = WORD_WIDTH) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per row of ``docs`` (columns doc_id and text; others are ignored).

    Words are runs without ASCII blanks, with A-Z read as a-z; a text of fewer
    than ``width`` words is one shingle.  ``component_id`` is the smallest
    doc_id reachable by links, the document's own included.

    Null or blank texts have no shingles and link with nothing.  Repeated rows
    stay and share their group; rows with a null doc_id take part and get the
    group's smallest id, or null if there is none.  An empty table gives none.
    """
    return _grouped(docs, threshold, width).select("doc_id", "n_shingles", "component_id")


def one_per_group(docs: DataFrame, threshold: Fraction = THRESHOLD, width: int = WORD_WIDTH) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Null ids come last.  Where an id is repeated with other texts, each text
    counts as a document of its own.  Of rows that repeat both id and text one
    stays.  Null and blank texts are near copies of nothing and stay.
    """
    groups = _grouped(docs, threshold, width)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("root").isNotNull()
    tied = (groups.where(first).groupBy("root").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
            .select("root", "low"))
    gone = (groups.where(~first & F.col("root").isNotNull()).select("row")
            .unionByName(groups.where(first).join(tied, "root").where("row <> low").select("row"))).distinct()
    twice = groups.groupBy("row").count().where("count > 1").select("row")
    row = F.xxhash64(docs["doc_id"].cast("long"), docs["text"])
    kept = docs.join(gone, row == gone["row"], "left_anti")
    return kept.join(twice, row == twice["row"], "left_anti").unionByName(
        kept.join(twice, row == twice["row"], "left_semi").dropDuplicates(["doc_id", "text"]))
