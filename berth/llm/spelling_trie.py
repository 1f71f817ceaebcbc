"""Spelling variants: words one edit apart, found by walking a trie that is stored as a table.

The trie's edges are rows (node, label, child); a path without branches is one
edge.  The frontier is a table of states (word, position, node, edits) that is
joined with the edges level by level, all words at once.  A word of n letters
agrees with any neighbour in its first n // 2 letters or in all the letters
behind its first n // 2.  So every word starts half-way down the trie, once as
it is written and once backwards, and the crowded nodes near the root are never
searched.  A state that has used its edit lives on only if the next letter
leads on from its node.

Nodes, edges and words grow with the vocabulary, and their stored files are far
smaller than the same rows in memory.  So joins with them ask for a merge join:
Spark would judge them by their files and gather them whole to broadcast them.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.lookup import look_up
from berth.llm.shared import Steps, hash_spans, text_batches

LEAST_LETTERS = 6
LEAST_USES = 5
DOMINANCE = 5
COUNTED_WORDS = 200_000
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_BACKWARDS, _END = "<", "."


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; words are runs of Latin letters with A-Z read as a-z."""
    def count(batches):
        def rows(found):
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              names=["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(_WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) >= COUNTED_WORDS:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _prefixes(spelled: DataFrame) -> DataFrame:
    """(spelled, n, depth, node, next) for every prefix of at least ``start`` letters; next is the letter behind it."""
    def cut(batches):
        for batch in batches:
            starts = batch.column("start").to_numpy()
            for first, end, data, offsets in text_batches(batch.column("spelled")):
                heads = np.flatnonzero((data & 0xC0) != 0x80)
                row = np.searchsorted(offsets, heads, "right") - 1
                where = np.searchsorted(heads, offsets)
                depth = np.arange(len(heads)) - where[row]
                kept = depth >= starts[first:end][row]
                code = np.where(data[heads] < 0x80, data[heads], 0).astype(np.uint32)
                wide = np.flatnonzero(code == 0)
                code[wide] = (data[heads[wide]].astype(np.uint32) & 0x1F) << 6 | data[heads[wide] + 1] & 0x3F
                nodes = np.concatenate([hash_spans(data, offsets[row[kept]], heads[kept]),
                                        hash_spans(data, offsets[:-1], offsets[1:])]).view(np.int64)
                rows = pa.array(first + np.concatenate([row[kept], np.arange(end - first)]))
                letters = np.concatenate([code[kept], np.full(end - first, ord(_END), np.uint32)]).view("<U1")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("spelled").take(rows), batch.column("n").take(rows), batch.column("start").take(rows),
                     pa.array(np.concatenate([depth[kept], np.diff(where)]).astype(np.int32)), pa.array(nodes),
                     pa.array(letters.tolist(), pa.string())], names=["spelled", "n", "start", "depth", "node", "next"])

    return spelled.select("spelled", "n", "start").mapInArrow(
        cut, "spelled string, n long, start int, depth int, node long, next string")


def _trie(words: DataFrame, steps: Steps) -> tuple[DataFrame, DataFrame]:
    """The first states and the edges of the trie of ``words``, spelled forwards and backwards."""
    half = F.floor(F.length("word") / 2).cast("int")
    spelled = words.select("n", F.inline(F.array(
        F.struct(F.col("word").alias("spelled"), half.alias("start")),
        F.struct(F.concat(F.lit(_BACKWARDS), F.reverse("word")).alias("spelled"), (F.length("word") - half + 1).cast("int").alias("start")))))
    prefixes = _prefixes(spelled)
    nodes = steps.keep(prefixes.groupBy("node").agg(
        F.concat_ws("", F.collect_set("next")).alias("nexts"), F.max(F.col("depth") == F.col("start")).alias("begins"),
        F.count("*").alias("uses")).where(F.col("begins") | (F.length("nexts") > 1) | (F.col("nexts") == _END))
        .drop("begins"), "nodes")
    total = nodes.agg(F.sum("uses")).first()[0] or 0
    paths = steps.keep(
        look_up(prefixes, nodes.hint("merge"), "node", "uses", total).where("nexts is not null").groupBy("spelled", "n")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "nexts"))).alias("path")), "paths")
    pairs = paths.select("spelled", "n", F.inline(F.arrays_zip(
        F.expr("slice(path, 1, size(path) - 1)").alias("top"), F.expr("slice(path, 2, size(path) - 1)").alias("below"))))
    ends = F.col("below.depth") == F.length("spelled")
    edges = (pairs.groupBy(F.col("top.node").alias("node"), F.col("below.node").alias("child")).agg(
        F.first(F.expr("substring(spelled, top.depth + 1, below.depth - top.depth)")).alias("label"),
        F.first("below.nexts").alias("nexts"), F.max(F.when(ends, F.col("spelled"))).alias("near"),
        F.max(F.when(ends, F.col("n"))).alias("near_n"))
        .join(nodes.select("node", "uses").hint("merge"), "node"))
    first = paths.select("spelled", F.col("path")[0]["depth"].alias("position"), F.col("path")[0]["node"].alias("node"),
                         F.lit(0).alias("edits"))
    return first, steps.keep(edges.withColumn("crowded", F.col("uses") * 1000 >= total).drop("uses"), "edges")


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further down, with ``near`` where a word of the trie is reached after one edit.

    The edit is made at the first letter that differs.  ``part`` is the label's
    length and one more letter of the word: it may have another letter, lack
    one, or have one too many.  At most 1,000 nodes are crowded and a node has
    at most one edge per letter, so the edges of those are broadcast.
    """
    crowded = F.broadcast(edges.where("crowded").drop("crowded"))
    calm = edges.where("not crowded").drop("crowded").hint("merge")
    elsewhere = states.join(crowded.select("node").distinct(), "node", "left_anti")
    met = states.join(crowded, "node").unionByName(elsewhere.join(calm, "node"))
    met = met.withColumn("m", F.length("label")).withColumn("part", F.expr("substring(spelled, position + 1, m + 1)"))
    moved = met.withColumn("moves", F.expr("""
        CASE WHEN startswith(part, label) THEN array(struct(position + m AS position, edits AS edits))
             WHEN edits = 0 THEN filter(array(
                 struct(IF(length(part) >= m AND levenshtein(left(part, m), label, 1) = 1, position + m, -1) AS position, 1 AS edits),
                 struct(IF(length(part) >= m - 1 AND levenshtein(left(part, m - 1), label, 1) = 1, position + m - 1, -1) AS position, 1 AS edits),
                 struct(IF(length(part) > m AND levenshtein(part, label, 1) = 1, position + m + 1, -1) AS position, 1 AS edits)), s -> s.position >= 0)
        END""")).where("moves is not null").select(
            "spelled", F.col("child").alias("node"), "nexts", "near", "near_n", F.inline("moves"))
    following = F.expr("substring(spelled, position + 1, 1)")
    alive = (F.col("edits") == 0) | F.contains("nexts", F.when(following == "", F.lit(_END)).otherwise(following))
    left = F.length("spelled") - F.col("position")
    return moved.where(alive).select(
        "spelled", "position", "node", "edits", "near_n", F.when(F.col("edits") + left == 1, F.col("near")).alias("near"))


def near_words(words: DataFrame, steps: Steps) -> DataFrame:
    """(word, near, near_n) for every two rows of ``words`` (word, n) whose words are one edit apart.

    Each word has at least two letters and occurs once.  A pair may be found in
    both spellings and then has two rows.
    """
    states, edges = _trie(words, steps)
    found, level = None, 0
    while not states.isEmpty():
        level += 1
        reached = steps.keep(_step(states, edges), f"level-{level}")
        pairs = reached.where("near is not null").select("spelled", "near", "near_n")
        found = pairs if found is None else found.unionByName(pairs)
        states = reached.where((F.col("edits") == 0) | (F.col("position") < F.length("spelled"))).drop("near", "near_n")
    if found is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)

    def word(name):
        return F.when(F.startswith(name, F.lit(_BACKWARDS)), F.reverse(F.substr(name, F.lit(2)))).otherwise(F.col(name))

    return found.select(word("spelled").alias("word"), word("near").alias("near"), "near_n")


def _roots(links: DataFrame, steps: Steps) -> DataFrame:
    """(word, root): from every ``word`` along its ``form`` to the last one, doubling the distance each time."""
    roots, turn = steps.keep(links.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond")).hint("merge")
        if roots.join(beyond, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = steps.keep(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")),
                           f"roots-{turn}")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES,
                      dominance: int = DOMINANCE) -> DataFrame:
    """One row (word, n, form, form_n, root, n_near) per word of the texts of ``docs`` (other columns are ignored).

    Words have ``least_letters`` letters and ``least_uses`` occurrences or more.
    ``n_near`` counts the other words that differ by one inserted, deleted or
    replaced letter.  ``form`` is the commonest of them (ties: the first in
    code-point order) if it is at least ``dominance`` times as common, else null.
    ``root`` is where following the forms ends, the word itself if it has none.

    Null and empty texts hold no words, repeated rows count each time, and an
    empty table gives no rows.
    """
    steps = Steps(docs.sparkSession, "spelling-trie")
    words = steps.keep(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_uses)), "words")
    near = (near_words(words, steps).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near"))
            .select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best")))
    formed = steps.keep(
        words.join(near.hint("merge"), "word", "left").withColumn("common", -F.col("best.less") >= F.col("n") * dominance)
        .select("word", "n", F.when(F.col("common"), F.col("best.near")).alias("form"),
                F.when(F.col("common"), -F.col("best.less")).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near")), "forms")
    roots = _roots(formed.where("form is not null"), steps)
    return steps.finish(formed.join(roots.hint("merge"), "word", "left").select(
        "word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near"))
