"""Benchmark items inside documents: MinHash containment search, then exact shingle containment.

The MinHash sketch of an item is its smallest shingle hashes.  How many of them
are kept depends on the item's size class: enough that a document holding the
asked share of any item of that class must hold at least ``hits`` of them.  Long
documents are never sketched, so their length does not blur the search.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.llm.shared import WORD_WIDTH, Steps

CONTAINMENT = 0.8
HITS = 2


def _words(texts: DataFrame, key: str) -> DataFrame:
    """(key, w) with the words of column ``text``; a word is a run without white space."""
    return texts.select(key, F.split(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")), " ").alias("w"))


def _with_shingles(texts: DataFrame, key: str, width: int, shorter: list[int]) -> DataFrame:
    """(key, shingle) for every run of ``width`` words of column ``text``, and of as many words as ``shorter`` lists."""
    slots, lengths = [f"w{i}" for i in range(width)], [width, *shorter]
    runs = F.arrays_zip(*(F.slice("w", i + 1, F.size("w")).alias(s) for i, s in enumerate(slots)))
    hashes = [F.when(F.col(slots[n - 1]).isNotNull(), F.xxhash64(*slots[:n])) for n in lengths]
    return (_words(texts, key).where(F.size("w") >= min(lengths)).select(key, F.inline(runs).alias(*slots))
            .where(F.col(slots[min(lengths) - 1]).isNotNull())
            .select(key, (F.explode(F.array(*hashes)) if shorter else hashes[0]).alias("shingle")).where("shingle is not null"))


def _short_items(items: DataFrame, width: int) -> DataFrame:
    """(item_id, shingle, length) of the items with fewer than ``width`` words: all their words are one shingle."""
    words = _words(items, "item_id").where((F.size("w") < width) & (F.get("w", F.lit(0)) != ""))
    return words.select("item_id", F.xxhash64(*(F.get("w", F.lit(i)) for i in range(width))).alias("shingle"),
                        F.size("w").alias("length"))


def _copy() -> Column:
    """One key for all documents with the same text, so that copies are searched once."""
    return F.xxhash64("text").alias("copy")


def leaked_texts(docs: DataFrame, items: DataFrame, steps: Steps, containment: float = CONTAINMENT, hits: int = HITS,
                 width: int = WORD_WIDTH) -> DataFrame:
    """(copy, item_id, n_item_shingles, n_shared) for every distinct text that holds an item."""
    items = items.where("item_id is not null")
    short = steps.keep(_short_items(items, width), "short-items")
    shorter = sorted(row["length"] for row in short.select("length").distinct().collect())
    parts = steps.keep(_with_shingles(items, "item_id", width, []).unionByName(short.drop("length")).distinct(), "item-shingles")
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("n"))
    ranked = (parts.join(sizes, "item_id").groupBy("item_id", "n")
              .agg(F.sort_array(F.collect_set("shingle")).alias("all")))
    size_class = F.pow(2, F.ceil(F.log2("n")))
    sketch_size = F.least(F.col("n"), F.floor(size_class * (1 - containment) + 1e-9) + hits).cast("int")
    sketches = steps.keep(ranked.select("item_id", "n", F.explode(F.slice("all", F.lit(1), sketch_size)).alias("shingle")),
                          "sketches")
    texts = docs.where("text is not null").select(_copy(), "text")
    enough = F.least(F.lit(hits), F.col("n"))
    candidates = steps.keep(
        _with_shingles(texts, "copy", width, shorter).join(sketches, "shingle").distinct()
        .groupBy("copy", "item_id", "n").agg(F.count("*").alias("found")).where(F.col("found") >= enough)
        .select("copy", "item_id", "n"), "candidates")
    suspects = texts.join(candidates.select("copy").distinct(), "copy", "left_semi")
    shared = (_with_shingles(suspects, "copy", width, shorter).join(parts, "shingle").distinct()
              .join(candidates, ["copy", "item_id"]).groupBy("copy", "item_id", F.col("n").alias("n_item_shingles"))
              .agg(F.count("*").alias("n_shared")))
    return steps.keep(shared.where(F.col("n_shared") >= F.col("n_item_shingles") * containment - 1e-9), "leaks")


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row (doc_id, item_id, n_item_shingles, n_shared, containment) per document row and item found in it.

    ``docs`` has columns doc_id and text, ``items`` item_id and text.  An item is
    found when the document holds at least ``containment`` of its distinct
    five-word shingles, in any letter case and with any white space.  The words of
    a shorter item are one shingle, which the document must hold in a row.

    Null and empty texts, and items without an id, are found nowhere.  Repeated item ids count as one item with the shingles of
    all their rows.  Repeated documents each get their rows.
    """
    steps = Steps(docs.sparkSession, "decontamination")
    leaks = leaked_texts(docs, items, steps, containment)
    named = docs.select("doc_id", _copy()).join(leaks, "copy")
    return steps.finish(named.select("doc_id", "item_id", "n_item_shingles", "n_shared",
                                     (F.col("n_shared") / F.col("n_item_shingles")).alias("containment")))


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    leaks = leaked_texts(docs, items, Steps(docs.sparkSession, "decontamination"), containment)
    gone = leaks.select(F.col("copy").alias("_leak")).distinct()
    return docs.join(gone, F.xxhash64(docs["text"]) == F.col("_leak"), "left_anti")
