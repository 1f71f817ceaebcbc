"""Shards of nearly equal size by sampled splitters, with DataFrame expressions only.

Documents are ordered by the hash of their text and then of their id, so equal
texts lie next to each other.  Splitters are quantiles of a sample of these keys
in which a document is drawn as often as its size asks for.  They cut the order
into many more ranges than shards.  Every range is then weighed exactly, ranges
that came out too large are cut again, and each shard takes a run of
neighbouring ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berth.llm.shared import Steps

RANGES_PER_SHARD = 64
DRAWS_PER_RANGE = 64
MOST_CUTS = 5


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one, for its end mark; null counts as the empty text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def _range_number(key: Column, splitters: list[str]) -> Column:
    """How many splitters are not behind ``key``: looked up among every width-th one, then among those between."""
    if not splitters:
        return F.lit(0)
    width = round(len(splitters) ** 0.5)
    groups = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    passed = lambda cuts: F.size(F.filter(cuts, lambda cut: cut <= key))
    group = passed(F.lit([g[0] for g in groups]))
    return F.when(group == 0, 0).otherwise((group - 1) * width + passed(F.get(F.lit(groups), group - 1)))


def _splitters(records: DataFrame, step: float) -> list[str]:
    """Keys that cut ``records`` (key, size) about every ``step`` of size.

    A splitter is moved to the first document with the same text, unless the
    splitter before it has that text too: then one text fills whole ranges, and
    its copies are shared out by their ids.
    """
    draws = F.col("size") * DRAWS_PER_RANGE / F.lit(step)
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    sample = records.where(chance < draws).select("key", F.greatest(draws, F.lit(1.0)).alias("draws"))
    drawn = F.sum("draws").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
    number = F.floor(F.coalesce(drawn, F.lit(0.0)) / DRAWS_PER_RANGE)
    cuts = [r["key"] for r in sample.select("key", number.alias("number")).where("number > 0")
            .groupBy("number").agg(F.min("key").alias("key")).orderBy("number").collect()]
    moved, before = [], ""
    for cut in cuts:
        moved.append(cut if cut[:16] == before else cut[:16] + "0" * 16)
        before = cut[:16]
    return sorted(set(moved))


def range_shards(docs: DataFrame, shards: int, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """``docs`` (columns doc_id and text, others are kept) with columns ``shard``, from 0, and ``slot``, gapless from 0 in it.

    Shards hold nearly the same number of bytes, each text counting one more
    than it has.  Equal texts go to one shard, unless their copies fill more
    than a range (a shard has ``ranges_per_shard``) or one that is cut again.
    A document is never cut, so one of more than a shard's size makes its shard
    larger.

    A null text counts as an empty one.  Repeated rows and null ids are placed
    like others.  An empty table gives no rows; with fewer documents than
    shards, some shards stay empty.  Columns of the names shard and slot are
    replaced.
    """
    steps = Steps(docs.sparkSession, "range-shards")
    key = F.concat(_hex(F.xxhash64(F.coalesce("text", F.lit("")))), _hex(F.xxhash64("doc_id", F.lit("document"))))
    records = steps.keep(docs.select(key.alias("key"), text_size().alias("size")), "records")
    total = records.agg(F.sum("size")).first()[0] or 0
    step = max(total / (shards * ranges_per_shard), 1.0)
    splitters = _splitters(records, step)
    for _ in range(MOST_CUTS):
        weighed = records.groupBy(_range_number(F.col("key"), splitters).alias("range")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("least"), F.max("key").alias("most"))
        ranges = {r["range"]: r for r in weighed.collect()}
        large = [number for number, r in ranges.items() if r["size"] > 2 * step and r["least"] < r["most"]]
        if not large:
            break
        inside = records.where(_range_number(F.col("key"), splitters).isin(large))
        further = sorted({*splitters, *_splitters(inside, step / 2)})
        if further == splitters:
            break
        splitters = further
    places, before, rows = {}, 0, [0] * shards
    for number in sorted(ranges):
        size, count = ranges[number]["size"], ranges[number]["rows"]
        shard = min(shards - 1, int((before + size / 2) * shards / total))
        places[number] = (shard, rows[shard])
        before, rows[shard] = before + size, rows[shard] + count
    numbers = range(len(splitters) + 1)
    shard_of, first_slot = ([places.get(n, (0, 0))[side] for n in numbers] for side in (0, 1))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    place = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    placed = docs.select(*kept, key.alias(place)).withColumn(
        place, F.struct(_range_number(F.col(place), splitters).alias("range"), F.col(place).alias("key")))
    number = F.col(place)["range"]
    within = F.row_number().over(Window.partitionBy(number).orderBy(F.col(place)["key"]))
    return placed.select(*kept, F.get(F.lit(shard_of), number).alias("shard"),
                         (F.get(F.lit(first_slot), number) + within - 1).cast("long").alias("slot"))
