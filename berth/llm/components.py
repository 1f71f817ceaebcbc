"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.shared import Steps


def _shape(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, steps: Steps, label: str = "links") -> DataFrame:
    """One row (node, root) per linked node, ``root`` being the smallest node it can reach.

    ``links`` has two long columns a and b.  Every round points the larger
    neighbours of each node, then the smaller ones, at the smallest neighbour;
    the links end up as stars after a number of rounds that is logarithmic in
    the longest path.  Each round is a written table; no link reaches the driver.
    """
    current = steps.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), f"{label}-0")
    shape, turn = _shape(current), 0
    while shape[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).unionByName(
            joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        turn += 1
        following = steps.keep(small, f"{label}-{turn}")
        steps.discard(f"{label}-{turn - 1}")
        current, before, shape = following, shape, _shape(following)
        if shape == before:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
