"""Exact order statistics by distributed histogram refinement.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, which does not survive a large table.  Here the value at rank ``k`` is
found by repeated histograms instead: each round counts the rows in a narrow
value range per bin (one distributed aggregation, partial per partition),
keeps the bin holding rank ``k`` and repeats inside it.  Only bin counts and
the final value reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def rank_of(q: float, n: int) -> int:
    """Rank (1-based) of the q-quantile by the ceil(q n) rule, at least 1."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def value_at_rank(values: DataFrame, col: str, k: int) -> float | None:
    """The k-th smallest value (1-based) of ``col`` over ``values`` (nulls excluded).

    ``values`` must hold only non-null, non-NaN values of ``col``.  The lowest
    and the highest value of a range never share a bin, so every round leaves
    fewer distinct values and the search ends at the exact one.
    """
    v = F.col(col).cast("double")
    bounds = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["n"] == 0 or k > bounds["n"]:
        return None
    lo, hi, below = bounds["lo"], bounds["hi"], 0
    while lo < hi:
        inside = values.where((v >= lo) & (v <= hi))
        # Only a range too wide for a double gives NaN; such values lie above those that give 0.
        share = F.nanvl((v - F.lit(lo)) / F.lit(hi - lo) * BINS, F.lit(1.0))
        bin_col = (F.when(v == lo, 0).when(v == hi, BINS - 1)
                   .otherwise(F.least(F.floor(share), F.lit(BINS - 1))).cast("int"))
        hist = (inside.groupBy(bin_col.alias("b"))
                .agg(F.count(F.lit(1)).alias("c"), F.min(v).alias("mn"), F.max(v).alias("mx"))
                .orderBy("b").collect())
        seen = below
        for row in hist:
            if seen + row["c"] >= k:
                lo, hi, below = row["mn"], row["mx"], seen
                break
            seen += row["c"]
    return float(lo)


def exact_quantile(df: DataFrame, col: str, q: float) -> tuple[float | None, int]:
    """(value at rank ceil(q n), n) over non-null, non-NaN values of ``col``."""
    v = F.col(col).cast("double")
    values = df.select(v.alias(col)).where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))
    n = values.count()
    if n == 0:
        return None, 0
    return value_at_rank(values, col, rank_of(q, n)), n
