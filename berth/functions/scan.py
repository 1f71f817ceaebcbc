"""Running aggregates within a key, safe against hot keys.

A window ``PARTITION BY key ORDER BY seq`` sends every row of a key to one
task; when one model name or run holds a third of a log, that task holds a
third of the data.  Here the order column is first cut into global blocks of
roughly equal size (approximate quantiles, one pass), so a hot key is spread
over many ``(key, block)`` window partitions.  Each block's total is then
carried forward over the much smaller per-block summary and joined back.

Supported aggregates are associative: sum, max and min.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berth.session import cut_lineage

BLOCK_ROWS = 2_000_000

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, local: Column, offset: Column) -> Column:
    if how == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
    if how == "max":
        return F.greatest(local, offset)
    return F.least(local, offset)


def order_blocks(df: DataFrame, order: str, block_rows: int = BLOCK_ROWS, out: str = "_block") -> DataFrame:
    """Add a block number that never decreases along ``order`` (numeric)."""
    n = df.count()
    blocks = max(1, -(-n // block_rows))
    if blocks == 1:
        return df.withColumn(out, F.lit(0.0))
    probs = [i / blocks for i in range(1, blocks)]
    cuts = sorted({c for c in df.stat.approxQuantile(order, probs, 0.1 / blocks) if math.isfinite(c)})
    splits = [float("-inf")] + [float(c) for c in cuts] + [float("inf")]
    tmp = f"{out}_v"
    staged = df.withColumn(tmp, F.col(order).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return bucketed.drop(tmp)


def running_many(df: DataFrame, keys: Sequence[str], order: str, specs: Sequence[dict],
                 block_rows: int = BLOCK_ROWS, materialize: bool = True) -> DataFrame:
    """Several running aggregates within ``keys`` along ``order`` over shared blocks.

    Each spec is ``dict(value=..., how='sum'|'max'|'min', out=..., inclusive=True,
    reverse=False)``: ``inclusive`` counts the current row, ``reverse`` runs
    from the largest ``order`` down (a suffix aggregate).  ``order`` must be
    unique within a key.  One block assignment, one block-total aggregation
    and one join back serve every spec.  With ``materialize`` the input is
    checkpointed first, so sizing the blocks and computing the windows read
    the same written rows instead of evaluating the input plan twice.
    """
    keys = list(keys)
    staged = df
    for i, spec in enumerate(specs):
        value = spec["value"]
        staged = staged.withColumn(f"_v{i}", F.col(value) if isinstance(value, str) else value)
    if materialize:
        staged = cut_lineage(staged)
    staged = order_blocks(staged, order, block_rows)
    totals_aggs, local_cols = [], []
    for i, spec in enumerate(specs):
        agg = _AGG[spec.get("how", "sum")]
        ordering = F.col(order).desc() if spec.get("reverse") else F.col(order).asc()
        frame_end = Window.currentRow if spec.get("inclusive", True) else -1
        local_w = (Window.partitionBy(*keys, "_block").orderBy(ordering)
                   .rowsBetween(Window.unboundedPreceding, frame_end))
        local_cols.append(agg(f"_v{i}").over(local_w).alias(f"_l{i}"))
        totals_aggs.append(agg(f"_v{i}").alias(f"_t{i}"))
    with_local = staged.select("*", *local_cols)
    totals = staged.groupBy(*keys, "_block").agg(*totals_aggs)
    offsets = []
    for i, spec in enumerate(specs):
        agg = _AGG[spec.get("how", "sum")]
        block_order = F.col("_block").desc() if spec.get("reverse") else F.col("_block").asc()
        prev_w = Window.partitionBy(*keys).orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
        offsets.append(agg(f"_t{i}").over(prev_w).alias(f"_o{i}"))
    offsets_df = totals.select(*keys, "_block", *offsets)
    joined = with_local.join(offsets_df, [*keys, "_block"], "left")
    outs = []
    for i, spec in enumerate(specs):
        how = spec.get("how", "sum")
        result = _combine(how, F.col(f"_l{i}"), F.col(f"_o{i}"))
        if how == "sum":
            result = result.cast("bigint")
        outs.append(result.alias(spec["out"]))
    drop = [c for c in joined.columns if c.startswith(("_v", "_l", "_o")) and c[2:].isdigit()] + ["_block"]
    return joined.select(*[c for c in joined.columns if c not in drop], *outs)


def numbered(rows: DataFrame, order: Sequence[str], start: int, out: str) -> DataFrame:
    """Append gapless numbers from ``start`` in the given order.

    Rows are range-partitioned and numbered within their partition; only the
    partitions' row counts reach the driver.
    """
    parted = cut_lineage(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    counts = {r["_part"]: r["count"] for r in parted.groupBy("_part").count().collect()}
    before, offsets = start, []
    for part in range(max(counts, default=0) + 1):
        offsets.append(before)
        before += counts.get(part, 0)
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parted.withColumn(out, (F.get(F.lit(offsets), "_part") + place - 1).cast("bigint")).drop("_part")


def running(df: DataFrame, keys: Sequence[str], order: str, value: str | Column, how: str = "sum",
            out: str = "running", inclusive: bool = True, reverse: bool = False,
            block_rows: int = BLOCK_ROWS, materialize: bool = True) -> DataFrame:
    """Append the running ``how`` of ``value`` within ``keys`` along ``order``.

    ``inclusive`` counts the current row; ``reverse`` runs from the largest
    ``order`` down (a suffix aggregate).  ``order`` must be unique within a key.
    """
    spec = {"value": value, "how": how, "out": out, "inclusive": inclusive, "reverse": reverse}
    return running_many(df, keys, order, [spec], block_rows, materialize)
