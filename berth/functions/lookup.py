"""Joins that look rows up by key, safe for keys that hold many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions import scan

# Whole rows are carried along the time axis, so a block holds fewer of them than one of plain running sums.
AS_OF_BLOCK_ROWS = 200_000


def look_up(rows: DataFrame, table: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """Left join of ``rows`` with one ``table`` row per key, safe for keys that hold many rows.

    ``table[weight]`` is the number of ``rows`` with that key and ``total``
    their sum.  At most 1,000 keys can hold a thousandth of all rows each, so
    those are broadcast and their rows stay where they are; the rest is shuffled.
    """
    heavy = F.col(weight) * 1000 >= F.lit(max(total, 1))
    table = table.where(F.col(key).isNotNull())
    few = F.broadcast(table.where(heavy))
    hot = rows.join(few.drop(weight), key)
    rest = rows.join(few.select(key), key, "left_anti").join(table.where(~heavy).drop(weight), key, "left")
    return hot.unionByName(rest)


def as_of(rows: DataFrame, time: str, events: DataFrame, event_time: str, keys: Sequence[str], rank: str,
          values: Sequence[str]) -> DataFrame:
    """``rows`` with ``values`` of the event of largest ``rank`` among those with the same keys at or before their time.

    Both times are timestamps.  Rows and events are laid on one time axis and
    the latest event is carried forward by blocked running maxima, so no event is
    paired with all its key's rows, however busy the key.  Rows without an
    earlier event get nulls.
    """
    latest = F.struct(rank, *values)
    axis = lambda column, later: (F.unix_micros(column) * 2 + later).alias("_at")
    both = events.select(*keys, axis(event_time, 0), latest.alias("_event")).unionByName(
        rows.select(*keys, axis(time, 1), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True)
    carried = scan.running(both, keys, "_at", "_event", how="max", out="_latest", block_rows=AS_OF_BLOCK_ROWS)
    return carried.where("_row is not null").select("_row.*", *(F.col(f"_latest.{v}").alias(v) for v in values))
