"""Every state that a keyed record went through, from the deliveries that changed it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_versions(states: DataFrame, key: str, source: str, columns: Sequence[str]) -> DataFrame:
    """(key, version, from_<source>, until_<source>, columns): the states of each key that differ from the one before.

    ``states`` has at most one row per key and ``source`` value, so a key has no
    more rows than there are sources; the row with a null source comes first.
    Nulls equal nulls and NaN equals NaN.
    """
    history = Window.partitionBy(key).orderBy(F.asc_nulls_first(source))
    state = F.struct(*columns)
    changed = (states.select("*", (~state.eqNullSafe(F.lag(state).over(history))).alias("_changed"))
               .where("_changed"))
    return changed.select(key, F.row_number().over(history).alias("version"), F.col(source).alias(f"from_{source}"),
                          F.lead(source).over(history).alias(f"until_{source}"), *columns)


def as_of_source(versions: DataFrame, source: str, value: str) -> DataFrame:
    """The versions in force once everything up to and including ``value`` was delivered."""
    start, end = F.col(f"from_{source}"), F.col(f"until_{source}")
    return versions.where((start.isNull() | (start <= value)) & (end.isNull() | (end > value)))
