"""Small column expressions: completeness, keyed buckets, safe parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_present(df: DataFrame, name: str) -> Column:
    """True when the value is non-null and, for floating columns, not NaN."""
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """True when every named column holds a value (no null, no NaN)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & is_present(df, name)
    return cond


def is_missing(df: DataFrame, name: str) -> Column:
    return ~is_present(df, name)


def keyed_bucket(key: str | Column, seed: int = 10, buckets: int = 100) -> Column:
    """Reproducible bucket of a key: md5('<seed>:<key>'), first 8 hex digits, mod buckets.

    It depends only on the key and the seed, never on partitioning or row
    order, so every engine and every re-run puts a row in the same bucket.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


# A decimal number, infinity or NaN, with or without blanks around it; casts alone also take Java's 12D and 0x1p3.
NUMBER = r"(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|[+-]?inf(inity)?|nan)\s*$"


def parse_double(col: str | Column) -> Column:
    """Text to double; 'NaN' gives NaN, empty or unparsable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER), c.try_cast("double"))
