"""Reproducible train/test splits and cross-validation folds.

A keyed split hashes each row's key with the seed, so the part a row falls in
depends only on the key and the seed: not on partitioning, row order or the
engine.  Exact repeats of a row share a key and land in the same part.
``randomSplit`` is kept for keyless tables; its result depends on the input
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.columns import keyed_bucket


def with_bucket(df: DataFrame, key: str, seed: int = 10, buckets: int = 100, out: str = "bucket") -> DataFrame:
    return df.withColumn(out, keyed_bucket(key, seed, buckets))


def keyed_split(df: DataFrame, key: str, seed: int = 10, train_pct: int = 80,
                part: str = "part", bucket: str = "bucket") -> DataFrame:
    """Add ``bucket`` (0-99) and ``part`` ('train' below ``train_pct``, else 'test')."""
    out = with_bucket(df, key, seed, 100, bucket)
    return out.withColumn(part, F.when(F.col(bucket) < train_pct, "train").otherwise("test"))


def train_rows(df: DataFrame, key: str, seed: int = 10, train_pct: int = 80) -> DataFrame:
    return df.where(keyed_bucket(key, seed) < train_pct)


def test_rows(df: DataFrame, key: str, seed: int = 10, train_pct: int = 80) -> DataFrame:
    return df.where(keyed_bucket(key, seed) >= train_pct)


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 10,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split into (train, test).

    With a key the split is by hash bucket (weights rounded to whole
    percent); without one it is ``randomSplit``.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    pct = int(round(100 * weights[0] / sum(weights)))
    return train_rows(df, key, seed, pct), test_rows(df, key, seed, pct)


def keyed_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 10, out: str = "fold") -> DataFrame:
    """Fold of each row: its hash bucket modulo ``folds``."""
    return df.withColumn(out, (keyed_bucket(key, seed) % F.lit(folds)).cast("int"))
