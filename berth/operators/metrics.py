"""Evaluation: accuracy, confusion counts, area under the ROC curve, RMSE.

All metrics are aggregations keyed by model (partial per partition); a
scored row never leaves its partition before being counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions import scan


def majority_label(train: DataFrame, label: str, default: float = 0.0) -> float:
    """Most frequent label value, the smallest on a tie; ``default`` when empty.

    Only one (label, count) row per label value reaches the driver.
    """
    top = (train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(label).isNotNull())
           .orderBy(F.col("n").desc(), F.col(label).asc()).limit(1).collect())
    return float(top[0][label]) if top else float(default)


def baseline_predict(train: DataFrame, test: DataFrame, label: str, out: str = "prediction") -> DataFrame:
    """Predict the training majority label for every test row."""
    return test.withColumn(out, F.lit(majority_label(train, label)).cast("double"))


def accuracy(df: DataFrame, label: str, prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """n_test, n_correct and their ratio (null when there are no rows)."""
    correct = F.col(label).cast("double") == F.col(prediction).cast("double")
    grouped = df.groupBy(*by) if by else df.groupBy()
    return (grouped.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(correct).alias("n_correct"))
            .withColumn("accuracy", F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test"))))


def confusion_counts(df: DataFrame, label: str, prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """One row per (label, prediction) pair that occurs, with its row count."""
    return df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), positive: int = 1) -> DataFrame:
    """Area under the ROC curve per group, ties counted as one half.

    Rows are first counted per (group, score) - for trees that is one row per
    leaf - and the pairwise comparison is done on those counts with a blocked
    running sum of negatives below each score, never on pairs of rows.
    """
    keys = list(by)
    is_pos = F.col(label) == positive
    per_score = (df.where(F.col(score).isNotNull()).groupBy(*keys, score)
                 .agg(F.count_if(is_pos).alias("p"), F.count_if(~is_pos).alias("q")))
    ranked = scan.running(per_score, keys, score, "q", how="sum", out="q_below", inclusive=False)
    return (ranked.groupBy(*keys)
            .agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"),
                 F.sum(F.col("p") * (F.col("q_below") + 0.5 * F.col("q"))).alias("_w"))
            .withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                      F.col("_w") / (F.col("n_pos") * F.col("n_neg"))))
            .drop("_w"))


def rmse_against_constant(test: DataFrame, col: str, value: float | None) -> DataFrame:
    """n_test and the root mean squared error of predicting ``value`` for ``col``."""
    err = F.pow(F.col(col) - F.lit(value), 2)
    return test.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err)).alias("rmse"))


def accuracy_text(value: float | None) -> str:
    """An accuracy rounded half up to six decimals, written like 0.791234 ('NaN' if undefined)."""
    if value is None or math.isnan(value):
        return "NaN"
    return str(Decimal(repr(float(value))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
