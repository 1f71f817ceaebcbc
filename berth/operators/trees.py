"""Operators over saved decision trees: scoring, importances, rules, evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.functions import tree_expr
from berth.functions.tree_expr import Tree


def tree_predict(df: DataFrame, tree: Tree, feature_map: Mapping[str, str]) -> DataFrame:
    """Append the reached leaf, its class counts, probability and prediction."""
    return tree_expr.score(df, tree, feature_map)


def feature_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature's share of a tree's total impurity decrease, zeros included.

    A split node contributes gain times its row count.  Computed as one
    aggregation over the node table; every (artifact, feature) pair appears.
    """
    dedup = nodes.dropDuplicates(["artifact_id", "node_id"])
    contrib = (
        dedup.where(F.col("split").isNotNull() & (F.col("left_child") >= 0))
        .select("artifact_id", F.col("split.feature").alias("feature"),
                (F.col("gain") * F.aggregate("class_counts", F.lit(0.0), lambda a, x: a + x)).alias("w"))
        .groupBy("artifact_id", "feature").agg(F.sum("w").alias("w"))
    )
    grid = (dedup.select("artifact_id").distinct()
            .select("artifact_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")))
    joined = grid.join(contrib, ["artifact_id", "feature"], "left")
    total = F.sum(F.coalesce("w", F.lit(0.0))).over(Window.partitionBy("artifact_id"))
    return (joined.withColumn("_total", total)
            .select("artifact_id", "feature",
                    F.when(F.col("_total") > 0, F.coalesce("w", F.lit(0.0)) / F.col("_total"))
                    .otherwise(F.lit(0.0)).alias("importance")))


def tree_rules(spark: SparkSession, trees: Mapping[int, Tree], rows: DataFrame,
               feature_map: Mapping[str, str]) -> DataFrame:
    """One row per leaf: depth, path conditions, prediction and rows reaching it."""
    leaves = [(int(a), leaf, d, rule, float(pred))
              for a, tree in trees.items() for leaf, d, rule, pred in tree_expr.leaf_rules(tree)]
    schema = T.StructType([T.StructField("artifact_id", T.LongType()), T.StructField("leaf", T.IntegerType()),
                           T.StructField("depth", T.IntegerType()), T.StructField("rule", T.StringType()),
                           T.StructField("prediction", T.DoubleType())])
    leaf_df = spark.createDataFrame(leaves, schema)
    counts = (tree_expr.score_many(rows, trees, feature_map, keep=[])
              .groupBy("artifact_id", "leaf").agg(F.count(F.lit(1)).alias("n_rows")))
    return (leaf_df.join(counts, ["artifact_id", "leaf"], "left")
            .select("artifact_id", "leaf", "depth", "rule", "prediction",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def artifacts_frame(spark: SparkSession, trees: Mapping[int, Tree]) -> DataFrame:
    """The loaded artifact ids with their depth (one small row per tree)."""
    rows = [(int(a), tree_expr.depth(t)) for a, t in sorted(trees.items())]
    schema = T.StructType([T.StructField("artifact_id", T.LongType()), T.StructField("depth", T.IntegerType())])
    return spark.createDataFrame(rows, schema)
