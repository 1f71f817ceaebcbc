"""Jobs that apply and evaluate saved trees on the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth import layout
from berth.functions import tree_expr
from berth.operators import history, metrics, trees
from berth.plans import common
from berth.plans.logs import Logs
from berth.session import run_folder

_FEATURE_COLUMNS = sorted(set(layout.TREE_FEATURES.values()))


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return common.clean_rows(spark, base)


def tree_predict(spark: SparkSession, base: str, artifact_id: int | None = None) -> DataFrame:
    a = artifact_id if artifact_id is not None else common.default_artifact(spark, base)
    tree = common.trees(spark, base, [a])[a]
    scored = trees.tree_predict(_clean(spark, base).select(layout.KEY, *_FEATURE_COLUMNS), tree,
                                layout.TREE_FEATURES)
    return scored.select(layout.KEY, "leaf", "count_0", "count_1", "probability", "prediction")


def _scored_test(spark: SparkSession, base: str):
    models = common.trees(spark, base)
    test = common.test_part(_clean(spark, base))
    scored = tree_expr.score_many(test, models, layout.TREE_FEATURES, keep=[layout.LABEL])
    return models, test, scored


def test_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the majority baseline (artifact_id null) and of every saved tree."""
    clean = _clean(spark, base)
    test = common.test_part(clean)
    base_pred = metrics.baseline_predict(common.train_part(clean), test, layout.LABEL)
    baseline = metrics.accuracy(base_pred, layout.LABEL).select(
        F.lit(None).cast("bigint").alias("artifact_id"), "n_test", "n_correct", "accuracy")
    models, _, scored = _scored_test(spark, base)
    per_tree = metrics.accuracy(scored, layout.LABEL, "prediction", by=["artifact_id"])
    every = trees.artifacts_frame(spark, models).select("artifact_id")
    per_tree = (every.join(per_tree, "artifact_id", "left")
                .select("artifact_id", F.coalesce("n_test", F.lit(0)).alias("n_test"),
                        F.coalesce("n_correct", F.lit(0)).alias("n_correct"), "accuracy"))
    return baseline.unionByName(per_tree)


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    _, _, scored = _scored_test(spark, base)
    return metrics.confusion_counts(scored, layout.LABEL, "prediction", by=["artifact_id"]).select(
        "artifact_id", layout.LABEL, "prediction", "n")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    models, _, scored = _scored_test(spark, base)
    found = metrics.roc_auc(scored, layout.LABEL, "probability", by=["artifact_id"])
    return trees.artifacts_frame(spark, models).select("artifact_id").join(found, "artifact_id", "left").select(
        "artifact_id", F.coalesce("n_pos", F.lit(0)).alias("n_pos"), F.coalesce("n_neg", F.lit(0)).alias("n_neg"), "auc")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return trees.feature_importance(common.read(spark, base, "tree_nodes"), list(layout.TREE_FEATURES))


def tree_rules(spark: SparkSession, base: str) -> DataFrame:
    models = common.trees(spark, base)
    rows = _clean(spark, base).select(*_FEATURE_COLUMNS)
    return trees.tree_rules(spark, models, rows, layout.TREE_FEATURES)


def save_tree(spark: SparkSession, base: str, artifact_id: int, path: str) -> str:
    """Store one saved tree's node rows as a model folder (Parquet)."""
    nodes = common.read(spark, base, "tree_nodes").where(F.col("artifact_id") == artifact_id)
    nodes.dropDuplicates(["artifact_id", "node_id"]).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_tree(spark: SparkSession, path: str) -> tuple[int, tree_expr.Tree]:
    loaded = tree_expr.load_trees(spark.read.parquet(path))
    if len(loaded) != 1:
        raise ValueError(f"{path} holds {len(loaded)} trees, expected one")
    return next(iter(loaded.items()))


def saved_model_round_trip(spark: SparkSession, base: str, artifact_id: int | None = None) -> DataFrame:
    """Save a tree to a path, load it back in a separate job, score the clean rows."""
    a = artifact_id if artifact_id is not None else common.default_artifact(spark, base)
    path = save_tree(spark, base, a, f"{run_folder(spark, 'model')}/tree")
    _, tree = load_tree(spark, path)
    scored = trees.tree_predict(_clean(spark, base).select(layout.KEY, *_FEATURE_COLUMNS), tree,
                                layout.TREE_FEATURES)
    return scored.select(layout.KEY, "probability", "prediction")


def evaluate_runs(spark: SparkSession, base: str) -> DataFrame:
    """Score each saved tree on the test rows, append one run per tree to the run log, and read the runs back."""
    models, _, scored = _scored_test(spark, base)
    acc = {int(r["artifact_id"]): r["accuracy"]
           for r in metrics.accuracy(scored, layout.LABEL, "prediction", by=["artifact_id"]).collect()}
    records = []
    for a, tree in sorted(models.items()):
        records += [(a, "param", "maxDepth", str(tree_expr.depth(tree))),
                    (a, "metric", "accuracy", metrics.accuracy_text(acc.get(a))),
                    (a, "artifact", "model", f"artifact:{a}")]
    schema = T.StructType([T.StructField("artifact_id", T.LongType()), T.StructField("kind", T.StringType()),
                           T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
    new_rows = spark.createDataFrame(records, schema)
    logs = Logs(spark, base, run_folder(spark, "evaluation"))
    first = history.next_seq(logs.run_log())
    history.append_runs(logs.run_log(), new_rows, logs.run_log_path, experiment="/Shared/survival/evaluation",
                        run_name="evaluate_tree", run_key="artifact_id")
    added = logs.run_log().where(F.col("seq") >= first)
    tree = F.regexp_extract("value", r"^artifact:(-?\d+)$", 1).cast("bigint").alias("artifact_id")
    return (added.where(F.col("kind") == "artifact").select("run_id", tree).join(added, "run_id")
            .select("artifact_id", "kind", "key", "value"))


def top_k_by_probability(spark: SparkSession, base: str, artifact_id: int | None = None, k: int = 5) -> DataFrame:
    """The k distinct feed requests with the highest probability (ties: smaller id)."""
    a = artifact_id if artifact_id is not None else common.default_artifact(spark, base)
    tree = common.trees(spark, base, [a])[a]
    feed = common.read(spark, base, "boarding_feed", ["request_id"] + _FEATURE_COLUMNS)
    feed = common.scorable(feed).dropDuplicates(["request_id"])
    scored = trees.tree_predict(feed, tree, layout.TREE_FEATURES)
    top = scored.orderBy(F.col("probability").desc_nulls_last(), F.col("request_id").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("probability").desc_nulls_last(),
                                                         F.col("request_id").asc())).alias("rank"),
                      "request_id", "probability")


def feature_drift_report(spark: SparkSession, base: str, floor: float = 0.0001) -> DataFrame:
    """Population stability of each category mix: training rows against feed requests."""
    feats = ["Pclass", "Sex", "Embarked"]
    train = common.train_part(_clean(spark, base)).select(*feats)
    feed = common.read(spark, base, "boarding_feed", ["request_id"] + feats).dropDuplicates(["request_id"])

    def shares(df: DataFrame, side: str) -> DataFrame:
        entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in feats]
        counts = (df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
                  .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
        total = F.sum("n").over(Window.partitionBy("feature"))
        return counts.select("feature", "value", (F.col("n") / total).alias(side))

    both = shares(train, "train_share").join(shares(feed, "feed_share"), ["feature", "value"], "full")
    both = both.select("feature", "value", F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
                       F.coalesce("feed_share", F.lit(0.0)).alias("feed_share"))
    t = F.greatest(F.col("train_share"), F.lit(floor))
    f = F.greatest(F.col("feed_share"), F.lit(floor))
    psi = F.sum((f - t) * F.log(f / t)).over(Window.partitionBy("feature"))
    return both.withColumn("psi", psi)
