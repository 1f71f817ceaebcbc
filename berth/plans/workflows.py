"""Whole workflows: train and log, tune-register-promote, and CSV to predictions.

The run log, the registry log and the saved-tree table are append-only.  A
workflow reads the stored logs and appends its own records to log folders of
its run; ``Logs`` presents each log as the stored rows plus those appends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth import layout
from berth.functions import scan, tree_expr
from berth.operators import history, metrics, mllib_trees, registry, splits
from berth.plans import common, evaluation, ingest, modeling, serving, tracking
from berth.plans.logs import REGISTRY_SCHEMA, Logs
from berth.session import cut_lineage, run_folder
from berth.sources import delivered_csv, tables
from berth.streaming import streams

EXPERIMENT = "/Shared/survival/workflow"
MODEL_NAME = "survival-classifier"


def _logs(spark: SparkSession, base: str, label: str) -> Logs:
    return Logs(spark, base, run_folder(spark, label))


def save_tree(logs: Logs, nodes: list[dict]) -> int:
    """Append a fitted tree to the saved-tree table under a new artifact id."""
    top = logs.tree_nodes().agg(F.max("artifact_id")).first()[0]
    artifact = int(top or 0) + 1
    mllib_trees.node_table(logs.spark, {artifact: nodes}).write.mode("append").parquet(logs.trees_path)
    return artifact


def log_run(logs: Logs, run_name: str, params: dict[str, str], accuracy: float | None,
            artifact: int | None) -> tuple[str, DataFrame]:
    """Append one run (params, accuracy metric, model artifact) to the run log."""
    records = [("0", "param", k, v) for k, v in params.items()]
    records.append(("0", "metric", "accuracy", metrics.accuracy_text(accuracy)))
    if artifact is not None:
        records.append(("0", "artifact", "model", f"artifact:{artifact}"))
    schema = T.StructType([T.StructField("run", T.StringType()), T.StructField("kind", T.StringType()),
                           T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
    rows = history.append_runs(logs.run_log(), logs.spark.createDataFrame(records, schema), logs.run_log_path,
                               experiment=EXPERIMENT, run_name=run_name, run_key="run")
    run_id = rows.select("run_id").first()["run_id"]
    return run_id, rows


def register_and_promote(logs: Logs, name: str, run_id: str, stage: str = "Production") -> int:
    """Register the run's model as the next version of ``name`` and move it to ``stage``."""
    events = logs.registry()
    seq = int(events.agg(F.max("seq")).first()[0] or 0) + 1
    # Registrations of a name are its versions in seq order, and this one comes last.
    version = events.where((F.col("name") == name) & (F.col("action") == "register")) \
        .select("seq").distinct().count() + 1
    logs.spark.createDataFrame([(seq, name, "register", None, None, run_id),
                                (seq + 1, name, "transition", version, stage, None)], REGISTRY_SCHEMA) \
        .write.mode("append").parquet(logs.registry_path)
    return version


def _clean_model_rows(clean_raw: DataFrame) -> DataFrame:
    return modeling.model_rows(clean_raw)


def train_and_log_models(spark: SparkSession, base: str) -> DataFrame:
    """Baseline and depth-2 tree on clean training rows, scored on test rows, logged as runs."""
    logs = _logs(spark, base, "train_log")
    clean = _clean_model_rows(common.clean_rows(spark, base))
    train, test = common.train_part(clean), common.test_part(clean)
    base_acc = metrics.accuracy(metrics.baseline_predict(train, test, layout.LABEL), layout.LABEL).first()["accuracy"]
    log_run(logs, "baseline_model", {"maxDepth": "0"}, base_acc, None)
    model, _, tree_acc = modeling.refit_and_test(spark, clean, 2, 32)
    path = f"{logs.root}/shallow_tree"
    nodes = mllib_trees.node_rows(spark, model, modeling.NUMERIC + modeling.CATEGORICAL, path)
    artifact = save_tree(logs, nodes)
    log_run(logs, "shallow_tree", {"maxDepth": "2", "maxBins": "32", "path": path}, tree_acc, artifact)
    return spark.read.parquet(logs.run_log_path).select("run_name", "kind", "key", "value")


def _grid(spark: SparkSession, clean: DataFrame, work: str) -> DataFrame:
    train = splits.keyed_folds(common.train_part(clean), layout.KEY, modeling.FOLDS)
    per_fold = mllib_trees.grid_scores(train, "fold", layout.LABEL, modeling.NUMERIC, modeling.CATEGORICAL,
                                       modeling.DEPTHS, modeling.BINS, work, modeling.FOLDS)
    return mllib_trees.mean_scores(per_fold).cache()


def grid_scores_to_run_log(spark: SparkSession, base: str) -> DataFrame:
    """Append each grid point's depth, bins and mean cross-validated accuracy as a run."""
    logs = _logs(spark, base, "grid_log")
    clean = _clean_model_rows(common.clean_rows(spark, base))
    grid = _grid(spark, clean, f"{logs.root}/grid")
    records = grid.select(F.concat_ws("/", "maxDepth", "maxBins").alias("run"),
                          F.inline(F.array(
                              F.struct(F.lit("param").alias("kind"), F.lit("maxDepth").alias("key"),
                                       F.col("maxDepth").cast("string").alias("value")),
                              F.struct(F.lit("param").alias("kind"), F.lit("maxBins").alias("key"),
                                       F.col("maxBins").cast("string").alias("value")),
                              F.struct(F.lit("metric").alias("kind"), F.lit("accuracy").alias("key"),
                                       F.format_number(F.col("mean_accuracy"), 6).alias("value")))))
    history.append_runs(logs.run_log(), records, logs.run_log_path, experiment=EXPERIMENT,
                        run_name="grid_point", run_key="run")
    grid.unpersist()
    return spark.read.parquet(logs.run_log_path).select("run_id", "run_name", "kind", "key", "value")


def tune_and_publish(spark: SparkSession, logs: Logs, clean: DataFrame, name: str = MODEL_NAME):
    """Grid search, refit the best tree, log it, register it and promote it to Production."""
    grid = _grid(spark, clean, f"{logs.root}/grid")
    depth, bins, mean = mllib_trees.best_point(grid)
    grid.unpersist()
    model, _, acc = modeling.refit_and_test(spark, clean, depth, bins)
    path = f"{logs.root}/final_tree"
    nodes = mllib_trees.node_rows(spark, model, modeling.NUMERIC + modeling.CATEGORICAL, path)
    artifact = save_tree(logs, nodes)
    run_id, _ = log_run(logs, "final_model", {"maxDepth": str(depth), "maxBins": str(bins), "path": path},
                        acc, artifact)
    version = register_and_promote(logs, name, run_id)
    return depth, bins, mean, acc, run_id, version, artifact


def tune_register_promote(spark: SparkSession, base: str) -> DataFrame:
    logs = _logs(spark, base, "tune")
    clean = _clean_model_rows(common.clean_rows(spark, base))
    depth, bins, mean, acc, run_id, version, artifact = tune_and_publish(spark, logs, clean)
    life = registry.lifecycle(registry.annotate(logs.registry().where(F.col("name") == MODEL_NAME)))
    return (life.where(F.col("version") == version)
            .select("name", "version", "stage", F.col("source").alias("run_id"),
                    F.lit(depth).alias("maxDepth"), F.lit(bins).alias("maxBins"),
                    F.lit(mean).alias("mean_accuracy"), F.lit(acc).alias("test_accuracy"),
                    F.lit(artifact).cast("bigint").alias("artifact_id")))


def promote_staged_models(spark: SparkSession, base: str) -> DataFrame:
    """Compare every model's newest Staging version with its Production version on the test rows, and promote the better.

    A Production transition is appended to the registry log for each promoted
    version; the replaced one stays in Production, where the larger number serves.
    """
    logs = _logs(spark, base, "promotion")
    events = registry.with_named_stages(logs.registry())
    life = registry.lifecycle(registry.annotate(events))
    newest = lambda stage: F.max(F.when(F.col("stage") == stage, F.col("version")))
    pairs = (registry.latest_versions(life).groupBy("name").agg(newest("Staging").alias("staging_version"),
                                                                newest("Production").alias("production_version"))
             .where("staging_version is not null"))
    accuracy = evaluation.test_accuracy(spark, base).where("artifact_id is not null").select("artifact_id", "accuracy")
    tested = (registry.live_versions(life).join(tracking.saved_artifacts(logs.run_log()), "source").join(accuracy, "artifact_id")
              .select("name", "version", "accuracy"))
    for side in ("staging", "production"):
        pairs = pairs.join(tested.toDF("name", f"{side}_version", f"{side}_accuracy"), ["name", f"{side}_version"], "left")
    better = F.col("production_accuracy").isNull() | (F.col("production_accuracy") < F.col("staging_accuracy"))
    newer = F.col("production_version").isNull() | (F.col("production_version") < F.col("staging_version"))
    result = cut_lineage(pairs.select("name", "staging_version", "staging_accuracy", "production_version", "production_accuracy",
                                      (F.col("staging_accuracy").isNotNull() & better & newer).alias("promoted")))
    start = int(events.agg(F.max("seq")).first()[0] or 0) + 1
    moves = scan.numbered(result.where("promoted").select("name", F.col("staging_version").alias("version")), ["name"], start, "seq")
    (moves.select("seq", "name", F.lit("transition").alias("action"), "version", F.lit("Production").alias("stage"),
                  F.lit(None).cast("string").alias("source")).write.mode("append").parquet(logs.registry_path))
    return result


def retrain_on_outcomes(spark: SparkSession, base: str, name: str = MODEL_NAME, since: dt.datetime | None = None) -> DataFrame:
    """Fit a new tree on the requests whose outcome is known, and compare it with the served one on the newest.

    Outcomes observed from ``since`` on (default: the last UTC month that has
    any) are kept for the test.  The new tree is logged as a run, registered as
    the next version of ``name`` and moved to Staging.
    """
    logs = _logs(spark, base, "retraining")
    outcomes = (common.read(spark, base, "boarding_outcomes", ["request_id", "observed_at", layout.LABEL])
                .where(F.col(layout.LABEL).isNotNull()).dropDuplicates(["request_id"]))
    requests = common.scorable(common.read(spark, base, "boarding_feed", ["request_id", *layout.SCORABLE])).dropDuplicates(["request_id"])
    rows = cut_lineage(requests.join(outcomes, "request_id").withColumn("observed", F.unix_micros("observed_at")))
    latest = rows.agg(F.max("observed")).first()[0] or 0
    since = since or dt.datetime.fromtimestamp(latest // 1_000_000, dt.timezone.utc).replace(day=1, hour=0, minute=0, second=0)
    old = F.col("observed") < int(since.timestamp() * 1_000_000)
    train = rows.where(old)
    if train.isEmpty():
        raise ValueError("no outcomes to train on")
    features = [F.col(source).alias(feature) for feature, source in layout.TREE_FEATURES.items()]
    model = modeling.fit_tree(train.select(layout.LABEL, *features), 5, 32)
    path = f"{logs.root}/tree"
    nodes = mllib_trees.node_rows(spark, model, modeling.NUMERIC + modeling.CATEGORICAL, path)

    try:
        _, artifact = serving.production_artifact(registry.with_named_stages(logs.registry()), logs.run_log(), name)
        served = common.trees(spark, base, [artifact]).get(artifact)
    except LookupError:
        served = None
    leaf = lambda tree: tree_expr.compile_tree(tree, layout.TREE_FEATURES)
    share = F.coalesce(leaf(mllib_trees.as_tree(nodes))["probability"], F.lit(0.0)).alias("probability")
    scored = rows.select("request_id", F.when(old, "train").otherwise("test").alias("part"), layout.LABEL, share,
                         (leaf(served)["prediction"] if served else F.lit(None).cast("double")).alias("served_prediction"))
    compared = cut_lineage(scored.select("request_id", "part", layout.LABEL, "served_prediction", "probability",
                                         (F.col("probability") > 0.5).cast("double").alias("prediction")))
    accuracy = metrics.accuracy(compared.where("part = 'test'"), layout.LABEL).first()["accuracy"]
    run_id, _ = log_run(logs, "retrained_model", {"maxDepth": "5", "maxBins": "32", "path": path}, accuracy, save_tree(logs, nodes))
    register_and_promote(logs, name, run_id, "Staging")
    return compared


def save_and_serve_fitted_model(spark: SparkSession, base: str, name: str = "survival-pipeline") -> DataFrame:
    """Save a whole fitted pipeline, register it in Production, load it back from there, and score every clean
    passenger with it twice: in batch and as a stream.  One row per passenger row and mode."""
    logs = _logs(spark, base, "served")
    db, _ = common.work_database(spark, "served")
    tables.table_write(_clean_model_rows(common.clean_rows(spark, base)), "features", db)
    clean = tables.table_scan(spark, "features", db)
    if common.train_part(clean).isEmpty():
        raise ValueError("no training rows")
    model, _, accuracy = modeling.refit_and_test(spark, clean, 5, 32)
    path = f"{logs.root}/model"
    model.write().save(path)
    run_id, _ = log_run(logs, "served_pipeline", {"maxDepth": "5", "maxBins": "32", "path": path}, accuracy, None)
    register_and_promote(logs, name, run_id)
    _, served = serving.production_pipeline(logs.registry(), logs.run_log(), name)
    share = vector_to_array("probability")[1].alias("probability")

    def scored(rows: DataFrame, mode: str) -> DataFrame:
        return served.transform(rows).select(layout.KEY, layout.LABEL, F.lit(mode).alias("mode"), share,
                                             (share > 0.5).cast("double").alias("prediction"))

    tables.table_write(scored(clean, "batch"), "predictions", db)
    stream = streams.read_table_stream(spark, tables.qualified(db, "features"))
    streams.to_table(scored(stream, "stream"), tables.qualified(db, "streamed_predictions"), f"{logs.root}/checkpoint")
    return tables.table_scan(spark, "predictions", db).unionByName(tables.table_scan(spark, "streamed_predictions", db))


def end_to_end_csv_to_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Delivered CSV files -> raw table -> clean -> split -> tune -> register and
    promote -> batch and stream predictions with the production version."""
    logs = _logs(spark, base, "end_to_end")
    db, location = common.work_database(spark, "end_to_end")
    good = delivered_csv.good_records(common.read(spark, base, "manifest_lines"))
    tables.table_write(common.passengers(spark, base), "passengers_raw", db)
    raw = ingest.upsert_into(spark, db, "passengers_raw", good)
    clean_raw = common.clean_raw(raw.select(layout.KEY, *layout.REQUIRED))
    tables.table_write(clean_raw, "passengers_clean", db)
    clean_raw = tables.table_scan(spark, "passengers_clean", db)
    tune_and_publish(spark, logs, _clean_model_rows(clean_raw))
    version, artifact = serving.production_artifact(logs.registry(), logs.run_log(), MODEL_NAME)
    tree = tree_expr.load_trees(logs.tree_nodes(), [artifact])[artifact]
    batch = tree_expr.score(clean_raw, tree, layout.TREE_FEATURES)
    stream = tree_expr.score(streams.read_table_stream(spark, tables.qualified(db, "passengers_clean")), tree,
                             layout.TREE_FEATURES)
    streams.to_files(stream.select(layout.KEY, F.col("prediction").alias("stream_prediction")),
                     f"{location}/stream_predictions", f"{location}/checkpoint")
    streamed = spark.read.parquet(f"{location}/stream_predictions")
    return (batch.select(layout.KEY, F.lit(version).alias("version"), F.lit(artifact).cast("bigint").alias("artifact_id"),
                         "probability", "prediction")
            .join(streamed, layout.KEY, "left"))


def serve_saved_pipeline(spark: SparkSession, base: str, name: str = "survival-pipeline") -> DataFrame:
    """Save, register and promote a fitted pipeline; load the one in production and score passengers in batch
    and as a stream with it.  One row per clean passenger, with both predictions."""
    logs = _logs(spark, base, "pipeline")
    db, location = common.work_database(spark, "pipeline")
    clean = _clean_model_rows(common.clean_rows(spark, base)).dropDuplicates([layout.KEY])
    tables.table_write(clean, "features", db)
    clean = tables.table_scan(spark, "features", db)
    model, _, accuracy = modeling.refit_and_test(spark, clean, 3, 32)
    path = f"{logs.root}/model"
    model.write().save(path)
    run_id, _ = log_run(logs, "saved_pipeline", {"maxDepth": "3", "maxBins": "32", "path": path}, accuracy, None)
    register_and_promote(logs, name, run_id)
    version, served = serving.production_pipeline(logs.registry(), logs.run_log(), name)
    stream = served.transform(streams.read_table_stream(spark, tables.qualified(db, "features")))
    streams.to_files(stream.select(layout.KEY, F.col("prediction").alias("stream_prediction")),
                     f"{location}/stream_predictions", f"{location}/checkpoint")
    batch = served.transform(clean).select(layout.KEY, F.lit(version).alias("version"), "prediction")
    return batch.join(spark.read.parquet(f"{location}/stream_predictions"), layout.KEY, "left")
