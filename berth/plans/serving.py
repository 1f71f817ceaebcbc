"""Serving jobs: resolve the production model from the registry and score with it."""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth import layout
from berth.functions import tree_expr
from berth.operators import registry
from berth.plans import common
from berth.sources import tables

ARTIFACT_PATTERN = r"^artifact:(\d+)$"


def run_artifact(runs: DataFrame, run_id: str) -> int | None:
    """The artifact id of a run's latest artifact row ('artifact:<id>'), or None."""
    row = (runs.where((F.col("run_id") == run_id) & (F.col("kind") == "artifact"))
           .dropDuplicates(["seq"]).orderBy(F.col("seq").desc()).limit(1).collect())
    if not row:
        return None
    found = re.match(ARTIFACT_PATTERN, row[0]["value"] or "")
    return int(found.group(1)) if found else None


def production_artifact(events: DataFrame, runs: DataFrame, model: str, stage: str = "Production") -> tuple[int, int]:
    """(version, artifact id) of the latest live version of ``model`` in ``stage``.

    Raises a clear error when no version is in the stage or its run saved no model.
    """
    life = registry.lifecycle(registry.annotate(events.where(F.col("name") == model)))
    version, source = registry.latest_in_stage(life, model, stage)
    artifact = run_artifact(runs, source) if source else None
    if artifact is None:
        raise LookupError(f"{model} v{version} ({stage}) has no saved model artifact in run {source!r}")
    return version, artifact


def production_pipeline(events: DataFrame, runs: DataFrame, model: str, stage: str = "Production"
                        ) -> tuple[int, PipelineModel]:
    """(version, pipeline) of the latest live version of ``model`` in ``stage``, loaded from its run's ``path``."""
    life = registry.lifecycle(registry.annotate(events.where(F.col("name") == model)))
    version, source = registry.latest_in_stage(life, model, stage)
    path = (runs.where((F.col("run_id") == source) & (F.col("kind") == "param") & (F.col("key") == "path"))
            .agg(F.max_by("value", "seq")).first()[0])
    if path is None:
        raise LookupError(f"{model} v{version} ({stage}) has no saved pipeline in run {source!r}")
    return version, PipelineModel.load(path)


def batch_score_production_model(spark: SparkSession, base: str, model: str = "survival-classifier") -> DataFrame:
    """Score every clean passenger with the latest Production version of ``model``."""
    events = common.read(spark, base, "registry_events", ["seq", "name", "action", "version", "stage", "source"])
    version, artifact = production_artifact(events, common.read(spark, base, "run_log"), model)
    trees = common.trees(spark, base, [artifact])
    if artifact not in trees:
        raise LookupError(f"artifact {artifact} of {model} v{version} is not among the saved trees")
    clean = common.clean_rows(spark, base)
    scored = tree_expr.score(clean, trees[artifact], layout.TREE_FEATURES)
    out = scored.select(layout.KEY, F.lit(version).cast("int").alias("version"),
                        F.lit(artifact).cast("bigint").alias("artifact_id"), "probability", "prediction")
    db, _ = common.work_database(spark, "serving")
    tables.table_write(out, "predictions", db)
    return tables.table_scan(spark, "predictions", db)


def explain_predictions(spark: SparkSession, base: str, model: str = "survival-classifier") -> DataFrame:
    """How much every feature raised or lowered each clean passenger's probability under the served version of ``model``."""
    events = registry.with_named_stages(
        common.read(spark, base, "registry_events", ["seq", "name", "action", "version", "stage", "source"]))
    version, artifact = production_artifact(events, common.read(spark, base, "run_log"), model)
    trees = common.trees(spark, base, [artifact])
    if artifact not in trees:
        raise LookupError(f"artifact {artifact} of {model} v{version} is not among the saved trees")
    explained = tree_expr.explained(common.clean_rows(spark, base), trees[artifact], layout.TREE_FEATURES)
    return explained.select(layout.KEY, "base", *(f"{name}_effect" for name in layout.TREE_FEATURES), "probability")


def promote_next(spark: SparkSession, events: DataFrame, runs: DataFrame, nodes: DataFrame, model: str,
                 appended: str) -> int | None:
    """Promote another live version of ``model`` with a saved tree: archive the
    current production pick, then move the chosen version to Production.

    Picks the largest live version that is not the current production pick
    and whose source run saved a tree.  Returns the promoted version.
    """
    life = registry.lifecycle(registry.annotate(events.where(F.col("name") == model)))
    try:
        current, _ = registry.latest_in_stage(life, model)
    except LookupError:
        current = None
    artifact = F.regexp_extract("value", ARTIFACT_PATTERN, 1)
    arts = (runs.where(F.col("kind") == "artifact").groupBy("run_id")
            .agg(F.max_by("value", "seq").alias("value"))
            .select(F.col("run_id").alias("source"), artifact.try_cast("bigint").alias("artifact_id")))
    saved = nodes.select("artifact_id").distinct()
    candidates = (registry.live_versions(life)
                  .join(arts, "source").join(saved, "artifact_id", "left_semi"))
    if current is not None:
        candidates = candidates.where(F.col("version") != current)
    row = candidates.orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        return None
    seq = int(events.agg(F.max("seq")).first()[0] or 0) + 1
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("action", T.StringType()), T.StructField("version", T.IntegerType()),
                           T.StructField("stage", T.StringType()), T.StructField("source", T.StringType())])
    events_out = [(seq + 1, model, "transition", int(row[0]["version"]), "Production", None)]
    if current is not None:
        events_out.insert(0, (seq, model, "transition", int(current), "Archived", None))
    spark.createDataFrame(events_out, schema).write.mode("append").parquet(appended)
    return int(row[0]["version"])
