"""Run-history and model-registry jobs over the two append-only logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.lookup import look_up
from berth.operators import history, registry
from berth.plans import common
from berth.session import cut_lineage
from berth.sources import tables


def _run_log(spark: SparkSession, base: str) -> DataFrame:
    return common.read(spark, base, "run_log")


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return common.read(spark, base, "registry_events",
                       ["seq", "name", "action", "version", "stage", "source"])


def _life(spark: SparkSession, base: str):
    annotated = registry.annotate(_registry(spark, base))
    return annotated, registry.lifecycle(annotated)


def compare_runs(spark: SparkSession, base: str) -> DataFrame:
    return history.compare_runs(_run_log(spark, base))


def best_run_per_experiment(spark: SparkSession, base: str) -> DataFrame:
    return history.best_run_per_experiment(_run_log(spark, base))


def run_metric_history(spark: SparkSession, base: str) -> DataFrame:
    return history.metric_history(_run_log(spark, base))


def merge_into_snapshot(spark: SparkSession, database: str, increment: DataFrame) -> None:
    """Merge log rows into the table ``run_state`` of ``database``; rows merged before change nothing.

    ``run_state_seen`` holds the seq of every merged row and is only appended to.
    """
    if not spark.catalog.tableExists(tables.qualified(database, "run_state")):
        empty, none = history.merge_snapshot(None, None, increment.limit(0))
        tables.table_write(empty, "run_state", database)
        tables.table_write(none, "run_state_seen", database)
    merged, fresh = history.merge_snapshot(tables.table_scan(spark, "run_state", database),
                                           tables.table_scan(spark, "run_state_seen", database), increment)
    fresh = cut_lineage(fresh)
    tables.replace_table(spark, merged, "run_state", database)
    tables.table_write(fresh, "run_state_seen", database, mode="append")


def run_state_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The stored snapshot after the log was merged into it one calendar year of ``logged_at`` at a time."""
    log = _run_log(spark, base)
    db, _ = common.work_database(spark, "snapshot")
    merge_into_snapshot(spark, db, log.where(F.col("logged_at").isNull()))
    first, last = log.agg(F.min(F.year("logged_at")), F.max(F.year("logged_at"))).first()
    for year in range(first, last + 1) if first is not None else []:
        merge_into_snapshot(spark, db, log.where((F.col("logged_at") >= F.lit(f"{year}-01-01").cast("timestamp"))
                                                 & (F.col("logged_at") < F.lit(f"{year + 1}-01-01").cast("timestamp"))))
    return tables.table_scan(spark, "run_state", db)


def model_versions(spark: SparkSession, base: str) -> DataFrame:
    registered = _registry(spark, base).where(F.col("action") == "register")
    return registry.registrations(registry.annotate(registered)).select("name", "version", "source", "registered_seq")


def model_stages(spark: SparkSession, base: str) -> DataFrame:
    _, life = _life(spark, base)
    return life.select("name", "version", "stage", "stage_seq", "deleted")


def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    _, life = _life(spark, base)
    return registry.latest_versions(life).select("name", "stage", "version")


def live_model_versions(spark: SparkSession, base: str) -> DataFrame:
    _, life = _life(spark, base)
    return registry.live_versions(life).select("name", "version", "stage", "source")


def registry_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """Flag bad events and store them apart from the clean log."""
    annotated, life = _life(spark, base)
    checked = registry.audit(annotated, life)
    db, _ = common.work_database(spark, "registry")
    tables.table_write(checked.where(F.col("problem").isNotNull()), "registry_quarantine", db)
    clean = annotated.join(checked.where(F.col("problem").isNotNull()).select("seq"), "seq", "left_anti")
    tables.table_write(clean.select("seq", "name", "action", "version", "stage", "source"),
                       "registry_clean", db)
    return tables.table_scan(spark, "registry_quarantine", db).select("seq", "name", "action", "version",
                                                                       "problem")


def production_version_timeline(spark: SparkSession, base: str) -> DataFrame:
    annotated, life = _life(spark, base)
    return registry.production_timeline(annotated, life)


def runs_by_metric(spark: SparkSession, base: str) -> DataFrame:
    """Every run's current value of every metric it logged, ranked, with all its parameters."""
    return history.runs_by_metric(_run_log(spark, base))


def saved_artifacts(runs: DataFrame, key: str | None = None) -> DataFrame:
    """(source, artifact_id): the tree that each run's latest artifact row names, of the given key if there is one."""
    rows = runs.where((F.col("kind") == "artifact") & (F.lit(True) if key is None else F.col("key") == key))
    number = F.regexp_extract(F.max_by("value", "seq"), r"^artifact:(\d+)$", 1).try_cast("bigint")
    return rows.groupBy(F.col("run_id").alias("source")).agg(number.alias("artifact_id"))


def model_lineage_history(spark: SparkSession, base: str) -> DataFrame:
    """For every registry event, the version, run and saved tree that serve its model from then on."""
    events = registry.with_named_stages(common.read(spark, base, "registry_events"))
    annotated = registry.annotate(events)
    life = registry.lifecycle(annotated)
    served = F.struct("name", F.col("production_version").alias("version"))
    timeline = cut_lineage(registry.production_timeline(annotated, life).withColumn("served", served))
    trees = common.read(spark, base, "tree_nodes", ["artifact_id"]).distinct().withColumn("has_tree", F.lit(True))
    sources = (life.select(F.struct("name", "version").alias("served"), F.col("source"))
               .join(timeline.groupBy("served").agg(F.count("*").alias("uses")), "served")
               .join(saved_artifacts(_run_log(spark, base), "model"), "source", "left").join(trees, "artifact_id", "left"))
    found = look_up(timeline, sources, "served", "uses", timeline.count())
    return (found.join(events.select("seq", "logged_at").dropDuplicates(["seq"]), "seq")
            .select("seq", "logged_at", "name", "production_version", F.col("source").alias("run_id"), "artifact_id",
                    F.coalesce("has_tree", F.lit(False)).alias("has_tree")))


def model_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Each live version with its source run's parameters, accuracy and tree."""
    _, life = _life(spark, base)
    runs = history.run_summary(_run_log(spark, base))
    artifact = F.regexp_extract("artifact", r"^artifact:(\d+)$", 1)
    runs = runs.select(F.col("run_id").alias("source"), "maxDepth", "maxBins", "accuracy",
                       artifact.try_cast("bigint").alias("artifact_id"))
    trees = common.read(spark, base, "tree_nodes", ["artifact_id"]).distinct().withColumn("has_tree", F.lit(True))
    return (registry.live_versions(life).join(runs, "source", "left")
            .join(trees, "artifact_id", "left")
            .select("name", "version", "stage", F.col("source").alias("run_id"), "maxDepth", "maxBins",
                    "accuracy", "artifact_id", F.coalesce("has_tree", F.lit(False)).alias("has_tree")))
