"""Data-quality monitoring jobs for the feed, the run log and delivered corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth import layout
from berth.functions import tree_expr
from berth.functions.columns import all_present
from berth.functions.lookup import as_of
from berth.operators import registry
from berth.plans import common, tracking
from berth.session import cut_lineage
from berth.sources import delivered_csv
from berth.streaming.streams import late_by

# Canonical run-log keys, by their lower-case, blank-trimmed spelling.
CANONICAL_KEYS = {"accuracy": "accuracy", "maxdepth": "maxDepth", "maxbins": "maxBins", "model": "model"}


def online_accuracy_by_month(spark: SparkSession, base: str, model: str = "survival-classifier") -> DataFrame:
    """Accuracy of the served model on outcomes observed later, per month and model version.

    A request was scored by the version that was in production when it arrived.
    """
    own = registry.with_named_stages(common.read(spark, base, "registry_events")).where(F.col("name") == model)
    annotated = registry.annotate(own)
    life = registry.lifecycle(annotated)
    events = (registry.production_timeline(annotated, life).select("seq", F.col("production_version").alias("version"))
              .join(own.select("seq", "logged_at").dropDuplicates(["seq"]), "seq"))
    outcomes = (common.read(spark, base, "boarding_outcomes", ["request_id", layout.LABEL])
                .where(F.col(layout.LABEL).isNotNull()).dropDuplicates(["request_id"]))
    requests = (common.scorable(common.read(spark, base, "boarding_feed", ["request_id", "received_at", *layout.SCORABLE]))
                .dropDuplicates(["request_id"]).join(outcomes, "request_id"))
    versions = life.select("version", "source").join(tracking.saved_artifacts(common.read(spark, base, "run_log")), "source")
    events = events.join(versions.select("version", "artifact_id"), "version", "left")
    served = cut_lineage(as_of(requests, "received_at", events, "logged_at", [], "seq", ["version", "artifact_id"])
                         .where("artifact_id is not null"))
    trees = common.trees(spark, base, [r["artifact_id"] for r in served.select("artifact_id").distinct().collect()])
    if not trees:
        return spark.createDataFrame([], "month string, version int, n bigint, n_correct bigint, accuracy double")
    scored = tree_expr.score_assigned(served, trees, layout.TREE_FEATURES, "artifact_id")
    right = F.count_if(F.col("prediction") == F.col(layout.LABEL))
    return (scored.groupBy(F.date_format("received_at", "yyyy-MM").alias("month"), F.col("version").cast("int").alias("version"))
            .agg(F.count("*").alias("n"), right.alias("n_correct"), (right / F.count("*")).alias("accuracy")))


def feed_quality_by_sender(spark: SparkSession, base: str) -> DataFrame:
    """Per sender: rows, distinct requests, resent copies, scorable requests and
    requests that arrived more than ten minutes late.

    Requests are first reduced to one row each (partial aggregation), then
    counted per sender, so a sender sending a large share of the feed is
    merged per partition before any shuffle.
    """
    feed = common.read(spark, base, "boarding_feed")
    per_request = (feed.groupBy("request_id")
                   .agg(F.first("sender").alias("sender"), F.count(F.lit(1)).alias("copies"),
                        F.max(all_present(feed, layout.SCORABLE).cast("int")).alias("scorable"),
                        F.max(late_by("received_at", "requested_at", 600).cast("int")).alias("late")))
    return (per_request.groupBy("sender")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_resent"),
                 F.sum("scorable").cast("bigint").alias("n_scorable"),
                 F.sum("late").cast("bigint").alias("n_late")))


def run_key_variants(spark: SparkSession, base: str) -> DataFrame:
    """Run-log keys that are stray spellings (case or blanks) of a canonical key.

    Such rows never count as the canonical key; this lists them so the
    tracking log can be cleaned.  One row per (kind, key) spelling.
    """
    log = common.read(spark, base, "run_log", ["seq", "run_id", "kind", "key"]).dropDuplicates(["seq"])
    canon = F.lower(F.trim(F.col("key")))
    mapping = F.create_map(*[x for k, v in CANONICAL_KEYS.items() for x in (F.lit(k), F.lit(v))])
    return (log.withColumn("canonical", F.element_at(mapping, canon))
            .where(F.col("canonical").isNotNull() & (F.col("key") != F.col("canonical")))
            .groupBy("kind", "key", "canonical")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("run_id").alias("n_runs")))


def passenger_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Per passenger column: how many delivered corrections change its value.

    A correction is the winning good record (largest file name, then line)
    for a PassengerId that already has a passengers row; a value changes when
    it differs from the stored row's, nulls compared as values.
    """
    good = delivered_csv.good_records(common.read(spark, base, "manifest_lines"))
    cols = [c for c in layout.PASSENGER_COLUMNS if c != layout.KEY]
    winners = (good.groupBy(layout.KEY)
               .agg(F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("u")))
    stored = common.passengers(spark, base).dropDuplicates([layout.KEY])
    joined = stored.join(winners, layout.KEY)
    changed = [F.struct(F.lit(c).alias("column"), (~F.col(f"u.{c}").eqNullSafe(F.col(c))).alias("changed"))
               for c in cols]
    return (joined.select(F.inline(F.array(*changed)))
            .groupBy("column").agg(F.count_if("changed").alias("n_corrected"),
                                   F.count(F.lit(1)).alias("n_records")))
