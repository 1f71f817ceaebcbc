"""Streaming jobs over the boarding feed and the clean passenger table.

Each job stages its source as an append-only folder in two increments split
by arrival time (the feed's own order), runs its query to completion, appends
the second increment and restarts the query from the same checkpoint.  The
returned DataFrame is the final sink content read in batch, so a restart that
lost or repeated rows would show in the result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth import layout
from berth.functions import tree_expr
from berth.plans import common, serving
from berth.session import run_folder
from berth.sources import tables
from berth.streaming import streams

LATE_ALERT_SECONDS = 10 * 60
ON_TIME_SECONDS = 60 * 60
LABELLED_COLUMNS = ["request_id", "received_at", "observed_at", "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
                    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return common.read(spark, base, "boarding_feed").select(*layout.FEED_COLUMNS)


def arrival_increments(df: DataFrame, column: str = "received_at") -> list[DataFrame]:
    """Two increments of a table split at the approximate median of an arrival column
    (a timestamp or a number that grows with arrival)."""
    is_time = dict(df.dtypes)[column].startswith("timestamp")
    micros = F.unix_micros(F.col(column)) if is_time else F.col(column).cast("bigint")
    cut = df.agg(F.percentile_approx(micros, 0.5, 10000).alias("c")).first()["c"]
    if cut is None:
        return [df]
    return [df.where(micros < F.lit(cut)), df.where(micros >= F.lit(cut))]


def run_twice(spark: SparkSession, increments: list[DataFrame], root: str,
              start: Callable[[DataFrame, str], None], max_files: int | None = None) -> str:
    """Append each increment to the source, as it is partitioned, then (re)start the query on it.

    ``max_files`` limits the source files that one micro-batch reads.
    """
    source = f"{root}/source"
    checkpoint = f"{root}/checkpoint"
    schema = increments[0].schema
    for inc in increments:
        streams.append_to_source(inc, source)
        start(streams.read_source(spark, source, schema, max_files), checkpoint)
    return source


def stream_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Read a stored table as a stream: its rows, then rows appended later, each once."""
    root = run_folder(spark, "stream_scan")
    db, _ = common.work_database(spark, "stream_scan")
    parts = arrival_increments(_feed(spark, base))
    out = f"{root}/out"
    for i, inc in enumerate(parts):
        tables.table_write(inc, "boarding_feed", db, mode="overwrite" if i == 0 else "append")
        stream = streams.read_table_stream(spark, tables.qualified(db, "boarding_feed"))
        streams.to_files(stream, out, f"{root}/checkpoint")
    return spark.read.parquet(out).select(*layout.FEED_COLUMNS)


def stream_sink_restart(spark: SparkSession, base: str) -> DataFrame:
    """Append the feed stream to a table, stop, append more, restart; count per sender."""
    root = run_folder(spark, "stream_sink")
    db, _ = common.work_database(spark, "stream_sink")
    target = tables.qualified(db, "feed_copy")

    def start(stream: DataFrame, checkpoint: str) -> None:
        streams.to_table(stream.select("request_id", "received_at", "sender"), target, checkpoint)

    run_twice(spark, arrival_increments(_feed(spark, base)), root, start)
    return spark.read.table(target).groupBy("sender").agg(F.count(F.lit(1)).alias("n"))


def _tree(spark: SparkSession, base: str, artifact_id: int | None):
    a = artifact_id if artifact_id is not None else common.default_artifact(spark, base)
    return common.trees(spark, base, [a])[a]


def stream_score_boarding_feed(spark: SparkSession, base: str, artifact_id: int | None = None) -> DataFrame:
    """Score scorable feed rows as they arrive; append predictions; restart without duplicates."""
    tree = _tree(spark, base, artifact_id)
    root = run_folder(spark, "stream_score")
    out = f"{root}/predictions"

    def start(stream: DataFrame, checkpoint: str) -> None:
        scored = tree_expr.score(common.scorable(stream), tree, layout.TREE_FEATURES)
        streams.to_files(scored.select("request_id", "requested_at", "probability", "prediction"), out, checkpoint)

    run_twice(spark, arrival_increments(_feed(spark, base)), root, start)
    return spark.read.parquet(out)


def stream_score_clean_table(spark: SparkSession, base: str, artifact_id: int | None = None) -> DataFrame:
    """Store the clean rows, read them as a stream, score with a saved tree."""
    tree = _tree(spark, base, artifact_id)
    clean = common.clean_rows(spark, base)
    db, location = common.work_database(spark, "stream_clean")
    tables.table_write(clean, "passengers_clean", db)
    stream = streams.read_table_stream(spark, tables.qualified(db, "passengers_clean"))
    scored = tree_expr.score(stream, tree, layout.TREE_FEATURES)
    out = f"{location}/predictions"
    streams.to_files(scored.select(layout.KEY, layout.LABEL, "probability", "prediction"), out,
                     f"{location}/checkpoint")
    return spark.read.parquet(out)


def dedupe_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    """Pass each request on once; seen ids are kept in the checkpointed state.

    Resent copies may arrive any time later, so the seen-id state is keyed by
    request id alone and survives restarts in the checkpoint.
    """
    root = run_folder(spark, "stream_dedupe")
    out = f"{root}/out"

    def start(stream: DataFrame, checkpoint: str) -> None:
        streams.to_files(stream.dropDuplicates(["request_id"]), out, checkpoint)

    run_twice(spark, arrival_increments(_feed(spark, base)), root, start)
    return spark.read.parquet(out).select(*layout.FEED_COLUMNS)


def first_late_request_per_sender(spark: SparkSession, base: str) -> DataFrame:
    """Streaming alert: per sender, the first request that arrived more than 10 minutes late.

    Late requests are deduplicated by id (state in the checkpoint), then kept
    per sender as (earliest requested_at, smallest id) and a count; each
    micro-batch's updated senders are stored under its batch id.
    """
    root = run_folder(spark, "late_alert")
    out = f"{root}/alerts"

    def start(stream: DataFrame, checkpoint: str) -> None:
        late = (stream.where(streams.late_by("received_at", "requested_at", LATE_ALERT_SECONDS))
                .select("request_id", "requested_at", "sender").dropDuplicates(["request_id"]))
        alerts = (late.groupBy("sender")
                  .agg(F.min(F.struct("requested_at", "request_id")).alias("first"),
                       F.count(F.lit(1)).alias("n_late"))
                  .select("sender", F.col("first.requested_at").alias("first_requested_at"),
                          F.col("first.request_id").alias("request_id"), "n_late"))
        streams.per_batch(alerts, streams.versioned_upsert_writer(out), checkpoint, mode="update")

    run_twice(spark, arrival_increments(_feed(spark, base)), root, start)
    return streams.latest_rows(spark, out, ["sender"], ["first_requested_at", "request_id", "n_late"])


def count_requests_by_hour(spark: SparkSession, increments: list[DataFrame], root: str) -> tuple[DataFrame, DataFrame]:
    """Count distinct on-time requests per sender and hour of a stream; set late requests aside.

    Returns the counts and the late requests.  Every micro-batch stores its
    requests partitioned by event week and recounts only the hours it touches,
    so what a batch reads is bounded by event time, and no request is lost
    however late or out of order its file arrives.  A repeated batch overwrites
    its own folders.
    """
    seen, counts, side = f"{root}/seen", f"{root}/counts", f"{root}/late"

    def stored(path: str, batch_id: int) -> DataFrame | None:
        try:
            return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*").where(F.col("batch_id") <= batch_id)
        except AnalysisException:
            return None

    def write(batch: DataFrame, batch_id: int) -> None:
        late = streams.late_by("received_at", "requested_at", ON_TIME_SECONDS)
        requests = batch.dropDuplicates(["request_id"]).withColumn("week", F.to_date(F.date_trunc("week", "requested_at")))
        hour = F.date_trunc("hour", "requested_at").alias("window_start")
        # Rebalancing by week gives every week one file per batch, and a busy week a few.
        (requests.where(~late).select("request_id", "sender", hour, "week").hint("rebalance", "week")
         .write.mode("overwrite").partitionBy("week").parquet(f"{seen}/batch_id={batch_id}"))
        late_requests, earlier = requests.where(late), stored(side, batch_id - 1)
        if earlier is not None:
            late_requests = late_requests.join(earlier.select("week", "request_id"), ["week", "request_id"], "left_anti")
        late_requests.hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(f"{side}/batch_id={batch_id}")
        on_time = stored(seen, batch_id)
        if on_time is not None:
            weeks = on_time.where(F.col("batch_id") == batch_id).select("week").distinct()
            on_time = on_time.where(F.col("week").isin([row["week"] for row in weeks.collect()]))
            keys = ["week", "sender", "window_start"]
            touched = on_time.where(F.col("batch_id") == batch_id).select(
                *(F.col(k).alias(f"touched_{k}") for k in keys)).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in keys]
            recounted = (on_time.join(touched, same, "left_semi").select(*keys, "request_id").distinct()
                         .groupBy("sender", "window_start").agg(F.count(F.lit(1)).alias("n")))
            streams.versioned_upsert_writer(counts)(recounted, batch_id)

    run_twice(spark, increments, root, lambda stream, checkpoint: streams.per_batch(stream, write, checkpoint))
    return (streams.latest_rows(spark, counts, ["sender", "window_start"], ["n"]),
            spark.read.option("basePath", side).parquet(f"{side}/batch_id=*").drop("batch_id", "week"))


def hourly_request_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Requests per sender and event-time hour, accepting rows up to one hour late; later ones go to a side table."""
    return count_requests_by_hour(spark, arrival_increments(_feed(spark, base)), run_folder(spark, "hourly"))[0]


def label_requests(spark: SparkSession, requests: list[DataFrame], outcomes: list[DataFrame], root: str, target: str) -> DataFrame:
    """Append each request to the table ``target`` once both it and its outcome have arrived, in whichever order.

    Both sides arrive in increments, with a restart after each.  A request waits
    for its outcome without a time limit, and copies may come any time later, so
    the state keeps an entry per request; it lies on disk, divided by request id.
    """
    for increments in zip_longest(requests, outcomes):
        for rows, side in zip(increments, ("requests", "outcomes")):
            if rows is not None:
                streams.append_to_source(rows, f"{root}/{side}")
        asked, observed = (streams.read_source(spark, f"{root}/{side}", rows[0].schema, None).dropDuplicates(["request_id"])
                           for side, rows in (("requests", requests), ("outcomes", outcomes)))
        streams.to_table(asked.join(observed, "request_id").select(*LABELLED_COLUMNS), target, f"{root}/checkpoint")
    return spark.read.table(target)


def label_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    """Join scoring requests with their observed outcomes as both arrive, into a labelled table for the next training."""
    db, root = common.work_database(spark, "labelled")
    requests = arrival_increments(_feed(spark, base).drop("requested_at", "sender"))
    known = common.read(spark, base, "boarding_outcomes", ["request_id", "observed_at", layout.LABEL]).where(F.col(layout.LABEL).isNotNull())
    return label_requests(spark, requests, arrival_increments(known, "observed_at"), f"{root}/streams",
                          tables.qualified(db, "labelled_requests"))


def stream_score_with_registry(spark: SparkSession, base: str, model: str = "survival-classifier") -> DataFrame:
    """Score the clean table as a stream with whichever version is in Production when
    each micro-batch runs; a promotion between runs switches the model used."""
    root = run_folder(spark, "registry_stream")
    appended = f"{root}/registry_appended"
    events = common.read(spark, base, "registry_events", ["seq", "name", "action", "version", "stage", "source"])
    runs = common.read(spark, base, "run_log")
    nodes = common.read(spark, base, "tree_nodes")
    out = f"{root}/predictions"
    cache: dict[int, tree_expr.Tree] = {}

    def current_events() -> DataFrame:
        try:
            return events.unionByName(spark.read.parquet(appended))
        except AnalysisException:
            return events

    resolved: dict[tuple, tuple[int, int]] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        # The registry is append-only, so its set of files identifies its state
        # (a listing, no data read); the production pick is replayed only when
        # files are added.
        stamp = tuple(sorted(current_events().inputFiles()))
        if stamp not in resolved:
            resolved.clear()
            resolved[stamp] = serving.production_artifact(current_events(), runs, model)
        version, artifact = resolved[stamp]
        if artifact not in cache:
            cache.update(tree_expr.load_trees(nodes, [artifact]))
        if artifact not in cache:
            raise LookupError(f"artifact {artifact} of {model} v{version} is not among the saved trees")
        scored = tree_expr.score(batch, cache[artifact], layout.TREE_FEATURES)
        (scored.select(layout.KEY, F.lit(version).alias("version"), F.lit(artifact).cast("bigint").alias("artifact_id"),
                       "probability", "prediction")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    clean = common.clean_rows(spark, base)
    parts = arrival_increments(clean, layout.KEY)

    def start(stream: DataFrame, checkpoint: str) -> None:
        streams.per_batch(stream, write, checkpoint)

    source = f"{root}/source"
    checkpoint = f"{root}/checkpoint"
    schema = parts[0].schema
    for i, inc in enumerate(parts):
        if i > 0:
            serving.promote_next(spark, current_events(), runs, nodes, model, appended)
        streams.append_to_source(inc, source)
        start(streams.read_source(spark, source, schema, None), checkpoint)
    return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*").drop("batch_id")
