"""Run history: an append-only log of parameters, metrics and artifacts per run.

Log rows are ``seq, logged_at, experiment, run_id, run_name, kind, key,
value, step``.  ``seq`` orders the whole log and rows equal in ``seq`` are
copies.  The current value of a key is the one with the largest ``seq``,
whatever order rows arrive in.  Every summary is an aggregation keyed by run
(``max_by`` merges partially per partition, so a run holding a tenth of the
log is pre-aggregated before any shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import scan
from berth.functions.columns import parse_double
from berth.session import cut_lineage

LOG_COLUMNS = ["seq", "logged_at", "experiment", "run_id", "run_name", "kind", "key", "value", "step"]


def dedupe(log: DataFrame) -> DataFrame:
    """Rows equal in seq count once."""
    return log.dropDuplicates(["seq"])


def _current(cond: Column, value: str | Column = "value") -> Column:
    """The value of the row with the largest seq among rows meeting ``cond``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.when(cond, F.col("seq")))


def _param(name: str) -> Column:
    return (F.col("kind") == "param") & (F.col("key") == name)


def _metric(name: str) -> Column:
    return (F.col("kind") == "metric") & (F.col("key") == name)


def run_summary(log: DataFrame) -> DataFrame:
    """One row per run: experiment and run_name of its latest row, current
    maxDepth, maxBins, accuracy (parsed; empty or unparsable gives null) and
    model artifact reference.  Exact copies of log rows change none of these."""
    return (
        log.groupBy("run_id")
        .agg(F.max_by(F.struct("experiment", "run_name"), F.col("seq")).alias("_last"),
             _current(_param("maxDepth")).alias("maxDepth"),
             _current(_param("maxBins")).alias("maxBins"),
             _current(_metric("accuracy")).alias("_acc"),
             _current((F.col("kind") == "artifact") & (F.col("key") == "model")).alias("artifact"))
        .select(F.col("_last.experiment").alias("experiment"), "run_id",
                F.col("_last.run_name").alias("run_name"), "maxDepth", "maxBins",
                parse_double("_acc").alias("accuracy"), "artifact")
    )


def competition_rank(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """Rank within ``group`` by ``value`` descending (nulls and NaN last), ties shared.

    The rank of a value is 1 + the rows of its group with a better value.  It
    is computed on distinct (group, value) counts with a blocked running sum
    (a group with very many distinct values is still spread over many tasks),
    then joined back; the input is checkpointed once since both sides read it.
    """
    key = F.when(F.isnan(value), F.lit(None)).otherwise(F.col(value))
    staged = cut_lineage(df.withColumn("_rk", key))
    counts = staged.groupBy(group, "_rk").agg(F.count(F.lit(1)).alias("_n"))
    order = F.when(F.col("_rk").isNull(), F.lit(float("inf"))).otherwise(-F.col("_rk"))
    ranked = scan.running(counts.withColumn("_ord", order), [group], "_ord", "_n", how="sum",
                          out="_better", inclusive=False)
    ranks = ranked.select(group, "_rk", (F.col("_better") + 1).cast("int").alias(out))
    return (staged.join(ranks, staged[group].eqNullSafe(ranks[group]) & staged["_rk"].eqNullSafe(ranks["_rk"]),
                        "left").drop(ranks[group]).drop(ranks["_rk"]).drop(staged["_rk"]))


def compare_runs(log: DataFrame) -> DataFrame:
    runs = run_summary(log)
    ranked = competition_rank(runs, "experiment", "accuracy")
    return ranked.select("experiment", "run_id", "run_name", "maxDepth", "maxBins", "accuracy", "rank")


def best_run_per_experiment(log: DataFrame) -> DataFrame:
    """The run with the largest accuracy per experiment (ties: smallest run_id)."""
    runs = run_summary(log).where(F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))
    best = F.min_by(F.struct("run_id", "run_name", "accuracy"),
                    F.struct((-F.col("accuracy")).alias("a"), F.col("run_id").alias("r")))
    return (runs.groupBy("experiment").agg(best.alias("b"))
            .select("experiment", "b.run_id", "b.run_name", "b.accuracy"))


def metric_history(log: DataFrame) -> DataFrame:
    """Per (run, metric key, step): the latest value (parsed) and how many were logged."""
    rows = dedupe(log.where((F.col("kind") == "metric") & F.col("step").isNotNull()))
    return (rows.groupBy("run_id", "key", "step")
            .agg(F.max_by("value", "seq").alias("_v"), F.count(F.lit(1)).alias("n_values"))
            .select("run_id", "key", "step", parse_double("_v").alias("value"), "n_values"))


def snapshot(log: DataFrame) -> DataFrame:
    """One current row per (run_id, kind, key) in a single pass."""
    return (dedupe(log).groupBy("run_id", "kind", "key")
            .agg(F.max_by(F.struct("value", "step", "logged_at"), "seq").alias("_c"),
                 F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_logged"))
            .select("run_id", "kind", "key", "_c.value", "_c.step", "_c.logged_at", "last_seq", "n_logged"))


def runs_by_metric(log: DataFrame) -> DataFrame:
    """One row per run and metric it logged, with all its current parameters, ranked within experiment and metric.

    No name is known beforehand: ``params`` lists (key, value) by key.  The rank
    counts the runs with a better value; NaN and null come last and share a rank.
    """
    current = (log.groupBy("run_id", "kind", "key").agg(
        F.max_by("value", "seq").alias("value"), F.max(F.struct("seq", "experiment", "run_name")).alias("last")))
    runs = cut_lineage(current.groupBy("run_id").agg(
        F.max("last").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "param", F.struct("key", "value")))).alias("params"),
        F.collect_list(F.when(F.col("kind") == "metric", F.struct("key", "value"))).alias("metrics")))
    rows = runs.select("run_id", "last.experiment", "last.run_name", "params", F.inline("metrics").alias("metric", "text"))
    board = F.struct("experiment", "metric")
    ranked = competition_rank(rows.withColumn("value", parse_double("text")).withColumn("board", board), "board", "value")
    return ranked.select("experiment", "metric", "run_id", "run_name", "value", "params", "rank")


def merge_snapshot(current: DataFrame | None, seen: DataFrame | None, increment: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Merge one increment of the log into a stored snapshot.

    ``seen`` holds the seq of every row already merged, so a repeated row in
    a later increment is not counted again; a late row with a smaller seq
    never replaces a newer value.  Returns the new snapshot and the seqs to
    add to ``seen``.
    """
    fresh = dedupe(increment)
    if seen is not None:
        fresh = fresh.join(seen, "seq", "left_anti")
    part = snapshot(fresh)
    if current is None:
        return part, fresh.select("seq")
    keys = ["run_id", "kind", "key"]
    a, b = current.alias("a"), part.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = a.join(b, cond[0] & cond[1] & cond[2], "full")
    take_b = F.col("a.last_seq").isNull() | (F.col("b.last_seq") > F.col("a.last_seq"))
    cols = [F.when(take_b, F.col(f"b.{k}")).otherwise(F.col(f"a.{k}")).alias(k)
            for k in keys + ["value", "step", "logged_at", "last_seq"]]
    n = (F.coalesce(F.col("a.n_logged"), F.lit(0)) + F.coalesce(F.col("b.n_logged"), F.lit(0))).alias("n_logged")
    return joined.select(*cols, n), fresh.select("seq")


def next_seq(log: DataFrame) -> int:
    top = log.agg(F.max("seq").alias("m")).first()["m"]
    return int(top or 0) + 1


def append_runs(log: DataFrame, records: DataFrame, target: str, experiment: str, run_name: str,
                run_key: str) -> DataFrame:
    """Append run records (``run_key, kind, key, value``) as new runs to a log table.

    Each distinct ``run_key`` becomes one run with a fresh run id; rows get
    seq values after the log's largest seq.  The rows are appended to the
    log table at ``target`` and returned.
    """
    start = next_seq(log)
    rows = (scan.numbered(records, [run_key, "kind", "key"], start, "_i")
            .select(F.col("_i").alias("seq"),
                    F.current_timestamp().alias("logged_at"), F.lit(experiment).alias("experiment"),
                    F.md5(F.concat(F.lit(f"{experiment}:{start}:"), F.col(run_key).cast("string"))).alias("run_id"),
                    F.lit(run_name).alias("run_name"), "kind", "key", "value",
                    F.lit(None).cast("bigint").alias("step")))
    rows.write.mode("append").parquet(target)
    return rows
