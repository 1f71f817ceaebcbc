"""Streams restarted from their checkpoints: rows once, copies dropped across
restarts, alerts and counts unchanged by batching.  The feed rows are made up
for the test."""

import datetime as dt

from pyspark.sql import functions as F

from berth.session import run_folder
from berth.streaming import jobs, streams

SCHEMA = "request_id long, requested_at timestamp, received_at timestamp, sender string"


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def at(minutes):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)


def test_copy_after_restart_is_dropped(spark):
    first = feed(spark, [(1, at(0), at(1), "a"), (2, at(5), at(6), "b")])
    second = feed(spark, [(1, at(0), at(1), "a"), (3, at(9), at(10), "a"), (3, at(9), at(10), "a")])
    root = run_folder(spark, "test_dedupe")
    out = f"{root}/out"

    def start(stream, checkpoint):
        streams.to_files(stream.dropDuplicates(["request_id"]), out, checkpoint)

    jobs.run_twice(spark, [first, second], root, start)
    assert sorted(r.request_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_sink_restart_adds_each_row_once(spark):
    first = feed(spark, [(i, at(i), at(i + 1), "s") for i in range(20)])
    second = feed(spark, [(i, at(i), at(i + 1), "s") for i in range(20, 35)] + [(34, at(34), at(35), "s")])
    root = run_folder(spark, "test_sink")
    out = f"{root}/out"

    def start(stream, checkpoint):
        streams.to_files(stream, out, checkpoint)

    jobs.run_twice(spark, [first, second], root, start, max_files=1)
    assert spark.read.parquet(out).count() == 36


def test_late_alert_state_survives_restart(spark):
    first = feed(spark, [(1, at(0), at(30), "k"), (2, at(100), at(101), "k")])
    second = feed(spark, [(3, at(-50), at(200), "k"), (1, at(0), at(30), "k"), (4, at(0), at(0), "j")])
    root = run_folder(spark, "test_alert")
    out = f"{root}/alerts"

    def start(stream, checkpoint):
        late = (stream.where(streams.late_by("received_at", "requested_at", 600))
                .select("request_id", "requested_at", "sender").dropDuplicates(["request_id"]))
        alerts = (late.groupBy("sender")
                  .agg(F.min(F.struct("requested_at", "request_id")).alias("first"),
                       F.count(F.lit(1)).alias("n_late"))
                  .select("sender", F.col("first.requested_at").alias("first_requested_at"),
                          F.col("first.request_id").alias("request_id"), "n_late"))
        streams.per_batch(alerts, streams.versioned_upsert_writer(out), checkpoint, mode="update")

    jobs.run_twice(spark, [first, second], root, start)
    rows = streams.latest_rows(spark, out, ["sender"], ["first_requested_at", "request_id", "n_late"]).collect()
    assert [(r.sender, r.first_requested_at, r.request_id, r.n_late) for r in rows] == [("k", at(-50), 3, 2)]


def test_registry_stream_follows_promotion(spark):
    from berth import layout
    from berth.plans import common
    from conftest import dataset
    base = dataset("sf0.01")
    out = jobs.stream_score_with_registry(spark, base)
    clean = common.clean_raw(common.passengers(spark, base, [layout.KEY] + layout.REQUIRED))
    assert out.count() == clean.count()
    versions = {(r.version, r.artifact_id) for r in out.select("version", "artifact_id").distinct().collect()}
    assert len(versions) == 2


def test_hourly_counts_do_not_depend_on_arrival_order(spark):
    early = feed(spark, [(i, at(i * 7), at(i * 7 + 1), "a") for i in range(60)] + [(900, at(0), at(90), "a")])
    later = feed(spark, [(i, at(i * 7), at(i * 7 + 1), "b") for i in range(600, 700)]
                 + [(5, at(35), at(36), "a"), (900, at(0), at(90), "a"), (901, at(10), at(99999), "b")])
    results = []
    for increments in ([early, later], [later, early]):
        counts, late = jobs.count_requests_by_hour(spark, increments, run_folder(spark, "test_hourly"))
        results.append((sorted(map(tuple, counts.collect())), sorted(r.request_id for r in late.collect())))
    assert results[0] == results[1]
    assert sum(n for *_, n in results[0][0]) == 160
    assert results[0][1] == [900, 901]


def test_hourly_counts_hold_requests_without_sender(spark):
    increments = [feed(spark, [(1, at(1), at(2), None), (2, at(3), at(4), "a"), (9, at(0), at(90), "a")]),
                  feed(spark, [(3, at(5), at(6), None)])]
    counts, _ = jobs.count_requests_by_hour(spark, increments, run_folder(spark, "test_hourly_nulls"))
    assert {(r.sender, r.n) for r in counts.collect()} == {(None, 2), ("a", 1)}


def test_staged_source_keeps_its_partitions(spark):
    rows = feed(spark, [(i, at(i), at(i + 1), "s") for i in range(40)]).repartition(4)
    root = run_folder(spark, "test_partitions")
    source = jobs.run_twice(spark, [rows], root, lambda stream, checkpoint: streams.to_files(stream, f"{root}/out", checkpoint))
    assert len(spark.read.parquet(source).inputFiles()) == 4
