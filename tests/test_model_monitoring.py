"""Served versions, promotions, inferred columns and number texts, on small logs and files made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from berth.functions.columns import parse_double
from berth.functions.lookup import as_of
from berth.operators import registry
from berth.plans import common, ingest, monitoring, tracking, workflows, workspace
from berth.sources import delivered_csv, tables
from compare import _norm
from conftest import dataset


def test_as_of_equals_a_replay(spark):
    draw = random.Random(2)
    at = lambda: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=draw.randint(0, 300))
    events = [(seq, draw.choice("ab"), at(), draw.choice([None, seq * 10])) for seq in range(150)]
    rows = [(i, draw.choice("abc"), at()) for i in range(400)]
    found = as_of(spark.createDataFrame(rows, "id long, name string, asked timestamp"), "asked",
                  spark.createDataFrame(events, "seq long, name string, logged timestamp, value long"), "logged", ["name"], "seq", ["value"])
    want = {i: max(((seq, value) for seq, event, logged, value in events if event == name and logged <= asked),
                   default=(None, None))[1] for i, name, asked in rows}
    assert {r.id: r.value for r in found.collect()} == want and found.count() == 400


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_online_accuracy_equals_a_replay(spark, folder):
    base = dataset(folder)
    history = sorted((r.seq, r.logged_at, r.production_version) for r in tracking.model_lineage_history(spark, base).collect()
                     if r.name == "survival-classifier")
    life = registry.lifecycle(registry.annotate(registry.with_named_stages(common.read(spark, base, "registry_events"))))
    source = {r.version: r.source for r in life.where("name = 'survival-classifier'").collect()}
    saved = {r.source: r.artifact_id for r in tracking.saved_artifacts(common.read(spark, base, "run_log")).collect()}
    trees = common.trees(spark, base)
    outcome = {r.request_id: r.Survived for r in common.read(spark, base, "boarding_outcomes").collect()}
    served = {}
    for r in common.scorable(common.read(spark, base, "boarding_feed")).dropDuplicates(["request_id"]).collect():
        version = next((v for _, logged, v in reversed(history) if logged <= r.received_at), None)
        if outcome.get(r.request_id) is not None and saved.get(source.get(version)) in trees:
            served.setdefault((f"{r.received_at:%Y-%m}", version), []).append(r.request_id)
    got = {(r.month, r.version): r for r in monitoring.online_accuracy_by_month(spark, base).collect()}
    assert {k: r.n for k, r in got.items()} == {k: len(ids) for k, ids in served.items()}
    assert all(0 <= r.n_correct <= r.n and r.accuracy == r.n_correct / r.n for r in got.values())


def test_better_staged_versions_are_promoted(spark):
    base = dataset("sf0.001")
    rows = workflows.promote_staged_models(spark, base).collect()
    assert rows and all(r.promoted == (r.staging_accuracy is not None and (r.production_accuracy or -1) < r.staging_accuracy
                                       and (r.production_version or 0) < r.staging_version) for r in rows)


def test_number_texts(spark):
    texts = ["12D", "0x1p3", "0.79f", " 1.5 ", "-2e3", ".5", "7.", "NaN", "", "1 2", None]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_double("t").alias("v")).collect()]
    assert _norm(got) == _norm([None, None, None, 1.5, -2000.0, 0.5, 7.0, float("nan"), None, None, None])


def test_types_are_inferred_per_file(spark):
    files = {"a": ['﻿id,name,"x, y",none,big', '1,"7",0.5,,3000000000\r', "", "2,b,NaN", "+3,c,1e3,,5,extra"],
             "b": ["id,id", "1, 2", "x"], "c": ["only"], "d": ["n,m", "99999999999999999999,12D"]}
    lines = spark.createDataFrame([(f, i, t) for f, own in files.items() for i, t in enumerate(own, 1)] * 2,
                                  "file_name string, line_no long, line string")
    got = {(r.file_name, r.position): (r.column, r.type) for r in delivered_csv.infer_types(lines).collect()}
    assert got == {("a", 1): ("id", "int"), ("a", 2): ("name", "string"), ("a", 3): ("x, y", "double"), ("a", 4): ("none", "string"),
                   ("a", 5): ("big", "bigint"), ("b", 1): ("id", "string"), ("b", 2): ("id", "string"), ("c", 1): ("only", "string"),
                   ("d", 1): ("n", "double"), ("d", 2): ("m", "string")}
    records = delivered_csv.typed_records(lines.where("file_name = 'a'"), [got["a", i] for i in range(1, 6)])
    assert {(r.id, r["x, y"], r.big) for r in records.where("id <> 2").collect()} == {(1, 0.5, 3000000000), (3, 1000.0, 5)}


def test_records_are_stored_under_their_inferred_columns(spark):
    base = dataset("sf0.001")
    columns = ingest.infer_manifest_schema(spark, base)
    database = columns.inputFiles()[0].split("/")[-3]
    stored = {t.name for t in spark.catalog.listTables(next(d.name for d in spark.catalog.listDatabases()
                                                          if d.locationUri.rstrip("/").endswith(database)))}
    assert "records_0" in stored and columns.count() == columns.select("file_name").distinct().count() * 12


def test_plain_names_mean_the_selected_database(spark):
    base, before = dataset("sf0.001"), spark.catalog.currentDatabase()
    first = workspace.open_user_workspace(spark, base).collect()
    assert first == workspace.open_user_workspace(spark, base).collect() and len(first) == 2
    assert first[0].n_rows == common.passengers(spark, base).count() and spark.catalog.currentDatabase() == before
    with pytest.raises(ValueError), tables.selected_database(spark, first[0].database):
        raise ValueError
    assert spark.catalog.currentDatabase() == before


def test_batch_and_stream_serve_alike(spark):
    base = dataset("sf0.001")
    rows = workflows.save_and_serve_fitted_model(spark, base)
    batch, stream = (rows.where(F.col("mode") == mode).drop("mode") for mode in ("batch", "stream"))
    assert batch.count() == common.clean_rows(spark, base).count()
    assert batch.exceptAll(stream).isEmpty() and stream.exceptAll(batch).isEmpty()
