"""Retrained and regression trees, segments, record history and labelled requests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from berth import layout
from berth.operators import segments
from berth.plans import common, ingest, modeling, workflows
from berth.session import run_folder
from berth.streaming import jobs
from compare import rows_of_spark
from conftest import dataset


def greedy_error(x: np.ndarray, y: np.ndarray, depth: int) -> float:
    """Squared error of a greedy tree over 0/1 tests of every value: ``x`` has a column per test."""
    best = None
    if depth and len(y) > 1:
        left = x.sum(0)
        right = len(y) - left
        sums = x.T @ y
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((left > 0) & (right > 0), sums**2 / left + (y.sum() - sums)**2 / right - y.sum()**2 / len(y), 0)
        best = int(gain.argmax()) if gain.max() > 1e-9 else None
    if best is None:
        return float(((y - y.mean())**2).sum())
    side = x[:, best] > 0
    return greedy_error(x[side], y[side], depth - 1) + greedy_error(x[~side], y[~side], depth - 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fares_are_predicted_about_as_well_as_by_every_split(spark, folder):
    base = dataset(folder)
    got = modeling.fare_regression(spark, base)
    rows = got.toPandas()
    assert len(rows) == common.passengers(spark, base).count() and rows.notna().all().all()
    train = rows[rows.part == "train"]
    means = train.groupby("predicted").Fare.mean()
    assert np.allclose(means.index, means.values)
    raw = common.train_part(common.passengers(spark, base)).where("Fare is not null and not isnan(Fare)").toPandas()
    tests = [raw[c] <= v for c in modeling.FARE_NUMERIC for v in sorted(raw[c].unique())]
    tests += [raw[c].fillna("(none)") == v for c in modeling.CATEGORICAL for v in raw[c].fillna("(none)").unique()]
    want = greedy_error(np.array(tests, float).T, raw.Fare.to_numpy(), 5)
    assert ((train.Fare - train.predicted)**2).sum() <= want * 1.03**2
    errors = modeling.fare_errors(got).first()
    assert errors.n_test == (rows.part == "test").sum() and errors.rmse < errors.mean_rmse


def test_segments(spark):
    base = dataset("sf0.001")
    numeric = [layout.TREE_FEATURES[c] for c in modeling.NUMERIC]
    found = modeling.segment_passengers(spark, base).toPandas()
    assert found.segment.value_counts().sort_index().is_monotonic_decreasing and set(found.segment) == {1, 2, 3, 4}
    segmented = segments.segment_rows(common.clean_rows(spark, base), numeric, modeling.CATEGORICAL, 4).toPandas()
    points = np.column_stack([segmented[numeric] / segmented[numeric].std()]
                             + [(segmented[c] == v).astype(float) for c in modeling.CATEGORICAL for v in segmented[c].unique()])
    centres = np.array([points[segmented.segment == s].mean(0) for s in range(1, 5)])
    away = ((points[:, None] - centres)**2).sum(2)
    own = away[np.arange(len(points)), segmented.segment - 1]
    assert (own <= away.min(1) + 1e-9).mean() >= 0.99
    draw, best = np.random.default_rng(3), np.inf
    for _ in range(200):
        middle = points[draw.choice(len(points), 4, replace=False)]
        for _ in range(30):
            nearest = ((points[:, None] - middle)**2).sum(2).argmin(1)
            middle = np.array([points[nearest == s].mean(0) if (nearest == s).any() else middle[s] for s in range(4)])
        best = min(best, ((points[:, None] - middle)**2).sum(2).min(1).sum())
    assert own.sum() <= best * 1.05


def test_few_distinct_rows_are_segments_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a")], "n int, kind string")
    assert sorted(tuple(r) for r in segments.segment_rows(rows, ["n"], ["kind"], 4).collect()) == [(1, "a", 2), (2, "a", 1), (2, "a", 1)]
    assert segments.segment_rows(rows.limit(0), ["n"], ["kind"], 4).collect() == []


def test_history_does_not_depend_on_the_order_of_loading(spark):
    base = dataset("sf0.001")
    lines = common.read(spark, base, "manifest_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    db, _ = common.work_database(spark, "history_test")
    ingest.start_history(spark, db, common.passengers(spark, base))
    middle = F.col("file_name") >= files[len(files) // 2]
    ingest.load_history(spark, db, lines.where(middle))
    ingest.load_history(spark, db, lines.where(~middle))
    history = ingest.load_history(spark, db, lines)
    assert rows_of_spark(history) == rows_of_spark(ingest.passenger_history(spark, base))
    merged = ingest.merge_by_key(common.passengers(spark, base).select(*layout.PASSENGER_COLUMNS),
                                 ingest.delivered_csv.good_records(lines.where(~middle)), layout.KEY, ["file_name", "line_no"])
    assert rows_of_spark(ingest.passengers_as_of(history, files[len(files) // 2 - 1])) == rows_of_spark(merged)


def test_requests_and_outcomes_meet_in_any_order(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    columns = {f.name: f.dataType.simpleString() for f in layout.PASSENGER_SCHEMA if f.name != "Survived"}

    def requests(*ids):
        rows = spark.createDataFrame([(i, at) for i in ids], "request_id long, received_at timestamp")
        return rows.select("*", *(F.lit(None).cast(t).alias(c) for c, t in columns.items()))

    def outcomes(*ids):
        return spark.createDataFrame([(i, at, i % 2) for i in ids], "request_id long, observed_at timestamp, Survived int")

    db, root = common.work_database(spark, "labelled_test")
    found = jobs.label_requests(spark, [requests(1, 2, 2), requests(3, 1), requests(5)], [outcomes(3, 9), outcomes(1, 3, 1), outcomes(2, 1)],
                                run_folder(spark, "labelled_test"), f"{db}.labelled")
    assert sorted((r.request_id, r.Survived) for r in found.collect()) == [(1, 1), (2, 0), (3, 1)]


def test_retrained_tree_is_staged(spark):
    base = dataset("sf0.001")
    rows = workflows.retrain_on_outcomes(spark, base).toPandas()
    train = rows[rows.part == "train"]
    assert rows.request_id.is_unique and rows.probability.notna().all() and {"train", "test"} == set(rows.part)
    shares = train.groupby("probability").Survived.mean()
    assert np.allclose(shares.index, shares.values)
    assert ((rows.probability > 0.5) == (rows.prediction == 1)).all()
    assert (train.prediction == train.Survived).mean() >= max(train.Survived.mean(), 1 - train.Survived.mean())
    with pytest.raises(ValueError):
        workflows.retrain_on_outcomes(spark, base, since=dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
