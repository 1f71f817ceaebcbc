"""Cross-validation of any estimator, and registered pipelines served in batch and as a stream."""

import pytest
from conftest import dataset
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder

from berth import layout
from berth.operators import tuning
from berth.plans import common, evaluation, workflows


def test_cross_validated_scores_equal_fits_by_hand(spark):
    rows = spark.createDataFrame([(float(i % 3 == 0), float(i % 3), float(i % 5), i % 2) for i in range(60)],
                                 "label double, a double, b double, fold int")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    bayes, judge = NaiveBayes(), MulticlassClassificationEvaluator(metricName="accuracy")
    grid = ParamGridBuilder().addGrid(bayes.smoothing, [0.5, 50.0]).build()
    scores, _ = tuning.cross_validated(rows, "fold", 2, bayes, grid, judge)
    for row, point in zip(scores.orderBy("point").collect(), grid):
        by_hand = [judge.evaluate(bayes.fit(rows.where(f"fold <> {k}"), point).transform(rows.where(f"fold = {k}")))
                   for k in (0, 1)]
        assert row.mean_score == pytest.approx(sum(by_hand) / 2)
        assert row.params == {"smoothing": str(point[bayes.smoothing])}


def test_saved_pipeline_predicts_alike_in_batch_and_stream(spark):
    base = dataset("sf0.001")
    served = workflows.serve_saved_pipeline(spark, base).collect()
    assert len(served) == common.clean_rows(spark, base).select(layout.KEY).distinct().count()
    assert all(r.version == 1 and r.prediction == r.stream_prediction for r in served)
    assert {r.prediction for r in served} == {0.0, 1.0}


def test_evaluated_runs_continue_the_run_log(spark):
    base = dataset("sf0.001")
    rows = evaluation.evaluate_runs(spark, base).collect()
    trees = {r.artifact_id for r in common.read(spark, base, "tree_nodes", ["artifact_id"]).distinct().collect()}
    assert {r.artifact_id for r in rows} == trees and len(rows) == 3 * len(trees)
