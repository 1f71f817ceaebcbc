"""Model fitting and tuning jobs: exact small-feature trees and MLlib trees."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth import layout
from berth.functions import tree_expr
from berth.operators import exact_tree, mllib_trees, segments, splits, trees, tuning
from berth.plans import common
from berth.session import cut_lineage, run_folder
from berth.sources import tables

# The exact small-feature tree: class and family counts by threshold, sex by category set.
EXACT_NUMERIC = ["Pclass", "SibSp", "Parch"]
EXACT_CATEGORICAL = ["Sex"]

# The MLlib tree's seven features, named as in saved trees.
NUMERIC = ["PassengerClass", "Age", "SiblingsSpouses", "ParentsChildren", "Fare"]
CATEGORICAL = ["Sex", "Embarked"]

# What a fare is predicted from, beside the categories.
FARE_NUMERIC = ["Pclass", "SibSp", "Parch"]

DEPTHS = [2, 3, 4, 5, 6]
BINS = [16, 32, 48, 64]
FOLDS = 5


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return common.clean_rows(spark, base)


def model_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with the label, the key and the seven features under their tree names."""
    return clean.select(layout.KEY, layout.LABEL, *[F.col(src).alias(name)
                                                   for name, src in layout.TREE_FEATURES.items()])


# ---------------------------------------------------------------- exact trees

def _exact_models(clean: DataFrame, with_full: bool) -> DataFrame:
    """Training rows with the models each trains: fold models 0-4 (each leaves
    its own fold out) and, with ``with_full``, model 5 (all rows)."""
    train = splits.keyed_folds(common.train_part(clean), layout.KEY, FOLDS)
    ids = list(range(FOLDS)) + ([FOLDS] if with_full else [])
    models = F.filter(F.array(*[F.lit(i) for i in ids]), lambda m: m != F.col("fold"))
    return train.withColumn("model", models), train


def shallow_tree_exact_features(spark: SparkSession, base: str, depth: int = 2) -> DataFrame:
    clean = _clean(spark, base)
    train = common.train_part(clean).withColumn("model", F.lit(0))
    fitted = exact_tree.fit(train, "model", layout.LABEL, EXACT_NUMERIC, EXACT_CATEGORICAL, depth)
    tree = fitted.as_saved_tree(0)
    feature_map = {f: f for f in EXACT_NUMERIC + EXACT_CATEGORICAL}
    scored = trees.tree_predict(common.test_part(clean).select(layout.KEY, *feature_map), tree, feature_map)
    return scored.select(layout.KEY, "probability", "prediction")


def cross_validate_exact_features(spark: SparkSession, base: str, depth: int = 2) -> DataFrame:
    rows, train = _exact_models(_clean(spark, base), with_full=False)
    fitted = exact_tree.fit(rows, "model", layout.LABEL, EXACT_NUMERIC, EXACT_CATEGORICAL, depth)
    acc = exact_tree.fold_accuracy(train, fitted, "fold", layout.LABEL, [depth],
                                   EXACT_NUMERIC + EXACT_CATEGORICAL)
    return acc.select(F.col("model").cast("int").alias("fold"), "n", "accuracy")


def _exact_grid(spark: SparkSession, base: str, with_full: bool):
    clean = _clean(spark, base)
    rows, train = _exact_models(clean, with_full)
    fitted = exact_tree.fit(rows, "model", layout.LABEL, EXACT_NUMERIC, EXACT_CATEGORICAL, max(DEPTHS))
    acc = exact_tree.fold_accuracy(train, fitted, "fold", layout.LABEL, DEPTHS,
                                   EXACT_NUMERIC + EXACT_CATEGORICAL)
    per_depth = acc.groupBy("depth").agg(F.avg("accuracy").alias("mean_accuracy"))
    grid = per_depth.select(F.col("depth").cast("int").alias("maxDepth"),
                            F.explode(F.array(*[F.lit(b) for b in BINS])).alias("maxBins"), "mean_accuracy")
    return clean, fitted, grid


def grid_search_exact_features(spark: SparkSession, base: str) -> DataFrame:
    """Depths 2-6 by bins 16-64; these features have fewer values than any bin
    count, so bins do not change the trees and each depth's score repeats."""
    _, _, grid = _exact_grid(spark, base, with_full=False)
    return grid.select("maxDepth", F.col("maxBins").cast("int"), "mean_accuracy")


def best_params_exact_features(spark: SparkSession, base: str) -> DataFrame:
    clean, fitted, grid = _exact_grid(spark, base, with_full=True)
    depth, bins, mean = mllib_trees.best_point(grid)
    test = common.test_part(clean).withColumn("model", F.lit(FOLDS))
    acc = exact_tree.fold_accuracy(test, fitted, "model", layout.LABEL, [depth],
                                   EXACT_NUMERIC + EXACT_CATEGORICAL).first()
    test_acc = acc["accuracy"] if acc else None
    schema = T.StructType([T.StructField("maxDepth", T.IntegerType()), T.StructField("maxBins", T.IntegerType()),
                           T.StructField("mean_accuracy", T.DoubleType()),
                           T.StructField("test_accuracy", T.DoubleType())])
    return spark.createDataFrame([(depth, bins, mean, test_acc)], schema)


# ---------------------------------------------------------------- MLlib trees

def fit_tree(train: DataFrame, depth: int, bins: int):
    return mllib_trees.tree_pipeline(NUMERIC, CATEGORICAL, layout.LABEL, depth, bins).fit(train)


def tree_fit(spark: SparkSession, base: str, depth: int = 5, bins: int = 32) -> DataFrame:
    """Fit the seven-feature Gini tree on clean training rows; return its node table."""
    train = model_rows(common.train_part(_clean(spark, base)))
    model = fit_tree(train, depth, bins)
    nodes = mllib_trees.node_rows(spark, model, NUMERIC + CATEGORICAL, f"{run_folder(spark, 'tree')}/model")
    return mllib_trees.node_table(spark, {0: nodes})


def _folded_train(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    clean = model_rows(_clean(spark, base))
    train = splits.keyed_folds(common.train_part(clean), layout.KEY, FOLDS)
    return clean, train


def cross_validate(spark: SparkSession, base: str, depth: int = 5, bins: int = 32) -> DataFrame:
    """Five-fold keyed cross-validation of the seven-feature tree."""
    _, train = _folded_train(spark, base)
    per_fold = mllib_trees.grid_scores(train, "fold", layout.LABEL, NUMERIC, CATEGORICAL, [depth], [bins],
                                       run_folder(spark, "cv"), FOLDS)
    return per_fold.select(F.col("fold").cast("int"), "n", "accuracy")


def grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Mean five-fold accuracy for each depth 2-6 and bin count 16, 32, 48, 64."""
    _, train = _folded_train(spark, base)
    per_fold = mllib_trees.grid_scores(train, "fold", layout.LABEL, NUMERIC, CATEGORICAL, DEPTHS, BINS,
                                       run_folder(spark, "grid"), FOLDS)
    return mllib_trees.mean_scores(per_fold)


def best_params(spark: SparkSession, base: str) -> DataFrame:
    grid = grid_search(spark, base).cache()
    depth, bins, mean = mllib_trees.best_point(grid)
    grid.unpersist()
    schema = T.StructType([T.StructField("maxDepth", T.IntegerType()), T.StructField("maxBins", T.IntegerType()),
                           T.StructField("mean_accuracy", T.DoubleType())])
    return spark.createDataFrame([(depth, bins, mean)], schema)


def refit_and_test(spark: SparkSession, clean: DataFrame, depth: int, bins: int):
    """Fit on all training rows with the chosen parameters; accuracy on test rows."""
    train = common.train_part(clean)
    model = fit_tree(train, depth, bins)
    scored = model.transform(common.test_part(clean))
    acc = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col(layout.LABEL).cast("double")).cast("double"))
                     .alias("accuracy")).first()
    return model, acc["n"], acc["accuracy"]


def final_model(spark: SparkSession, base: str) -> DataFrame:
    """Tune, refit the best tree on all training rows, report its test accuracy."""
    clean, train = _folded_train(spark, base)
    per_fold = mllib_trees.grid_scores(train, "fold", layout.LABEL, NUMERIC, CATEGORICAL, DEPTHS, BINS,
                                       run_folder(spark, "grid"), FOLDS)
    depth, bins, mean = mllib_trees.best_point(mllib_trees.mean_scores(per_fold))
    _, n, acc = refit_and_test(spark, clean, depth, bins)
    schema = T.StructType([T.StructField("maxDepth", T.IntegerType()), T.StructField("maxBins", T.IntegerType()),
                           T.StructField("mean_accuracy", T.DoubleType()), T.StructField("n_test", T.LongType()),
                           T.StructField("test_accuracy", T.DoubleType())])
    return spark.createDataFrame([(depth, bins, mean, n, acc)], schema)


def logistic_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Mean five-fold accuracy of a logistic regression for each strength of its penalty, to set beside the trees."""
    _, train = _folded_train(spark, base)
    indexed, encoded = ([f"{c}_{kind}" for c in CATEGORICAL] for kind in ("index", "flags"))
    regression = LogisticRegression(labelCol=layout.LABEL, maxIter=20)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=NUMERIC + encoded, outputCol="features"), regression])
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.0, 0.1]).build()
    scores, _ = tuning.cross_validated(train.withColumn("fold", F.col("fold").cast("int")), "fold", FOLDS, pipeline, grid,
                                       MulticlassClassificationEvaluator(labelCol=layout.LABEL, metricName="accuracy"))
    return scores.select(F.col("params.regParam").cast("double").alias("regParam"),
                         F.col("mean_score").alias("mean_accuracy"))


def tune_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of a logistic regression with and without intercept and scaling, on the trees' training rows.

    Every fit runs to its optimum: mean log loss plus 0.005 times the sum of
    squared weights, of scaled features where they are standardized.
    """
    clean, _ = common.clean_passengers(common.passengers(spark, base))
    train = splits.keyed_folds(common.train_part(clean), layout.KEY, FOLDS)
    rows = cut_lineage(VectorAssembler(inputCols=layout.FEATURES, outputCol="features").transform(train)
                       .select(layout.LABEL, "features", F.col("fold").cast("int").alias("fold")))
    regression = LogisticRegression(labelCol=layout.LABEL, regParam=0.01, maxIter=1000, tol=1e-10)
    grid = (ParamGridBuilder().addGrid(regression.fitIntercept, [True, False])
            .addGrid(regression.standardization, [True, False]).build())
    scores, _ = tuning.cross_validated(rows, "fold", FOLDS, regression, grid,
                                       MulticlassClassificationEvaluator(labelCol=layout.LABEL, metricName="accuracy"))
    order = F.struct((-F.col("mean_score")).alias("worse"), "point")
    best = scores.agg(F.min_by("point", order)).first()[0]
    return scores.select(F.col("params.fitIntercept").cast("boolean").alias("fit_intercept"),
                         F.col("params.standardization").cast("boolean").alias("standardize"),
                         F.col("mean_score").alias("mean_accuracy"), (F.col("point") == best).alias("best"))


# ---------------------------------------------------------------- fares and segments

def fare_regression(spark: SparkSession, base: str) -> DataFrame:
    """Predict every passenger's Fare with a regression tree, and fill in the missing ones.

    The errors on the test rows are stored beside the predictions, in ``fare_errors``.
    """
    known = F.col("Fare").isNotNull() & ~F.isnan("Fare")
    rows = common.keyed(common.passengers(spark, base, [layout.KEY, "Fare", *FARE_NUMERIC, *CATEGORICAL])).withColumn(
        "part", F.when(known, F.col("part")).otherwise("missing"))
    train = rows.where("part = 'train'")
    if train.isEmpty():
        raise ValueError("no training rows with a fare")
    model = mllib_trees.fit_regression_tree(train, "Fare", FARE_NUMERIC, CATEGORICAL)
    predicted = model.transform(rows).select(layout.KEY, "part", F.when(known, F.col("Fare")).otherwise(F.col("predicted")).alias("Fare"),
                                             "predicted")
    db, _ = common.work_database(spark, "fares")
    tables.table_write(predicted, "predicted_fares", db)
    predicted = tables.table_scan(spark, "predicted_fares", db)
    tables.table_write(fare_errors(predicted), "fare_errors", db)
    return predicted


def fare_errors(predicted: DataFrame) -> DataFrame:
    """Root mean squared error on the test rows: the tree's (``rmse``) and that of the training mean (``mean_rmse``)."""
    mean = predicted.where("part = 'train'").agg(F.avg("Fare")).first()[0]
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("Fare") - guess, 2)))
    return predicted.where("part = 'test'").agg(F.count("*").alias("n_test"), error(F.col("predicted")).alias("rmse"),
                                                error(F.lit(mean)).alias("mean_rmse"))


def segment_passengers(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The segment of every clean passenger, found without the label; ``segment_profile`` is stored beside it."""
    db, _ = common.work_database(spark, "segments")
    numeric = [layout.TREE_FEATURES[name] for name in NUMERIC]
    tables.table_write(segments.segment_rows(_clean(spark, base), numeric, CATEGORICAL, k), "segments", db)
    segmented = tables.table_scan(spark, "segments", db)
    tables.table_write(segments.segment_profile(segmented, numeric, layout.LABEL), "segment_profile", db)
    return segmented.select(layout.KEY, "segment")


def scored_by_tree(df: DataFrame, tree: tree_expr.Tree) -> DataFrame:
    return trees.tree_predict(df, tree, {n: n for n in NUMERIC + CATEGORICAL})
