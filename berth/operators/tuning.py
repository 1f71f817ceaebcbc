"""Cross-validation of any MLlib estimator over any parameter grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame


def cross_validated(rows: DataFrame, fold_col: str, folds: int, estimator: Estimator, grid: Sequence[dict],
                    evaluator: Evaluator, parallelism: int = 4) -> tuple[DataFrame, Model]:
    """Scores of every grid point, and the best point refitted on all rows.

    ``grid`` holds parameter maps as ``ParamGridBuilder`` makes them; folds are
    the values 0 to ``folds`` - 1 of the integer column ``fold_col``.  The scores
    have a row (point, params, mean_score, std_score) per grid point.  A fold
    without rows is an error.
    """
    fitted = CrossValidator(estimator=estimator, estimatorParamMaps=list(grid), evaluator=evaluator, numFolds=folds,
                            foldCol=fold_col, parallelism=parallelism).fit(rows)
    scores = [(i, {param.name: str(value) for param, value in point.items()}, float(mean), float(std))
              for i, (point, mean, std) in enumerate(zip(grid, fitted.avgMetrics, fitted.stdMetrics))]
    return (rows.sparkSession.createDataFrame(
        scores, "point int, params map<string,string>, mean_score double, std_score double"), fitted.bestModel)
