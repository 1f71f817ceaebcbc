"""Natural segments of rows with numeric and categorical columns, found by k-means."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.session import cut_lineage


def segment_rows(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], k: int, starts: int = 10) -> DataFrame:
    """Append ``segment``, numbered from 1 by descending size: one of at most ``k`` groups of similar rows.

    Numbers are divided by their sample standard deviation (a constant column
    takes no part), and every category is a 0/1 coordinate.  The best of
    ``starts`` k-means runs counts, as a single one may end in a poor optimum.
    With ``k`` distinct rows or fewer, each is a segment of its own.  The
    columns must hold a value in every row.
    """
    columns = [*numeric, *categorical]
    few = df.select(*columns).distinct().limit(k + 1).collect()
    if not few:
        return df.withColumn("segment", F.lit(None).cast("int"))
    if len(few) <= k:
        own = df.sparkSession.createDataFrame([(*row, i) for i, row in enumerate(few)],
                                              df.select(*columns).withColumn("_group", F.lit(0)).schema)
        grouped = df.join(F.broadcast(own), columns)
    else:
        spread = df.agg(*(F.stddev_samp(c).alias(c) for c in numeric)).first()
        scaled = {f"_{c}_scaled": F.col(c) / spread[c] if spread[c] else F.lit(0.0) for c in numeric}
        indexed, flags = ([f"_{c}_{kind}" for c in categorical] for kind in ("index", "flags"))
        stages = [StringIndexer(inputCols=list(categorical), outputCols=indexed),
                  OneHotEncoder(inputCols=indexed, outputCols=flags, dropLast=False),
                  VectorAssembler(inputCols=[*scaled, *flags], outputCol="_point")]
        rows = df.withColumns(scaled)
        points = cut_lineage(Pipeline(stages=stages).fit(rows).transform(rows).select(*df.columns, "_point"))

        def run(seed: int):
            return KMeans(k=k, featuresCol="_point", predictionCol="_group", maxIter=200, tol=1e-8, seed=seed).fit(points)

        with ThreadPoolExecutor(max_workers=4) as pool:
            best = min(pool.map(run, range(starts)), key=lambda model: model.summary.trainingCost)
        grouped = best.transform(points)
    sizes = grouped.groupBy("_group").count().orderBy(F.desc("count"), "_group").collect()
    number = F.create_map(*(F.lit(x) for place, row in enumerate(sizes, 1) for x in (row["_group"], place)))
    return grouped.select(*df.columns, number[F.col("_group")].alias("segment"))


def segment_profile(segmented: DataFrame, numeric: Sequence[str], label: str) -> DataFrame:
    """Per segment: its rows, the mean of every numeric column and the share of ``label`` 1."""
    return segmented.groupBy("segment").agg(F.count("*").alias("n"), *(F.avg(c).alias(f"mean_{c}") for c in numeric),
                                            F.avg((F.col(label) == 1).cast("double")).alias(f"{label}_rate"))
