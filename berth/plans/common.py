"""Shared steps of the passenger jobs: reading tables, clean rows, splits, work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth import layout
from berth.functions.tree_expr import Tree, load_trees
from berth.operators import cleaning, splits
from berth.session import run_folder
from berth.sources import tables


def read(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """A table of the data folder ``base`` (``<base>/<name>.parquet``)."""
    return tables.read_parquet(spark, layout.table_path(base, name), columns)


def passengers(spark: SparkSession, base: str, columns=None) -> DataFrame:
    return read(spark, base, "passengers", columns)


def clean_raw(df: DataFrame) -> DataFrame:
    """Clean rows in raw column names: every required column holds a value."""
    return cleaning.complete_rows(df, layout.REQUIRED)


def clean_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean passenger rows of a data folder: the key and the required columns."""
    return clean_raw(passengers(spark, base, [layout.KEY] + layout.REQUIRED))


def clean_passengers(df: DataFrame):
    """The clean table (key carried outside the features) and its fitted indexers."""
    return cleaning.clean_table(df, layout.LABEL, layout.RENAMES, layout.DROPPED,
                                layout.CATEGORICAL, key=layout.KEY)


def keyed(df: DataFrame, seed: int = 10) -> DataFrame:
    return splits.keyed_split(df, layout.KEY, seed)


def train_part(df: DataFrame, seed: int = 10) -> DataFrame:
    return splits.train_rows(df, layout.KEY, seed)


def test_part(df: DataFrame, seed: int = 10) -> DataFrame:
    return splits.test_rows(df, layout.KEY, seed)


def trees(spark: SparkSession, base: str, artifact_ids=None) -> dict[int, Tree]:
    return load_trees(read(spark, base, "tree_nodes"), artifact_ids)


def default_artifact(spark: SparkSession, base: str) -> int:
    """The smallest artifact id that has a split, else the smallest artifact id."""
    nodes = read(spark, base, "tree_nodes", ["artifact_id", "left_child"])
    row = (nodes.groupBy("artifact_id").agg(F.max("left_child").alias("m"))
           .orderBy((F.col("m") < 0).cast("int"), "artifact_id").limit(1).collect())
    if not row:
        raise ValueError("no saved trees")
    return int(row[0]["artifact_id"])


def scorable(df: DataFrame) -> DataFrame:
    """Unlabelled rows whose seven features all hold a value."""
    return cleaning.complete_rows(df, layout.SCORABLE)


def work_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh database at a fresh location under the checkpoint folder."""
    location = run_folder(spark, label)
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    tables.create_database(spark, name, location)
    return name, location
