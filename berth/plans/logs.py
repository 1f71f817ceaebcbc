"""The append-only logs of a data folder together with the records that a job appends to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from berth.plans import common

REGISTRY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("stage", T.StringType()), T.StructField("source", T.StringType())])


@dataclass
class Logs:
    """Stored logs plus this run's appended records."""
    spark: SparkSession
    base: str
    root: str

    def _union(self, name: str, columns: list[str] | None, appended: str) -> DataFrame:
        stored = common.read(self.spark, self.base, name, columns)
        try:
            extra = self.spark.read.parquet(appended)
        except AnalysisException:
            return stored
        return stored.unionByName(extra.select(*stored.columns))

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    @property
    def registry_path(self) -> str:
        return f"{self.root}/registry_events"

    @property
    def trees_path(self) -> str:
        return f"{self.root}/tree_nodes"

    def run_log(self) -> DataFrame:
        return self._union("run_log", None, self.run_log_path)

    def registry(self) -> DataFrame:
        return self._union("registry_events", ["seq", "name", "action", "version", "stage", "source"],
                           self.registry_path)

    def tree_nodes(self) -> DataFrame:
        return self._union("tree_nodes", None, self.trees_path)
