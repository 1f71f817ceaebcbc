"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from berth.llm.decontamination import without_leaks
from berth.llm.line_chunks import drop_repeated_passages
from berth.llm.ngram_join import one_per_group
from berth.llm.packing import pack_documents
from berth.llm.quality_gam import keep_good_documents
from berth.llm.shared import Steps, bound_memory


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality model accepts."""
    bound_memory(spark)
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier one has."""
    bound_memory(spark)
    return drop_repeated_passages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    bound_memory(spark)
    return one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    bound_memory(spark)
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents in training sequences of at most 2,048 tokens."""
    bound_memory(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared folder and read by the next stage."""
    steps = Steps(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = steps.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
