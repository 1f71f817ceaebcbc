"""Corpus jobs over a folder of tables, one function (spark, base) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.decontamination import find_leaks
from berth.llm.html_layout import extract_text
from berth.llm.line_chunks import remove_repeated_chunks
from berth.llm.ngram_join import ngram_jaccard_groups
from berth.llm.packing import pack_documents
from berth.llm.quality_gam import score_quality
from berth.llm.range_shards import range_shards, text_size
from berth.llm.secret_novelty import find_secrets
from berth.llm.term_ball_tree import rank_documents
from berth.llm.token_counts import count_tokens
from berth.llm.toxicity_cnn import score_toxicity
from berth.llm.vector_tree import nearest_vectors
from berth.session import run_folder


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document, by exact five-word shingle similarity of 0.8."""
    return ngram_jaccard_groups(_table(spark, base, "documents"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document; the run starts with an empty count cache, so it costs what a first run costs."""
    return count_tokens(_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model"),
                        run_folder(spark, "token-count-cache"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return pack_documents(_table(spark, base, "documents"), _tokenizer("word_bpe_49k.json"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return score_toxicity(_table(spark, base, "documents"), _table(spark, base, "labels"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain, to keep test material out of training."""
    return find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def documents_without_repeated_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    return remove_repeated_chunks(_table(spark, base, "documents")).select("doc_id", "text", "removed_lines")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and random keys in every document, as spans to be masked."""
    return find_secrets(_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, against all."""
    return nearest_vectors(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, base, "pages"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document when all are written to eight shards of nearly equal size."""
    digest = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = _table(spark, base, "documents").select("doc_id", "text", text_size().alias("size"), digest.alias("text_crc32"))
    return range_shards(docs, 8).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))


def documents_like_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match every benchmark item best by its words, to review what training data is close to it."""
    return rank_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
