"""Token counts of documents through a digest cache: every distinct text is encoded once, ever."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.lookup import look_up
from berth.llm.shared import Steps
from berth.llm.tokenizers import TokenizerFile

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 4096) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens, over_limit) per row of ``docs`` (columns doc_id and text).

    ``cache_path`` is a Parquet folder of counts by content digest and tokenizer
    version, made on first use and shared by later runs.  Texts it does not
    know are encoded once per distinct content and appended.  Counts leave out
    begin, end and other added tokens.

    A null text counts as the empty text: no bytes, no tokens.  Repeated rows
    and null ids stay; an empty table gives none.  Should two runs append the
    same text, either count serves.
    """
    spark = docs.sparkSession
    steps, tokenizer = Steps(spark, "token-counts"), TokenizerFile(spark, tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    content = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = steps.keep(content.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "rows")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == tokenizer.version)

    def encode(batches):
        encoder = tokenizer.encoder()
        for batch in batches:
            counts = [len(ids) // 4 for first in range(0, len(batch), 256)
                      for ids in encoder(batch.column("text")[first:first + 256].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([tokenizer.version] * len(batch)),
                                              pa.array(counts, pa.int64())], names=["digest", "tokenizer", "n_tokens"])

    misses = content.select("digest", "text").join(known.select("digest"), "digest", "left_anti")
    (misses.dropDuplicates(["digest"]).mapInArrow(encode, CACHE_SCHEMA)
     .write.mode("append").parquet(cache_path))

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == tokenizer.version)
    uses = rows.groupBy("digest").agg(F.count("*").alias("uses"))
    counts = steps.keep(known.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")).join(uses, "digest"), "counts")
    counted = look_up(rows, counts, "digest", "uses", rows.count())
    return steps.finish(counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
