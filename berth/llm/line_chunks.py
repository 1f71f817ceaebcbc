"""Removal of passages of several lines that occur more than once in a corpus.

From every line, the shortest run of lines that is long enough to count as a
passage is taken as a chunk, once downwards and once upwards.  These chunks
depend only on the lines inside them and together cover every longer passage,
so a repeated passage is found whole wherever it stands.  Chunks whose hash
occurs again are compared byte for byte with their first occurrence, which
stays; the lines of the others go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from berth.functions.lookup import look_up
from berth.llm.shared import Steps, hash_spans, in_bits, membership_bits, mix, text_batches, word_spans

LEAST_WORDS = 10
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def chunk_rows(texts: pa.Array):
    """All chunks of every text: row, first and end byte, hash, and the bytes from first to end.

    A chunk has at least two lines with words and ``LEAST_WORDS`` words in all,
    and no fewer lines would do from its first line on or up to its last.
    Lines are separated by newlines and blank lines belong to the chunk around them.
    """
    for first, _, data, offsets in text_batches(texts):
        starts, ends, _ = word_spans(data, offsets, _NEWLINE)
        word_starts = word_spans(data, offsets)[0]
        before = np.searchsorted(word_starts, starts)
        filled = np.searchsorted(word_starts, ends) > before
        starts, ends = starts[filled], ends[filled]
        if len(starts) < 2:
            continue
        words = np.append(before[filled], len(word_starts))
        row = np.searchsorted(offsets, starts, "right") - 1
        lines, at = hash_spans(data, starts, ends), np.arange(len(starts))
        down = np.maximum(at + 1, np.searchsorted(words, words[:-1] + LEAST_WORDS) - 1)
        up = np.minimum(at - 1, np.searchsorted(words, words[1:] - LEAST_WORDS, "right") - 1)
        new = (up >= 0) & (down[up] != at)
        begin, finish = np.concatenate([at, up[new]]), np.concatenate([down, at[new]])
        begin, finish = begin[finish < len(at)], finish[finish < len(at)]
        inside = row[begin] == row[finish]
        begin, finish = begin[inside], finish[inside]
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(lines), _STEP)]))
        inverse = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(lines), np.uint64(pow(int(_STEP), -1, 2**64)))]))
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * powers[:-1])])
        hashes = mix((running[finish + 1] - running[begin]) * inverse[begin] + (finish - begin).astype(np.uint64))
        yield (first + row[begin], starts[begin] - offsets[row[begin]], ends[finish] - offsets[row[begin]],
               hashes.view(np.int64), data, starts[begin], ends[finish])


def repeated_spans(docs: DataFrame, steps: Steps) -> DataFrame:
    """(document, spans) for every text that loses something; spans are (start, end) in bytes.

    ``docs`` has columns document, a key that rows with the same id and text share, doc_id and text.
    """
    def chunks(batches):
        for batch in batches:
            ids = batch.column("document").to_numpy()
            for rows, start, end, hashes, *_ in chunk_rows(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(mix(ids[rows].view(np.uint64) ^ start.astype(
                    np.uint64)).view(np.int64))], names=["chunk", "place"])

    found = docs.select("document", "text").mapInArrow(chunks, "chunk long, place long")
    again = steps.keep(found.groupBy("chunk").agg(F.min("place").alias("low"), F.max("place").alias("high"))
                       .where("low < high").select("chunk"), "repeated")
    wanted = docs.sparkSession.sparkContext.broadcast(membership_bits(again, "chunk"))

    def bodies(batches):
        for batch in batches:
            for rows, start, end, hashes, data, begin, finish in chunk_rows(batch.column("text")):
                kept = np.flatnonzero(in_bits(wanted.value, hashes))
                body = [data[begin[i]:finish[i]].tobytes() for i in kept]
                rows = pa.array(rows[kept])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").take(rows), batch.column("doc_id").take(rows), pa.array(start[kept]),
                     pa.array(end[kept]), pa.array(body, pa.binary())],
                    names=["document", "doc_id", "start", "end", "body"])

    schema = "document long, doc_id long, start long, end long, body binary"
    # Chunk hashes ignore case and blank lines; each exact wording has its own first occurrence.
    occurrences = steps.keep(docs.select("document", "doc_id", "text").mapInArrow(bodies, schema)
                             .withColumn("wording", F.md5("body")), "occurrences")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "document", "start")
    firsts = (occurrences.groupBy("wording").agg(F.min(place).alias("first"), F.min_by("body", place).alias("first_body"),
                                                 F.count("*").alias("uses")).where("uses > 1"))
    firsts = steps.keep(firsts, "firsts")
    compared = look_up(occurrences, firsts, "wording", "uses", occurrences.count())
    here = F.col("document") == F.col("first.document")
    copies = compared.where((F.col("body") == F.col("first_body")) & ~(here & (F.col("start") == F.col("first.start"))))
    # A copy that begins inside the first occurrence loses only the lines after it.
    first_end = F.col("first.start") + F.octet_length("body") + 1
    copies = copies.withColumn("start", F.when(here, F.greatest("start", first_end)).otherwise(F.col("start")))
    return steps.keep(copies.groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed_lines", LongType())]))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the lines inside the spans, and how many lines with text that were."""
    out = []
    for text, ranges in zip(texts.to_pylist(), spans.to_pylist()):
        data, kept, removed, at = text.encode(), [], 0, 0
        for span in sorted(ranges, key=lambda r: (r["start"], -r["end"])):
            start, end = max(span["start"], at), span["end"]
            if end > start:
                kept.append(data[at:start])
                removed += sum(1 for line in data[start:end].split(b"\n") if line)
                at = end + (data[end:end + 1] == b"\n")
        kept.append(data[at:])
        out.append({"text": b"".join(kept).removesuffix(b"\n" if at >= len(data) else b"").decode(), "removed_lines": removed})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed_lines", pa.int64())]))


def remove_repeated_chunks(docs: DataFrame, count_column: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated multi-line chunks cut from column ``text``, and the number of lines cut in ``count_column``.

    The occurrence in the document with the smallest doc_id stays (null ids come
    last), the first one there if it repeats within the document.  All other
    columns and all rows stay; a text may become empty.  A column of ``docs`` named
    like ``count_column`` is replaced.

    Null texts stay null and lose nothing.  Rows with the same id and text count
    as one document and stay alike.  An empty table gives none.
    """
    steps = Steps(docs.sparkSession, "line-chunks")
    docs = docs.drop(count_column)
    document = F.xxhash64("doc_id", "text")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", document.alias("document"))
    spans = repeated_spans(keyed.where("text is not null"), steps)
    wanted = docs.sparkSession.sparkContext.broadcast(membership_bits(spans, "document"))

    @F.arrow_udf("boolean")
    def touched(documents: pa.Array) -> pa.Array:
        return pa.array(in_bits(wanted.value, documents.to_numpy(zero_copy_only=False)))

    maybe = touched(document)
    spans = spans.select(F.col("document").alias("_document"), F.col("spans").alias("_spans"))
    joined = docs.where(maybe).join(spans, document == F.col("_document"), "left")
    cut = joined.withColumn("_cut", F.when(F.col("_spans").isNotNull(), _cut(
        F.coalesce("text", F.lit("")), F.coalesce("_spans", F.array().cast("array<struct<start: bigint, end: bigint>>")))))
    changed = cut.select(*(F.coalesce("_cut.text", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns),
                         F.coalesce("_cut.removed_lines", F.lit(0)).alias(count_column))
    return docs.where(~maybe).withColumn(count_column, F.lit(0).cast("long")).unionByName(changed)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks cut out, without the rows of which nothing is left.

    Null and empty texts had nothing to lose and stay, as do repeated rows (same
    id and text); every column of ``docs`` stays as it is but for ``text``.
    """
    kept = remove_repeated_chunks(docs, "_removed_lines")
    return kept.where("_removed_lines = 0 or trim(text) <> ''").drop("_removed_lines")
