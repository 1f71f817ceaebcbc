"""Helpers shared by the corpus operators: stored steps, text buffers, word hashes, skew-safe lookups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.session import checkpoint_root, run_folder

CHUNK_BYTES = 1 << 18
WORD_WIDTH = 5

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SLOT_CODES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


class Steps:
    """Intermediate tables of one run, written under the shared checkpoint folder.

    A written step cuts the lineage, so a lost executor costs only the reading
    task.  ``discard`` deletes steps that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        checkpoint_root(spark)
        self.spark, self.root, self.made = spark, run_folder(spark, label), set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in self.made.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.made.discard(name)

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the result, delete every other step, and read the result back."""
        earlier = set(self.made)
        result = self.keep(df, "result")
        self.discard(*earlier)
        return result


def text_batches(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into runs of whole texts of about ``chunk_bytes``.

    Yields (first row, end row, UTF-8 bytes, offsets of each text in them);
    null is read as the empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        end = min(len(texts), max(first + 1, end))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def _word_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                      for base in (_BASE, _BASE_INVERSE)]
    return _powers[0], _powers[1]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ``gaps``) and the number of the first word of each text."""
    solid = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, independent of their position, with A-Z read as a-z."""
    powers, inverses = _word_powers(len(data) + 1)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[_LOWER[data]] * powers[:len(data)])])
    return mix((running[ends] - running[starts]) * inverses[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = WORD_WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the position of the first one of each text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    counts = np.diff(first)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    where = np.concatenate([[0], np.cumsum(per_text)])
    total = int(where[-1])
    at = np.arange(total) + np.repeat(first[:-1] - where[:-1], per_text)
    limit = np.repeat(first[1:], per_text)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(total, np.uint64)
    for slot in range(width):
        out += np.where(at + slot < limit, mix(padded[at + slot] ^ _SLOT_CODES[slot]), np.uint64(slot))
    return mix(out), where


def membership_bits(keys: DataFrame, column: str, log_bits: int = 25) -> np.ndarray:
    """A fixed-size bit map (4 MB by default) of the hashes of a long column.

    ``in_bits`` answers "maybe present" or "surely absent", whatever the
    number of keys, so it can only spare work, never lose a row.
    """
    slot = F.col(column).bitwiseAND((1 << log_bits) - 1)
    words = (keys.select(F.shiftright(slot, 5).alias("word"),
                         F.expr(f"shiftleft(1L, cast({column} & 31 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << (log_bits - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return table


def in_bits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype(np.int64) & (len(table) * 32 - 1)
    return (table[slot >> 5] >> (slot & 31).astype(np.uint32)) & np.uint32(1) == 1


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from every training: one in four, by the CRC of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts, languages and labels (column ``y``) of at most ``rows`` documents that may be learnt from.

    The rows are those with the smallest id hashes.  Their ids are few, so they
    are broadcast and the documents stay where they are.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text", *(c for c in ("lang",) if c in docs.columns)).join(F.broadcast(chosen), "doc_id")


def bound_memory(spark: SparkSession) -> None:
    """Let the session read texts and pass them to Python in small batches, and write small Parquet row groups.

    Long texts would otherwise fill an executor that runs several tasks and
    their Python workers at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    spark.conf.set("parquet.block.size", str(16 << 20))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "512")
