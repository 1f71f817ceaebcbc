"""Secrets in texts: known shapes, and strings that neither their surroundings nor common words explain.

Every string of a known shape, and every long string shortly after a sensitive
word, is compressed with a zstandard dictionary made of the text around it and
of the words that are common in the whole corpus.  A name, path or repeated
value adds few bytes; a random key adds its full length.  Strings of known
shape are reported with that measure, others only if it reaches a threshold.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.shared import Steps

SHAPES = {
    "assign": re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_ASSIGNED = 6
NOVELTY = 0.97
AROUND = 160
DICTIONARY_WORDS = 8000
COUNTED_AT_ONCE = 200_000
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}", re.A)
_SENSITIVE = re.compile(r"key|secret|token|passw|pwd|auth|credential|bearer|private|signature", re.I | re.A)
_WORD = re.compile(r"[A-Za-z][a-z]{3,15}", re.A)
#: Stands before every measured string and in its dictionary, so that fixed costs of a compressed block cancel out.
_CARRIER = b"~0~1~2~3~4~5~6~7~8~9~" * 2
#: The fast strategy with a target length leaves literals as they are, so a byte that nothing explains costs a byte.
_MEASURE = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, window_log=18,
                                               hash_log=16, write_content_size=False)


def known_shapes(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret of a known shape, by start and then in the order of ``SHAPES``."""
    found = [(m.start(), order, m.end(), kind) for order, (kind, shape) in enumerate(SHAPES.items())
             for m in shape.finditer(text) if kind != "assign" or len(m[2]) >= LEAST_ASSIGNED]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the long strings with a sensitive word up to 40 characters before them."""
    for m in _CANDIDATE.finditer(text):
        if _SENSITIVE.search(text, max(0, m.start() - 40), m.start()):
            yield m.span()


def novelty(text: str, start: int, end: int, words: bytes) -> float:
    """Compressed bytes that ``text[start:end]`` adds, per byte, to the text around it and the common ``words``."""
    around = f"{text[max(0, start - AROUND):start]}\n{text[end:end + AROUND]}".encode()
    primed = zstandard.ZstdCompressionDict(words + around + _CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(compression_params=_MEASURE, dict_data=primed)
    value = text[start:end].encode()
    return (len(compressor.compress(_CARRIER + value)) - len(compressor.compress(_CARRIER))) / len(value)


def common_words(docs: DataFrame) -> bytes:
    """The ``DICTIONARY_WORDS`` commonest words and parts of identifiers of all texts, commonest last, as zstandard wants them.

    Candidates themselves are not counted: a key that thousands of copies share stays new.
    """
    def count(batches):
        found = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                  names=["word", "uses"])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                at = 0
                for start, end in candidates(text or ""):
                    found.update(_WORD.findall(text, at, start))
                    at = end
                found.update(_WORD.findall(text or "", at))
                if len(found) > COUNTED_AT_ONCE:
                    yield rows()
                    found.clear()
        yield rows()

    counts = docs.select("text").mapInArrow(count, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    size = F.floor(F.log2("uses") * 8)
    counts = Steps(docs.sparkSession, "common-words").keep(counts.where("uses > 1").withColumn("size", size), "counts")
    # Every partition would send that many words to the driver; first leave out those surely too rare.
    least, more = 0, 0
    for row in counts.groupBy("size").count().orderBy(F.desc("size")).collect():
        least, more = row["size"], more + row["count"]
        if more >= DICTIONARY_WORDS:
            break
    top = counts.where(F.col("size") >= least).orderBy(F.desc("uses"), "word").limit(DICTIONARY_WORDS).collect()
    return "".join(row["word"] + "\n" for row in reversed(top)).encode()


def find_secrets(docs: DataFrame, threshold: float = NOVELTY) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text) with the secrets found in its text.

    n_assign, n_access and n_hex count the known shapes; base_sha256 is the
    SHA-256 of their spans, written kind:start:end in code points and joined
    with commas; spans lists these and the ``novel`` ones likewise.  novelty holds
    for each span in that order the compressed bytes that its value adds per
    byte: about 1 for a random key, little for a placeholder or a plain word.

    A null text counts as the empty text; without secrets, spans and novelty
    are empty and the digest is that of the empty string.  Repeated rows stay; an empty table
    gives none.
    """
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs))

    def scan(batches):
        spell = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                base = known_shapes(text)
                # What is measured of an assignment is the value, not the name before it.
                found = [(span, novelty(text, SHAPES["assign"].match(text, *span[:2]).start(2) if span[2] == "assign" else span[0],
                                        span[1], words.value)) for span in base]
                for start, end in candidates(text):
                    if not any(s < end and start < e for s, e, _ in base):
                        added = novelty(text, start, end, words.value)
                        if added >= threshold:
                            found.append(((start, end, "novel"), added))
                found.sort(key=lambda item: item[0][0])
                kinds = [kind for *_, kind in base]
                out.append((*(kinds.count(kind) for kind in SHAPES), hashlib.sha256(spell(base).encode()).hexdigest(),
                            spell(span for span, _ in found), [added for _, added in found]))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.string()) for c in columns[3:5]), pa.array(columns[5], pa.list_(pa.float64()))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "novelty"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, novelty array<double>")
