"""Packing tokenized documents into sequences of a fixed length with little waste.

Blocks of documents are packed best-fit, largest first, wherever they are.
Nearly full sequences are final; the others travel on as single items and are
packed again in fewer blocks, with a little more waste allowed each round.  As
best-fit leaves at most one sequence per block half empty, the number of items
falls quickly and no task ever sees more than one block.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.shared import Steps
from berth.llm.tokenizers import TokenizerFile

BLOCK_ITEMS = 100_000
FIRST_WASTE = 1 / 256
_PIECE = "struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint>"
_ITEM = f"used int, done boolean, pieces array<{_PIECE}>"
_PIECE_TYPE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                         ("ids_crc32", pa.int64())])


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: largest items first, each into the fullest bin that still has room."""
    bins, rooms, open_rooms = np.zeros(len(lengths), np.int64), [[] for _ in range(capacity + 1)], 0
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item] = chosen
        if left := room - length:
            if not rooms[left]:
                open_rooms |= 1 << left
            rooms[left].append(chosen)
    return bins


def _pieces(docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int) -> DataFrame:
    """Every document's token ids with ``end_id`` after them, cut at ``capacity``."""
    def cut(batches):
        encoder, end = tokenizer.encoder(), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for first in range(0, len(batch), 256):
                texts = [text or "" for text in batch.column("text")[first:first + 256].to_pylist()]
                for doc_id, ids in zip(batch.column("doc_id")[first:first + 256].to_pylist(), encoder(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), _PIECE_TYPE)] if rows else [
                pa.array([], field.type) for field in _PIECE_TYPE]
            pieces = pa.StructArray.from_arrays(columns, fields=list(_PIECE_TYPE))
            used = np.array([row[3] for row in rows], np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(used == capacity),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1), pa.int32()), pieces)],
                names=["used", "done", "pieces"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _ITEM)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Place every document (columns doc_id and text) in sequences of at most ``capacity`` tokens.

    A document is its token ids, without added special tokens, and ``end_id``
    after them.  Only documents longer than ``capacity`` are cut, into full
    pieces and a rest.  One row per piece: doc_id, piece (from 0), start (its
    document's ids before it), length, ids_crc32 (of the little-endian 32-bit
    ids), sequence_id, and offset, its gapless place in the sequence.

    A null text counts as the empty text, one ``end_id``.  Repeated rows are
    packed as often as they occur; ties go to the earlier row; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    steps, tokenizer = Steps(spark, "packing"), TokenizerFile(spark, tokenizer_path)
    items = steps.keep(_pieces(docs, tokenizer, capacity, end_id), "items-0")
    packed, waste, turn = [items.where("done")], capacity * FIRST_WASTE, 0
    open_items = items.where("not done")
    count = open_items.count()
    while count:
        blocks, turn = -(-count // block_items), turn + 1

        def pack(batches, last=blocks == 1, waste=waste):
            held = [batch for batch in batches if len(batch)]
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            lengths = table.column("used").to_numpy()
            bins = best_fit(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            members = table.column("pieces").combine_chunks().take(pa.array(order))
            sizes = pc.list_value_length(members).to_numpy(zero_copy_only=False)
            counts = np.bincount(bins[order], sizes).astype(np.int64)
            used = np.bincount(bins, lengths).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), members.flatten())
            yield from pa.table({"used": used, "done": (used >= capacity - waste) | last, "pieces": pieces}).to_batches()

        step = steps.keep(open_items.repartition(blocks).mapInArrow(pack, _ITEM), f"items-{turn}")
        packed.append(step.where("done"))
        open_items, waste = step.where("not done"), min(waste * 2, capacity / 2)
        count = open_items.count()

    def lay_out(batches):
        for batch in batches:
            pieces, sizes = batch.column("pieces").flatten(), pc.list_value_length(batch.column("pieces"))
            sizes = sizes.to_numpy(zero_copy_only=False)
            length = pieces.field("length").to_numpy(zero_copy_only=False)
            before = np.concatenate([[0], np.cumsum(length)])
            firsts = np.repeat(np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64), sizes)
            yield pa.RecordBatch.from_arrays(
                [*pieces.flatten(), pa.array(np.repeat(batch.column("sequence_id").to_numpy(), sizes)),
                 pa.array(before[:-1] - before[firsts])], names=[*(f.name for f in _PIECE_TYPE), "sequence_id", "offset"])

    sequences = packed[0]
    for more in packed[1:]:
        sequences = sequences.unionByName(more)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return steps.finish(numbered.mapInArrow(
        lay_out, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
