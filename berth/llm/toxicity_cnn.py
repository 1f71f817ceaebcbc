"""Toxic texts by a small convolutional network over hashed words, trained on all labelled texts at once.

A word's vector is the sum of the vectors of its hash and of the hash of its
beginning, so inflected and compound forms share what their stem has taught.
Filters of one to three words slide over the text; the largest response of each
filter anywhere in the text goes into a logistic output.  Every shard of the
texts trains a copy of the network with numpy; after each epoch the copies are
averaged.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import deepcopy
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import scan
from berth.llm.shared import hash_spans, held_out, in_bits, membership_bits, text_batches, word_spans
from berth.session import cut_lineage

SHARD_TEXTS = 8_000
ADDED_AT_ONCE = 8
SLOT_BITS = 15
STEM_BYTES = 6
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
RARE = 4
_GAPS = np.ones(256, bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_slots(texts: pa.Array):
    """Per run of texts: first row, end row, (words, 2) slots of words and stems, and the first word of each text."""
    for first, end, data, offsets in text_batches(texts):
        starts, ends, at = word_spans(data, offsets, _GAPS)
        whole = hash_spans(data, starts, ends) >> np.uint64(64 - SLOT_BITS)
        stems = hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) >> np.uint64(64 - SLOT_BITS)
        yield first, end, np.column_stack([whole, stems + np.uint64(1 << SLOT_BITS)]).astype(np.int32), at


@dataclass
class ConvolutionalModel:
    """Word vectors, filters by width, output weights and the decision threshold of each language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, evidence: np.ndarray, share: float, seed: int) -> ConvolutionalModel:
        """Near-silent word vectors but for the first component, which holds ``evidence``; all filters respond to it."""
        draw = np.random.default_rng(seed)
        vectors = draw.normal(0, 0.01, (len(evidence), SIZE)).astype(np.float32)
        vectors[:, 0] = evidence
        filters = [draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for weights in filters:
            weights[:, 0] = np.abs(weights[:, 0]) + 0.2
        return cls(vectors, filters, [np.full(FILTERS, -0.1, np.float32) for _ in WIDTHS],
                   np.full(FILTERS * len(WIDTHS), 0.1, np.float32), float(np.log(share / (1 - share))))

    def responses(self, slots: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter in every text, and the word where it starts (-1: none above 0)."""
        n, most = len(at) - 1, max(WIDTHS)
        words = np.zeros((len(slots) + most, SIZE), np.float32)
        words[:len(slots)] = self.vectors[slots[:, 0]] + self.vectors[slots[:, 1]]
        limit = np.repeat(at[1:], np.diff(at))
        best, where = np.zeros((n, FILTERS * len(WIDTHS)), np.float32), np.full((n, FILTERS * len(WIDTHS)), -1)
        filled = np.flatnonzero(np.diff(at))
        if not len(filled):
            return best, where
        for k, (width, weights, bias) in enumerate(zip(WIDTHS, self.filters, self.biases)):
            found = words[:len(slots)] @ weights[0] + bias
            for shift in range(1, width):
                found += (words[shift:shift + len(slots)] * (np.arange(len(slots)) + shift < limit)[:, None]) @ weights[shift]
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            best[filled, columns] = np.maximum(0, np.maximum.reduceat(found, at[filled], axis=0))
            if self.keeps_places:
                row_of = np.repeat(np.arange(n), np.diff(at))
                places, filters = np.nonzero((found > 0) & (found == best[row_of, columns]))
                where[row_of[places[::-1]], k * FILTERS + filters[::-1]] = places[::-1]
        return best, where

    keeps_places = False

    @property
    def parts(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, *self.biases, self.output]

    def score(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.responses(slots, at)[0] @ self.output + self.intercept, -30, 30)))

    def column(self, text: Column | str) -> Column:
        """The score of a text column."""
        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            out = np.zeros(len(texts))
            for first, end, slots, at in word_slots(texts):
                out[first:end] = self.score(slots, at)
            return pa.array(out)

        return toxicity(text)


@dataclass
class Training:
    """A model in training, Adam's running means and squares of its gradients, and the words that gradients reached."""

    model: ConvolutionalModel
    means: list[np.ndarray]
    squares: list[np.ndarray]
    step: float
    touched: np.ndarray

    @classmethod
    def start(cls, model: ConvolutionalModel) -> Training:
        zeros = [[np.zeros_like(p) for p in model.parts] for _ in range(2)]
        return cls(model, *zeros, 0, np.zeros(len(model.vectors), bool))

    def arrays(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Everything that is learnt, without the word vectors and for the word vectors."""
        every = (self.model.parts, self.means, self.squares)
        return [a for arrays in every for a in arrays[1:]], [arrays[0] for arrays in every]

    def packed(self) -> np.ndarray:
        """One row of numbers; the sum of several such rows holds what ``averaged`` needs."""
        shared, words = self.arrays()
        return np.concatenate([[1, self.step, self.model.intercept], *(a.ravel() for a in shared), self.touched,
                               *(np.where(self.touched[:, None], a, 0).ravel() for a in words)], dtype=np.float32, casting="unsafe")

    def averaged(self, total: np.ndarray) -> Training:
        """The mean of the trainings packed in ``total``: of a word's vector, only over those that met the word."""
        new = deepcopy(self)
        new.step, new.model.intercept = (float(x / total[0]) for x in total[1:3])
        at, (shared, words) = 3, new.arrays()
        for array in shared:
            array[...] = (total[at:at + array.size] / total[0]).reshape(array.shape)
            at += array.size
        times = total[at:at + len(self.touched)]
        at, met = at + len(times), times > 0
        for array in words:
            array[met] = total[at:at + array.size].reshape(array.shape)[met] / times[met, None]
            at += array.size
        return new

    def learn(self, texts: list[np.ndarray], y: np.ndarray, uses: np.ndarray, turn: int, batch: int = 64,
              rate: float = 0.01, seed: int = 1) -> None:
        """Pass once over texts given as word slots.

        Slots that fewer than ``RARE`` texts use stay as they start: they could
        only be learnt by heart.
        """
        model, parts = self.model, self.model.parts
        model.keeps_places = True
        draw = np.random.default_rng(seed)
        order = [draw.permutation(len(y)) for _ in range(turn + 1)][-1]
        for begin in range(0, len(y), batch):
            chosen = order[begin:begin + batch]
            slots, at = joined([texts[i] for i in chosen])
            best, where = model.responses(slots, at)
            error = (1 / (1 + np.exp(-np.clip(best @ model.output + model.intercept, -30, 30))) - y[chosen]) / len(chosen)
            gradients = [np.zeros_like(p) for p in parts]
            gradients[-1] += best.T @ error + 1e-4 * model.output
            back = error[:, None] * model.output * (where >= 0)
            for k, width in enumerate(WIDTHS):
                rows, filters = np.nonzero(where[:, k * FILTERS:(k + 1) * FILTERS] >= 0)
                place, amount = where[rows, k * FILTERS + filters], back[rows, k * FILTERS + filters]
                np.add.at(gradients[1 + len(WIDTHS) + k], filters, amount)
                for shift in range(width):
                    inside = place + shift < at[rows + 1]
                    r, f, a = slots[place[inside] + shift], filters[inside], amount[inside, None]
                    vectors = model.vectors[r[:, 0]] + model.vectors[r[:, 1]]
                    np.add.at(gradients[1 + k][shift].T, f, a * vectors)
                    for slot in (0, 1):
                        np.add.at(gradients[0], r[:, slot], a * model.filters[k][shift][:, f].T)
            gradients[0][uses < RARE] = 0
            model.intercept -= rate * float(error.sum())
            self.step += 1
            touched = np.flatnonzero(gradients[0].any(1))
            self.touched[touched] = True
            for i, (part, gradient, mean, square) in enumerate(zip(parts, gradients, self.means, self.squares)):
                rows = touched if i == 0 else slice(None)
                mean[rows] = 0.9 * mean[rows] + 0.1 * gradient[rows]
                square[rows] = 0.99 * square[rows] + 0.01 * gradient[rows] ** 2
                part[rows] -= rate * (0.2 if i == 0 else 1) * (mean[rows] / (1 - 0.9 ** self.step)) / (
                    np.sqrt(square[rows] / (1 - 0.99 ** self.step)) + 1e-6)
        model.keeps_places = False


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The word slots of several texts in one array, and where each text starts."""
    return np.concatenate([np.zeros((0, 2), np.int32), *texts]), np.cumsum([0, *map(len, texts)])


def word_evidence(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Per slot, how far its share among toxic texts stands above that among the others, beyond three standard errors.

    ``counts`` holds the texts with each slot, ``texts`` all texts, by label.
    """
    counts = counts + 0.5
    ratio = np.log(counts[1] / (texts[1] + 1)) - np.log(counts[0] / (texts[0] + 1))
    return np.clip(ratio / np.sqrt((1 / counts).sum(0)) - 3, 0, 3) / 3


def labelled_slots(docs: DataFrame, labels: DataFrame, shard_texts: int) -> tuple[DataFrame, int]:
    """(shard, doc_id, y, lang, slots) of every labelled text outside the held-out quarter, and the number of shards.

    A shard has about ``shard_texts`` texts, chosen by id, so the cluster's size does not change what is learnt.
    Only the word slots of texts that may have a label are shuffled, once, for the join and the shards together.
    """
    key, lang = F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(key.alias("doc_id")).agg(F.max("toxic").cast("int").alias("y")))
    shards = max(1, -(-known.count() // shard_texts))
    wanted = docs.sparkSession.sparkContext.broadcast(
        membership_bits(known.select(F.xxhash64("doc_id").alias("hash")), "hash"))

    def slots(batches):
        for batch in batches:
            batch = batch.filter(pa.array(in_bits(wanted.value, batch.column("hash").to_numpy())))
            found = [own[at[i]:at[i + 1]].astype(np.uint16).tobytes() for _, _, own, at in word_slots(batch.column("text"))
                     for i in range(len(at) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(found, pa.binary())],
                                             names=["doc_id", "lang", "slots"])

    def sharded(rows):
        return rows.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(shards))).repartitionById(shards, "shard")

    texts = (docs.select(key.alias("doc_id"), lang.alias("lang"), "text", F.xxhash64(key).alias("hash"))
             .mapInArrow(slots, "doc_id long, lang string, slots binary"))
    rows = sharded(texts).join(sharded(known).hint("merge"), ["shard", "doc_id"])
    return cut_lineage(rows.select("shard", "doc_id", "y", "lang", "slots")), shards


def sum_over_shards(rows: DataFrame, shards: int, numbers: Callable) -> np.ndarray:
    """Sum of ``numbers(texts, y, aside)`` over all shards; one text in five is set ``aside``.

    Where there are more shards than cores, a task takes several in turn (up to
    ``ADDED_AT_ONCE``) and passes on only their sum.  The sums are added up by
    ever fewer tasks, so the driver gets one.
    """
    def work(batches):
        total = 0
        each = (row for batch in batches for row in zip(
            *(batch.column(name).to_pylist() for name in ("shard", "doc_id", "slots", "y"))))
        for _, shard in groupby(each, itemgetter(0)):
            found = sorted(shard)
            texts = [np.frombuffer(slots, np.uint16).reshape(-1, 2) for _, _, slots, _ in found]
            row = numbers(texts, np.array([y for *_, y in found], float), np.arange(len(found)) % 5 == 4)
            total = total + row.astype(np.float32)
        yield from packed_sum(total)

    def add(batches):
        yield from packed_sum(sum(np.frombuffer(value.as_buffer(), np.float32)
                                  for batch in batches for value in batch.column("numbers")))

    def packed_sum(total):
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["numbers"])

    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(shards, max(cores, -(-shards // ADDED_AT_ONCE)))
    sums = rows.coalesce(tasks).mapInArrow(work, "numbers binary")
    while tasks > 1:
        tasks = -(-tasks // ADDED_AT_ONCE)
        sums = sums.repartition(tasks).mapInArrow(add, "numbers binary")
    found = sums.collect()
    return np.frombuffer(found[0]["numbers"], np.float32) if found else numbers([], np.zeros(0), np.zeros(0, bool))


def train(rows: DataFrame, shards: int, epochs: int = 8, seed: int = 1) -> ConvolutionalModel:
    """Fit the network by Adam on all ``rows``.

    In every epoch each shard passes over its texts from the same start, and
    what they have learnt is averaged.  The epoch that predicts the texts set
    aside best is kept.  Without rows of both labels the model answers the share
    of label 1.
    """
    def count(texts, y, aside):
        counts = np.zeros((2, 2 << SLOT_BITS))
        for i in np.flatnonzero(~aside):
            counts[int(y[i]), np.unique(texts[i])] += 1
        return np.concatenate([[(y[part] == label).sum() for part in (aside, ~aside) for label in (0, 1)], counts.ravel()])

    found = sum_over_shards(rows, shards, count).astype(float)
    tests, taught, counts = found[:2], found[2:4], found[4:].reshape(2, -1)
    share = float((tests[1] + taught[1] + 0.5) / (found[:4].sum() + 1))
    if not found[:4].all():
        model = ConvolutionalModel.start(np.zeros(2 << SLOT_BITS), share, seed)
        model.output[:] = 0
        return model
    uses, best_loss = counts.sum(0), np.inf
    state = Training.start(ConvolutionalModel.start(word_evidence(counts, taught), share, seed))
    for turn in range(epochs + 1):
        def learn(texts, y, aside, state=state, turn=turn):
            loss, own = 0.0, np.flatnonzero(aside)
            for part in np.array_split(own, -(-len(own) // 64) or 1):
                p = np.clip(state.model.score(*joined([texts[i] for i in part])), 1e-6, 1 - 1e-6)
                loss -= float(np.where(y[part] == 1, np.log(p), np.log(1 - p)).sum())
            if turn == epochs:
                return np.array([loss])
            new = deepcopy(state)
            new.touched[:] = False
            new.learn([texts[i] for i in np.flatnonzero(~aside)], y[~aside], uses, turn, seed=seed)
            return np.append(loss, new.packed() * (new.step > state.step))

        total = sum_over_shards(rows, shards, learn)
        if turn and total[0] < best_loss:
            best_loss, best_model = total[0], state.model
        if turn < epochs:
            state = state.averaged(total[1:])
    return best_model


def best_thresholds(scored: DataFrame) -> dict[str, float]:
    """Per language with toxic texts, the score from which flagging a text gives the highest F1 over rows (lang, y, score)."""
    toxic = scored.groupBy("lang").agg(F.sum("y").alias("toxic")).where("toxic > 0")
    levels = scored.groupBy("lang", "score").agg(F.count("*").alias("n"), F.sum("y").alias("hits"))
    above = scan.running_many(levels, ["lang"], "score", [
        {"value": "n", "how": "sum", "out": "flagged", "reverse": True},
        {"value": "hits", "how": "sum", "out": "caught", "reverse": True}])
    f1 = 2 * F.col("caught") / (F.col("flagged") + F.col("toxic"))
    return {r["lang"]: r["score"] for r in above.join(toxic, "lang").groupBy("lang")
            .agg(F.max_by("score", F.struct(f1, "score")).alias("score")).collect()}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, shard_texts: int = SHARD_TEXTS) -> ConvolutionalModel:
    """Learn ``labels.toxic`` from all labelled texts outside the held-out quarter."""
    rows, shards = labelled_slots(docs, labels, shard_texts)
    model = train(rows, shards)

    def score(batches):
        for batch in batches:
            found = [model.score(*joined([np.frombuffer(s.as_buffer(), np.uint16).reshape(-1, 2)]))[0] for s in batch.column("slots")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("y"), pa.array(found, pa.float64())],
                                             names=["lang", "y", "score"])

    model.thresholds = best_thresholds(cut_lineage(rows.mapInArrow(score, "lang string, y int, score double")))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   shard_texts: int = SHARD_TEXTS) -> DataFrame:
    """One row (doc_id, held_out, score, predicted, flagged) per row of ``docs``.

    The score (0 to 1, higher is more likely toxic) depends on the text alone;
    ``predicted`` compares it with ``threshold``, ``flagged`` with the threshold
    calibrated for the row's language (``threshold`` for languages without toxic
    training rows).

    A null text is scored as the empty text; repeated rows score alike; rows
    with a null id are never learnt from; labels other than 0 and 1 are
    ignored; an empty table gives no rows.
    """
    model = fit_toxicity_model(docs, labels, shard_texts)
    limit = F.lit(threshold)
    if "lang" in docs.columns:
        for name, value in model.thresholds.items():
            limit = F.when(F.coalesce(docs["lang"], F.lit("")) == name, value).otherwise(limit)
    return (docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("score"), limit.alias("limit"))
            .select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                    (F.col("score") >= F.col("limit")).alias("flagged")))
