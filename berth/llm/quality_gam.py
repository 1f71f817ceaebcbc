"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and a few feature pairs have
one over pairs of bins.  Boosting visits the features in turn and adds a
shallow tree on that feature alone to its table.  A score is the sum of table
entries, so every decision can be read from the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.llm.shared import hash_spans, held_out, labelled_sample, text_batches, word_spans

TRAINING_ROWS = 20_000
FEATURES = ("log_bytes", "word_bytes", "line_words", "upper", "digit", "stop", "shout", "symbol", "table", "wide",
            "distinct_words", "commonest_word", "repeated_next")
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*+=<>@^~\\/_{}[]",
                                b"|", bytes(range(128, 256)), b"\n"), 1):
    _KINDS[list(_bytes)] = _kind


def text_features(texts: pa.Array) -> np.ndarray:
    """The features of every text, in the order of ``FEATURES``; those of an empty text are zero."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, end, data, offsets in text_batches(texts):
        size, n = np.diff(offsets), end - first
        kinds = np.bincount(np.repeat(np.arange(n), size) * 9 + _KINDS[data], minlength=9 * n).reshape(n, 9)
        starts, ends, word_at = word_spans(data, offsets)
        words, n_words = hash_spans(data, starts, ends), np.maximum(1, np.diff(word_at))
        repeats = np.zeros((n, 3))
        for row in range(n):
            own = words[word_at[row]:word_at[row + 1]]
            if len(own):
                counts = np.unique(own, return_counts=True)[1]
                repeats[row] = len(counts) / np.sqrt(len(own)), counts.max() / len(own), np.mean(own[1:] == own[:-1]) if len(
                    own) > 1 else 0
        letters = np.maximum(1, size - kinds[:, 2:].sum(1))
        out[first:end] = np.column_stack([
            np.log1p(size), size / n_words, n_words / (1 + kinds[:, 8]), kinds[:, 1] / letters,
            kinds[:, 2:8] / np.maximum(1, size)[:, None], repeats])
    return out


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smoothing: float = 1.0) -> np.ndarray:
    """Newton steps per bin of a tree that splits the bin order at most ``depth`` times in a row."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    whole = total_g ** 2 / (total_w + smoothing)
    gain = left_g ** 2 / (left_w + smoothing) + (total_g - left_g) ** 2 / (total_w - left_w + smoothing) - whole
    if not depth or not len(gain) or gain.max() <= 1e-9:
        return np.full(len(gradient), total_g / (total_w + smoothing))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1, smoothing),
                           _shallow_tree(gradient[cut:], weight[cut:], depth - 1, smoothing)])


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and feature pairs."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def _coarse(self, bins: np.ndarray, feature: int) -> np.ndarray:
        return bins[:, feature] * 8 // (len(self.edges[feature]) + 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        total = np.full(len(x), self.intercept)
        if self.tables and len(x):
            bins = self._bins(x)
            for f, table in enumerate(self.tables):
                total += table[bins[:, f]]
            for (f, g), table in self.pairs.items():
                total += table[self._coarse(bins, f), self._coarse(bins, g)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 80, pair_rounds: int = 20,
            n_pairs: int = 6, rate: float = 0.2) -> AdditiveModel:
        """Boost the tables feature by feature, then those of the pairs that explain most of what is left.

        Without rows of both labels the model is the share of label 1 (a half without rows).
        """
        share = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(float(np.log(share / (1 - share))))
        if not len(y) or y.min() == y.max():
            return model
        model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        binned, total = model._bins(x), np.full(len(x), model.intercept)

        def residuals() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for f, table in enumerate(model.tables):
                sums = [np.bincount(binned[:, f], v, len(table)) for v in residuals()]
                step = rate * _shallow_tree(*sums, depth=2)
                table += step
                total += step[binned[:, f]]
        cells = {(f, g): model._coarse(binned, f) * 8 + model._coarse(binned, g) for f, g in combinations(range(x.shape[1]), 2)}
        gradient, weight = residuals()
        gains = {p: float(np.sum(np.bincount(c, gradient, 64) ** 2 / (np.bincount(c, weight, 64) + 1))) for p, c in cells.items()}
        for pair in sorted(gains, key=lambda p: (-gains[p], p))[:n_pairs]:
            table = model.pairs[pair] = np.zeros((8, 8))
            for _ in range(pair_rounds):
                g, w = (np.bincount(cells[pair], v, 64).reshape(8, 8) for v in residuals())
                first = _shallow_tree(g.sum(1), w.sum(1), depth=1)
                step = np.zeros((8, 8))
                for side in np.unique(first):
                    rows = first == side
                    step[rows] = rate * _shallow_tree(g[rows].sum(0), w[rows].sum(0), depth=1)
                table += step
                total += step.ravel()[cells[pair]]
        return model

    def column(self, text: Column | str) -> Column:
        """The score of a text column."""
        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.score(text_features(texts)))

        return quality(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from at most ``training_rows`` labelled texts outside the held-out quarter."""
    def features(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("y").cast(pa.int32()), pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))],
                names=["y", "x"])

    rows = (labelled_sample(docs, labels, "quality", training_rows).select("y", "text")
            .mapInArrow(features, "y int, x array<double>").toPandas().sort_values(["y", "x"], key=lambda c: c.map(str)))
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return AdditiveModel.fit(x, rows["y"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) per row of ``docs`` (columns doc_id and text).

    The score (0 to 1, higher is better text) depends on the text alone.  A null
    text is scored as the empty text; repeated rows score alike; rows with a
    null id are never learnt from; labels other than 0 and 1 are ignored; an
    empty table gives no rows.
    """
    model = fit_quality_model(docs, labels, training_rows)
    return (docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores below ``threshold``."""
    return docs.where(fit_quality_model(docs, labels).column("text") >= threshold)
