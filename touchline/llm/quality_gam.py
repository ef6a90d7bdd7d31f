"""Quality classifier: an additive model of text features with pair terms.

Cyclic boosting of very shallow trees learns one lookup table per feature and
one per chosen pair of features. A score is the sum of a few table entries, so
scoring is a binning and an addition per feature, and the tables can be read to
see why a text scored low. The model is fitted on a bounded, seeded sample of
labelled documents; every document is scored over its whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import load_table

# Labelled documents the model is fitted on, the first by a hash of their id.
SAMPLE_ROWS = 20_000
GOOD_FROM = 0.7

BINS, PAIR_BINS, PAIRS = 48, 12, 4
ROUNDS, PAIR_ROUNDS, RATE = 120, 60, 0.15
# Evidence (sum of p(1-p)) a leaf must hold, and the pull of leaves to zero.
LEAF_WEIGHT, SHRINK = 2.0, 1.0

FEATURES = (
    "log_words",
    "word_bytes",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "sentence_ends",
    "distinct_words",
    "repeated_next",
    "repeated_lines",
)
_SYMBOLS, _DIGITS = b"#*$%&|<>", b"0123456789"
_CAPITALS = bytes(range(65, 91))


def text_features(text: str | None) -> tuple[float, ...]:
    """The features of a whole text; all zero if it has no words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (
        float(np.log(n)),
        sum(map(len, words)) / n,
        (size - len(raw.translate(None, _SYMBOLS))) / n,
        (size - len(raw.translate(None, _CAPITALS))) / size,
        (size - len(raw.translate(None, _DIGITS))) / size,
        raw.count(b"!") / n,
        (raw.count(b".") + raw.count(b"?")) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
    )


def _leaves(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step per bin of the best tree of three leaves over ordered bins."""

    def cut(lo: int, hi: int) -> tuple[float, int]:
        g, w = np.cumsum(grad[lo:hi]), np.cumsum(weight[lo:hi])
        gr, wr = g[-1] - g, w[-1] - w
        gain = g**2 / (w + SHRINK) + gr**2 / (wr + SHRINK) - g[-1] ** 2 / (w[-1] + SHRINK)
        gain[(w < LEAF_WEIGHT) | (wr < LEAF_WEIGHT)] = -1
        at = int(np.argmax(gain))
        return float(gain[at]), lo + at + 1

    edges = [0, len(grad)]
    for _ in range(2):
        gain, at = max(cut(lo, hi) for lo, hi in zip(edges, edges[1:]))
        if gain <= 0:
            break
        edges = sorted({*edges, at})
    step = np.zeros(len(grad))
    for lo, hi in zip(edges, edges[1:]):
        step[lo:hi] = grad[lo:hi].sum() / (weight[lo:hi].sum() + SHRINK)
    return step


def _quadrants(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step per cell of the best split of a grid into four parts."""
    g, w = grad.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def four(x: np.ndarray) -> np.ndarray:
        return np.stack([x, x[-1:, :] - x, x[:, -1:] - x, x[-1, -1] - x[-1:, :] - x[:, -1:] + x])

    gs, ws = four(g), four(w)
    gain = (gs**2 / (ws + SHRINK)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    a, b, c, d = gs[:, i, j] / (ws[:, i, j] + SHRINK)
    step = np.empty_like(grad)
    step[: i + 1, : j + 1], step[i + 1 :, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, j + 1 :] = a, b, c, d
    return float(gain[i, j]), step


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` is a probability."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k])]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a]), np.searchsorted(self.coarse[b], x[:, b])]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    """Inner bin borders at evenly spaced quantiles of the distinct values, so
    that a rare but telling range gets bins of its own."""
    return np.unique(np.quantile(np.unique(x), np.linspace(0, 1, bins + 1)[1:-1]))


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit on rows of features and labels 0 or 1. Without rows every score is
    0.5; with one class only, the scores are near that class."""
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    width = x.shape[1]
    if len(y) == 0 or y.min() == y.max():
        none = [np.zeros(0)] * width
        return AdditiveModel(start, none, [np.zeros(1)] * width, none, [])
    edges = [_edges(x[:, k], BINS) for k in range(width)]
    coarse = [_edges(x[:, k], PAIR_BINS) for k in range(width)]
    bins = [np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)]
    cells = [np.searchsorted(e, x[:, k]) for k, e in enumerate(coarse)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, at in enumerate(bins):
            g, w = slopes()
            size = len(tables[k])
            step = RATE * _leaves(np.bincount(at, g, size), np.bincount(at, w, size))
            tables[k] += step
            total += step[at]

    def grid(a: int, b: int) -> tuple[np.ndarray, float, np.ndarray]:
        g, w = slopes()
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        at = cells[a] * shape[1] + cells[b]
        gain, step = _quadrants(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, w)))
        return at, gain, step

    # Pairs are added on top of the single tables: those that explain most of
    # what is left.
    ranked = sorted(((grid(a, b)[1], a, b) for a in range(width) for b in range(a)), reverse=True)[:PAIRS]
    pairs = [(a, b, np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))) for _, a, b in ranked]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in pairs:
            at, _, step = grid(a, b)
            table += RATE * step
            total += RATE * step.ravel()[at]
    return AdditiveModel(start, edges, tables, coarse, pairs)


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out
    quarter. Null labels are ignored; a document labelled twice counts twice."""
    usable = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where(
        F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    features = F.pandas_udf(lambda t: pd.Series(list(_matrix(t))), "array<double>")
    # At most ``sample_rows`` ids and labels, so the texts need not be shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, rows["label"]))  # the order in which rows arrive must not matter
    return fit_additive_model(x[order], rows["label"].to_numpy(dtype=float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 as column ``name``, in place of one that has
    it; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(_matrix(texts)))

    return docs.withColumn(name, score("text"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out
    from the fit."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
