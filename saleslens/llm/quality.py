"""Text quality from a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and a few pairs of features have a small grid. The
tables are learned by cyclic boosting: round after round, every feature in turn adds a shallow
tree fitted to what is left to explain. A score is the sum of one table entry per feature and
pair, so it can be read off the tables why a document was rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.training import fold, training_rows
from saleslens.sources.tables import read_table

FEATURES = (
    "words",
    "distinct words",
    "immediate repeats",
    "word length",
    "symbols",
    "exclamation and question marks",
    "other punctuation",
    "capitals",
    "digits",
    "repeated lines",
)
THRESHOLD = 0.3


def _codes(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), dtype=np.uint8)


SYMBOLS, SHOUTS, POINTS = _codes("#$%&*+/<=>@[\\]^_`{|}~"), _codes("!?"), _codes("\"'(),-.:;")
CAPITALS, DIGITS = np.arange(65, 91), np.arange(48, 58)


def text_features(text: str | None) -> tuple[float, ...]:
    """The features of a text, in the order of ``FEATURES``. Shares are of its words or bytes."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size = max(int(counts.sum()), 1)
    shares = (float(counts[codes].sum()) / size for codes in (SYMBOLS, SHOUTS, POINTS, CAPITALS, DIGITS))
    return (
        float(np.log1p(len(words))),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(text) / n,
        *shares,
        1 - len(set(lines)) / len(lines),
    )


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a histogram, and the first bin after it."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gains = left_g * _leaf(left_g, left_h) + right_g * _leaf(right_g, right_h)
    cut = int(gains.argmax())
    return float(gains[cut] - g.sum() * _leaf(g.sum(), h.sum())), cut + 1


def _shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A tree over one feature's bins, as the value of every bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(g[a:b], h[a:b]), a, b) for a, b in parts]
        gain, cut, a, b = max(cuts)
        if gain <= 0:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    values = np.zeros(len(g))
    for a, b in parts:
        values[a:b] = _leaf(g[a:b].sum(), h[a:b].sum())
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over a grid of two features: one cut of the first, then one of the second per side."""
    best, values = 0.0, np.zeros_like(g)
    for cut in range(1, len(g)):
        gain, grid = 0.0, np.zeros_like(g)
        for side in (slice(0, cut), slice(cut, None)):
            side_g, side_h = g[side].sum(0), h[side].sum(0)
            _, across = _best_cut(side_g, side_h)
            for part in (slice(0, across), slice(across, None)):
                value = _leaf(side_g[part].sum(), side_h[part].sum())
                gain += side_g[part].sum() * value
                grid[side, part] = value
        if gain > best:
            best, values = gain, grid
    return best, values


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, pairs: int = 6, rounds: int = 120, rate: float = 0.15) -> AdditiveModel:
        """Learn the tables. With a single class, or no rows, every score is near the base rate."""
        rate_of_ones = (y.sum() + 1) / (len(y) + 2)
        start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
        if not 0 < y.sum() < len(y):
            return AdditiveModel(start, [], [], [], [], [])
        cut = [[np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T] for n in (bins, 8)]
        edges, coarse = cut
        places, rough = ([np.searchsorted(e, c, side="right") for e, c in zip(es, x.T, strict=True)] for es in cut)
        tables = [np.zeros(len(e) + 1) for e in edges]
        total = np.full(len(y), start)

        def residual() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for place, table in zip(places, tables, strict=True):
                g, h = (np.bincount(place, weights=w, minlength=len(table)) for w in residual())
                step = rate * _shallow_tree(g, h)
                table += step
                total += step[place]

        def histograms(i: int, j: int) -> list[np.ndarray]:
            shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
            place = rough[i] * shape[1] + rough[j]
            return [np.bincount(place, weights=w, minlength=shape[0] * shape[1]).reshape(shape) for w in residual()]

        gains = sorted(((_pair_tree(*histograms(i, j))[0], (i, j)) for i, j in combinations(range(len(tables)), 2)), reverse=True)
        chosen = [pair for _, pair in gains[:pairs]]
        grids = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen]
        for _ in range(rounds // 4):
            for (i, j), grid in zip(chosen, grids, strict=True):
                step = rate * _pair_tree(*histograms(i, j))[1]
                grid += step
                total += step[rough[i], rough[j]]
        return AdditiveModel(start, edges, tables, coarse, chosen, grids)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for edges, table, column in zip(self.edges, self.tables, x.T, strict=False):
            total += table[np.searchsorted(edges, column, side="right")]
        rough = [np.searchsorted(e, c, side="right") for e, c in zip(self.coarse, x.T, strict=False)]
        for (i, j), grid in zip(self.pairs, self.grids, strict=True):
            total += grid[rough[i], rough[j]]
        return 1 / (1 + np.exp(-total))


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(text) for text in texts], dtype=np.float64).reshape(len(texts), len(FEATURES))


def _score(batches: Iterator[pd.Series], model: AdditiveModel) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(model.score(_features(texts)))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = 30_000) -> AdditiveModel:
    """Fit the model to the labelled documents for which ``learn`` holds.

    At most about ``max_rows`` of them are used; only their features come to the driver.
    """
    rows = training_rows(docs, labels, "quality", learn, max_rows)
    features = F.pandas_udf(lambda texts: pd.Series(list(_features(texts))), "array<double>")
    learned = rows.select("doc_id", "label", features("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(learned["x"].tolist(), dtype=np.float64).reshape(len(learned), len(FEATURES))
    return AdditiveModel.fit(x, learned["label"].to_numpy(dtype=np.float64))


def quality_score(model: AdditiveModel) -> Column:
    """The quality of the column ``text`` from 0 to 1. A null text scores as an empty one."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _score(batches, model)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double").asNondeterministic()("text")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Drop the documents that score below ``threshold``. The others keep all their columns."""
    model = fit_quality(docs, labels, F.lit(True))
    return docs.withColumn("__quality", quality_score(model)).where(F.col("__quality") >= threshold).drop("__quality")


def scored_quality(spark: SparkSession, tables_dir: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Every document's quality, from a model that never saw the labels of the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = fold(F.col("doc_id"), folds) == held_out
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"), ~out)
    scored = docs.select("doc_id", out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
