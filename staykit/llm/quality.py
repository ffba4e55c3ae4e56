"""Text quality scores from an additive model of binned features and feature pairs."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_words", "word_length", "upper_share", "symbol_share", "digit_share", "stop_share",
            "repeat_share", "distinct_share", "top_word_share", "log_line_length", "repeated_line_share",
            "non_ascii_share")

# Scores from here up count as good.
GOOD = 0.3

# Labelled documents the model is fitted on; more do not change a model of this size.
SAMPLE_ROWS = 20_000

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122))
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOP = np.isin(_CODES, list(b".,;:?'\""))
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def text_features(text: str | None) -> list[float]:
    """The ``FEATURES`` of a whole text; all zero for a null, empty or blank one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, n = counts.sum(), len(words)
    letters = counts[_LETTER].sum()
    seen = Counter(words)
    lines = text.split("\n")
    return [np.log1p(n), size / n, counts[_UPPER].sum() / max(letters, 1), counts[_SYMBOL].sum() / size,
            counts[_DIGIT].sum() / size, counts[_STOP].sum() / n,
            sum(map(operator.eq, words, words[1:])) / n, len(seen) / n, max(seen.values()) / n,
            np.log1p(size / len(lines)), 1 - len(set(lines)) / len(lines), counts[128:].sum() / size]


@dataclass
class AdditiveModel:
    """A logit that is a sum of table entries, one per feature and one per chosen pair of features."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, features[:, i], side="right") for i, edges in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of features."""
        bins = self.bins(features)
        logit = np.full(len(features), self.base)
        for table, own in zip(self.tables, bins):
            logit += table[own]
        for (i, j), table in self.pairs.items():
            logit += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step for each bin of a feature: the leaves of a tree with ``depth`` levels of best cuts."""
    if depth == 0 or len(gradient) < 2:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    cut = int(np.argmax(_gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w))) + 1
    return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                           _shallow_tree(gradient[cut:], weight[cut:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The step for each cell of a pair of features, cut once along each, and what it gains."""
    def corners(cells):
        low = cells.cumsum(0).cumsum(1)
        a = low[:-1, :-1]
        return np.stack([a, low[:-1, -1:] - a, low[-1:, :-1] - a, low[-1, -1] - low[:-1, -1:] - low[-1:, :-1] + a])

    if min(gradient.shape) < 2:
        return np.zeros_like(gradient), 0.0
    g, w = corners(gradient), corners(weight)
    gains = _gain(g, w).sum(0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    step, leaves = np.empty_like(gradient), _leaf(g[:, i, j], w[:, i, j])
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = leaves
    return step, float(gains[i, j])


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 80, rate: float = 0.2,
                       max_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Boosts shallow trees feature by feature in turn, then the best pairs on what is left.

    Without rows the model scores 0.5; with a single label, near its share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in features.T]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    bins, logit = model.bins(features), np.full(len(labels), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-logit))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for own, table in zip(bins, model.tables):
            g, w = slopes()
            step = rate * _shallow_tree(np.bincount(own, g, len(table)), np.bincount(own, w, len(table)))
            table += step
            logit += step[own]

    def cells(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(model.tables[i]), len(model.tables[j])
        at, (g, w) = bins[i] * shape[1] + bins[j], slopes()
        return _quadrants(np.bincount(at, g, shape[0] * shape[1]).reshape(shape),
                          np.bincount(at, w, shape[0] * shape[1]).reshape(shape))

    ranked = sorted(combinations(range(len(bins)), 2), key=lambda pair: -cells(*pair)[1])
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in ranked[:n_pairs]}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * cells(i, j)[0]
            table += step
            logit += step[bins[i], bins[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fits a model to ``labels`` (``doc_id``, ``quality``), on at most ``sample_rows`` of them.

    The sample is the rows with the smallest hashes of ``doc_id``.  Rows without
    a label of 0 or 1 are left out.
    """
    sample = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["quality"], "features": [text_features(t) for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
            .mapInPandas(features, "label int, features array<double>").limit(2 * sample_rows).toPandas())
    matrix = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort(matrix.T)
    return fit_additive_model(matrix[order], rows["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is good.

    Null and empty texts are scored like any other.  An existing ``score`` is replaced.
    """
    names = [c for c in docs.columns if c != "score"]
    schema = docs.select(*names).schema.add("score", "double")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([text_features(t) for t in batch["text"]], dtype=float).reshape(-1, len(FEATURES))
            yield batch.assign(score=model.score(rows))

    return docs.select(*names).mapInPandas(score, schema)
