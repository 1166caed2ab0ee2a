"""A quality classifier that adds up one lookup table per feature and per pair of features.

Each document is measured once: shares of symbols, capitals and digits, how
varied its words are, how often words and lines repeat.  Every feature falls
into one of a few bins.  Boosting goes round the features in turn and fits a
shallow tree to what the model still gets wrong; as each tree looks at one
feature, all its trees add up to one table over its bins.  The pairs of
features that explain most of the rest get a table over both in the same way.

A score is a sum of table entries, so it is quick for any number of documents
and can be read off feature by feature.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.labels import held_out, training_rows
from tablecraft.llm.text import map_texts, text_bytes, word_table
from tablecraft.session import ensure_checkpoint_dir

FEATURES = (
    "log_words", "word_length", "capitals", "digits", "symbols", "exclamations", "stops", "line_breaks",
    "distinct_words", "top_word", "doubled_words", "distinct_pairs", "repeated_lines", "short_words",
)
BINS = 32
PAIR_BINS = 8

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>@^~_=+{}[]\\/",
    "exclamations": b"!?",
    "stops": b".,;:",
    "line_breaks": b"\n",
}
_TABLES = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _variety(keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys per owner, and how often each owner's most frequent key occurs."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, owner[first], np.diff(np.append(first, len(keys))))
    return np.bincount(owner[first], minlength=n), most


def measure(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; shares of an empty text are 0."""
    data, offsets = text_bytes(texts)
    words = word_table(data, offsets)
    n, sizes, hashes = len(texts), words.ends - words.starts, words.hashes
    n_words = np.diff(words.bounds)
    owner = np.repeat(np.arange(n), n_words)
    chars, counted = np.maximum(np.diff(offsets), 1), np.maximum(n_words, 1)
    distinct, most = _variety(hashes, owner, n)
    together = owner[1:] == owner[:-1]
    pairs, _ = _variety((hashes[1:] * np.uint64(31) + hashes[:-1])[together], owner[1:][together], n)
    doubled = np.bincount(owner[1:][together & (hashes[1:] == hashes[:-1])], minlength=n)
    lines = [[line for line in t.split("\n") if line] for t in texts.to_pylist()]
    found = {name: _per_text(table[data], offsets) / chars for name, table in _TABLES.items()}
    found |= {
        "log_words": np.log1p(n_words),
        "word_length": _per_text(sizes, words.bounds) / counted,
        # Longer texts repeat more words by nature.
        "distinct_words": distinct / counted**0.9,
        "top_word": most / counted,
        "doubled_words": doubled / counted,
        "distinct_pairs": pairs / np.maximum(n_words - 1, 1),
        "repeated_lines": np.array([1 - len(set(x)) / len(x) if x else 0.0 for x in lines]),
        "short_words": _per_text(sizes <= 3, words.bounds) / counted,
    }
    return np.column_stack([found[name] for name in FEATURES])


class AdditiveModel(NamedTuple):
    """Bin edges and lookup tables of log odds; ``pairs`` names the features of each pair table."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_cell(bins, i, j)]
        return _sigmoid(total)


def _cell(bins: np.ndarray, i: int, j: int) -> np.ndarray:
    coarse = BINS // PAIR_BINS
    return bins[:, i] // coarse * PAIR_BINS + bins[:, j] // coarse


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of consecutive bins in two."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
    best = int(np.argmax(gains))
    return float(gains[best]), best + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of depth two over one feature's bins, as the value of each bin."""
    _, middle = _cut(gradient, weight)
    out = np.empty(len(gradient))
    for first, last in ((0, middle), (middle, len(gradient))):
        cut = first + _cut(gradient[first:last], weight[first:last])[1] if last - first > 1 else last
        for a, b in ((first, cut), (cut, last)):
            if b > a:
                out[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum())
    return out


def _crossed_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut on the first feature and one on the second below each side; its gain and cell values."""
    g, w = gradient.reshape(PAIR_BINS, -1), weight.reshape(PAIR_BINS, -1)
    best, out = -np.inf, None
    for cut in range(1, PAIR_BINS):
        sides = [(slice(0, cut), g[:cut].sum(0), w[:cut].sum(0)), (slice(cut, None), g[cut:].sum(0), w[cut:].sum(0))]
        cuts = [_cut(a, b) for _, a, b in sides]
        gain = sum(c[0] for c in cuts) + sum(_gain(a.sum(), b.sum()) for _, a, b in sides)
        if gain > best:
            best, out = gain, np.empty_like(g)
            for (rows, a, b), (_, place) in zip(sides, cuts, strict=True):
                out[rows, :place] = _leaf(a[:place].sum(), b[:place].sum())
                out[rows, place:] = _leaf(a[place:].sum(), b[place:].sum())
    return best - _gain(g.sum(), w.sum()), out.ravel()


def train_additive(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6
) -> AdditiveModel:
    """Boost feature tables in turn, then tables for the ``n_pairs`` pairs that explain most of the rest."""
    n_features = len(FEATURES)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    model = AdditiveModel(start, edges or [np.zeros(0)] * n_features, np.zeros((n_features, BINS)), [], np.zeros((0, PAIR_BINS**2)))
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(features), np.full(len(labels), start)

    def boost(cells: np.ndarray, table: np.ndarray, fit) -> None:
        p = _sigmoid(total)
        step = rate * fit(np.bincount(cells, labels - p, len(table)), np.bincount(cells, p * (1 - p), len(table)))
        table += step
        total[:] += step[cells]

    for _ in range(rounds):
        for i in range(n_features):
            boost(bins[:, i], model.tables[i], _shallow_tree)
    p = _sigmoid(total)
    size, gains = PAIR_BINS**2, {}
    for i, j in combinations(range(n_features), 2):
        cells = _cell(bins, i, j)
        gains[i, j] = _crossed_tree(np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size))[0]
    pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    tables, cells = np.zeros((len(pairs), size)), [_cell(bins, i, j) for i, j in pairs]
    for _ in range(rounds // 3):
        for table, cell in zip(tables, cells, strict=True):
            boost(cell, table, lambda g, w: _crossed_tree(g, w)[1])
    return model._replace(pairs=pairs, pair_tables=tables)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    threshold: float = 0.3,
    folds: int = 5,
    held_out_fold: int = 0,
    max_labelled: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text for how likely its label is 1; one result row per input row.

    Columns: doc_id, held_out (label never learned from), score and predicted
    (1 from ``threshold``).  At most ``max_labelled`` labelled documents train
    the model.  Without labels, or with one class only, all scores are that
    class's smoothed share.  NULL texts are empty ones and get a score too; an
    empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def read(ids: pa.Array, texts: pa.Array) -> dict:
        values = measure(texts)
        bounds = np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32)
        return {"doc_id": ids, "features": pa.ListArray.from_arrays(bounds, values.ravel())}

    measured = map_texts(docs, read, "doc_id long, features array<double>", id_col, text_col).checkpoint()
    sample = training_rows(measured, labels, label_col, folds, held_out_fold, max_labelled)
    model = train_additive(_matrix(sample.column("features")), sample.column("label").to_numpy().astype(float))

    def score(batches):
        for batch in batches:
            scores = model.scores(_matrix(batch.column("features")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        held_out(folds, held_out_fold).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate(values).reshape(-1, len(FEATURES)) if values else np.zeros((0, len(FEATURES)))
