"""Toxicity scores from a small recurrent network over overlapping windows of words.

Each word enters the network twice: by a vector of its own, if enough labelled
documents have it, and by its characters (a vector per position and character),
so that unseen spellings of known words are recognised.  A gated recurrent layer reads
every window forwards and backwards, attention weighs its states, and one
output scores the window.  A document is as toxic as its worst window.

Labels belong to whole documents, which may be toxic in one sentence only.
Training therefore alternates: the network learns from one window of each toxic
document and from several of the others, then picks the windows anew, where it
finds most.  The first pick goes by words and beginnings of words that toxic
documents have more often.

Everything runs in numpy.  Distinct words of a slice pass the input layer once,
and all windows of a slice advance through the recurrent layer together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.labels import held_out, training_rows
from tablecraft.llm.text import IS_SPACE, LOWER, map_texts, text_bytes, word_table

WINDOW = 24
STRIDE = 16
#: Words with a vector of their own, and the labelled documents that must have them.
WORDS = 4096
LEAST_DOCS = 4
#: Characters of a word's beginning.
BEGINNING = 4
CHARS = 12
INPUT = 12
HIDDEN = 8

#: Blanks and ASCII punctuation stand between words here.
_SEPARATORS = IS_SPACE.copy()
_SEPARATORS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


class Inputs(NamedTuple):
    """Distinct words of some texts, and the windows over their word sequence.

    ``hashes`` and ``chars`` describe the distinct words, the last of which is
    padding; ``windows`` has one row of word numbers per window, ``owner`` the
    text of each window.
    """

    hashes: np.ndarray
    chars: np.ndarray
    windows: np.ndarray
    owner: np.ndarray


def read_windows(texts: pa.Array) -> Inputs:
    """All overlapping windows of every text; a text without words has one of padding."""
    data, offsets = text_bytes(texts)
    words = word_table(data, offsets, lower=True, separators=_SEPARATORS)
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], np.minimum(words.ends[first] - words.starts[first], CHARS)
    place = np.arange(CHARS)
    chars = np.zeros((len(first) + 1, CHARS), np.uint8)
    inside = place < sizes[:, None]
    chars[:-1][inside] = LOWER[data[(starts[:, None] + place)[inside]]]
    hashes = np.append(words.hashes[first], np.uint64(0))
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(1, -(-(n_words - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(texts)), n_windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = (words.bounds[:-1][owner] + step * STRIDE)[:, None] + np.arange(WINDOW)
    padded = np.append(number, len(first))
    windows = padded.astype(np.int32)[np.where(at < words.bounds[1:][owner][:, None], at, len(number))]
    return Inputs(hashes, chars, windows, owner)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


PARTS = ("words", "chars", "bias", "gates", "gate_bias", "inner", "inner_bias", "attention", "out")


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Small random weights; ``gates`` and ``inner`` hold both directions."""
    shapes = ((WORDS, INPUT), (CHARS, 256, INPUT), (INPUT,), (2, INPUT, 3 * HIDDEN), (2, 1, 3 * HIDDEN),
              (2, HIDDEN, 3 * HIDDEN), (2, 1, 3 * HIDDEN), (2 * HIDDEN,), (2 * HIDDEN + 1,))
    spread = (0.1, 0.05, 0.0, 0.4, 0.0, 0.4, 0.0, 0.1, 0.4)
    return {k: rng.normal(0, s, shape).astype(np.float32) for k, shape, s in zip(PARTS, shapes, spread, strict=True)}


def _vectors(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Row of each word in the table of word vectors; 0 for words without one."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place + 1, 0)


def _inputs(net: dict, rows: np.ndarray, chars: np.ndarray) -> np.ndarray:
    total = net["words"][rows] + net["bias"]
    for k in range(CHARS):
        total += net["chars"][k][chars[:, k]]
    return np.tanh(total)


def _read(net: dict, way: int, gated: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (steps, windows, HIDDEN) of one direction; ``gated`` has the gates' input parts per step."""
    steps, n, _ = gated.shape
    h = np.zeros((n, HIDDEN), np.float32)
    out = np.empty((steps, n, HIDDEN), np.float32)
    for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
        inner = h @ net["inner"][way] + net["inner_bias"][way]
        both = _sigmoid(gated[t, :, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
        z, r = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(gated[t, :, 2 * HIDDEN :] + r * inner[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, z, r, new, inner[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        out[t] = h
    return out


def _pool(net: dict, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights over steps, the weighted states, and the output."""
    weight = np.exp(states @ net["attention"])
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return weight, pooled, pooled @ net["out"][:-1] + net["out"][-1]


def window_logits(net: dict, inputs: Inputs, rows: np.ndarray, size: int = 2048) -> np.ndarray:
    """The network's output for every window; ``rows`` has the vector of each distinct word."""
    x = _inputs(net, rows, inputs.chars)
    gates = [x @ net["gates"][way] + net["gate_bias"][way] for way in (0, 1)]
    out = []
    for i in range(0, len(inputs.windows), size):
        steps = inputs.windows[i : i + size].T
        states = np.concatenate([_read(net, way, gates[way][steps]) for way in (0, 1)], 2)
        out.append(_pool(net, states)[2])
    return np.concatenate(out) if out else np.zeros(0, np.float32)


def gradients(net: dict, rows: np.ndarray, chars: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict:
    """Gradients of the weighted log loss; ``rows`` is (windows, WINDOW), ``chars`` has CHARS more."""
    n, steps = rows.shape
    rows, chars = rows.T.ravel(), chars.transpose(1, 0, 2).reshape(-1, CHARS)
    x = _inputs(net, rows, chars)
    kept: tuple[list, list] = ([], [])
    states = np.concatenate(
        [_read(net, w, (x @ net["gates"][w] + net["gate_bias"][w]).reshape(steps, n, -1), kept[w]) for w in (0, 1)], 2
    )
    attention, pooled, logits = _pool(net, states)
    error = ((_sigmoid(logits) - labels) * weight / n).astype(np.float32)
    out = {k: np.zeros_like(v) for k, v in net.items()}
    out["out"][:-1], out["out"][-1] = pooled.T @ error, error.sum()
    d_pooled = error[:, None] * net["out"][:-1]
    d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
    d_score = attention * (d_weight - (attention * d_weight).sum(0))
    out["attention"] = np.einsum("tn,tnh->h", d_score, states)
    d_states = attention[..., None] * d_pooled + d_score[..., None] * net["attention"]
    d_x = np.zeros_like(x)
    for way in (0, 1):
        d_gated = np.zeros((steps, n, 3 * HIDDEN), np.float32)
        d_h = np.zeros((n, HIDDEN), np.float32)
        for t, h, z, r, new, inner in reversed(kept[way]):
            d_h = d_h + d_states[t, :, way * HIDDEN : (way + 1) * HIDDEN]
            d_new = d_h * (1 - z) * (1 - new**2)
            d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * inner * r * (1 - r)
            d_gated[t] = np.concatenate([d_z, d_r, d_new], 1)
            d_inner = np.concatenate([d_z, d_r, d_new * r], 1)
            out["inner"][way] += h.T @ d_inner
            out["inner_bias"][way] += d_inner.sum(0)
            d_h = d_h * z + d_inner @ net["inner"][way].T
        d_gated = d_gated.reshape(-1, 3 * HIDDEN)
        out["gates"][way], out["gate_bias"][way] = x.T @ d_gated, d_gated.sum(0)
        d_x += d_gated @ net["gates"][way].T
    d_x *= 1 - x**2
    out["bias"] = d_x.sum(0)
    for d in range(INPUT):
        out["words"][:, d] = np.bincount(rows, d_x[:, d], WORDS)
        for k in range(CHARS):
            out["chars"][k, :, d] = np.bincount(chars[:, k], d_x[:, d], 256)
    return out


class ToxicityModel(NamedTuple):
    """The network, its words, and what turns a document's worst output into a probability."""

    net: dict[str, np.ndarray] | None
    known: np.ndarray
    scale: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.net is None:
            return np.full(len(texts), float(_sigmoid(np.array(self.shift))))
        inputs = read_windows(texts)
        logits = window_logits(self.net, inputs, _vectors(inputs.hashes, self.known))
        return _sigmoid(self.scale * _worst(logits, inputs.owner, len(texts)) + self.shift)


def _worst(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    out = np.full(n, -np.inf)
    np.maximum.at(out, owner, values)
    return out


def _telling(inputs: Inputs, group: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents have a word of each word's group, and how far more of them are toxic than usual.

    The excess is in standard deviations, and 0 for groups that few documents have.
    """
    n = int(group.max()) + 1
    seen = np.unique(np.repeat(inputs.owner, WINDOW) * n + group[inputs.windows.ravel()])
    owner, found = seen // n, seen % n
    every = np.bincount(found, minlength=n)
    every[group[-1]] = 0
    share = labels.mean()
    excess = np.bincount(found, labels[owner], n) - share * every
    score = np.where(every >= LEAST_DOCS, excess / np.sqrt(every * share * (1 - share) + 1), 0)
    return every[group], score[group]


def train_toxicity(
    texts: pa.Array, labels: np.ndarray, rounds: int = 3, epochs: int = 6, negatives: int = 4, seed: int = 11
) -> ToxicityModel:
    """Fit the network to labelled documents and calibrate it on a fifth of them that it did not learn from.

    ``negatives`` windows of each harmless document are used per round.  With
    fewer than four documents of either class the model is the smoothed share.
    """
    toxic = labels.sum()
    share = (toxic + 0.5) / (len(labels) + 1)
    if min(toxic, len(labels) - toxic) < 4:
        return ToxicityModel(None, np.zeros(0, np.uint64), 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    inputs = read_windows(texts)
    held = np.zeros(len(labels), bool)
    for label in (0, 1):
        own = rng.permutation(np.flatnonzero(labels == label))
        held[own[: len(own) // 5]] = True
    net = new_network(rng)
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    visible = np.where(held, share, labels)
    docs_with, telling = _telling(inputs, np.arange(len(inputs.hashes)), visible)
    _, beginnings = np.unique(inputs.chars[:, :BEGINNING], axis=0, return_inverse=True)
    _, telling_beginning = _telling(inputs, beginnings, visible)
    frequent = np.argsort(-docs_with, kind="stable")[: WORDS - 1]
    known = np.sort(inputs.hashes[frequent[docs_with[frequent] >= min(LEAST_DOCS, docs_with.max())]])
    rows = _vectors(inputs.hashes, known)
    # Word vectors start from how telling a word is.
    net["words"][rows, 0] = np.clip(telling / 4, -1, 2)
    net["words"][0] = 0
    value, step = np.maximum(telling, telling_beginning)[inputs.windows].max(1), 0
    usable = ~held[inputs.owner]
    for _ in range(rounds):
        picked = _pick(value + rng.random(len(value)) * 1e-3, inputs.owner, labels, usable, negatives, rng)
        wanted = labels[inputs.owner[picked]]
        weight = np.where(wanted == 1, 0.5 / max(wanted.mean(), 1e-3), 0.5 / max(1 - wanted.mean(), 1e-3))
        # Small samples pass more often, for at least 150 steps.
        for _ in range(max(epochs, 150 * 256 // len(picked))):
            order = rng.permutation(len(picked))
            for i in range(0, len(order), 256):
                part = order[i : i + 256]
                words = inputs.windows[picked[part]]
                # A tenth of the words lose their own vector, so that characters have to do.
                own = rows[words] * (rng.random(words.shape) > 0.1)
                step += 1
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                for k, g in gradients(net, own, inputs.chars[words], wanted[part], weight[part]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    net[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-6)).astype(np.float32)
        value = window_logits(net, inputs, rows)
    return ToxicityModel(net, known, *_calibrate(_worst(value, inputs.owner, len(labels))[held], labels[held]))


def _pick(value, owner, labels, usable, negatives: int, rng) -> np.ndarray:
    """The highest window of each toxic document; of the others the highest and some random ones."""
    order = np.lexsort((-value, owner))
    order = order[usable[order]]
    first = np.ones(len(order), bool)
    first[1:] = owner[order][1:] != owner[order][:-1]
    best = order[first]
    others = order[~first & (labels[owner[order]] == 0)]
    more = (negatives - 1) * int((labels[owner[best]] == 0).sum())
    return np.concatenate([best, rng.permutation(others)[:more]])


def _calibrate(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make outputs probabilities on held-out documents (Platt)."""
    middle, spread = worst.mean(), worst.std() or 1.0
    x, toxic = (worst - middle) / spread, labels.sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    scale, shift = 1.0, 0.0
    for _ in range(3000):
        error = _sigmoid(scale * x + shift) - target
        scale, shift = scale - 1.0 * (error * x).mean(), shift - 1.0 * error.mean()
    return float(scale / spread), float(shift - scale * middle / spread)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    threshold: float = 0.7,
    folds: int = 3,
    held_out_fold: int = 1,
    max_labelled: int = 4_000,
    max_chars: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text for toxicity; one result row per input row.

    Columns: doc_id, held_out (label never learned from), score and predicted
    (1 from ``threshold``).  Up to ``max_labelled`` labelled documents of at
    most ``max_chars`` characters train the network; scoring has no such limits.
    NULL and empty texts are scored as a window without words.  Without enough
    labels all scores are the smoothed share of toxic ones.  An empty table
    gives an empty result; repeated rows are scored each; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= max_chars)
    sample = training_rows(short, labels, label_col, folds, held_out_fold, max_labelled)
    model = train_toxicity(_one_array(sample.column("text")), sample.column("label").to_numpy().astype(float))

    def score(ids: pa.Array, texts: pa.Array) -> dict:
        return {"doc_id": ids, "score": model.scores(texts).astype(float)}

    return map_texts(texts, score, "doc_id long, score double").select(
        "doc_id",
        held_out(folds, held_out_fold).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
