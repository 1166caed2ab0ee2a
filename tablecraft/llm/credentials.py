"""Find credentials in documents: fixed patterns, and a small network for the rest.

Three patterns find assigned secrets (``password = ...``), cloud access keys
and long hexadecimal strings.  Every other token of eight or more characters with
digits or inner capitals is a candidate: a convolutional network reads it and
its surroundings, in overlapping windows that cover all of it, and decides
whether it looks like a secret too.

The network is trained on labelled findings: candidates of the same corpus
that a pattern found, or did not.  What no pattern found may still be a secret,
so most examples of secrets are respelled: random characters of a common
key alphabet take the place of their own, and they stand in the surroundings of
any other token, an ordinary word of each document among them.  Random strings then stand for secrets far more often than for harmless
tokens, whatever the patterns missed.  Scores are calibrated on held-out
findings, respelled ones among them, and the threshold is the highest one that
still recalls the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.text import map_texts
from tablecraft.session import ensure_checkpoint_dir

KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{8,}")
_WORD = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z]{4,}(?![A-Za-z0-9+/_=-])")
_MIXED = re.compile(r"[0-9]|.[A-Z]")

BEFORE, INSIDE = 32, 48
WINDOW = BEFORE + INSIDE
#: Distance between the windows of a long token.
STEP = 24
#: Characters behind a token that its last window holds at least.
AFTER = 16
#: Added to the bytes of the candidate itself, which are ASCII, to tell them from their surroundings.
MARK = 128
#: Least length of the random keys that the network learns from.
SHORTEST_KEY = 12

#: Alphabets that keys are written in: hexadecimal, capitals and digits, letters and digits, Base64.
_ALPHABETS = [
    np.frombuffer(letters, np.uint8)
    for letters in (
        b"0123456789abcdef",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    )
]

_SCHEMA = (
    "doc_id long, n_assign long, n_access long, n_hex long, base string, "
    "candidates array<struct<start:int,end:int,known:boolean,window:binary>>"
)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, by start; positions are code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Windows over the tokens that may be secrets; ``known`` if a pattern found the token.

    A window has BEFORE characters in front of a place in the token and INSIDE
    from there on.  Longer tokens have several, which overlap and reach beyond their end.
    """
    out = []
    for m in _TOKEN.finditer(text):
        if _MIXED.search(m[0]):
            start, end = m.span()
            known = any(s < end and e > start for s, _, e in spans)
            for place in range(start, max(start + 1, end + AFTER - INSIDE + STEP), STEP):
                out.append({"start": start, "end": end, "known": known, "window": _window(text, start, end, place)})
    return out


def ordinary_word(text: str) -> list[dict]:
    """The first word in the second half of a text as a harmless example, if there is one; its ``start`` is -1."""
    m = _WORD.search(text, len(text) // 2)
    return [{"start": -1, "end": -1, "known": False, "window": _window(text, *m.span(), m.start())}] if m else []


def _window(text: str, start: int, end: int, place: int) -> bytes:
    first = max(0, place - BEFORE)
    piece = text[first : place + INSIDE].encode("ascii", "replace")
    window = np.full(WINDOW, 32, np.uint8)
    offset = BEFORE - (place - first)
    window[offset : offset + len(piece)] = np.frombuffer(piece, np.uint8)
    window[max(0, start - place + BEFORE) : end - place + BEFORE] += MARK
    return window.tobytes()


def respelled(windows: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Random keys in place of the candidates, surrounded by what surrounds ``others``.

    A key is as long as the candidate or shorter, but not below SHORTEST_KEY.
    """
    out = np.empty_like(windows)
    around = others[rng.integers(0, len(others), len(windows))]
    # What follows the other token moves to the end of the key.
    end, other_end = (WINDOW - (w[:, ::-1] >= MARK).argmax(1)[:, None] for w in (windows, around))
    spare = np.maximum((windows >= MARK).sum(1, keepdims=True) - SHORTEST_KEY, 0)
    end -= (rng.random(end.shape) * (spare + 1)).astype(end.dtype)
    inside = (windows >= MARK) & (np.arange(WINDOW) < end)
    place = np.arange(WINDOW) + np.where(np.arange(WINDOW) < end, 0, other_end - end)
    moved = np.take_along_axis(around, np.minimum(place, WINDOW - 1), 1)
    blank = (place >= WINDOW) | (moved >= MARK)
    which = rng.integers(0, len(_ALPHABETS), len(windows))
    for k, letters in enumerate(_ALPHABETS):
        out[which == k] = letters[rng.integers(0, len(letters), (int((which == k).sum()), WINDOW))] + MARK
    return np.where(inside, out, np.where(blank, 32, moved)).astype(np.uint8)


def _spell(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


class CharNetwork(NamedTuple):
    """Character embedding, one convolution, maxima over the token and its surroundings, one output.

    ``scale`` and ``shift`` calibrate the output into a probability.
    """

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    WIDTH = 5

    def _layers(self, windows: np.ndarray):
        vectors = self.embed[windows]
        patches = np.lib.stride_tricks.sliding_window_view(vectors, self.WIDTH, axis=1)
        patches = patches.reshape(len(windows), WINDOW - self.WIDTH + 1, -1)
        maps = np.maximum(patches @ self.filters + self.bias, 0)
        left, right = maps[:, : BEFORE - self.WIDTH + 1], maps[:, BEFORE - self.WIDTH + 1 :]
        pooled = np.concatenate([left.max(1), right.max(1), right.mean(1), np.ones((len(windows), 1), np.float32)], 1)
        return patches, maps, pooled

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._layers(windows[i : i + 512])[2] @ self.out for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self.logits(windows) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(
    windows: np.ndarray, labels: np.ndarray, recall: float = 0.98, steps: int = 1200, filters: int = 16, seed: int = 5
) -> CharNetwork | None:
    """Fit the network, calibrate it and set its threshold; None without examples of both classes.

    A quarter of the examples is held out for calibration and threshold.  Every
    batch holds as many secrets as other tokens, however rare they are.  Other
    tokens that score like secrets after a third of the steps are left out.  Two
    thirds of the secrets are respelled each time they are seen, and half of
    all other examples lose what stands in front of them.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, fit = order[: len(order) // 4], order[len(order) // 4 :]
    if min(labels[held].sum(), (1 - labels[held]).sum(), labels[fit].sum(), (1 - labels[fit]).sum()) < 2:
        return None
    dims, normal = 6, lambda *shape: rng.normal(0, 0.25, shape).astype(np.float32)
    net = CharNetwork(normal(256, dims), normal(CharNetwork.WIDTH * dims, filters), normal(filters), normal(3 * filters + 1))
    params = [*net[:4]]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    known, others = fit[labels[fit] == 1], fit[labels[fit] == 0]
    for step in range(1, steps + 1):
        if step == steps // 3:
            # What already looks like most random keys is no safe example of a harmless token.
            net = CharNetwork(*params)
            keys = respelled(windows[rng.choice(known, 1000)], windows[others], rng)
            safe = others[net.logits(windows[others]) < np.quantile(net.logits(keys), 0.1)]
            others = safe if len(safe) else others
        rows = np.concatenate([rng.choice(others, 32), rng.choice(known, 32)])
        batch = windows[rows].copy()
        anew = (labels[rows] == 1) & (rng.random(len(rows)) < 2 / 3)
        batch[anew] = respelled(batch[anew], windows[others], rng)
        batch[:, :BEFORE][(rng.random(len(rows)) < 0.5)[:, None] & (batch[:, :BEFORE] < MARK)] = 32
        for k, g in enumerate(_gradients(CharNetwork(*params), batch, labels[rows])):
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            params[k] = params[k] - (rate * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)
    # Enough respelled secrets that the lowest hundredths of their scores are no accident.
    secrets = rng.choice(held[labels[held] == 1], max(len(held), 2000))
    tested = np.concatenate([windows[held], respelled(windows[secrets], windows[held], rng)])
    return _calibrated(CharNetwork(*params), tested, np.concatenate([labels[held], labels[secrets]]), recall)


def _gradients(net: CharNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    patches, maps, pooled = net._layers(windows)
    n, steps, filters = maps.shape
    edge = BEFORE - net.WIDTH + 1
    error = ((_sigmoid(pooled @ net.out) - labels) / n).astype(np.float32)
    back = error[:, None] * net.out
    d_maps = np.zeros_like(maps)
    rows, cols = np.arange(n)[:, None], np.arange(filters)
    d_maps[rows, maps[:, :edge].argmax(1), cols] += back[:, :filters]
    d_maps[rows, edge + maps[:, edge:].argmax(1), cols] += back[:, filters : 2 * filters]
    d_maps[:, edge:] += back[:, None, 2 * filters : 3 * filters] / (steps - edge)
    d_maps *= maps > 0
    d_patches = (d_maps @ net.filters.T).reshape(n, steps, -1, net.WIDTH)
    d_embed = np.zeros_like(net.embed)
    for k in range(net.WIDTH):
        np.add.at(d_embed, windows[:, k : k + steps], d_patches[..., k])
    return [d_embed, np.einsum("nsp,nsf->pf", patches, d_maps, optimize=True), d_maps.sum((0, 1)), pooled.T @ error]


def _calibrated(net: CharNetwork, windows: np.ndarray, labels: np.ndarray, recall: float) -> CharNetwork:
    """Fit scale and shift to held-out findings (Platt), then take the highest threshold with this recall."""
    x = net.logits(windows).astype(float)
    spread = x.std() or 1.0
    x, positives = x / spread, labels.sum()
    target = np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2))
    scale, shift = 1.0, 0.0
    for _ in range(500):
        error = _sigmoid(scale * x + shift) - target
        scale, shift = scale - 0.5 * (error * x).mean(), shift - 0.5 * error.mean()
    net = net._replace(scale=scale / spread, shift=shift)
    found = np.sort(net.scores(windows[labels == 1]))
    return net._replace(threshold=float(found[int((1 - recall) * len(found))]))


def find_secrets(
    docs: DataFrame, max_examples: int = 4000, recall: float = 0.98, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the secrets of every whole text, one result row per input row.

    Columns: doc_id, n_assign, n_access, n_hex (findings per pattern),
    base_sha256 (digest of the patterns' spans) and spans (all spans as
    ``kind:start:end``, comma-joined; the network's have kind ``model``).

    Secrets without a digit or an inner capital, or of fewer than eight
    characters, are found by the patterns only.  At most ``max_examples``
    windows of each class train the network; where
    a corpus has too few of either, only the patterns apply.  NULL and empty
    texts have no secrets; an empty table gives an empty result; repeated rows
    are searched each; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def search(ids: pa.Array, texts: pa.Array) -> dict:
        plain = texts.to_pylist()
        spans = [pattern_spans(t) for t in plain]
        counts = [[sum(k == kind for _, k, _ in s) for s in spans] for kind in range(3)]
        return {
            "doc_id": ids, "n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2],
            "base": [_spell(s) for s in spans],
            "candidates": pa.array(
                [candidates(t, s) + ordinary_word(t) for t, s in zip(plain, spans, strict=True)],
                pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("window", pa.binary())])),
            ),
        }

    found = map_texts(docs, search, _SCHEMA, id_col, text_col).checkpoint()
    network = train_network(*labelled_findings(found, max_examples), recall=recall)

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("candidates").to_pylist()
            new = [(i, c) for i, row in enumerate(rows) for c in row if not c["known"] and c["start"] >= 0]
            extra: list[set[tuple[int, int, int]]] = [set() for _ in rows]
            if network and new:
                windows = np.frombuffer(b"".join(c["window"] for _, c in new), np.uint8).reshape(-1, WINDOW)
                for (i, c), score in zip(new, network.scores(windows), strict=True):
                    if score >= network.threshold:
                        extra[i].add((c["start"], 3, c["end"]))
            spans = [_merge(base, more) for base, more in zip(batch.column("base").to_pylist(), extra, strict=True)]
            kept = [batch.column(c) for c in ("doc_id", "n_assign", "n_access", "n_hex", "base")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(spans, pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"])

    out = found.mapInArrow(decide, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")
    return out.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base"), 256).alias("base_sha256"), "spans"
    )


def _merge(base: str, more: set[tuple[int, int, int]]) -> str:
    if not more:
        return base
    parts = [part.split(":") for part in base.split(",") if part]
    return _spell(sorted([(int(start), KINDS.index(kind), int(end)) for kind, start, end in parts] + list(more)))


def labelled_findings(found: DataFrame, max_examples: int) -> tuple[np.ndarray, np.ndarray]:
    """A seeded, bounded sample of candidates of each class: character windows and labels."""
    every = found.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*")
    order = F.xxhash64("doc_id", "start", "window")
    rows = [
        row
        for known in (True, False)
        for row in every.where(F.col("known") == known).orderBy(order).limit(max_examples).select("known", "window").collect()
    ]
    windows = np.frombuffer(b"".join(row.window for row in rows), np.uint8).reshape(-1, WINDOW)
    return windows, np.array([row.known for row in rows], np.float32)
