"""Quality rules that reject documents made of repeated text.

The words of each document form a string of symbols.  A suffix array with its
longest common prefixes lists every maximal repeated run of words; the union
of these runs says how much of a document is repetition, and the longest one
whether a whole passage occurs twice.  Simple counts (words, symbols, repeated
lines, repeated three-word windows) are returned beside the verdict.

All documents of a slice share one suffix array.  The document number is part
of the first sort key, so a run never matches across documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecraft.llm.text import IS_SPACE, SPACES, map_texts, text_bytes, word_table

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANKS = SPACES.decode()

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_words long, longest_repeat long"
)


class Limits(NamedTuple):
    """What a document may have and still be kept.

    ``min_run``: shorter repeated runs do not count as repetition.
    ``covered``: largest share of the words inside repeated runs.
    ``longest``: largest share of the words in one repeated run.

    A passage that stands twice covers twice its length, so ``longest`` matters
    for repetitions that overlap, and ``covered`` for all others.  Both are well
    below ``window_percent``: long runs are a surer sign than three-word windows,
    which common phrases repeat too.
    """

    min_words: int = 50
    window_percent: int = 50
    min_run: int = 8
    covered: float = 0.3
    longest: float = 0.2


def suffix_array(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes by (owner, symbols up to the owner's end), doubling the compared length.

    Returns the suffix array and, for each power of two, ranks that are equal
    where that many leading symbols are.  Suffixes that are already told apart
    drop out, so text without long repeats needs two or three rounds.
    """
    n = len(symbols)
    _, first = np.unique(symbols, return_inverse=True)
    key = owner.astype(np.int64) * (n + 1) + first
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _first_of_equal(key[order])
    levels, length = [rank.copy()], 1
    open_ = _shared(rank)
    while len(open_):
        ahead = open_ + length
        inside = ahead < n
        inside[inside] = owner[ahead[inside]] == owner[open_[inside]]
        follow = np.zeros(len(open_), np.int64)
        follow[inside] = rank[ahead[inside]] + 1
        key = rank[open_] * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        rank[open_] += _first_of_equal(key) - _first_of_equal(rank[open_])
        length *= 2
        levels.append(rank.copy())
        open_ = open_[np.isin(open_, _shared(rank), assume_unique=True)]
    found = np.empty(n, np.int64)
    found[rank] = np.arange(n)
    return found, levels


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """For each element of an ordered array, the index of the first equal one."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def _shared(rank: np.ndarray) -> np.ndarray:
    """Positions whose rank another position has too."""
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)


def longest_repeats(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that its owner has elsewhere too."""
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    order, levels = suffix_array(symbols, owner)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    last = np.append(owner, -1)
    for k in range(len(levels) - 1, -1, -1):
        level = np.append(levels[k], -1)
        same = (level[left] == level[right]) & (left < n) & (right < n) & (last[left] == owner[order[:-1]])
        step = same * (1 << k)
        common += step
        left += step
        right += step
    out = np.zeros(n, np.int64)
    out[order[1:]] = common
    np.maximum.at(out, order[:-1], common)
    return out


def _covered(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words inside the union of the runs that start at each position, per document."""
    n = len(runs)
    reach = np.maximum.accumulate(np.where(runs > 0, np.arange(n) + runs, 0)) if n else runs
    return _sums(reach > np.arange(n), bounds)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The counts and the verdict for each text."""
    data, offsets = text_bytes(texts)
    words = word_table(data, offsets)
    n_words = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(texts)), n_words)
    runs = longest_repeats(words.hashes, owner)
    long_runs = np.where(runs >= limits.min_run, runs, 0)
    repeated = _covered(long_runs, words.bounds)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, long_runs)
    windows = _covered(np.where(runs >= 3, 3, 0), words.bounds)
    failed = (n_words < limits.min_words) | (100 * windows > limits.window_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": _sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": windows,
        "base_failed": failed,
        "kept": ~failed & (repeated <= limits.covered * n_words) & (longest <= limits.longest * n_words),
        "repeated_words": repeated,
        "longest_repeat": longest,
    }


def quality_rules(
    docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Judge every document; one result row per input row, in the columns of ``SCHEMA``.

    A NULL or empty text has no words and fails; repeated rows are judged each;
    an empty table gives an empty result; other columns are ignored.  Texts of
    any length are read whole.
    """
    return map_texts(docs, lambda ids, texts: {"doc_id": ids} | measure(texts, limits), SCHEMA, id_col, text_col)
