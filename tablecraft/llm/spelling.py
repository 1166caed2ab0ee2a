"""Spelling variants: words that are one edit apart, and the frequent form behind each.

One inserted, deleted or replaced letter changes the letter counts of a word by
a squared distance of at most two.  NumPy products of letter-count blocks (Gram
matrices) give these distances for many words at once, and only pairs that pass
are compared letter by letter.

A block holds words of one length and of the next, so every possible pair has a
block.  As one edit leaves either the first or the second half of a word
intact, words only share a block if one of the halves is equal, which keeps
blocks small however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.chosen_path import group_bounds, whole_groups
from tablecraft.llm.spread import meet_in_tiles
from tablecraft.llm.text import text_bytes, text_slices
from tablecraft.session import ensure_checkpoint_dir

#: Words a task counts before it passes the counts on.
COUNTED = 200_000
#: Words of a block that one task compares with each other.
TILE_WORDS = 4096
#: Rows of one matrix product.
STRIP = 512

#: UTF-8 writes each letter from U+00C0 to U+00FF as this byte and one of its own.
_LEAD = 0xC3


def count_words(docs: DataFrame, least_letters: int = 1, text_col: str = "text") -> DataFrame:
    """Return (word, n): runs of Latin letters with at least so many letters, and how often they occur.

    A-Z count as lower case.  NULL and empty texts have no words.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in text_slices(batches):
            for text in texts.to_pylist():
                counts.update(pattern.findall(text.encode().lower().decode()))
            if len(counts) > COUNTED:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    texts = docs.select(F.lit(0).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_pairs(
    words: pa.Array, block: np.ndarray, longer: np.ndarray, side: np.ndarray, half: np.ndarray, tail: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of equal ``block`` whose words differ by one inserted, deleted or replaced letter.

    Rows are sorted by block.  ``longer`` marks the words of the greater length;
    two of them are another block's pair.  ``half`` is where the second half
    starts, and blocks of equal second halves (``tail``) leave out the pairs
    whose first halves are equal too.
    """
    data, offsets = text_bytes(words)
    own = data != _LEAD
    starts = np.concatenate([[0], np.cumsum(own)])[offsets]
    letters, sizes = data[own], np.diff(starts)
    # Letters may share a column: it can only bring counts closer, so no pair is lost.
    cells = np.repeat(np.arange(len(sizes)), sizes) * 32 + letters % 32
    exact = np.float32 if sizes.max(initial=0) < 4096 else np.float64
    counts = np.bincount(cells, minlength=32 * len(sizes)).reshape(-1, 32).astype(exact)
    squares = (counts * counts).sum(1)
    found = []
    for first in range(0, len(sizes), STRIP):
        last = min(first + STRIP, len(sizes))
        end = int(np.searchsorted(block, block[last - 1], side="right"))
        distances = squares[first:last, None] + squares[first:end] - 2 * counts[first:last] @ counts[first:end].T
        a, b = np.nonzero(distances <= 2)
        a, b = a + first, b + first
        keep = (a < b) & (block[a] == block[b]) & ~(longer[a] & longer[b]) & ((side[a] != side[b]) | (side[a] == 2))
        a, b = a[keep], b[keep]
        a, b = np.where(longer[a], b, a), np.where(longer[a], a, b)
        near, shared = _one_edit(letters, starts[a], starts[b], sizes[a], sizes[b] > sizes[a])
        near &= ~tail[a] | (shared < half[a])
        found.append((a[near], b[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _one_edit(
    letters: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray, inserted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether the words at ``a`` and ``b`` are one edit apart, and how many first letters they share.

    ``size`` is the length of the words at ``a``; those at ``b`` have one letter more where ``inserted``.
    """
    if not len(a):
        return np.zeros(0, bool), size
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    left = letters[np.repeat(a, size) + place]
    # The words must agree before the first difference and, one letter on, behind it.
    differs = left != letters[np.repeat(b, size) + place]
    shared = np.minimum.reduceat(np.where(differs, place, np.repeat(size, size)), first)
    shifted = left != letters[np.repeat(b + inserted, size) + place]
    behind = np.maximum.reduceat(np.where(shifted, place + 1, 0), first)
    return np.where(inserted, behind <= shared, (behind == shared + 1) & (shared < size)), shared


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Return (word, near, near_n) for every two words of (word, n) that are one edit apart, in both directions."""
    size = F.length("word")
    halves = []
    for longer in (False, True):
        short = size - int(longer)
        half = F.floor(short / 2).cast("int")
        for tail in (False, True):
            part = F.expr("right(word, short - half)") if tail else F.expr("left(word, half)")
            rows = words.withColumns({"short": short, "half": half}).where("short > 0")
            key = F.xxhash64("short", F.lit(tail), part)
            halves.append(rows.select("word", "n", "half", F.lit(longer).alias("longer"), F.lit(tail).alias("tail"), key.alias("block")))
    rows = halves[0].unionByName(halves[1]).unionByName(halves[2]).unionByName(halves[3])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "tile"]):
            table = table.combine_chunks()
            bounds = group_bounds(table, ["block", "tile"])
            block = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            columns = {c: table.column(c).to_numpy() for c in ("longer", "side", "half", "tail", "n")}
            word = table.column("word").chunk(0)
            a, b = one_edit_pairs(word, block, *(columns[c] for c in ("longer", "side", "half", "tail")))
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            yield pa.RecordBatch.from_arrays(
                [word.take(pa.array(a)), word.take(pa.array(b)), pa.array(columns["n"][b])], ["word", "near", "near_n"]
            )

    tiles = meet_in_tiles(rows, ["block"], "word", tile_words)
    keys = ["block", "tile"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "word string, near string, near_n long")


def spelling_variants(
    docs: DataFrame,
    least_letters: int = 7,
    least_count: int = 2,
    times: int = 10,
    text_col: str = "text",
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Group the words of all texts with the frequent words they are probably misspelt from.

    Returns one row per distinct word of at least ``least_letters`` letters and
    ``least_count`` occurrences: word, form (its most frequent near word, the
    first in code-point order of equally frequent ones, if that is at least
    ``times`` as frequent as the word, else NULL), root (the last word that forms
    lead to, or the word itself), n, n_near (near words) and form_n.

    Words are runs of Latin letters, A-Z in lower case.  NULL and empty texts
    have none, and an empty table gives an empty result.  Repeated rows count
    each time; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, least_letters, text_col).where(F.col("n") >= least_count).checkpoint()
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words, tile_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("frequent", F.col("best.near_n") >= times * F.col("n"))
    forms = found.select(
        "word",
        F.when(F.col("frequent"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("frequent"), F.col("best.near_n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Follow (word, root) to the last word; every round doubles the steps taken."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps
