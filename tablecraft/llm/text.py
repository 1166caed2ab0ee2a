"""Shared handling of document texts inside Spark tasks.

Tasks receive Arrow batches.  ``text_slices`` cuts them into pieces of
bounded text size, so memory in a worker depends on the longest document and
not on how many rows a batch holds.  ``word_table`` finds and hashes the words
of a slice directly in its UTF-8 bytes, without one Python object per word.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.  These separators are single bytes in UTF-8,
so splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: One random 64-bit value per byte; the seed is part of the hash's definition.
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array, pa.Array], dict[str, object]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply ``function(ids, texts)`` to bounded slices of the documents.

    Only the two named columns are read; a NULL text is passed on as empty.
    ``function`` returns the columns of ``schema`` by name, as arrays or lists.
    """
    picked = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    names = StructType.fromDDL(schema).names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            out = function(ids, texts)
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v) for v in (out[name] for name in names)], names
            )

    return picked.mapInArrow(run, schema)


def where_texts(docs: DataFrame, test: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> DataFrame:
    """Keep the rows whose text passes ``test``, with all their columns and without moving them.

    ``test`` gets bounded slices of texts, NULL as empty, and returns one truth value each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "")
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), texts], ["row", "text"])
            passed = [np.asarray(test(part)) for _, part in text_slices([rows])]
            if passed:
                yield batch.filter(pa.array(np.concatenate(passed)))

    return docs.mapInArrow(run, docs.schema)


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield (ids, texts) of about ``size`` bytes each; a longer text stands alone."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        if not len(ids):
            continue
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        first, before = 0, 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield ids.slice(first, last - first), texts.slice(first, last - first)
            first, before = last, int(ends[last - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it."""
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of a slice in text order: 64-bit hashes, byte spans, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def word_table(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = IS_SPACE
) -> Words:
    """Find and hash every word.  ``lower`` hashes A-Z as a-z; ``separators`` marks the bytes between words.

    The words of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    Equal words have equal hashes in every slice and every task.
    """
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    space = separators[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0], before[1:] = True, space[:-1]
    after[-1], after[:-1] = True, space[1:]
    starts = np.flatnonzero(~space & (before | cut[:-1]))
    ends = np.flatnonzero(~space & (after | cut[1:])) + 1
    values = _VALUES[LOWER] if lower else _VALUES
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _power("up", n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power("down", n + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(way: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2 ** 64."""
    if len(_powers[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, _WRAP + 1)
        out = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        out[0] = 1
        _powers[way] = np.cumprod(out)
    return _powers[way][:n]


def crc_bucket(column: str, buckets: int):
    """A stable bucket of a row: CRC-32 of the column as text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string")) % buckets
