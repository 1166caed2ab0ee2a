"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each bit of a fingerprint is the majority vote of a text's word shingles, so
texts that share most shingles differ in few bits.  All fingerprints within a
radius of each other are then found without missing any: structured bit masks
select about half of the bits each, and for any ``radius`` positions at least
one mask selects none of them.  Two fingerprints that differ only there look
alike under that mask and meet in its table.

A mask is made by giving each bit position a vector over {0, 1} of
``radius + 1`` digits.  A mask belongs to a vector, too, and selects the
positions with an odd product.  ``radius`` vectors never span the whole space,
so some mask's vector has an even product with each of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.chosen_path import group_bounds, whole_groups
from tablecraft.llm.components import components
from tablecraft.llm.spread import join_heavy, meet_in_tiles
from tablecraft.llm.text import IS_SPACE, LOWER, map_texts, text_bytes, word_table
from tablecraft.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory a long text needs.
HASHED = 65_536
#: Fingerprints of a table's bucket that one task compares with each other.
TILE_ROWS = 50_000
#: Buckets up to this size give every close pair, larger ones just enough to connect them.
SMALL_BUCKET = 64


def masks(radius: int) -> np.ndarray:
    """The bit masks of which one misses any ``radius`` positions."""
    vectors = np.arange(BITS) % (2 ** (radius + 1) - 1) + 1
    odd = np.bitwise_count(np.arange(1, 2 ** (radius + 1))[:, None] & vectors) & 1
    return (odd.astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(1, dtype=np.uint64)


def simhashes(texts: pa.Array, size: int = 4) -> np.ndarray:
    """One 64-bit fingerprint per text, from the XXH64 hashes of its shingles of ``size`` words.

    Repeated shingles count each time.  Fewer words count as one shingle; no words give zero.
    """
    data, offsets = text_bytes(texts)
    words = word_table(data, offsets)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    # The words again, in lower case and one blank apart, so that every shingle is a slice.
    plain = np.full(int(ends[-1]) + 1 if len(ends) else 0, ord(" "), np.uint8)
    seen = data[~IS_SPACE[data]]
    plain[np.arange(len(seen)) + np.repeat(np.arange(len(lengths)), lengths)] = LOWER[seen]
    plain = plain.tobytes()

    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words, np.maximum(n_words - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n_words)), n_shingles)
    first = np.arange(len(text)) - (np.cumsum(n_shingles) - n_shingles)[text] + words.bounds[text]
    last = np.minimum(first + size, words.bounds[text + 1]) - 1
    votes = np.zeros((len(n_words), BITS), np.int64)
    for at in range(0, len(text), HASHED):
        part = slice(at, at + HASHED)
        spans = zip(starts[first[part]].tolist(), ends[last[part]].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = text[part]
        new = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > n_shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def close_pairs(
    prints: np.ndarray, bounds: np.ndarray, table: np.ndarray, every: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all fingerprints of a bucket within ``radius`` bits.

    ``bounds`` delimits the buckets, ``table`` numbers each row's mask and
    ``every`` holds all masks.  Small buckets give a pair only in the first
    table where it meets.
    """
    sizes = np.diff(bounds)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(prints)) - 1
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    found = []
    for step in range(1, min(int(sizes.max()), SMALL_BUCKET)):
        a = np.flatnonzero(small & (left >= step))
        differ = prints[a] ^ prints[a + step]
        close = np.bitwise_count(differ) <= radius
        a, differ = a[close], differ[close]
        # argmax finds the first mask that selects none of the differing bits.
        new = ((differ[:, None] & every) == 0).argmax(1) == table[a]
        found.append((a[new], a[new] + step))
    for bucket in np.flatnonzero(sizes > SMALL_BUCKET):
        found.append(_connected(prints, np.arange(bounds[bucket], bounds[bucket + 1]), radius))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(ends) for ends in zip(*found, strict=True))


def _connected(prints: np.ndarray, rest: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that reach each row from another one, as far as close fingerprints connect them."""
    a, b = [rest[:0]], [rest[:0]]
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            row = waiting.pop()
            close = np.bitwise_count(prints[rest] ^ prints[row]) <= radius
            if close.any():
                reached, rest = rest[close], rest[~close]
                a.append(np.full(len(reached), row))
                b.append(reached)
                waiting += reached.tolist()
    return np.concatenate(a), np.concatenate(b)


def _links(classes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Links (a, b) between the leaders of fingerprints that differ in at most ``radius`` bits."""
    every = masks(radius)
    looks = F.array(*(F.col("print").bitwiseAND(F.lit(int(m))) for m in every.view(np.int64)))
    rows = classes.select("leader", "print", F.posexplode(looks).alias("table", "look"))
    keys = ["table", "look", "tile"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in whole_groups(batches, keys):
            columns = {c: found.column(c).to_numpy() for c in ("leader", "print", "table")}
            prints = columns["print"].view(np.uint64)
            a, b = close_pairs(prints, group_bounds(found, keys), columns["table"], every, radius)
            leaders = columns["leader"]
            yield pa.RecordBatch.from_arrays([pa.array(leaders[a]), pa.array(leaders[b])], ["a", "b"])

    tiles = meet_in_tiles(rows, ["table", "look"], "print", tile_rows).drop("side")
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def similar_fingerprints(
    docs: DataFrame,
    radius: int = 4,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in at most ``radius`` bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id that links reach, itself included.
    Words are compared with A-Z in lower case.  NULL, empty and blank texts have
    fingerprint zero and are linked like any other.  Rows that repeat an id or a
    text share one answer, and a row without an id belongs to the component of its
    fingerprint.  An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def read(ids: pa.Array, texts: pa.Array) -> dict:
        return {"doc_id": ids, "print": simhashes(texts, shingle_words).view(np.int64)}

    prints = map_texts(docs, read, "doc_id long, print long", id_col, text_col).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).checkpoint()
    found = components(_links(classes.where("leader IS NOT NULL"), radius, tile_rows))
    joined = classes.join(found, classes.leader == found.node, "left").select(
        "print", "n", F.coalesce("component", "leader").alias("component_id")
    )
    return join_heavy(prints, joined.checkpoint(), ["print"], "n").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
