"""Exact deduplication by composable fingerprints and a final comparison of texts.

Two texts are equal when they are identical without white space.  Each text
gets a polynomial fingerprint.  Its chunks are hashed independently of each
other, and the hash of a whole follows from those of its parts by shifting:
``h(a + b) = h(a) * base ** len(b) + h(b)``.

Only texts that share length and fingerprint are then compared with one of
their group, chunk by chunk, so that no task needs to hold a whole group or a
huge document twice.  A text that differs after all starts a group of its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.spread import join_heavy
from tablecraft.llm.text import IS_SPACE, map_texts, text_bytes
from tablecraft.session import ensure_checkpoint_dir

#: (modulus, base) of the two halves of a fingerprint.
FIELDS = ((2147483647, 1103515245), (2147483629, 1664525))
HASH_BYTES = 4096
COMPARED_CHARS = 65536

_GROUP = ["n_bytes", "fingerprint", "part"]

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY plain ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY plain ORDER BY length(text) DESC, doc_id) AS kept,
       sha256(plain) AS text_sha256
FROM texts
"""


def _powers(field: tuple[int, int], n: int) -> np.ndarray:
    """The first n powers of a field's base."""
    modulus, base = field
    out, made = np.ones(n, np.uint64), 1
    while made < n:
        more = min(made, n - made)
        out[made : made + more] = out[:more] * np.uint64(pow(base, made, modulus)) % np.uint64(modulus)
        made += more
    return out


def join_hashes(hashes: np.ndarray, lengths: np.ndarray, first: np.ndarray, field: tuple[int, int]) -> np.ndarray:
    """Hashes of wholes from those of their consecutive parts; ``first`` has the first part of each whole."""
    modulus = np.uint64(field[0])
    ends = np.cumsum(lengths)
    whole = np.searchsorted(first, np.arange(len(hashes)), side="right")
    behind = np.append(ends, 0)[np.append(first, len(hashes))[whole] - 1] - ends
    shifted = hashes * _powers(field, int(behind.max(initial=0)) + 1)[behind] % modulus
    return np.add.reduceat(shifted, first) % modulus


def fingerprints(data: np.ndarray, offsets: np.ndarray, fields: tuple = FIELDS) -> np.ndarray:
    """One 62-bit fingerprint per text; ``offsets`` delimit the texts in ``data``.  Empty texts have 0."""
    lengths = np.diff(offsets)
    out = np.zeros(len(lengths), np.int64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return out
    chunks = -(-lengths[filled] // HASH_BYTES)
    first = np.cumsum(chunks) - chunks
    place = np.arange(chunks.sum()) - np.repeat(first, chunks)
    starts = np.repeat(offsets[filled], chunks) + place * HASH_BYTES
    sizes = np.minimum(HASH_BYTES, np.repeat(offsets[filled] + lengths[filled], chunks) - starts)
    # Exponents count down to 0 at the end of each chunk.
    exponents = np.repeat(starts + sizes - 1, sizes) - np.arange(len(data))
    for field in fields:
        weighted = (data.astype(np.uint64) + np.uint64(1)) * _powers(field, HASH_BYTES)[exponents]
        hashes = np.add.reduceat(weighted, starts) % np.uint64(field[0])
        out[filled] = (out[filled] << 31) | join_hashes(hashes, sizes, first, field).astype(np.int64)
    return out


def exact_duplicates(
    docs: DataFrame, fields: tuple = FIELDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group equal texts; one result row per input row, kept or not.

    Columns: doc_id, keep_id (id of the row that stays), group_size, kept and
    text_sha256 (of the text without white space).  Of equal texts the longest
    original stays, then the smallest id.  NULL, empty and blank texts are
    equal to each other; an empty table gives an empty result; other columns
    are ignored.  A row that is repeated with its id counts each time, and all
    its repetitions have the same answer.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def read(ids: pa.Array, texts: pa.Array) -> dict:
        data, offsets = text_bytes(texts)
        kept = ~IS_SPACE[data]
        total = np.concatenate([[0], np.cumsum(kept)])
        plain, bounds = data[kept], total[offsets]
        n_chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        view = memoryview(plain)
        return {
            "doc_id": ids,
            "n_chars": np.diff(n_chars).astype(np.int64),
            "n_bytes": np.diff(bounds).astype(np.int64),
            "fingerprint": fingerprints(plain, bounds, fields),
            "text_sha256": [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)],
        }

    schema = "doc_id long, n_chars long, n_bytes long, fingerprint long, text_sha256 string"
    prints = map_texts(docs, read, schema, id_col, text_col).checkpoint()
    parts = _told_apart(prints, docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    rows = prints.withColumn("part", F.lit(0))
    if parts is not None:
        rows = prints.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", F.lit(0)))
    groups = rows.groupBy(_GROUP).agg(
        F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_heavy(rows, groups.checkpoint(), _GROUP, "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _told_apart(prints: DataFrame, docs: DataFrame) -> DataFrame | None:
    """Compare texts of equal fingerprint; (doc_id, part) of those that differ from the first of their group."""
    key = ["n_bytes", "fingerprint"]
    pending, parts, done = prints.select("doc_id", *key).where("n_bytes > 0"), None, 0
    while True:
        leaders = pending.groupBy(key).agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
        members = join_heavy(pending, leaders.checkpoint(), key, "n").select("doc_id", "leader").distinct()
        differing = _differing(members, docs).checkpoint()
        if parts is not None:
            # What now equals its new leader keeps the part it was given last.
            parts = parts.join(differing, "doc_id", "left_anti")
        if differing.isEmpty():
            return parts
        done += 1
        found = differing.withColumn("part", F.lit(done))
        parts = (found if parts is None else parts.unionByName(found)).checkpoint()
        pending = prints.select("doc_id", *key).join(differing, "doc_id", "left_semi")


def _differing(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids of the members whose text is not their leader's, found chunk by chunk.

    Equal chunks of a group collapse where they are read, so a large group of
    copies sends its text once per task and not once per copy.
    """
    plain = F.regexp_replace("text", r"[\x20\x09-\x0D]", "")
    count = F.ceil(F.length("plain") / COMPARED_CHARS).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.substring("plain", i * COMPARED_CHARS + 1, F.lit(COMPARED_CHARS))
    )
    chunks = (
        docs.join(members, "doc_id")
        .select("doc_id", "leader", plain.alias("plain"))
        .select("doc_id", "leader", F.posexplode(pieces).alias("place", "chunk"))
    )
    place = ["leader", "place", "chunk"]
    seen = chunks.groupBy(place).agg(F.max(F.col("doc_id") == F.col("leader")).alias("expected"))
    other = seen.where("NOT expected").select(place).checkpoint()
    if other.isEmpty():
        return members.select("doc_id").limit(0)
    return chunks.join(other, place).select("doc_id").distinct()
