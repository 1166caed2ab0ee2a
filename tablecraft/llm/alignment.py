"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often in a corpus.

All tokens of both tokenizers are sorted by where they start, with a running
maximum of where they end.  A group ends where a start reaches that maximum,
because there tokens of both end together.  Within a group every token of one
is linked with every token of the other.

Both tokenizers cut a text before a blank that follows a visible character.
So a slice of texts is cut into units there, each distinct unit is tokenized
and aligned once, and a document's links are those of its units.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.pieces import BLANK
from tablecraft.llm.text import map_texts
from tablecraft.session import ensure_checkpoint_dir

#: Units whose tokens a worker remembers between slices; those used since the last clearing stay.
REMEMBERED = 250_000
#: Id pairs whose corpus counts are sent to every task; the counts of all others are joined.
COMMON_PAIRS = 500_000
#: Pairs a task counts before it passes the counts on.
COUNTED = 1_000_000

#: A blank with all that follows up to the next one behind a visible character; the last character never starts a unit.
_UNIT = re.compile(r" [^ ]*(?:(?:(?<=\s) | \Z)[^ ]*)*")

_DIGEST = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, and the other bytes, in order, for U+0100 onwards.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens(NamedTuple):
    """Token ids of many units in order, and each unit's number of tokens."""

    ids: np.ndarray
    counts: np.ndarray


class Aligner:
    """Tokenizes with both vocabularies; special tokens spelt out in a text are plain text."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters = _byte_letters()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(map(letters.get, t)) if letters.keys() >= set(t) else t.encode() for t in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.earlier: dict[str, tuple[bytes, bytes]] = {}

    def tokenize(self, units: list[str]) -> tuple[Tokens, Tokens]:
        """The tokens of units that start with a blank, which the second tokenizer adds itself.

        Units that either tokenizer does not spell out exactly have none.
        """
        known, earlier = self.known, self.earlier
        missing = [unit for unit in units if unit not in known]
        known.update((unit, earlier[unit]) for unit in missing if unit in earlier)
        new = [unit for unit in missing if unit not in known]
        if new:
            a = _packed([found.ids for found in self.a.encode_batch_fast(new, add_special_tokens=False)])
            b = _packed(self.b.encode([unit[1:] for unit in new], num_threads=1))
            known.update(zip(new, zip(a, b, strict=True), strict=True))
            for i in np.flatnonzero(~self._faithful(new, _flat(a), _flat(b))):
                known[new[i]] = (b"", b"")
        found = [known[unit] for unit in units]
        if len(known) > REMEMBERED:
            self.earlier, self.known = known, {}
        return _flat([a for a, _ in found]), _flat([b for _, b in found])

    def _faithful(self, units: list[str], a: Tokens, b: Tokens) -> np.ndarray:
        """Whether the tokens of each unit spell its bytes."""
        ok = np.ones(len(units), bool)
        wanted = [unit.encode() for unit in units]
        for table, tokens in ((self.a_bytes, a), (self.b_bytes, b)):
            spelt = list(map(table.__getitem__, tokens.ids.tolist()))
            if b"".join(spelt) != b"".join(wanted):
                ends = np.cumsum(tokens.counts)
                for i, (start, end) in enumerate(zip(ends - tokens.counts, ends, strict=True)):
                    ok[i] &= b"".join(spelt[start:end]) == wanted[i]
        return ok


def _packed(ids: list[list[int]]) -> list[bytes]:
    """Token ids as bytes, which take less room than numbers and join quickly."""
    return [array("i", found).tobytes() for found in ids]


def _flat(packed: list[bytes]) -> Tokens:
    counts = np.fromiter(map(len, packed), np.int64, len(packed)) // array("i").itemsize
    return Tokens(np.frombuffer(b"".join(packed), np.intc).astype(np.int64), counts)


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(a_path, b_path)


def coalesce(starts: np.ndarray, ends: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the tokens of both sides by start and number the groups of overlapping ones."""
    order = np.lexsort((second, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    return order, np.cumsum(breaks) - 1


class Alignment(NamedTuple):
    """Groups and links of distinct units: sums per unit, and the links of all units in order.

    ``links`` pairs a token of each side as ``a * width + b``; ``times`` counts its occurrences.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    text: list[str]
    links: np.ndarray
    times: np.ndarray


def align(a: Tokens, b: Tokens, a_sizes: np.ndarray, b_sizes: np.ndarray, width: int) -> Alignment:
    """Group and link the tokens of units.  ``a_sizes`` and ``b_sizes`` give the bytes of each token id.

    The tokens of both sides must cover the same bytes of every unit.
    """
    n = len(a.counts)
    sizes = np.concatenate([a_sizes[a.ids], b_sizes[b.ids]])
    # Units lie one behind another, so each side is a single row of adjoining tokens.
    ends = np.concatenate([np.cumsum(sizes[: len(a.ids)]), np.cumsum(sizes[len(a.ids) :])])
    second = np.repeat([False, True], [len(a.ids), len(b.ids)])
    order, group = coalesce(ends - sizes, ends, second)
    ids, second = np.concatenate([a.ids, b.ids])[order], second[order]
    unit = np.concatenate([np.repeat(np.arange(n), t.counts) for t in (a, b)])[order]

    # Within a group the first side's tokens come first.
    order = np.lexsort((second, group))
    ids, second, unit = ids[order], second[order], unit[order]
    new_group = np.diff(group, prepend=-1) > 0
    marks = np.where(new_group, ";", np.where(np.diff(second, prepend=False), "|", ",")).tolist()
    first = np.searchsorted(unit, np.arange(n))
    spelt = [mark + str(i) for mark, i in zip(marks, ids.tolist(), strict=True)]
    text = ["".join(spelt[i:j])[1:] for i, j in zip(first, [*first[1:], len(spelt)], strict=True)]

    # A token that a group repeats is kept once with its number, so long repetitions stay small.
    n_groups = int(group[-1]) + 1 if len(group) else 0
    distinct = [np.unique(group[s] * (1 << 32) + ids[s], return_counts=True) for s in (~second, second)]
    (a_keys, a_times), (b_keys, b_times) = distinct
    a_group, b_group = a_keys >> 32, b_keys >> 32
    per_a = np.bincount(b_group, minlength=n_groups)[a_group]
    left = np.repeat(np.arange(len(a_keys)), per_a)
    right = np.arange(len(left)) - np.repeat(np.cumsum(per_a) - per_a, per_a) + np.searchsorted(b_group, a_group)[left]
    pairs = (a_keys[left] & 0xFFFFFFFF) * width + (b_keys[right] & 0xFFFFFFFF)
    times = a_times[left] * b_times[right]
    link_unit = unit[new_group][a_group[left]]
    count = lambda weights=None: np.bincount(link_unit, weights, n).astype(np.int64)
    return Alignment(a.counts, b.counts, np.bincount(unit[new_group], minlength=n), count(times), text, pairs, times), count()


def _document_links(texts: list[str], aligner: Aligner, width: int) -> dict:
    """Digest columns of texts, and each text's distinct id pairs with their numbers."""
    index: dict[str, int] = {}
    units = [[index.setdefault(u, len(index)) for u in _UNIT.findall(" " + t)] if t else [] for t in texts]
    distinct = list(index)
    a, b = aligner.tokenize(distinct)
    spelt = a.counts > 0
    if not spelt.all():
        units = [found if spelt[found].all() else [] for found in units]
    found, n_pairs = align(a, b, aligner.a_sizes, aligner.b_sizes, width)

    lengths = np.fromiter(map(len, units), np.int64, len(units))
    unit = np.fromiter((u for found_units in units for u in found_units), np.int64, int(lengths.sum()))
    doc = np.repeat(np.arange(len(units)), lengths)
    total = lambda values: np.bincount(doc, values[unit], len(units)).astype(np.int64)
    # All links of all units of a document, then each pair once.
    of_unit = n_pairs[unit]
    link = np.arange(of_unit.sum()) + np.repeat((np.cumsum(n_pairs) - n_pairs)[unit] - np.cumsum(of_unit) + of_unit, of_unit)
    pairs, place = np.unique(found.links, return_inverse=True)
    keys = np.repeat(doc, of_unit) * len(pairs) + place[link]
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.add.reduceat(found.times[link[order]], new) if len(new) else found.times
    bounds = np.searchsorted(keys[new], np.arange(len(units) + 1) * len(pairs)).astype(np.int32)
    pairs = pairs[keys[new] % max(len(pairs), 1)]
    texts_of = found.text
    return {
        "n_a": total(found.n_a),
        "n_b": total(found.n_b),
        "n_groups": total(found.n_groups),
        "n_links": total(found.n_links),
        "groups_sha256": [
            hashlib.sha256(";".join(map(texts_of.__getitem__, u)).encode()).hexdigest() if u else "" for u in units
        ],
        "pairs": pa.ListArray.from_arrays(bounds, pa.array(pairs)),
        "times": pa.ListArray.from_arrays(bounds, pa.array(times)),
    }


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """Return (pair, n_docs): the number of rows in which each id pair is linked."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(np.unique(batch.column(0).flatten().to_numpy(), return_counts=True))
            rows += len(held[-1][0])
            if rows > COUNTED:
                held = [merged(held)]
                rows = len(held[0][0])
                if 2 * rows > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], ["pair", "n_docs"])
                    held, rows = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged(held)], ["pair", "n_docs"])

    counted = aligned.select("pairs").mapInArrow(count, "pair long, n_docs long")
    return counted.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))


def _least_common_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach."""
    rows = counts.groupBy(F.floor(F.log2("n_docs")).alias("power")).count().collect()
    left, least = most, 62
    for power, n in sorted(map(tuple, rows), reverse=True):
        left -= n
        if left < 0:
            break
        least = power
    return 2**least


def align_tokenizers(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a SentencePiece model (B) on every whole text.

    Returns one row per input row: doc_id; n_a and n_b (tokens); n_groups (the
    shortest spans at whose ends tokens of both end); n_links (pairs of an A and a
    B token in one group); n_best (links whose id pair is linked in as many
    documents as any pair of its A id); count_sum (those document counts, summed
    over the links); and groups_sha256, of the groups written as ``a1,a2|b1;a3|b2``.

    Texts are tokenized with one blank in front.  NULL and empty texts have no
    tokens, nor have texts that either tokenizer does not spell out exactly; they
    have zeros and an empty groups_sha256.  Repeated rows count as documents of
    their own, an empty table gives an empty result, and other columns are ignored.
    Both files must be readable on every executor.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    width = 1 << 32

    def read(ids: pa.Array, texts: pa.Array) -> dict:
        return {"doc_id": ids, **_document_links(texts.to_pylist(), _aligner(a_path, b_path), width)}

    links = map_texts(docs, read, f"{_DIGEST}, pairs array<long>, times array<long>", id_col, text_col)
    aligned = links.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = _pair_counts(aligned).withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_a)).checkpoint()
    least = _least_common_count(counts, common_pairs)
    common = counts.where(F.col("n_docs") >= least).sort("pair").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast({c: common.column(c).to_numpy() for c in common.column_names})

    # Common pairs are summed in place; the others are few and looked up by a join.
    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            lists = batch.column("pairs")
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(known["pair"], pairs)
            at[at == len(known["pair"])] = 0
            hit = known["pair"][at] == pairs if len(known["pair"]) else np.zeros(len(pairs), bool)
            total = lambda values: np.bincount(row[hit], values, len(lists)).astype(np.int64)
            rare = np.bincount(row[~hit], minlength=len(lists))
            ends = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(total(times[hit] * known["best"][at[hit]])),
                    pa.array(total(times[hit] * known["n_docs"][at[hit]])),
                    pa.ListArray.from_arrays(ends, pa.array(pairs[~hit])),
                    pa.ListArray.from_arrays(ends, pa.array(times[~hit])),
                ],
                ["row", "n_best", "count_sum", "pairs", "times"],
            )

    looked_up = aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"
    )
    rare = (
        looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", "link.pairs", "link.times")
        .join(counts.where(F.col("n_docs") < least), F.col("pairs") == F.col("pair"))
        .select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n_docs")).alias("count_sum"))
    )
    sums = (
        looked_up.select("row", "n_best", "count_sum")
        .unionByName(rare)
        .groupBy("row")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
