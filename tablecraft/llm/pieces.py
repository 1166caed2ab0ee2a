"""SentencePiece encoding and decoding by dynamic programming over an automaton.

An Aho-Corasick automaton over all pieces reads a text once.  At every
position its output links list the pieces that end there, and each of them may
relax the best segmentation of the text so far (Viterbi).  What "best" means
depends on the model file:

* unigram models: the largest sum of piece scores;
* BPE models: the segmentation that merging pairs in score order ends with.  A
  segmentation is that one exactly when every two neighbours in it stay apart
  when merged on their own.  So a piece may extend a prefix only if it passes
  this test against the prefix's last piece, and one piece does.

Characters without a piece become byte pieces (or the unknown piece).  Texts
are cut before each run of blanks, and between characters that no piece joins,
such as a letter and a full stop.  Pieces never reach across these points, so a
word is segmented once and then remembered, whatever stands around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tablecraft.llm.text import map_texts

BLANK = "▁"
#: Words whose pieces a worker remembers between slices; those used since the last clearing stay.
REMEMBERED = 150_000

SCHEMA = "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean"


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes_of = [p.replace(BLANK, " ").encode() for p in pieces]
        self.byte_ids: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.unknown = model.unk_id()
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif model.is_control(i):
                self.bytes_of[i] = b""
            elif not model.is_unknown(i):
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
        self.merging = all(float(s).is_integer() for s in self.scores.values())
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("models with pieces that span several words are not supported")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.characters = {p for p in self.ids if len(p) == 1}
        self.word = _word_pattern(self.ids)
        self.halves: dict[str, tuple[str, str]] = {}
        self.apart: dict[str, dict[str, bool]] = defaultdict(dict)
        self.tested = 0
        #: Piece ids as little-endian bytes, which take less room than numbers and join quickly.
        self.codes = {piece: _code(i) for piece, i in self.ids.items()}
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, as the model's own library gives them."""
        words = self.word.findall(self.normalize(text))
        known = self.words
        for word in set(words).difference(known):
            known[word] = self.earlier.get(word) or self._encoded(self.segment(word))
        out = np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4")
        if len(known) > REMEMBERED:
            self.earlier, self.words = known, {}
        if self.tested > 4 * REMEMBERED:
            self.apart, self.tested = defaultdict(dict), 0
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        data = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")

    def segment(self, word: str) -> list[str]:
        """The best segmentation into pieces; a character without a piece stands for itself."""
        if not self.merging:
            return self._likeliest(word)
        if self.characters.issuperset(word):
            return self._merged(word)
        parts = []
        for known, run in groupby(word, self.characters.__contains__):
            parts.extend(self._merged("".join(run)) if known else run)
        return parts

    def _merged(self, word: str) -> list[str]:
        apart = self.apart
        last: list[str | None] = [""] + [None] * len(word)
        after = [apart[""]] + [None] * len(word)
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                tested = after[end - length]
                ok = tested.get(piece)
                if ok is None:
                    ok = tested[piece] = self._stays_apart(last[end - length], piece)
                    self.tested += 1
                if ok:
                    last[end], after[end] = piece, apart[piece]
        return _walk_back(word, last)

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends with just these two.

        Undoes the merges next to the border, latest first.  The two symbols
        that meet there at any time would have been joined if their union
        scores better than the merge undone last (at equal scores the pair
        further left is merged first).
        """
        if not left:
            return True
        scores, undone, ties = self.scores, -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > undone or (ties and joined == undone)):
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            if len(right) == 1 or (len(left) > 1 and scores[left] < scores[right]):
                undone, ties, left = scores[left], False, self._halves(left)[1]
            else:
                undone, ties, right = scores[right], True, self._halves(right)[0]

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two symbols whose merge makes a piece."""
        if piece not in self.halves:
            self.halves[piece] = tuple(self.merge(piece, 2))
        return self.halves[piece]

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Join neighbours whose union has the best score, leftmost first, until none is a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > least:
            joined = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _likeliest(self, word: str) -> list[str]:
        ends: list[list[tuple[int, str]]] = [[] for _ in word]
        for end, found in self.automaton.iter(word):
            ends[end].append(found)
        missing = min(self.scores.values()) - 10
        best, last = [0.0] + [-np.inf] * len(word), [""] * (len(word) + 1)
        for end, found in enumerate(ends, 1):
            for length, piece in found:
                score = best[end - length] + self.scores[piece]
                if score > best[end]:
                    best[end], last[end] = score, piece
            if not any(length == 1 for length, _ in found) and best[end - 1] + missing > best[end]:
                best[end], last[end] = best[end - 1] + missing, word[end - 1]
        return _walk_back(word, last)

    def _encoded(self, parts: list[str]) -> bytes:
        codes = self.codes
        try:
            return b"".join([codes[part] for part in parts])
        except KeyError:
            return b"".join([codes.get(part) or self._unlisted(part) for part in parts])

    def _unlisted(self, character: str) -> bytes:
        """The byte pieces of a character without a piece, or the unknown piece."""
        if self.byte_ids:
            return b"".join(_code(self.byte_ids[b]) for b in character.encode())
        return _code(self.unknown)


def _code(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Runs of characters that pieces may join, each with the blanks in front of it."""
    joined: dict[str, set[str]] = {}
    for piece in pieces:
        groups = {id(g): g for c in piece.lstrip(BLANK) if (g := joined.setdefault(c, {c}))}
        largest = max(groups.values(), key=len, default=set())
        for group in groups.values():
            if group is not largest:
                largest |= group
                joined.update(dict.fromkeys(group, largest))
    runs = sorted({id(g): g for g in joined.values() if len(g) > 1}.values(), key=len, reverse=True)
    classes = [f"[{re.escape(''.join(sorted(g)))}]+" for g in runs]
    return re.compile(f"{BLANK}*(?:{'|'.join([*classes, f'[^{BLANK}]'])})|{BLANK}+")


def _walk_back(word: str, last: list[str]) -> list[str]:
    parts, end = [], len(word)
    while end:
        parts.append(last[end])
        end -= len(last[end])
    return parts[::-1]


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    """One codec per worker process, so that tasks share what it remembers."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again; one result row per input row.

    ``round_trip`` tells whether decoding gives the text back.  It is false
    only for texts holding the blank symbol U+2581 itself, which the encoding
    cannot tell from a blank.  A NULL or empty text has no pieces; an empty
    table gives an empty result; repeated rows are encoded each; other columns
    are ignored.  ``model_path`` must be readable on every executor.
    """

    def encode(ids: pa.Array, texts: pa.Array) -> dict:
        codec = _codec(model_path)
        plain = texts.to_pylist()
        encoded = [codec.encode(t) for t in plain]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return {
            "doc_id": ids,
            "n_pieces": np.diff(ends).astype(np.int64),
            "piece_ids": pa.ListArray.from_arrays(ends, np.concatenate(encoded)),
            "round_trip": [codec.decode(e) == t for e, t in zip(encoded, plain, strict=True)],
        }

    return map_texts(docs, encode, SCHEMA, id_col, text_col)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn (doc_id, piece_ids) back into (doc_id, text); NULL ids give a NULL text."""

    def decode(batches):
        codec = _codec(model_path)
        for batch in batches:
            texts = [None if x is None else codec.decode(np.array(x, np.int32)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, text string")
