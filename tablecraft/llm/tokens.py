"""Token counts of documents under a byte-level BPE vocabulary.

Tokenising a whole corpus repeats the same work for every occurrence of a
word.  Here each task gathers the pre-tokens of its texts with their
frequencies, has the tokenizer count the pieces of every distinct one once,
joins these counts to the frequencies and adds them up.  Token ids are never
kept.

A pre-token is cut before a blank that follows or precedes a visible
character.  The tokenizer's own rules never join text across such a point, so
the sum over pre-tokens equals the count for the whole text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablecraft.llm.text import map_texts

#: Pre-tokens whose counts a worker remembers between slices.
REMEMBERED = 100_000

# Runs of white space in which a blank may not be a cutting point.
_LONG_SPACE = re.compile(r"\s \s")
_UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class PieceCounter:
    """Counts tokens as the tokenizer file defines them, through distinct pre-tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Pre-tokens of a text with their frequencies, and how many special tokens it spells out."""
        parts = self.special.split(text) if self.special else [text]
        found: Counter = Counter()
        for part in parts:
            if not part:
                continue
            if "\0" in part or _LONG_SPACE.search(part):
                found.update(_UNIT.findall(part))
            else:
                found.update(part.replace(" ", "\0 ").split("\0"))
        found.pop("", None)
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> np.ndarray:
        per_text = [self.frequencies(t) for t in texts]
        new = list(set().union(*(f for f, _ in per_text)) - self.pieces.keys())
        if new:
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.pieces.update(zip(new, map(len, encoded), strict=True))
        pieces = self.pieces
        totals = [special + sum(n * pieces[unit] for unit, n in f.items()) for f, special in per_text]
        if len(pieces) > REMEMBERED:
            self.pieces = {}
        return np.array(totals, np.int64)


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    """One counter per worker process, so that tasks share what it remembers."""
    return PieceCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit), one row per input row.

    A NULL text counts as empty and has no tokens; an empty table gives an
    empty result; repeated rows are counted each; other columns are ignored.
    ``tokenizer_path`` must be readable on every executor.
    """
    def count(ids: pa.Array, texts: pa.Array) -> dict:
        n = _counter(tokenizer_path).count(texts.to_pylist())
        return {
            "doc_id": ids,
            "n_bytes": pc.cast(pc.binary_length(texts), pa.int64()),
            "n_tokens": n,
            "over_limit": n > limit,
        }

    return map_texts(docs, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean", id_col, text_col)
