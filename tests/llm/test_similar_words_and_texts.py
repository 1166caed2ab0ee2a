"""Spelling variants, SimHash groups and tokenizer alignment against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tablecraft.llm import alignment, covering, spelling

ODD = [None, "", " \n\t", "one", "Éone ×÷ oné ONE oone on", "<|endoftext|> <s> a  b \n c ", "é 季 \x00 ▁", "word " * 3000, "x" * 5000]
VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def one_edit(a, b):
    """Whether deleting or replacing one letter of the longer word gives the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("tile_words", [3, 4096])
def test_variants_match_brute_force(spark, documents, tile_words):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÀé", k=rng.randint(1, 5))) for _ in range(60)]
    docs = documents([*ODD, *(" ".join(rng.choices(words[:k], k=90)) for k in (3, 20, 60))])
    got = {r.word: r for r in spelling.spelling_variants(docs, 1, 1, 3, tile_words=tile_words).collect()}
    n = collections.Counter()
    for row in docs.collect():
        n.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")))
    assert {w: r.n for w, r in got.items()} == n
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(found, key=lambda x: (-n[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if n[x] >= 3 * n[w]}
    for word, row in got.items():
        root = word
        while root in form:
            root = form[root]
        assert (row.form, row.root, row.n_near) == (form.get(word), root, len(near[word]))
        assert row.form_n == (n[form[word]] if word in form else None)


def test_variants_of_an_empty_table(documents):
    assert spelling.spelling_variants(documents(ODD).limit(0)).count() == 0
    assert spelling.spelling_variants(documents([None, ""])).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_some_mask_misses_any_positions(radius):
    rng = random.Random(radius)
    for _ in range(2000):
        positions = sum(1 << p for p in rng.sample(range(64), radius))
        assert any(int(m) & positions == 0 for m in covering.masks(radius))


def plain_simhash(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhashes_match_plain_counting(monkeypatch):
    monkeypatch.setattr(covering, "HASHED", 7)
    texts = ["" if t is None else t for t in ODD] + ["A b\x0bC d e f\rg" * 9, "a b c", "a b c d e"]
    assert covering.simhashes(pa.array(texts)).tolist() == [plain_simhash(t) for t in texts]


@pytest.mark.parametrize(("tile_rows", "small"), [(50_000, 64), (4, 64), (50_000, 2)])
def test_fingerprint_groups_match_all_pairs(documents, monkeypatch, tile_rows, small):
    monkeypatch.setattr(covering, "SMALL_BUCKET", small)
    rng = random.Random(11)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(150)] for _ in range(6)]
    texts = list(ODD)
    for words in base * 12:
        changed = list(words)
        changed[rng.randrange(150)] = f"new{rng.randint(0, 99)}"
        texts.append(" ".join(changed))
    docs = documents(texts).unionByName(documents(["one", texts[-1]], first=3))
    rows = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    lowest = {f: min(i for i, g in rows if g == f) for _, f in rows}
    for _ in lowest:
        for f, g in itertools.combinations(list(lowest), 2):
            if (f ^ g).bit_count() <= 4:
                lowest[f] = lowest[g] = min(lowest[f], lowest[g])
    got = covering.similar_fingerprints(docs, tile_rows=tile_rows).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{f:016x}", lowest[f]) for i, f in rows)
    assert covering.similar_fingerprints(docs.limit(0)).count() == 0


def direct_alignment(texts, folder):
    """Counts, links and groups of each text, from whole texts and sets of end positions."""
    a, b = Tokenizer.from_file(f"{folder}/{VOCABULARIES[0]}"), sentencepiece.SentencePieceProcessor(f"{folder}/{VOCABULARIES[1]}")
    a.encode_special_tokens = True
    sizes = alignment.Aligner(*(f"{folder}/{name}" for name in VOCABULARIES))
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelt = [[table[i] for i in found] for table, found in zip((sizes.a_bytes, sizes.b_bytes), ids, strict=True)]
        if text and {b"".join(s) for s in spelt} != {(" " + text).encode()}:
            ids = spelt = [[], []]
        ends = [np.cumsum([len(t) for t in s]).astype(int).tolist() for s in spelt]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        yield [
            tuple([i for i, e in zip(found, at, strict=True) if low < e <= high] for found, at in zip(ids, ends, strict=True))
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]


@pytest.mark.parametrize("common_pairs", [0, 40, 500_000])
def test_alignment_matches_whole_texts(documents, common_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(3)
    parts = ["un", "believ", "able", " ", " ", "  ", "\n", "\x1c", "季", "é", "123", "'s", "!?", "<|endoftext|>", "\t "]
    texts = [*ODD, *("".join(rng.choices(parts, k=40)) for _ in range(40)), "a b ", " lead"]
    docs = documents(texts)
    groups = dict(enumerate(direct_alignment(texts, folder), 1))
    links = {i: [(x, y) for a, b in found for x in a for y in b] for i, found in groups.items()}
    n_docs = collections.Counter(pair for found in links.values() for pair in set(found))
    best = collections.Counter()
    for (a, _), n in n_docs.items():
        best[a] = max(best[a], n)
    paths = [f"{folder}/{name}" for name in VOCABULARIES]
    got = alignment.align_tokenizers(docs, *paths, common_pairs=common_pairs).collect()
    assert len(got) == len(texts)
    for row in got:
        found, linked = groups[row.doc_id], links[row.doc_id]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in found) for k in (0, 1))
        assert (row.n_groups, row.n_links) == (len(found), len(linked))
        assert row.n_best == sum(n_docs[pair] == best[pair[0]] for pair in linked)
        assert row.count_sum == sum(n_docs[pair] for pair in linked)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if found else "")
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
