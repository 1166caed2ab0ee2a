"""Language-model scores of documents from a probabilistic suffix tree.

The tree models how texts are spelled, symbol by symbol.  Its nodes are
contexts of up to ``DEPTH`` preceding bytes.  A longer context stays if it occurs
often enough to tell and its next symbols differ from those after the context
without its first symbol by more than chance would have it.  Both tests look at
the context's own counts, so the tree grows with the corpus.  Its distribution is
smoothed with the shorter one's.  A text's score is the sum of log probabilities, each taken at
the longest context in the tree that ends the text so far.

For scoring the tree becomes an automaton: one table row per context gives the
log probability and the next context for every symbol.  As a context reaches
back ``DEPTH`` symbols at most, texts are cut into strips that overlap by that
much, and all strips of a slice advance together.

A smoothed unigram score over words stands beside it as a baseline.  Word
counts come from the whole training part.  Words above a fixed share of all
tokens, of which there can only be so many, are looked up in every task; the
others meet their counts in a join.  The same counts sharpen the tree: a word's
probability is a mixture of its frequency and of its spelling in context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.text import LOWER, crc_bucket, map_texts, text_bytes, text_slices, word_table
from tablecraft.session import ensure_checkpoint_dir

DEPTH = 4
END = 10
#: The key that counts ends of texts among the word hashes.
END_KEY = 0
#: Occurrences from which on a context can enter the tree, whatever the size of the corpus.
LEAST_COUNT = 100
#: Least gain in log likelihood, in nats, of the symbols seen after a context.
LEAST_GAIN = 20.0
#: Weight of the shorter context's distribution, in observations.
SMOOTHING = 8.0
#: Weight of a word's frequency in the corpus against its spelling.
WORD_WEIGHT = 0.8
#: Words with a larger share of all tokens are looked up in each task: at most two million.
WORD_SHARE = 5e-7

_WORDS, _SYMBOLS = 0, 1
_HELD = 3_000_000
_STRIP = 512


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts as a stream of bytes: words with A-Z in lower case, a blank after each, END after each text.

    Returns the stream, the n + 1 offsets of the texts in it, and for every
    token, a text's end being one, its key and its size in the stream.
    """
    data, offsets = text_bytes(texts)
    words = word_table(data, offsets, lower=True)
    sizes = words.ends - words.starts
    keys = np.insert(words.hashes.view(np.int64), words.bounds[1:], END_KEY)
    in_stream = np.insert(sizes + 1, words.bounds[1:], 1)
    ends = np.cumsum(in_stream)
    last = np.cumsum(np.diff(words.bounds) + 1) - 1
    stream = np.full(in_stream.sum(), 32, np.uint8)
    stream[ends[last] - 1] = END
    starts = np.delete(ends - in_stream, last)
    before = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum())
    stream[np.repeat(starts - before, sizes) + inside] = LOWER[data[np.repeat(words.starts - before, sizes) + inside]]
    return stream, np.concatenate([[0], ends[last]]), keys, in_stream


def grams(stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each symbol packed with the DEPTH symbols before it; END stands for what precedes a text."""
    place = np.arange(len(stream)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = stream.astype(np.int64)
    for k in range(1, DEPTH + 1):
        before = np.full(len(stream), END, np.int64)
        before[k:] = stream[:-k]
        before[place < k] = END
        out |= before << (8 * k)
    return out


class _Tally:
    """Counts of long keys, kept sorted and summed up as they come."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > _HELD:
            self.parts = [self.total()]
            self.size = len(self.parts[0][0])

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in self.parts]), len(keys))
        return keys, counts.astype(np.int64)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts (kind, key, n) of word hashes and of packed symbols with their contexts, over all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {_WORDS: _Tally(), _SYMBOLS: _Tally()}

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, tally in tallies.items():
                if tally.parts:
                    keys, n = tally.total()
                    for i in range(0, len(keys), 100_000):
                        part = slice(i, i + 100_000)
                        kinds = np.full(len(keys[part]), kind, np.int32)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, keys[part], n[part])], ["kind", "key", "n"])
                tallies[kind] = _Tally()

        for _, texts in text_slices(batches):
            stream, offsets, keys, _ = spell(texts)
            tallies[_WORDS].add(keys)
            tallies[_SYMBOLS].add(grams(stream, offsets))
            if max(t.size for t in tallies.values()) > _HELD:
                yield from flush()
        yield from flush()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


class SuffixTree:
    """The retained contexts as an automaton: ``follow`` and ``log10`` have a row per context.

    They have a column per symbol that occurs, and a last one for all others.
    """

    def __init__(self, contexts: dict[bytes, np.ndarray]):
        """``contexts`` maps each retained context to its 256 next-symbol counts; the empty one is the root."""
        total = contexts.get(b"", np.zeros(256))
        occurs = np.flatnonzero(total)
        self.column = np.full(256, len(occurs))
        self.column[occurs] = np.arange(len(occurs))
        picked = [*occurs, np.argmin(total)]
        spread = {b"": ((total + 0.5) / (total.sum() + 128))[picked]}
        for context in sorted(contexts, key=len):
            if context:
                counts = contexts[context]
                spread[context] = (counts[picked] + SMOOTHING * spread[context[1:]]) / (counts.sum() + SMOOTHING)
        # Beginnings are needed to know the longest context after each further symbol.
        states = {context[:i] for context in spread for i in range(len(context) + 1)}
        states |= {s[i:] for s in states for i in range(len(s))}
        order = sorted(states, key=lambda s: (len(s), s))
        number = {s: i for i, s in enumerate(order)}
        longer: dict[bytes, list[int]] = {}
        for state in order[1:]:
            longer.setdefault(state[:-1], []).append(state[-1])
        self.log10 = np.empty((len(order), len(picked)), np.float32)
        self.follow = np.zeros((len(order), len(picked)), np.int32)
        for i, state in enumerate(order):
            # States are in order of length, so the shorter one is ready.
            shorter = number[state[1:]] if state else 0
            self.log10[i] = np.log10(spread[state]) if state in spread else self.log10[shorter]
            if state:
                self.follow[i] = self.follow[shorter]
            for symbol in longer.get(state, ()):
                self.follow[i, self.column[symbol]] = number[state + bytes([symbol])]

    def symbol_scores(self, stream: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol given those before it."""
        strips = -(-len(stream) // _STRIP)
        padded = np.full(strips * _STRIP + DEPTH, END, np.uint8)
        padded[DEPTH : DEPTH + len(stream)] = stream
        lanes = np.lib.stride_tricks.as_strided(padded, (_STRIP + DEPTH, strips), (1, _STRIP))
        out = np.empty((_STRIP, strips), np.float32)
        log10, follow, state = self.log10.ravel(), self.follow.ravel(), np.zeros(strips, np.int64)
        for step, symbols in enumerate(lanes):
            place = state * self.log10.shape[1] + self.column[symbols]
            if step >= DEPTH:
                out[step - DEPTH] = log10[place]
            state = follow[place].astype(np.int64)
        return out.T.ravel()[: len(stream)]


def retained_contexts(counts: DataFrame) -> DataFrame:
    """Contexts that pass both tests, with all shorter ones inside them: (depth, context, symbol, n)."""
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    cut = lambda context, size: F.expr(f"{context} & (shiftleft(1L, 8 * ({size})) - 1)")
    here = Window.partitionBy("depth", "context")
    after = (
        counts.where(f"kind = {_SYMBOLS}")
        .select("n", F.expr("key & 255").alias("symbol"), F.expr("shiftright(key, 8)").alias("before"), depth)
        .groupBy("depth", cut("before", "depth").alias("context"), "symbol")
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(here))
        .where((F.col("total") >= LEAST_COUNT) | (F.col("depth") == 0))
        .checkpoint()
    )
    shorter = after.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("inner"), "symbol", (F.col("n") / F.col("total")).alias("usual"))
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("usual")))
    telling = (
        after.where("depth > 0")
        .withColumn("inner", cut("context", "depth - 1"))
        .join(shorter, ["depth", "inner", "symbol"])
        .groupBy("depth", "context")
        .agg(gain.alias("gain"))
        .where(F.col("gain") >= LEAST_GAIN)
    )
    inside = telling.select("context", F.explode(F.sequence(F.lit(1), "depth")).alias("depth"))
    kept = inside.select("depth", cut("context", "depth").alias("context")).distinct()
    columns = ["depth", "context", "symbol", "n"]
    return after.join(kept, ["depth", "context"], "left_semi").select(columns).union(after.where("depth = 0").select(columns))


def grow_tree(counts: DataFrame) -> SuffixTree:
    """Build the tree from corpus counts; only the contexts that stay in it reach the driver."""
    frequent = retained_contexts(counts).toArrow()
    contexts: dict[bytes, np.ndarray] = {}
    columns = [frequent.column(c).to_numpy().tolist() for c in ("depth", "context", "symbol", "n")]
    for size, packed, symbol, n in zip(*columns, strict=True):
        contexts.setdefault(packed.to_bytes(size, "big"), np.zeros(256))[symbol] = n
    return SuffixTree(contexts)


def language_scores(
    docs: DataFrame, folds: int = 10, held_out_fold: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score all whole texts with a model of those outside the held-out fold.

    A document's fold is CRC-32 of its id as text, modulo ``folds``; rows without
    an id are held out.  Tokens are words with A-Z in lower case, and one end.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (smoothed unigram log10
    probability) and score (the model's log10 probability of the text).  NULL
    and empty texts are a lone end.  An empty table gives an empty result;
    repeated rows are scored and learned from each; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    held_out = F.coalesce(crc_bucket("doc_id", folds) == held_out_fold, F.lit(True))
    counts = corpus_counts(docs.where(~held_out)).checkpoint()
    words = counts.where(f"kind = {_WORDS}").select("key", "n")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree = grow_tree(counts)
    common = words.where((F.col("n") >= WORD_SHARE * train_tokens) | (F.col("key") == END_KEY)).orderBy("key").toArrow()
    model = spark.sparkContext.broadcast((tree, common.column("key").to_numpy(), common.column("n").to_numpy()))

    def score(ids: pa.Array, texts: pa.Array) -> dict:
        tree, known, n = model.value
        stream, offsets, keys, sizes = spell(texts)
        logs = np.concatenate([[0], np.cumsum(tree.symbol_scores(stream), dtype=float)])
        ends = np.cumsum(sizes)
        spelled = logs[ends] - logs[ends - sizes]
        owner = np.searchsorted(offsets, ends, side="left") - 1
        place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        common = known[place] == keys if len(known) else np.zeros(len(keys), bool)
        counts, rare = n[place[common]], ~common
        mixed = np.log10(WORD_WEIGHT * counts / train_tokens + (1 - WORD_WEIGHT) * 10.0 ** spelled[common])
        total = lambda values: np.bincount(owner[common], values, len(texts)).astype(float)
        rest = pa.StructArray.from_arrays([pa.array(keys[rare]), pa.array(spelled[rare].astype(np.float32))], ["key", "spelled"])
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(texts)))])
        return {
            "doc_id": ids,
            "n_tokens": np.bincount(owner, minlength=len(texts)),
            "n_common": np.bincount(owner[common], minlength=len(texts)),
            "base": total(np.log10(counts + 0.1)),
            "score": total(mixed),
            "rare": pa.ListArray.from_arrays(bounds.astype(np.int32), rest),
        }

    schema = (
        "doc_id long, n_tokens long, n_common long, base double, score double, rare array<struct<key:long,spelled:float>>"
    )
    scored = map_texts(docs, score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n = F.coalesce("n", F.lit(0))
    # Where nothing was learned, spelling alone decides.
    share = F.lit(WORD_WEIGHT) * n / F.lit(max(train_tokens, 1))
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .select("row", "word.*")
        .join(words, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(n + F.lit(0.1))).alias("rare_base"),
            F.sum(F.log10(share + (1 - WORD_WEIGHT) * F.pow(F.lit(10.0), F.col("spelled")))).alias("rare_score"),
            F.count("n").alias("n_rare"),
        )
    )
    scale = F.log10(F.lit(float(train_tokens)) + 0.1 * (distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
