"""Near-duplicate documents by a chosen-path similarity join.

A document's set holds its distinct word shingles.  Minwise hashing picks one
shingle of each set per coordinate, and two sets agree on a coordinate with a
probability equal to their Jaccard similarity.  Each of several independent
trees branches the documents by the shingles picked at some coordinates.
Nodes that are still large branch again; in small nodes all sketches are
compared.  A pair as similar as the threshold meets in one tree with
probability 0.64, so ten trees miss about 4 pairs in 100,000.

Sketches only propose.  Documents they connect are gathered with their full
shingle sets, and links are decided by exact set sizes.  Sets that are equal
are represented by one document from the start, so copies cost nothing later.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.components import components
from tablecraft.llm.text import map_texts, mix, text_bytes, text_slices, word_table
from tablecraft.session import ensure_checkpoint_dir

COORDINATES = 64
TREES = 10
#: Nodes with more rows than this branch again before a task receives them.
NODE_ROWS = 500_000
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 256
#: Documents whose full sets one task compares at a time.
BLOCK_DOCS = 20_000
#: Sketches propose pairs that agree on this share of coordinates (4 deviations below 0.8).
PROPOSED = 0.6
MAX_LEVEL = 6

_rng = np.random.default_rng(977)
_FACTORS = _rng.integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PICKED = _rng.permutation(COORDINATES)[: 2 * TREES].reshape(TREES, 2)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts with fewer words give their words as one shingle."""
    words = word_table(data, offsets, lower=True)
    for first, last in zip(words.bounds, words.bounds[1:], strict=False):
        h = words.hashes[first:last]
        width = min(size, len(h))
        if not width:
            yield h
            continue
        joined = np.full(len(h) - width + 1, width, np.uint64)
        for k in range(width):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(joined)])
        yield np.unique(joined)


def _minwise(shingles: np.ndarray) -> np.ndarray:
    out = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        out = np.minimum(out, (shingles[i : i + 1024, None] * _FACTORS).min(0))
    return mix(out)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(ids: pa.Array, texts: pa.Array) -> dict:
        sets = list(shingle_sets(*text_bytes(texts), size))
        mins = np.array([_minwise(s) for s in sets])
        keys = mix(mins[:, _PICKED[:, 0]] * np.uint64(31) + mins[:, _PICKED[:, 1]] + np.arange(TREES, dtype=np.uint64))
        return {
            "doc_id": ids,
            "n_shingles": [len(s) for s in sets],
            "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "sketch": [row.tobytes() for row in mins.astype(np.uint8)],
            "nodes": pa.ListArray.from_arrays(
                np.arange(0, TREES * len(sets) + 1, TREES, dtype=np.int32), keys.view(np.int64).ravel()
            ),
        }

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, nodes array<long>"
    return map_texts(docs, sketch, schema)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    node_rows: int = NODE_ROWS,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id that links reach, itself included) and kept (doc_id = component_id).
    Words are compared with A-Z in lower case.  NULL, empty and blank texts
    have empty sets and are linked with nothing; an empty table gives an empty
    result; other columns are ignored.  Rows that repeat an id share its answer.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = _sketches(docs, shingle_words).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    classes = (
        sketches.where("n_shingles > 0")
        .groupBy(same)
        .agg(F.min("doc_id").alias("leader"), F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes"))
    ).checkpoint()
    proposed = components(_propose(classes, node_rows))
    links = _confirm(docs, proposed, shingle_words, percent, block_docs)
    linked = classes.join(links, classes.leader == links.node, "left")
    found = linked.select(*same, F.coalesce("component", "leader").alias("component"))
    return sketches.join(found, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _propose(classes: DataFrame, node_rows: int) -> DataFrame:
    """Links (a, b) that connect documents with similar sketches in some node of some tree."""
    rows = classes.select("leader", "sketch", F.explode("nodes").alias("node"))
    links = None
    for level in range(MAX_LEVEL + 1):
        large = rows.groupBy("node").count().where(F.col("count") > node_rows).select("node").checkpoint()
        if large.isEmpty():
            break
        small = _compare_nodes(rows.join(large, "node", "left_anti"))
        links = small if links is None else links.unionByName(small)
        rows = rows.join(large, "node").checkpoint()
        # The first levels branch twice, which makes up for similar pairs that one branching parts.
        picks = [(7 * level + 13 * k) % COORDINATES + 1 for k in range(2 if level < 2 else 1)]
        if level < MAX_LEVEL:
            branches = F.array(*(F.xxhash64("node", F.lit(p), F.substring("sketch", p, 1)) for p in picks))
            rows = rows.select("leader", "sketch", F.explode(branches).alias("node"))
        else:
            # Documents that agree so often are proposed through the first of them.
            first = rows.groupBy("node").agg(F.min("leader").alias("b"))
            return links.unionByName(rows.join(first, "node").select(F.col("leader").alias("a"), "b"))
    last = _compare_nodes(rows)
    return last if links is None else links.unionByName(last)


def _compare_nodes(rows: DataFrame) -> DataFrame:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["node"]):
            bounds = group_bounds(table, ["node"])
            ids = table.column("leader").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            a, b = [], []
            for group in np.flatnonzero(np.diff(bounds) > 1):
                first, last = bounds[group], bounds[group + 1]
                for i, j in similar_sketches(sketch[first:last]):
                    a.append(ids[first + i])
                    b.append(ids[first + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal keys is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held:
            before = [held[-1].column(k)[-1] for k in keys]
            if before == [batch.column(k)[-1] for k in keys]:
                held.append(batch)
                continue
        starts = group_bounds(pa.Table.from_batches([batch]), keys)
        last = int(starts[-2])
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        elif held:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held = [batch]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which groups of equal keys start, and the number of rows."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def similar_sketches(sketch: np.ndarray, depth: int = 0) -> list[tuple[int, int]]:
    """Pairs that connect all rows whose sketches agree often enough.

    Small nodes, and nodes that are mostly alike, are compared directly: from
    each connected row to those not connected yet.  Others branch at two more
    coordinates.
    """
    least = PROPOSED * COORDINATES
    n = len(sketch)
    if n == 2:
        return [(1, 0)] if (sketch[0] == sketch[1]).sum() >= least else []
    if n <= SMALL_NODE or depth == MAX_LEVEL or ((sketch == sketch[n // 2]).sum(1) >= least).mean() > 0.3:
        return _spanning(n, lambda row, rest: (sketch[rest] == sketch[row]).sum(1) >= least)
    pairs = []
    for coordinate in ((11 * depth + 5) % COORDINATES, (11 * depth + 38) % COORDINATES):
        order = np.argsort(sketch[:, coordinate], kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sketch[order, coordinate])) + 1):
            if len(rows) > 1:
                pairs += [(rows[i], rows[j]) for i, j in similar_sketches(sketch[rows], depth + 1)]
    return pairs


def _spanning(n: int, linked) -> list[tuple[int, int]]:
    """Pairs that span the components of n rows; ``linked(row, rest)`` tests a row against others."""
    pairs, rest = [], np.arange(n)
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            row = waiting.pop()
            hit = linked(row, rest)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                pairs += [(int(i), row) for i in found]
                waiting += found.tolist()
    return pairs


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that span the components of sets linked by exact Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(codes.max()) + 1, bool)
    state = {"rest": None, "codes": codes, "starts": starts}

    def linked(row: int, rest: np.ndarray) -> np.ndarray:
        if state["rest"] is None or len(rest) < 0.7 * len(state["rest"]):
            take = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in rest])
            state.update(rest=rest, codes=codes[take], starts=np.cumsum(sizes[rest]) - sizes[rest])
        own = codes[starts[row] : starts[row] + sizes[row]]
        marked[own] = True
        shared = np.add.reduceat(marked[state["codes"]], state["starts"], dtype=np.int64)
        marked[own] = False
        shared = shared[np.searchsorted(state["rest"], rest)]
        return 100 * shared >= percent * (sizes[row] + sizes[rest] - shared)

    return _spanning(len(sets), linked)


def _confirm(docs: DataFrame, proposed: DataFrame, size: int, percent: int, block_docs: int) -> DataFrame:
    """Components (node, component) of the links that full shingle sets confirm.

    A proposed component with more than ``block_docs`` documents is cut into
    blocks that share some documents.  What this leaves apart from the largest
    part of the component then meets every document of the component, half a
    block of either at a time.  So all links are found, and no task holds more
    than about ``block_docs`` documents, however many stay apart.
    """
    counts = proposed.groupBy("component").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("blocks"))
    members = proposed.join(counts, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).checkpoint()
    # About a hundred documents are in every block, whatever the size of the component.
    one_in = F.col("blocks") * (block_docs // 100 + 1)
    everywhere = (F.col("node") == F.col("component")) | (F.pmod(F.hash("node"), one_in) == 0)
    links = _compare_blocks(docs, _spread(members, everywhere), size, percent).checkpoint()
    cut = members.where("blocks > 1")
    if not cut.isEmpty():
        rest = _meetings(_parts(cut, links), max(block_docs // 2, 1))
        links = links.unionByName(_compare_blocks(docs, rest, size, percent)).checkpoint()
    return components(links)


def _meetings(parts: DataFrame, half: int) -> DataFrame:
    """Rows (node, component, block) that bring each member outside the main part together with every other member.

    All members are dealt into columns and those outside the main part into
    rows, of about ``half`` members each; a block is a row with a column.
    """
    portions = lambda n: F.greatest(F.ceil(n / half), F.lit(1)).cast("long")
    sizes = (
        parts.groupBy("component")
        .agg(portions(F.count("*")).alias("columns"), F.count_if(~F.col("main")).alias("apart"))
        .where("apart > 0")
        .withColumn("rows", portions(F.col("apart")))
    )
    column, row = F.pmod(F.xxhash64("node", F.lit(1)), "columns"), F.pmod(F.xxhash64("node", F.lit(2)), "rows")
    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda i: i * F.col("columns") + column)
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda i: row * F.col("columns") + i)
    blocks = F.when(F.col("main"), down).otherwise(F.array_union(down, across))
    return parts.join(sizes, "component").select("node", "component", F.explode(blocks).alias("block"))


def _spread(members: DataFrame, everywhere) -> DataFrame:
    """Rows (node, component, block); members for which ``everywhere`` holds are in each block."""
    blocks = F.when(everywhere & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1))
    own = F.array(F.col("block").cast("int"))
    return members.select("node", "component", F.explode(F.coalesce(blocks, own)).alias("block"))


def _parts(cut: DataFrame, links: DataFrame) -> DataFrame:
    """Mark the members that already belong to the largest linked part of their proposed component."""
    found = components(links).withColumnRenamed("component", "part")
    parts = cut.join(found, "node", "left").withColumn("part", F.coalesce("part", "node"))
    sizes = parts.groupBy("component", "part").count()
    largest = sizes.groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    return parts.join(largest, "component").withColumn("main", F.col("part") == F.col("largest")).checkpoint()


def _compare_blocks(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(_as_sets(batches, size), ["component", "block"]):
            bounds = group_bounds(table, ["component", "block"])
            ids = table.column("node").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            a, b = [], []
            for first, last in zip(bounds, bounds[1:], strict=False):
                if last - first > 1:
                    for i, j in linked_sets(sets[first:last], percent):
                        a.append(ids[first + i])
                        b.append(ids[first + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    texts = docs.join(members.withColumnRenamed("node", "doc_id"), "doc_id").select(
        F.col("doc_id").alias("node"), "component", "block", "text"
    )
    keys = ["component", "block"]
    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _as_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            slices = text_slices([batch.select(["node", "text"])])
            sets = [s.tobytes() for _, texts in slices for s in shingle_sets(*text_bytes(texts), size)]
            columns = [batch.column(k) for k in ("node", "component", "block")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], ["node", "component", "block", "shingles"])
