"""Mix sources of text to target weights by hierarchical token budgets.

Sources form a tree, such as domain, language, source.  A token budget flows
from the root to the leaves by the weights of the children.  A branch cannot
use more than its documents hold over a few epochs; what it leaves over goes to
its siblings first, and only what all of them cannot use goes further up.

Each leaf then takes whole epochs of its documents, and of one more epoch, in
an order of its own, the shortest prefix that fills the rest of its budget.  Such
a prefix ends at a hash value.  So a plan has one row per leaf, and applying it
filters the documents where they lie, without moving them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir

#: A plan is broadcast; more leaves than this point to a column that is no source.
MAX_LEAVES = 100_000
_BUCKET_BITS = 12

Path = tuple[str | None, ...]


def share_out(budget: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Divide a budget by weights; what exceeds a limit goes to the others by their weights."""
    given, open_ = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and limits[i] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if budget * weights[i] / total >= limits[i]}
        for i in full or open_:
            given[i] = limits[i] if full else budget * weights[i] / total
        if not full:
            break
        budget -= sum(limits[i] for i in full)
        open_ -= full
    return given


def leaf_budgets(supply: Mapping[Path, float], weights: Mapping[Path, float], budget: float) -> dict[Path, float]:
    """Token budget of every leaf.  ``weights`` may name any node by its path; others weigh 1."""

    def usable(paths: list[Path], depth: int) -> float:
        return sum(supply[p] for p in paths if all(weights.get(p[:k], 1.0) > 0 for k in range(depth + 1, len(p) + 1)))

    def divide(paths: list[Path], depth: int, amount: float) -> dict[Path, float]:
        if depth == len(paths[0]):
            return {paths[0]: amount}
        children: dict[Path, list[Path]] = {}
        for path in paths:
            children.setdefault(path[: depth + 1], []).append(path)
        names = list(children)
        parts = share_out(amount, [weights.get(n, 1.0) for n in names], [usable(children[n], depth + 1) for n in names])
        return {k: v for n, part in zip(names, parts, strict=True) for k, v in divide(children[n], depth + 1, part).items()}

    return divide(list(supply), 0, budget) if supply else {}


def whole_budget(supply: Mapping[Path, float], weights: Mapping[Path, float], max_epochs: int) -> float:
    """The smallest budget that gives every leaf at least one whole epoch, save those of weight 0."""
    limits = {p: n * max_epochs for p, n in supply.items()}
    wanted = [p for p in supply if all(weights.get(p[:k], 1.0) > 0 for k in range(1, len(p) + 1))]
    low, high = 0.0, float(sum(limits[p] for p in wanted))
    # No leaf gets less from a larger budget, so halving finds it.
    while high - low > 0.25:
        middle = (low + high) / 2
        budgets = leaf_budgets(limits, weights, middle)
        if all(budgets[p] >= supply[p] * (1 - 1e-12) for p in wanted):
            high = middle
        else:
            low = middle
    return high


def _leaf(levels: Sequence[str]):
    """One text per leaf that keeps NULL apart from empty names."""
    return F.to_json(F.struct(*(F.col(c).cast("string").alias(f"l{i}") for i, c in enumerate(levels))))


def _order(epoch, seed: int):
    return F.xxhash64("doc_id", epoch, F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))


def mixing_plan(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[Path, float],
    share: float | None = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Plan a mix with ``share`` times the tokens of ``docs``: leaf, epochs (whole ones) and cut (last hash taken).

    Without a share, the mix is as small as it can be with every document in it.
    Tokens are words.  Documents without any cost nothing and follow their leaf.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"l{i}" for i in range(len(levels))]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select(
        "doc_id", _leaf(levels).alias("leaf"), *(F.col(c).cast("string").alias(n) for c, n in zip(levels, names, strict=True)),
        words.alias("n_tokens"),
    ).checkpoint()
    leaves = sized.groupBy("leaf", *names).agg(F.sum("n_tokens").alias("n")).limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves; choose coarser levels")
    supply = {tuple(row[n] for n in names): row.n for row in leaves}
    size = whole_budget(supply, weights, max_epochs) if share is None else share * sum(supply.values())
    budgets = leaf_budgets({p: n * max_epochs for p, n in supply.items()}, weights, size)
    rows = []
    for row in leaves:
        budget = round(budgets[tuple(row[n] for n in names)])
        epochs = budget // row.n if row.n else int(bool(supply))
        rows.append((row.leaf, int(epochs), int(budget - epochs * row.n)))
    plan = spark.createDataFrame(rows, "leaf string, epochs int, rest long")
    # Sums per range of hash values find the range where the budget ends; only that range is put in order.
    ordered = sized.join(F.broadcast(plan), "leaf").withColumn("place", _order(F.col("epochs"), seed))
    bucket = F.shiftright("place", 63 - _BUCKET_BITS).alias("bucket")
    ranges = ordered.groupBy("leaf", "rest", bucket).agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("bucket")) - F.col("n")
    last = (
        ranges.withColumn("before", before)
        .where("before < rest")
        .groupBy("leaf")
        .agg(F.max("bucket").alias("bucket"), F.max("before").alias("before"))
    )
    in_front = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    filled = F.col("before") + F.coalesce(F.sum("n_tokens").over(in_front), F.lit(0))
    cuts = (
        ordered.withColumn("bucket", bucket)
        .join(last, ["leaf", "bucket"])
        .withColumn("filled", filled)
        .where("filled < rest")
        .groupBy("leaf")
        .agg(F.max("place").alias("cut"))
    )
    # Leaves without a rest take whole epochs only.
    return plan.join(cuts, "leaf", "left").select("leaf", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")).checkpoint()


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[Path, float],
    share: float | None = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """The documents of the mix with all their columns, once per epoch they are in (column ``epoch``, from 0).

    With ``share`` None no document is left out, save those of sources of weight
    0: sources below their weight are repeated, up to ``max_epochs`` times.

    A NULL level is a source of its own.  Rows that repeat an id are in or out
    together.  The document that reaches a leaf's budget is in as a whole, so the
    leaf exceeds it by less than that document.  An empty table gives an empty result.  Other columns
    come through unchanged, save that a column named epoch is replaced.
    """
    plan = F.broadcast(mixing_plan(docs, levels, weights, share, max_epochs, seed))
    more = (_order(F.col("epochs"), seed) <= F.col("cut")) & (F.col("epochs") < max_epochs)
    times = F.col("epochs") + more.cast("int")
    # Packed rows keep their columns apart from those of the plan.
    return (
        docs.select("doc_id", _leaf(levels).alias("leaf"), F.struct("*").alias("document"))
        .join(plan, "leaf")
        .withColumn("times", times)
        .where("times > 0")
        .select(
            *(F.col("document")[c].alias(c) for c in docs.columns if c != "epoch"),
            F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"),
        )
    )
