"""Totals over everyone below each node of a hierarchy, at any depth.

Every row names at most one parent.  Each round looks twice as far up as the
one before: a node adds what its descendants gathered that lie exactly as many
steps below as it has covered itself.  So a chain of a million levels takes
twenty rounds, each of them a grouping and a join, and no list of
(ancestor, descendant) pairs is ever made.

Links may form circles.  These are found first and cut, each node on a circle
gathers what hangs below it, and the members of a circle then share their sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir

_SUMS = ["n", "total", "valued"]


def _ahead(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Each row with the values that the row it points to has, as ``next_<column>``."""
    target = rows.select(F.col("node").alias("up"), *[F.col(c).alias(f"next_{c}") for c in cols])
    return rows.join(target, "up", "left")


def _on_circles(links: DataFrame) -> DataFrame:
    """The nodes (node) on circles of ``links`` (node, up).

    The nodes that can be reached in very many steps are those on circles.  They
    are found as soon as twice as many steps reach as many nodes.
    """
    reached, before = links.select("up").distinct().count(), -1
    while reached and reached != before:
        jumps = links.select("node", "up")
        target = jumps.select(F.col("node").alias("up"), F.col("up").alias("further"))
        links = jumps.join(target, "up").select("node", F.col("further").alias("up")).checkpoint()
        before, reached = reached, links.select("up").distinct().count()
    return links.select(F.col("up").alias("node")).distinct()


def _gathered(rows: DataFrame) -> DataFrame:
    """Sums and greatest depth (``levels``) of each node and all below it; ``up`` must lead out of the forest."""
    steps = 1
    while not rows.where("up IS NOT NULL").isEmpty():
        below = (
            rows.where("up IS NOT NULL")
            .groupBy(F.col("up").alias("node"))
            .agg(*[F.sum(c).alias(f"more_{c}") for c in _SUMS], (F.max("levels") + steps).alias("deeper"))
        )
        rows = (
            _ahead(rows, ["up"])
            .join(below, "node", "left")
            .select(
                "node",
                F.col("next_up").alias("up"),
                *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in _SUMS],
                F.greatest("levels", "deeper").alias("levels"),
            )
            .checkpoint()
        )
        steps *= 2
    return rows.drop("up")


def _circle_places(links: DataFrame) -> DataFrame:
    """(node, circle, place): the smallest node of each node's circle, and the steps to it."""
    rows = links.withColumn("circle", F.least("node", "up")).checkpoint()
    while True:
        found = _ahead(rows, ["up", "circle"]).select(
            "node",
            F.col("next_up").alias("up"),
            F.least("circle", "next_circle").alias("circle"),
            (F.col("next_circle") < F.col("circle")).alias("lower"),
        ).checkpoint()
        rows = found.drop("lower")
        if found.where("lower").isEmpty():
            break
    first = F.col("node") == F.col("circle")
    rows = links.join(rows.drop("up"), "node").select(
        "node", "circle", F.when(~first, F.col("up")).alias("up"), F.when(first, 0).otherwise(1).cast("long").alias("place")
    )
    while not rows.where("up IS NOT NULL").isEmpty():
        rows = _ahead(rows, ["up", "place"]).select(
            "node", "circle", F.col("next_up").alias("up"), (F.col("place") + F.coalesce("next_place", F.lit(0))).alias("place")
        ).checkpoint()
    return rows.drop("up")


def _shared(circles: DataFrame) -> DataFrame:
    """Sums over whole circles, and the most steps from anywhere below to each of their nodes."""
    circle = Window.partitionBy("circle")
    # A member further on in the circle gets here after passing the first node.
    before = circle.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    behind = circle.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    depth = F.col("levels") + F.col("place")
    sums = circles.groupBy("circle").agg(*[F.sum(c).alias(c) for c in _SUMS], F.count("*").alias("length"))
    return (
        circles.select("node", "circle", "place", F.max(depth).over(before).alias("around"), F.max(depth).over(behind).alias("straight"))
        .join(sums, "circle")
        .select("node", *_SUMS, (F.greatest("straight", F.col("around") + F.col("length")) - F.col("place")).alias("levels"))
    )


def totals_below(df: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """Count the nodes below each node and add up their values.

    Returns one row per node with anyone below it: ``node``, direct (nodes one
    step below), size (nodes at any depth, each once and never the node itself),
    total (sum of their values, NULL if none has one) and levels (most steps from
    any of them).  ``node`` must be unique.  A parent that is NULL, unknown or the
    node itself counts as none.  The steps between two nodes have no limit.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(node).alias("node"), F.col(parent).alias("up"), F.col(value).cast("long").alias("value"))
    known = rows.select(F.col("node").alias("up"))
    links = rows.where("up != node").select("node", "up").join(known, "up", "left_semi").select("node", "up").checkpoint()
    circle = _on_circles(links)
    own = rows.select(
        "node",
        F.lit(1).cast("long").alias("n"),
        F.coalesce("value", F.lit(0)).alias("total"),
        F.col("value").isNotNull().cast("long").alias("valued"),
    ).checkpoint()
    forest = own.join(links.join(circle, "node", "left_anti"), "node", "left").select("node", "up", *_SUMS, F.lit(0).cast("long").alias("levels"))
    sums = _gathered(forest)
    if not circle.isEmpty():
        places = _circle_places(links.join(circle, "node", "left_semi"))
        sums = sums.join(places, "node", "left_anti").unionByName(_shared(sums.join(places, "node")))
    direct = links.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("direct"))
    self = own.select("node", F.col("total").alias("own_total"), F.col("valued").alias("own_valued"))
    return direct.join(sums, "node").join(self, "node").select(
        F.col("node").alias(node),
        "direct",
        (F.col("n") - 1).alias("size"),
        F.when(F.col("valued") > F.col("own_valued"), F.col("total") - F.col("own_total")).alias("total"),
        F.col("levels").cast("int").alias("levels"),
    )
