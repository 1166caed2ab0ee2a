"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Return (node, component): the smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``; direction and repetitions do
    not matter, and NULL ends are ignored.  Every round points each node to its
    smallest neighbour and then to that neighbour's own, so paths halve; the
    links stay distributed throughout.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    while True:
        lowest = down.groupBy("node").agg(F.min("low").alias("parent"))
        beside = (
            down.join(lowest, "node")
            .where("low != parent")
            .select(F.col("low").alias("node"), F.col("parent").alias("low"), F.lit(True).alias("moved"))
        )
        above = lowest.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = lowest.join(above, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("low"), F.col("grandparent").isNotNull().alias("moved")
        )
        step = jumped.unionByName(beside).groupBy("node", "low").agg(F.max("moved").alias("moved")).checkpoint()
        down = step.select("node", "low")
        if step.where("moved").isEmpty():
            low = down.select(F.col("low").alias("node"), "low").distinct()
            return down.unionByName(low).select("node", F.col("low").alias("component"))
