"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in ``links`` (``a``, ``b``).

    Each step gives a node the smallest label among its neighbours and then
    that label's own label, so chains shorten by half or more at a time.  Every
    step ends in a stored table.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("seen")), "other")
        lowest = near.groupBy("node").agg(F.min("seen").alias("seen"))
        step = labels.join(lowest, "node").select("node", "component", F.least("component", "seen").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = step.join(jump, "next", "left").select(
            "node", F.col("component").alias("before"), F.least("next", "further").alias("component")
        )
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            return labels
