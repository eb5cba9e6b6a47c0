"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links`` (columns a and b).

    Each step gives a node the smallest label among its own and its neighbours',
    and then the label of its label, so long chains shorten quickly. The result is
    a written table.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    own = both.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = stored(own.union(both.toDF("node", "component")).groupBy("node").agg(F.min("component").alias("component")))
    while True:
        near = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "component")
        near = stored(near.union(labels).groupBy("node").agg(F.min("component").alias("component")))
        ahead = labels.toDF("component", "ahead")
        jumped = near.join(ahead, "component").select("node", F.least("component", "ahead").alias("component"))
        after = stored(jumped)
        if after.exceptAll(labels).isEmpty():
            return after
        labels = after
