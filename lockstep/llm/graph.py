"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links(a, b)``; the root is the smallest node reachable.

    Every round gives a node the smallest label among its neighbours and then the label of that
    label, so labels travel twice as far each round. The loop ends when no label changes. Rounds
    are checkpointed to the shared folder; nothing but the number of changes reaches the driver.
    """
    both = materialize(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near")
        )
        step = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        far = labels.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = materialize(
            step.join(far, "via").select("node", "old", F.least("via", "far").alias("root"))
        )
        labels = moved.select("node", "root")
        if moved.where(F.col("old") != F.col("root")).isEmpty():
            return labels
