"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notice_lake.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is the smallest node reachable.

    Each pass takes the smallest root among neighbours and then the root's own root, so chains
    shorten by half or more. Every pass is written to the shared folder, and only its number of
    changes reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        near = (both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
                .join(roots, F.col("a") == F.col("node")).select("node", "root", F.least("root", "near").alias("near")))
        above = roots.select(F.col("node").alias("near"), F.col("root").alias("above"))
        step = stored(near.join(above, "near").select("node", F.least("near", "above").alias("root"), (F.least("near", "above") != F.col("root")).alias("moved")))
        roots = step.select("node", "root")
        if step.where("moved").isEmpty():
            return roots
