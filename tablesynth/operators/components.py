"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesynth.sources.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the least node it is connected to, for every node in the links' columns a and b.

    Each round gives every node the least root among its neighbours, then follows that
    root's own root, so that chains shorten by half; it ends when nothing changes.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = written(lower.join(above, "next").select("node", F.least("next", "above").alias("next"), "root"), "roots")
        roots = moved.select("node", F.col("next").alias("root"))
        if moved.where("next < root").isEmpty():
            return roots
