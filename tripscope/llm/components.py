"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.lineage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Every round takes the least label among a node's neighbours
    and then that label's own label, so chains shorten by more than one step a
    round. Only the number of changed labels comes to the driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    links = stored(both)
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        moved = stored(
            lower.join(jump, F.col("component") == F.col("via"), "left").select(
                "node", "before", F.least("component", "further").alias("component")
            )
        )
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
