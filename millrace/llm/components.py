"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node in ``links`` (``a``, ``b``).

    Each round takes the least label among a node and its neighbours, then the
    label of that label, so long chains shrink by jumps.  Labels are written
    to the shared folder every round.
    """
    both = write_and_read(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = write_and_read(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        stepped = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("label"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("jumped"))
        after = write_and_read(stepped.join(jump, "label").select(
            "node", F.least("label", "jumped").alias("component"), "old"), "labels")
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
