"""Hierarchy jobs over the part catalog stored as parent links.

Each part ``p_partkey`` has the parent ``floor((p_partkey - 1) / 4)``; a
parent that is not itself a part means no parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.relational import classify_nodes, descendants
from millrace.sources.tables import read_table


def part_links(spark: SparkSession, base: str) -> DataFrame:
    """(node, parent) links of the part hierarchy; absent parents are NULL."""
    part = read_table(spark, base, "part").select(F.col("p_partkey").alias("node")).distinct()
    raw = part.withColumn("_p", F.floor((F.col("node") - 1) / 4).cast("bigint"))
    known = part.select(F.col("node").alias("_p"), F.lit(True).alias("_known"))
    return raw.join(known, "_p", "left").select(
        "node", F.when(F.col("_known"), F.col("_p")).alias("parent"))


def part_descendants(spark: SparkSession, base: str, root: int = 1) -> DataFrame:
    """The subtree under ``root`` with levels (root at level 1)."""
    return descendants(part_links(spark, base), "node", "parent", root).select(
        "node", "parent", F.col("level").cast("int"))


PART_DESCENDANTS_SQL = """
WITH RECURSIVE n AS (SELECT p_partkey AS node, CAST(floor((p_partkey - 1) / 4) AS BIGINT) AS parent FROM part),
t(node, parent, level) AS (
  SELECT node, CAST(NULL AS BIGINT), 1 FROM n WHERE node = 1
  UNION ALL
  SELECT n.node, n.parent, t.level + 1 FROM n JOIN t ON n.parent = t.node)
SELECT node, parent, CAST(level AS INTEGER) AS level FROM t
"""


def part_node_classes(spark: SparkSession, base: str) -> DataFrame:
    """LEAF, ROOT or INNER for every part node."""
    return classify_nodes(part_links(spark, base), "node", "parent")


PART_NODE_CLASSES_SQL = """
WITH n AS (SELECT DISTINCT p_partkey AS node, CAST(floor((p_partkey - 1) / 4) AS BIGINT) AS parent FROM part)
SELECT node,
       CASE WHEN NOT EXISTS (SELECT 1 FROM n c WHERE c.parent = n.node) THEN 'LEAF'
            WHEN NOT EXISTS (SELECT 1 FROM n p WHERE p.node = n.parent) THEN 'ROOT'
            ELSE 'INNER' END AS node_type
FROM n
"""
