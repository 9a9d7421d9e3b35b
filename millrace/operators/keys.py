"""Consecutive surrogate keys without a one-partition window.

A global ``row_number()`` with no partitioning moves every row into one task.
Instead the rows are range-partitioned by the ordering, numbered inside each
partition, and shifted by the row counts of the partitions before them.  The
offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.  The range-partitioned rows are
checkpointed once so every branch reads identical slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import shared_root


def consecutive_keys(df: DataFrame, order: Sequence[str], key_col: str, start_after: int | Column = 0,
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... (plus ``start_after``) in ``order``.

    ``order`` must be a total order on the rows (break ties with a key) for
    the numbering to be deterministic.
    """
    order = list(order)
    shared_root(df.sparkSession)  # checkpoints need a folder
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # the slices are materialised once: numbering and per-slice counts must see the
    # same rows in the same slice even when the input comes from a nondeterministic shuffle
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    keyed = local.join(F.broadcast(offsets), "_pid")
    return keyed.withColumn(key_col, (base + F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_pid", "_local", "_offset")
