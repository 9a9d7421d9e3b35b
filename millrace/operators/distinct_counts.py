"""Exact distinct counts that are stored and brought up to date from new files.

Members get consecutive numbers in the order in which they first appear, and
the members of a group are a set of bits, in pieces of 32,768 numbers.  Sets
merge by OR, so a new file is added to the stored sets without reading earlier
files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.keys import consecutive_keys
from millrace.sources.files import read_if_exists
from millrace.streaming.jobs import write_batch_partition


def load_distinct_counts(rows: DataFrame, root: str, day: str, group: str, member: str) -> DataFrame:
    """Counts distinct ``member`` values per ``group`` for the days that the tables in ``root`` lack; returns all counts.

    One row per day and group: ``in_file`` members on that day, ``new`` ones
    among them, and all ``so_far``.  Each ``day`` is one file; days are loaded
    in order, one or many at a time.  Null groups and members are left out.
    The counts are written last, so a load that failed is done again.
    """
    spark = rows.sparkSession
    counts = read_if_exists(spark, f"{root}/counts")
    wanted = rows.select(day, group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull())
    last = counts.agg(F.max("batch_id")).first()[0] if counts is not None else None
    load = 0 if last is None else last + 1
    if last is not None:
        wanted = wanted.join(counts.select(day).distinct(), day, "left_anti")
        if wanted.isEmpty():
            return counts.drop("batch_id")

    members = read_if_exists(spark, f"{root}/members")
    first = wanted.groupBy(member).agg(F.min(day).alias("first_day"))
    top = F.lit(0)
    if last is not None:
        members = members.where(F.col("batch_id") < load)
        first = first.join(members, member, "left_anti")
        top = members.select(F.coalesce(F.max("number"), F.lit(0))).scalar()
    write_batch_partition(consecutive_keys(first, ["first_day", member], "number", start_after=top), f"{root}/members", load)
    numbers = spark.read.parquet(f"{root}/members").where(F.col("batch_id") <= load).select(member, "number")

    piece = F.bitmap_bucket_number("number").alias("piece")
    sets = wanted.distinct().join(numbers, member).groupBy(day, group, piece).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    if last is not None:
        earlier = spark.read.parquet(f"{root}/sets").where(F.col("batch_id") == last)
        sets = sets.unionByName(earlier.drop("batch_id"), allowMissingColumns=True)  # these have no day
    merged = sets.groupBy(group, "piece").agg(F.bitmap_or_agg("bits").alias("bits"))

    in_order = Window.partitionBy(group, "piece").orderBy(F.col(day).asc_nulls_first())
    grown = sets.withColumn("known", F.bitmap_count(F.bitmap_or_agg("bits").over(in_order)))
    new = F.col("known") - F.coalesce(F.lag("known").over(in_order), F.lit(0))
    daily = grown.withColumn("new", new).groupBy(day, group).agg(
        F.sum(F.bitmap_count("bits")).alias("in_file"), F.sum("new").alias("new"))
    so_far = F.sum("new").over(Window.partitionBy(group).orderBy(F.col(day).asc_nulls_first()))
    write_batch_partition(merged, f"{root}/sets", load)
    write_batch_partition(daily.withColumn("so_far", so_far).where(F.col(day).isNotNull()), f"{root}/counts", load)
    return spark.read.parquet(f"{root}/counts").drop("batch_id")
