"""Sums over time windows that are written once, when their window closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.streaming.jobs import run_foreach_batch, write_batch_partition

MINUTE = 60_000_000
SUMS = "user_id string, window_us long, total_amount long, transactions long"
MARKS = "arrival_us long, event_us long"


def sum_closed_windows(events: DataFrame, root: str, width: int = 3 * MINUTE, grace: int = 10 * MINUTE) -> DataFrame:
    """Sums ``amount`` per ``user_id`` and window of ``width`` microseconds of ``event_us``.

    A window closes for all users once an event has arrived that lies
    ``grace`` or more after its end.  An event is late if one with an earlier
    ``arrival_us`` had closed its window.  This depends on the order of
    arrival alone, where a watermark also depends on how a stream is split
    into micro-batches.

    ``root/closed`` gets each closed window once and ``root/late`` the late
    events.  The result has the closed windows, and those still open at the end
    of a catch-up run, which stay open for the next run.
    """
    spark = events.sparkSession
    sums = [F.sum("total_amount").alias("total_amount"), F.sum("transactions").alias("transactions")]
    keys = ["user_id", "window_us"]

    def stored(name: str, schema: str, batch_id: int) -> DataFrame:
        table = spark.read.schema(f"{schema}, batch_id int").parquet(f"{root}/{name}")
        return table.where(F.col("batch_id") == batch_id).drop("batch_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("window_us", F.floor(F.col("event_us") / width).cast("long") * width).persist()
        marks = arrived.select("arrival_us", "event_us")
        if batch_id:
            marks = marks.union(stored("marks", MARKS, batch_id - 1))
        # Greatest event time of all earlier arrivals: over the minutes before, then inside the minute.
        minute = F.floor(F.col("arrival_us") / MINUTE).alias("minute")
        before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)  # one row per minute
        minutes = marks.groupBy(minute).agg(F.max("event_us").alias("most")).select("minute", F.max("most").over(before).alias("most"))
        earlier = Window.partitionBy("minute").orderBy("arrival_us").rangeBetween(Window.unboundedPreceding, -1)
        points = marks.groupBy("arrival_us").agg(F.max("event_us").alias("event_us")).withColumn("minute", minute)
        reached = points.withColumn("inside", F.max("event_us").over(earlier)).join(minutes, "minute").select(
            "arrival_us", "event_us", F.greatest("inside", "most").alias("reached"))
        judged = arrived.join(reached.select("arrival_us", "reached"), "arrival_us")
        late = F.coalesce(F.col("reached") >= F.col("window_us") + width + grace, F.lit(False))
        write_batch_partition(judged.where(late).drop("reached", "window_us"), f"{root}/late", batch_id)

        end = reached.agg(F.max_by(F.struct("arrival_us", "event_us", "reached"), "arrival_us").alias("end")).first().end
        open_sums = judged.where(~late).groupBy(*keys).agg(F.sum("amount").alias("total_amount"),
                                                           F.count(F.lit(1)).alias("transactions"))
        if batch_id:
            open_sums = open_sums.unionByName(stored("open", SUMS, batch_id - 1)).groupBy(*keys).agg(*sums)
        # Later events may share the last arrival time, so what came with it closes no window yet.
        done = F.coalesce(F.col("window_us") + width + grace <= F.lit(end and end.reached).cast("long"), F.lit(False))
        write_batch_partition(open_sums.where(done), f"{root}/closed", batch_id)
        write_batch_partition(open_sums.where(~done), f"{root}/open", batch_id)
        last = [] if end is None else [(end.arrival_us, end.event_us)] + (
            [(end.arrival_us - 1, end.reached)] if end.reached is not None else [])
        write_batch_partition(spark.createDataFrame(last, MARKS), f"{root}/marks", batch_id)
        arrived.unpersist()

    run_foreach_batch(events, step, f"{root}/checkpoint")
    schema = f"{SUMS}, batch_id int"
    still_open = spark.read.schema(schema).parquet(f"{root}/open")
    latest = still_open.select(F.max("batch_id")).scalar()
    return spark.read.schema(schema).parquet(f"{root}/closed").union(still_open.where(F.col("batch_id") == latest)).select(
        "user_id", F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros(F.col("window_us") + width).alias("window_end"), "total_amount", "transactions")
