"""Structured Streaming building blocks.

Sources are any streaming DataFrame (a message topic through its connector,
or a folder of arriving files); sinks are Parquet folders with a checkpoint,
so a restarted query resumes after its last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_to_sink(stream: DataFrame, path: str, checkpoint: str, mode: str = "append",
                partition_by: Sequence[str] = (), processing_time: str | None = None):
    """Write a stream to a Parquet folder.  Without ``processing_time`` the
    query processes everything available and stops (a catch-up run); with
    it, the query keeps running on that trigger until stopped."""
    writer = stream.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time:
        return query
    query.awaitTermination()


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      mode: str = "append") -> None:
    """Catch-up run of a stream whose micro-batches are handled by ``fn``."""
    query = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
             .outputMode(mode).trigger(availableNow=True).start())
    query.awaitTermination()


# --- tables rewritten by a stream -----------------------------------------------------

def complete_aggregate_table(aggregated: DataFrame, root: str) -> DataFrame:
    """Run a streaming aggregate in complete mode; after each micro-batch the
    full result replaces the table ``root/table``.  The running state lives
    in the checkpoint, so a restart keeps the totals."""
    table = f"{root}/table"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_foreach_batch(aggregated, replace, f"{root}/checkpoint", mode="complete")
    return aggregated.sparkSession.read.parquet(table)


# --- joins --------------------------------------------------------------------------

def stream_static_join(stream: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join every streamed row to a lookup table (size-checked broadcast by Spark)."""
    return stream.join(dim, list(on), how)


def stream_interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                         within: str, lateness: str) -> DataFrame:
    """Inner join of two streams on ``key`` where the event times differ by at
    most ``within`` either way (bounds inclusive).  Watermarks of
    ``lateness`` on both sides let Spark drop join state once no future row
    can match it."""
    lw = left.withWatermark(left_time, lateness)
    rw = right.withWatermark(right_time, lateness)
    cond = ((F.col(f"l.{key}") == F.col(f"r.{key}"))
            & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") - F.expr(f"INTERVAL {within}"))
            & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {within}")))
    return lw.alias("l").join(rw.alias("r"), cond, "inner")


# --- repeats -------------------------------------------------------------------------

def stream_dedupe(stream: DataFrame, keys: Sequence[str], event_time: str | None = None,
                  delay: str = "1 hour") -> DataFrame:
    """Drop repeated keys from a stream.  With an event-time column the
    dedupe state is bounded by a watermark of ``delay``: a repeat arriving
    later than that is no longer recognised."""
    if event_time is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(keys))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch's own partition of a table; a replayed micro-batch replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
