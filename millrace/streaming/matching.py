"""Orders matched with their payments as a stream, by state and event-time timers.

Events wait in the state until the watermark has passed them, and are then
taken in event-time order, so the result doesn't depend on how they were split
into micro-batches.  Many order ids share a bucket, which has one state and one
timer, as each call for a key costs far more than an event.  A micro-batch
touches the buckets of its own order ids and those whose timers have expired.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ListState

from millrace.streaming.jobs import run_to_sink

MATCH_OUTPUT = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_amount", T.IntegerType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("payment_date", T.StringType()),
    T.StructField("payment_amount", T.IntegerType()),
])

# columns of the unified event stream fed to the matcher
MATCH_EVENT_COLUMNS = ["order_id", "is_payment", "event_us", "partition", "offset", "order_date", "created_at",
                       "customer_id", "order_amount", "payment_id", "payment_date", "payment_amount"]

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENT = ("order_id string, is_payment boolean, event_us long, partition int, offset long, order_date string, created_at string, "
         "customer_id string, order_amount int, payment_id string, payment_date string, payment_amount int")
HELD = "order_id string, order_date string, created_at string, customer_id string, order_amount int, event_us long"
#: Rows that go to the state in one message.
SENT = 10_000

HELD_FIELDS = ["order_date", "created_at", "customer_id", "order_amount", "event_us"]


def match_in_order(events: DataFrame, hold_us: int) -> tuple[DataFrame, DataFrame]:
    """Order/payment matching over a set of events, as window functions.

    After any order a key is open and after any payment it is closed, so an
    event takes effect exactly when its kind differs from the previous
    event's kind (a first event takes effect if it is an order).  A payment
    right after an order matches the order that opened the run when it
    falls within ``hold_us`` of it.  Events are ordered by ``_seq`` (carried
    state first), event time, orders before payments, partition, offset.

    Returns (matches, open orders at the end as carried state).
    """
    w = Window.partitionBy("order_id").orderBy("_seq", "event_us", "is_payment", "partition", "offset")
    prev_pay = F.lag("is_payment").over(w)
    opened = ~F.col("is_payment") & (F.col("_prev_pay").isNull() | F.col("_prev_pay"))
    held = F.last(F.when(opened, F.struct(*HELD_FIELDS)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = (events.withColumn("_prev_pay", prev_pay).withColumn("_held", held)
              .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    matches = marked.filter(F.col("is_payment") & ~F.col("_prev_pay")
                            & (F.col("event_us") <= F.col("_held.event_us") + F.lit(hold_us))).select(
        "order_id", F.col("_held.order_date").alias("order_date"), F.col("_held.created_at").alias("created_at"),
        F.col("_held.customer_id").alias("customer_id"), F.col("_held.order_amount").alias("order_amount"),
        "payment_id", "payment_date", "payment_amount")
    still_open = marked.filter(F.col("_is_last") & ~F.col("is_payment")).select(
        "order_id", *[F.col(f"_held.{c}").alias(c) for c in HELD_FIELDS])
    return matches, still_open


class OrderMatcher(StatefulProcessor):
    """Holds an order until a payment comes, and matches the two if they lie at most ``hold_us`` apart.

    An order that was never paid stays held, as it makes later orders of its id repeats.
    """

    def __init__(self, hold_us: int):
        self.hold_us = hold_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", EVENT)
        self.held = handle.getListState("held", HELD)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        first = None
        for some in batched(rows, SENT):
            new = [tuple(row)[:len(MATCH_EVENT_COLUMNS)] for row in some]
            self.waiting.appendList(new)
            first = min(event[2] for event in new) if first is None else min(first, *(event[2] for event in new))
        timer, known = -(first // -1000), list(self.handle.listTimers())
        if not known or timer < min(known):
            for later in known:
                self.handle.deleteTimer(later)
            self.handle.registerTimer(timer)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        events = sorted(self.waiting.get(), key=lambda e: (e[2], e[1], e[3], e[4]))
        later = [event for event in events if event[2] > until]
        held = {order_id: order for order_id, *order in self.held.get()}
        for order_id, is_payment, at, _, _, *order in events[:len(events) - len(later)]:
            if not is_payment:
                held.setdefault(order_id, (*order[:4], at))
            elif order_id in held:
                *opened, since = held.pop(order_id)
                if at <= since + self.hold_us:
                    yield Row(**dict(zip(MATCH_OUTPUT.names, (order_id, *opened, *order[4:]))))
        self.replace(self.held, [(order_id, *order) for order_id, order in held.items()])
        self.replace(self.waiting, later)
        if later:
            self.handle.registerTimer(-(later[0][2] // -1000))

    def replace(self, state: ListState, rows: list[tuple]) -> None:
        state.clear()
        for some in batched(rows, SENT):
            state.appendList(list(some))

    def close(self) -> None:
        pass


@contextmanager
def state_in_rocksdb(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def match_orders_with_timers(events: DataFrame, root: str, lateness: str = "2 hours", hold_us: int = 15 * 60 * 1_000_000,
                             buckets: int = 1024) -> DataFrame:
    """Matches of a stream of ``MATCH_EVENT_COLUMNS`` and ``event_time``, as of the end of a catch-up run.

    Matches that the watermark has settled are appended to ``root/documents``.
    What still waits in the state is matched as well and added to the result,
    but stays in the state, as the next run may bring earlier events.  Events
    that come more than ``lateness`` after later ones are left out.  Runs that go
    on from an earlier one need its number of ``buckets``.
    """
    spark = events.sparkSession
    dealt = events.select(*MATCH_EVENT_COLUMNS, "event_time", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket"))
    matched = dealt.withWatermark("event_time", lateness).groupBy("bucket").transformWithState(
        OrderMatcher(hold_us), MATCH_OUTPUT, "Append", "EventTime")
    with state_in_rocksdb(spark):
        run_to_sink(matched, f"{root}/documents", f"{root}/checkpoint")

    def state(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(f"{root}/checkpoint").select("list_element.*")

    waiting = state("waiting").withColumn("_seq", F.lit(1))
    held = state("held").withColumns({"_seq": F.lit(0), "is_payment": F.lit(False)})
    open_ends, _ = match_in_order(waiting.unionByName(held, allowMissingColumns=True), hold_us)
    return spark.read.schema(MATCH_OUTPUT).parquet(f"{root}/documents").unionByName(open_ends)
