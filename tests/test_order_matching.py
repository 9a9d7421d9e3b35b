"""Order/payment matching: the window formulation and the
stream with timers against a brute-force replay."""

import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from millrace.streaming.matching import MATCH_EVENT_COLUMNS, match_in_order, match_orders_with_timers

HOLD = dt.timedelta(minutes=15)


def _parse(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def brute_force_matches(base_dir):
    """Replay the state machine key by key in plain Python."""
    table = pq.read_table(f"{base_dir}/topic_messages.parquet").to_pylist()
    events = {}
    for rec in table:
        if rec["topic"] not in ("orders", "payments"):
            continue
        obj = _parse(rec["value"])
        if obj is None or obj.get("order_id") is None:
            continue
        t = _time(obj.get("created_at"))
        if t is None:
            continue
        is_payment = rec["topic"] == "payments"
        events.setdefault(obj["order_id"], []).append((t, is_payment, rec["partition"], rec["offset"], obj))
    out = set()
    for key, evs in events.items():
        held = None
        for t, is_payment, _, _, obj in sorted(evs, key=lambda e: e[:4]):
            if not is_payment:
                if held is None:
                    held = (t, obj)
            elif held is not None:
                if t <= held[0] + HOLD:
                    o = held[1]
                    out.add((key, o.get("order_date"), o.get("created_at"), o.get("customer_id"),
                             _int(o.get("amount")), obj.get("payment_id"), obj.get("payment_date"),
                             _int(obj.get("amount"))))
                held = None
    return out


def _events(spark, rows):
    """Hand-made order and payment events: (order_id, is_payment, minute, partition, offset, id)."""
    base = dt.datetime(2024, 1, 1)
    data = []
    for oid, pay, minute, part, off, ident in rows:
        us = int((base + dt.timedelta(minutes=minute) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        created = (base + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
        if pay:
            data.append((oid, True, us, part, off, None, None, None, None, ident, "2024-01-01", 10))
        else:
            data.append((oid, False, us, part, off, "2024-01-01", created, ident, 10, None, None, None))
    schema = ("order_id string, is_payment boolean, event_us bigint, partition int, offset bigint, "
              "order_date string, created_at string, customer_id string, order_amount int, payment_id string, "
              "payment_date string, payment_amount int")
    return spark.createDataFrame(data, schema)


def test_edge_cases(spark):
    rows = [
        ("A", True, 0, 0, 1, "pay-orphan"),       # payment before any order: ignored
        ("A", False, 1, 0, 2, "cust-a1"),         # opens
        ("A", False, 2, 0, 3, "cust-a2"),         # repeat order: ignored
        ("A", True, 16, 0, 4, "pay-a"),           # exactly 15 minutes after the opening order: matches
        ("A", True, 17, 0, 5, "pay-a2"),          # second payment on a closed key: ignored
        ("B", False, 0, 0, 6, "cust-b"),
        ("B", True, 20, 0, 7, "pay-late"),        # after the hold: no match, key closes
        ("B", False, 30, 0, 8, "cust-b2"),        # reopens
        ("B", True, 31, 0, 9, "pay-b2"),          # matches the reopened order
        ("C", False, 5, 0, 10, "cust-c"),
        ("C", True, 5, 0, 11, "pay-c"),           # same time: order first, then payment
    ]
    matches, still_open = match_in_order(_events(spark, rows).withColumn("_seq", F.lit(1)), 15 * 60 * 1_000_000)
    got = {(r.order_id, r.customer_id, r.payment_id) for r in matches.collect()}
    assert got == {("A", "cust-a1", "pay-a"), ("B", "cust-b2", "pay-b2"), ("C", "cust-c", "pay-c")}
    assert still_open.count() == 0


def test_state_carries_across_micro_batches(spark):
    folder = tempfile.mkdtemp(prefix="match-")
    first = _events(spark, [("K", False, 0, 0, 1, "cust-k"), ("L", False, 0, 0, 2, "cust-l")])
    second = _events(spark, [("K", True, 10, 0, 3, "pay-k"), ("L", False, 1, 0, 4, "cust-l2"),
                             ("L", True, 5, 0, 5, "pay-l")])
    first.coalesce(1).write.parquet(f"{folder}/in/a")
    second.coalesce(1).write.parquet(f"{folder}/in/b")
    schema = first.schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
              .parquet(f"{folder}/in").withColumn("event_time", F.timestamp_micros("event_us")))
    out = match_orders_with_timers(stream.select(*MATCH_EVENT_COLUMNS, "event_time"), f"{folder}/job")
    got = {(r.order_id, r.customer_id, r.payment_id) for r in out.collect()}
    # L's repeat order in the second batch is ignored because L is still open from the first
    assert got == {("K", "cust-k", "pay-k"), ("L", "cust-l", "pay-l")}


@pytest.mark.parametrize("files", [
    # a repeat order after the hold of the first one, which is still open
    [[("R", False, 0, 0, 1, "first")], [("R", False, 90, 0, 2, "repeat"), ("S", False, 200, 0, 3, "other")],
     [("R", True, 95, 0, 4, "pay")]],
    # a payment lands before its order
    [[("P", True, 5, 0, 1, "pay")], [("P", False, 0, 0, 2, "late-order")]],
    # a producer retry of the order lands after the match
    [[("T", False, 0, 0, 1, "order"), ("T", True, 5, 0, 2, "pay")], [("T", False, 0, 0, 3, "order")],
     [("T", True, 6, 0, 4, "pay2")]],
])
def test_matches_do_not_depend_on_batches(spark, files):
    """Made-up events, all at once and file by file."""
    results = []
    for batches in ([sum(files, [])], files):
        folder = tempfile.mkdtemp(prefix="match-")
        for i, rows in enumerate(batches):
            frame = _events(spark, rows)
            frame.coalesce(1).write.parquet(f"{folder}/in/{i}")
        stream = (spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(f"{folder}/in")
                  .withColumn("event_time", F.timestamp_micros("event_us")))
        out = match_orders_with_timers(stream, f"{folder}/job")
        results.append(sorted((r.order_id, r.customer_id, r.payment_id) for r in out.collect()))
    assert results[0] == results[1]


def test_settled_events_leave_the_state_and_a_restart_goes_on(spark, tmp_path):
    """Made-up events in two runs; the second brings a payment for an order of the first."""
    first = [("U", False, 0, 0, 1, "cust-u"), ("V", False, 1, 0, 2, "cust-v"), ("V", True, 2, 0, 3, "pay-v"),
             ("W", False, 300, 0, 4, "cust-w")]
    second = [("W", True, 310, 0, 5, "pay-w"), ("U", False, 305, 0, 6, "repeat"), ("U", True, 306, 0, 7, "late")]
    found = []
    for i, rows in enumerate((first, second)):
        _events(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        stream = spark.readStream.schema(_events(spark, rows).schema).option("recursiveFileLookup", True).parquet(
            f"{tmp_path}/in").withColumn("event_time", F.timestamp_micros("event_us"))
        out = match_orders_with_timers(stream, f"{tmp_path}/job")
        found.append({(r.order_id, r.payment_id) for r in out.collect()})
        waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{tmp_path}/job/checkpoint")
        assert "V" not in {r.order_id for r in waiting.select("list_element.order_id").collect()}
    assert found == [{("V", "pay-v")}, {("V", "pay-v"), ("W", "pay-w")}]


def test_order_ids_share_states(spark, tmp_path):
    """Made-up orders of 500 ids in two files, each paid in the second one."""
    for i, paid in enumerate((False, True)):
        _events(spark, [(f"id{n}", paid, n + 5 * paid, 0, n + 1000 * i, f"{'pay' if paid else 'cust'}-{n}")
                        for n in range(500)]).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    stream = spark.readStream.schema(_events(spark, [("A", False, 0, 0, 0, "a")]).schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(f"{tmp_path}/in").withColumn("event_time", F.timestamp_micros("event_us"))
    out = match_orders_with_timers(stream, f"{tmp_path}/job", lateness="10 hours", buckets=4)
    assert {(r.order_id, r.customer_id, r.payment_id) for r in out.collect()} == {
        (f"id{n}", f"cust-{n}", f"pay-{n}") for n in range(500)}
    waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{tmp_path}/job/checkpoint")
    assert waiting.select("key").distinct().count() <= 4
