"""Operators on small hand-built tables, including NULLs, ties, repeats and
empty inputs."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import keys, maintenance as m, relational as rel, windows

D = dt.date
OPEN = D(9999, 12, 31)


def rows(df, *order):
    if order:
        return [tuple(r) for r in df.orderBy(*order).collect()]
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(x is not None, str(x)) for x in t])


# --- subqueries ----------------------------------------------------------------------------

def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert rows(rel.not_in(left, "k", spark.createDataFrame([(2,)], "v int"), "v")) == [(1,)]
    assert rows(rel.not_in(left, "k", spark.createDataFrame([(2,), (None,)], "v int"), "v")) == []
    assert rows(rel.not_in(left, "k", spark.createDataFrame([], "v int"), "v")) == [(1,), (2,)]


def test_compare_all_and_any(spark):
    left = spark.createDataFrame([(1.0,), (5.0,), (None,)], "p double")
    sub = spark.createDataFrame([(3.0,), (4.0,)], "v double")
    assert rows(rel.compare_all(left, "p", "<", sub, "v")) == [(1.0,)]
    assert rows(rel.compare_all(left, "p", "<", spark.createDataFrame([], "v double"), "v")) == [(1.0,), (5.0,)]
    with_null = spark.createDataFrame([(3.0,), (None,)], "v double")
    assert rows(rel.compare_all(left, "p", "<", with_null, "v")) == []
    assert rows(rel.compare_any(left, "p", ">", sub, "v")) == [(5.0,)]
    assert rows(rel.compare_any(left, "p", "=", sub, "v")) == []


def test_descendants_stops_on_cycles(spark):
    links = spark.createDataFrame([(1, None), (2, 1), (3, 2), (1, 3), (4, 2)], "node int, parent int")
    out = rows(rel.descendants(links, "node", "parent", 1), "node")
    assert out == [(1, None, 1), (2, 1, 2), (3, 2, 3), (4, 2, 3)]


def test_classify_nodes(spark):
    # 30 hangs below 77, which is no node itself; 40 stands alone
    links = [(10, None), (20, 10), (21, 20), (30, 77), (31, 30), (32, 31), (40, None)]
    tree = spark.createDataFrame(links, "node int, parent int")
    got = dict(rows(rel.classify_nodes(tree, "node", "parent")))
    assert got == {10: "ROOT", 20: "INNER", 21: "LEAF", 30: "ROOT", 31: "INNER", 32: "LEAF", 40: "LEAF"}


def test_rollup_of_nothing_has_a_grand_total(spark):
    df = spark.createDataFrame([], "c string, v double")
    out = rows(rel.rollup_levels(df, ["c"], [F.count("*").alias("n"), F.sum("v").alias("s")]))
    assert out == [(None, 0, None, 0)]


def test_ties_for_max_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), (None, 5), (None, 4), ("b", None)], "g string, v int")
    assert sorted(rows(rel.ties_for_max(df, ["g"], "v")), key=str) == [("a", 2), ("a", 2), (None, 5)]


def test_rollup_levels_tell_null_groups_from_subtotals(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", "x", 2.0), (None, "y", 4.0)], "c string, k string, v double")
    out = rows(rel.rollup_levels(df, ["c", "k"], [F.sum("v").alias("s")]))
    assert (2, "a", None, 1.0) in [(r[3], r[0], r[1], r[2]) for r in out]
    levels = sorted((r[3], r[2]) for r in out)
    assert levels == [(0, 7.0), (1, 3.0), (1, 4.0), (2, 1.0), (2, 2.0), (2, 4.0)]


def test_top_dense_ranks_keeps_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 5, 4, 3, 3, 2, 1])], "id int, v int")
    got = rows(rel.top_dense_ranks(df, F.desc("v"), 2).select("id", "rank"))
    assert got == [(0, 1), (1, 1), (2, 2)]


# --- keys and windows ----------------------------------------------------------------------

def test_consecutive_keys_match_a_global_row_number(spark):
    df = spark.createDataFrame([(i % 7, 100 - i) for i in range(60)], "grp int, id int")
    got = keys.consecutive_keys(df, ["grp", "id"], "k", start_after=10, partitions=5)
    expect = df.withColumn("k", F.row_number().over(Window.orderBy("grp", "id")) + 10)
    assert rows(got.select("grp", "id", "k")) == rows(expect.select("grp", "id", F.col("k").cast("bigint")))


def test_ordered_neighbors_split_hot_key_matches_plain_window(spark):
    data = [(1, D(2024, 1, 1 + i % 20) if i % 9 else None, i, i * 10 if i % 11 else None) for i in range(200)]
    data += [(c, D(2024, 2, 1), 1000 + c, c) for c in range(2, 30)]
    df = spark.createDataFrame(data, "cust int, day date, id int, amount int")
    got = windows.ordered_neighbors(df, "cust", ["day", "id"], "amount", partitions=7)
    w = Window.partitionBy("cust").orderBy(F.asc_nulls_first("day"), "id")
    expect = df.select("cust", "day", "id", "amount", F.lag("amount").over(w), F.lead("amount").over(w),
                       F.lag(F.lit(1)).over(w).isNotNull())
    assert rows(got) == rows(expect)


def test_running_total_shares_value_on_tied_dates(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 5), (1, D(2024, 1, 1), 7), (1, D(2024, 1, 2), None)],
                               "c int, d date, v int")
    got = rows(windows.running_total(df, ["c"], "d", "v", "r").select("d", "v", "r"))
    assert got == [(D(2024, 1, 1), 5, 12), (D(2024, 1, 1), 7, 12), (D(2024, 1, 2), None, 12)]


def test_trailing_days_respects_gaps(spark):
    df = spark.createDataFrame([("m", D(2024, 1, 1), 1.0), ("m", D(2024, 1, 7), 2.0), ("m", D(2024, 1, 8), 4.0)],
                               "m string, d date, v double")
    got = [r[-1] for r in rows(windows.trailing_days(df, ["m"], "d", "v", 7, "t"), "d")]
    assert got == [1.0, 3.0, 6.0]


# --- table maintenance --------------------------------------------------------------------------

def _snap(spark, data):
    schema = "customer_id int, name string, email string, valid_from date, valid_to date, file_date date"
    return spark.createDataFrame(data, schema)


def test_scd2_by_date_fold_equals_replay(spark):
    files = [
        [(1, "a", "a@x", D(2024, 1, 1), OPEN, D(2024, 1, 1)), (2, "b", None, D(2024, 1, 1), OPEN, D(2024, 1, 1))],
        [(1, "a", "a@y", D(2024, 1, 2), OPEN, D(2024, 1, 2)), (3, "c", "c@x", None, OPEN, D(2024, 1, 2))],
        [(1, "a", "a@y", D(2024, 1, 3), OPEN, D(2024, 1, 3)), (3, "c", "c@y", D(2024, 1, 3), OPEN, D(2024, 1, 3))],
    ]
    dim = None
    for f in files:
        dim = m.scd2_by_date(dim, _snap(spark, f), ["customer_id"]).checkpoint()
    replay = m.scd2_by_date_replay(_snap(spark, [r for f in files for r in f]), ["customer_id"])
    assert rows(dim) == rows(replay)
    open_rows = [r for r in rows(replay) if r[4] == OPEN]
    assert sorted(r[0] for r in open_rows) == [1, 2, 3]


def test_scd2_on_change_fold_equals_replay(spark):
    files = [
        (D(2024, 1, 1), [(1, "a", "a@x", "1"), (2, "b", None, "2")]),
        (D(2024, 1, 2), [(1, "a", "a@x", "1"), (2, "b", None, "2")]),
        (D(2024, 1, 3), [(1, "A", "a@x", "1"), (2, "b", "b@x", "2"), (3, "c", None, None)]),
        (D(2024, 1, 4), [(1, "A", "a@x", "1"), (3, "c", None, None)]),
    ]
    schema = "customer_id int, customer_name string, email string, phone_number string"
    tracked = ["customer_name", "email", "phone_number"]
    dim = None
    for day, data in files:
        # each daily run stores its dimension; checkpointing stands in for that write
        dim = m.scd2_on_change(dim, spark.createDataFrame(data, schema), "customer_id", tracked,
                               F.lit(day)).checkpoint()
    appearances = spark.createDataFrame([(*r, day) for day, data in files for r in data], schema + ", file_date date")
    replay = m.scd2_on_change_replay(appearances, "customer_id", tracked, "file_date")
    cols = ["customer_id", "effective_date", "customer_name", "email", "phone_number", "end_date", "is_current"]
    assert rows(dim.select(*cols)) == rows(replay.select(*cols))
    current = replay.filter("is_current").groupBy("customer_id").count().collect()
    assert all(r["count"] == 1 for r in current) and len(current) == 3


def test_change_feed_applied_to_before_gives_after(spark):
    schema = "id int, a string, b int"
    before = spark.createDataFrame([(1, "x", 1), (2, "y", None), (3, "z", 3), (4, None, 4)], schema)
    after = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (4, None, 4), (5, "n", 5)], schema)
    feed = m.change_feed(before, after, ["id"], ["a", "b"])
    kinds = sorted((r.id, r.change_type) for r in feed.collect())
    assert kinds == [(2, "update_postimage"), (2, "update_preimage"), (3, "delete"), (5, "insert")]
    assert rows(m.apply_change_feed(before, feed, ["id"])) == rows(after)


def test_merge_upsert_is_idempotent_and_keeps_latest(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, v string")
    source = spark.createDataFrame([(1, "new", 2), (1, "older", 1), (3, "ins", 1)], "id int, v string, seq int")
    once = m.merge_upsert(target, source, ["id"], order=["seq"]).select("id", "v")
    twice = m.merge_upsert(once, source, ["id"], order=["seq"]).select("id", "v")
    assert rows(once) == rows(twice) == [(1, "new"), (2, "keep"), (3, "ins")]


def test_replace_by_key_keeps_duplicate_stage_rows(spark):
    target = spark.createDataFrame([("T1", 1), ("T2", 1)], "k string, f int")
    stage = spark.createDataFrame([("T1", 2), ("T1", 2)], "k string, f int")
    assert rows(m.replace_by_key(target, stage, ["k"])) == [("T1", 2), ("T1", 2), ("T2", 1)]


def test_current_state_matches_sequential_replay(spark):
    changes = [
        ("t1", 10.0, "pending", "insert", 1), ("t1", 10.0, "pending", "update_preimage", 2),
        ("t1", 10.0, "completed", "update_postimage", 2), ("t2", 5.0, "pending", "insert", 1),
        ("t2", 5.0, "pending", "delete", 3), ("t3", 1.0, "pending", "insert", 3),
        ("t3", 1.0, "pending", "update_postimage", 4), ("t3", 1.0, "pending", "delete", 4),
    ]
    df = spark.createDataFrame(changes, "id string, amount double, status string, _change_type string, "
                                        "_commit_version int")
    state = {}
    for row in sorted(changes, key=lambda r: (r[4], r[3] == "delete")):
        if row[3] in ("insert", "update_postimage"):
            state[row[0]] = row
        elif row[3] == "delete":
            state.pop(row[0], None)
    got = rows(m.current_state(df, "id"))
    assert got == sorted(state.values())
    assert [r[0] for r in rows(m.current_state(df, "id", as_of=1))] == ["t1", "t2"]


def test_apply_events_put_and_delete(spark):
    ev = spark.createDataFrame([("p", 1, "add", 5), ("p", 2, "remove", None), ("p", 3, "add", 7),
                                ("q", 1, "add", 1), ("q", 2, "remove", None), ("r", 1, "other", 9),
                                (None, 1, "add", 3)], "id string, seq int, kind string, qty int")
    got = rows(m.apply_events(ev, ["id"], ["seq"], "kind", ["add"], ["remove"]).select("id", "qty"))
    assert got == [("p", 7)]


def test_accumulate_fact_adds_batches(spark):
    fact = spark.createDataFrame([("a", 1, 2)], "k string, s bigint, q bigint")
    delta = spark.createDataFrame([("a", 3, None), ("b", None, 1)], "k string, s bigint, q bigint")
    assert rows(m.accumulate_fact(fact, delta, ["k"], ["s", "q"])) == [("a", 4, 2), ("b", None, 1)]


def test_read_as_of_over_appends_and_overwrites(spark):
    v = spark.createDataFrame([(1, 0, "append", 1), (2, 0, "append", 2), (3, 0, "overwrite", 3),
                               (4, 0, "append", 4)], "id int, _commit_timestamp int, _operation string, _version int")
    assert [r.id for r in m.read_as_of(v, version=2).collect()] == [1, 2]
    assert sorted(r.id for r in m.read_as_of(v).collect()) == [3, 4]


# --- quality ----------------------------------------------------------------------------------------


def test_consecutive_keys_over_shuffled_input_are_consecutive(spark):
    # the input comes out of an aggregation shuffle, whose row order varies between computations
    base = spark.range(0, 60000).select((F.col("id") % 9973).alias("k"), (F.col("id") % 7).alias("g"))
    shuffled = base.groupBy("k").agg(F.min("g").alias("g"))
    keyed = keys.consecutive_keys(shuffled, ["g", "k"], "key", partitions=11)
    got = keyed.agg(F.min("key"), F.max("key"), F.count_distinct("key"), F.count(F.lit(1))).first()
    assert tuple(got) == (1, 9973, 9973, 9973)
    expect = shuffled.withColumn("key", F.row_number().over(Window.orderBy("g", "k")).cast("bigint"))
    assert keyed.join(expect, ["g", "k", "key"], "left_anti").count() == 0
