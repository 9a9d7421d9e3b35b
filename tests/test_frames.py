"""Window sums over slices against plain windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.windows import frame_sums, similar_value_sums
from millrace.plans.travel import BOOKING_FRAMES


@pytest.mark.parametrize("partitions", [1, 4, 40])
def test_frame_sums_equal_a_plain_window(spark, partitions):
    """One group has most rows; some rows are equal, some keys and values null."""
    rows = spark.range(400).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 7 WHEN id % 50 = 4 THEN NULL ELSE id % 11 END AS part", "id DIV 2 AS place",
        "CASE WHEN id % 3 > 0 THEN id % 7 - 2 END AS value", "id % 2 AS other")
    rows = rows.union(rows.where("place % 10 = 0"))
    w = Window.partitionBy("part").orderBy("place", "value")
    plain = rows.withColumns({name: F.sum("value").over(w.rowsBetween(
        Window.unboundedPreceding if a is None else a, Window.unboundedFollowing if b is None else b))
        for name, (a, b) in BOOKING_FRAMES.items()})
    found = frame_sums(rows, "part", ["place", "value"], "value", BOOKING_FRAMES, partitions)
    names = ["part", "place", "value", *BOOKING_FRAMES]
    assert found.columns == plain.columns
    assert sorted(map(str, found.select(names).collect())) == sorted(map(str, plain.select(names).collect()))


def test_sums_to_the_end_take_time_in_proportion_to_a_group(spark):
    """Spark adds a frame from the current row to the group's end anew for every row."""
    rows = spark.range(20).selectExpr("1 AS part", "id AS place", "id AS value")
    found = frame_sums(rows, "part", ["place"], "value", {"from_here": (0, None)}, 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding$(), currentrow$()" in plan
    assert "currentrow$(), unboundedfollowing$()" not in plan
    assert {r.place: r.from_here for r in found.collect()} == {i: sum(range(i, 20)) for i in range(20)}


def test_similar_value_sums_equal_a_plain_window(spark):
    rows = spark.range(500).selectExpr("id", "CASE WHEN id % 9 > 0 THEN CAST(id * id % 1700 - 400 AS INT) END AS amount")
    w = Window.orderBy("amount").rangeBetween(-100, 200)
    plain = rows.withColumn("total", F.when(F.col("amount").isNotNull(), F.sum("amount").over(w)))
    found = similar_value_sums(rows, "amount", 100, 200, "total")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
