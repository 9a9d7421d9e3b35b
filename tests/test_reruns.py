"""Jobs run twice into one target, the second time with corrected input, hold exactly the new result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.operators.relational import ties_for_max
from millrace.plans import clinic, payments, rentals, shop, tracking
from millrace.sources.files import cluster_for_write, write_partitioned


def copy_with(spark, base, folder, table, change):
    """A data folder that holds one table of ``base``, changed."""
    change(spark.read.parquet(f"{base}/{table}.parquet")).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job,table", [(clinic.cancer_admissions, "admissions"), (clinic.admission_quality_split, "admissions"),
                                       (payments.payment_changes_to_messages, "payment_changes")])
def test_rerun_replaces_the_result(spark, sf_small, tmp_path, job, table):
    target = str(tmp_path / "target")
    job(spark, sf_small, target).count()
    corrected = copy_with(spark, sf_small, tmp_path / "in", table, lambda df: df.limit(40))
    again = sorted(map(str, job(spark, corrected, target).collect()))
    assert again == sorted(map(str, job(spark, corrected, str(tmp_path / "other")).collect()))


def test_backfill_clears_a_day_without_deliveries(spark, sf_small, tmp_path):
    target = str(tmp_path / "delivered")
    before = tracking.tracking_backfill(spark, sf_small, target)
    day = before.groupBy("file_date").count().orderBy("file_date").first().file_date
    left = before.where(F.col("file_date") != F.lit(day)).count()
    corrected = copy_with(spark, sf_small, tmp_path / "in", "tracking_updates", lambda df: df.withColumn(
        "status", F.when(F.col("file_date") == F.lit(day), "Shipped").otherwise(F.col("status"))))
    after = tracking.tracking_backfill(spark, corrected, target)
    assert after.count() == left and after.where(F.col("file_date") == F.lit(day)).count() == 0


def test_partitioned_write_splits_a_hot_value_and_replaces_the_table(spark, tmp_path):
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 10 == 0, F.lit(dt.date(2024, 1, 1))).otherwise(
            F.date_add(F.lit(dt.date(2024, 1, 2)), (F.col("id") % 300).cast("int"))).alias("day"))
    tasks = cluster_for_write(rows, ["day"], tasks=40).where("day = '2024-01-01'").select(F.spark_partition_id()).distinct()
    assert tasks.count() > 2
    path = str(tmp_path / "table")
    write_partitioned(rows, path, ["day"])
    write_partitioned(rows.where("id = 3"), path, ["day"])
    assert spark.read.parquet(path).count() == 1


def test_a_payment_that_fails_later_leaves_the_daily_figures(spark, tmp_path):
    """Made-up payments in two runs into the same tables."""
    day = dt.datetime(2024, 3, 1, 12)
    schema = ("transaction_id string, upi_id string, merchant_id string, transaction_amount double, transaction_timestamp timestamp, "
              "transaction_status string, _change_type string, _commit_version long, _commit_timestamp timestamp")

    def run(name, *changes):
        rows = [(i, "u", "m", amount, day, status, kind, version, day) for i, amount, status, kind, version in changes]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/payment_changes.parquet")
        return [tuple(r) for r in payments.payment_daily_rollup(spark, f"{tmp_path}/{name}", f"{tmp_path}/tables").collect()]

    assert run("a", ("x", 10.0, "completed", "insert", 1), ("y", 5.0, "refunded", "insert", 1)) == [(day.date(), 15.0, 1, 1)]
    assert run("b", ("x", 10.0, "failed", "update_postimage", 2)) == [(day.date(), 5.0, 0, 1)]
    assert run("c", ("y", 5.0, "failed", "update_postimage", 3)) == []


def test_trips_in_parts_are_stored_as_at_once(spark, tmp_path):
    """Made-up trips; the second part repeats a booking of the first, then everything comes again."""
    rows = [(1, "a", "v1", None, None), (2, None, "v2", "g", None), (3, "a", "v3", "g", None), (4, "b", "v4", "g", None),
            (5, "a", "v5", "g", None), (6, None, "v6", "g", None)]
    schema = "trip_no long, booking_id string, vehicle_no string, gps_provider string, trip_start timestamp"
    outcomes = []
    for i, part in enumerate((rows[:3], rows[3:], rows)):
        spark.createDataFrame(part, schema).write.parquet(f"{tmp_path}/{i}/logistics_trips.parquet")
        judged = shop.logistics_trip_store(spark, f"{tmp_path}/{i}", f"{tmp_path}/tables").collect()
        outcomes.append({r.trip_no: r.outcome for r in judged})
    assert outcomes[0] | outcomes[1] == outcomes[2] == {
        1: "stored", 2: "rejected", 3: "duplicate", 4: "stored", 5: "duplicate", 6: "rejected"}
    for name, expected in (("stored", [1, 4]), ("rejected", [2, 6])):
        assert sorted(r.trip_no for r in spark.read.parquet(f"{tmp_path}/tables/{name}").collect()) == expected


def test_only_current_customers_of_the_dimension_count(spark, tmp_path):
    """Made-up customers: one is only in a file that the dimension skips, as another customer has two rows there."""
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    people = [(1, "A", first), (1, "B", first), (2, "C", first), (3, "D", second)]
    spark.createDataFrame([(i, n, "x", "1", "e", first, dt.date(9999, 12, 31), d) for i, n, d in people], (
        "customer_id long, customer_name string, customer_address string, phone_number string, email string, valid_from date, "
        "valid_to date, file_date date")).write.parquet(f"{tmp_path}/traveler_snapshots.parquet")
    spark.createDataFrame([(str(i), i, ("m", "n", 1), (first, second), ("p", "q"), 3.0, 1, first) for i in (1, 2, 3, 4)], (
        "rental_id string, customer_id long, car struct<make: string, model: string, year: int>, "
        "rental_period struct<start_date: date, end_date: date>, rental_location struct<pickup_location: string, "
        "dropoff_location: string>, amount double, quantity int, file_date date")).write.parquet(f"{tmp_path}/rentals.parquet")
    found = {r.customer_id: r.has_current_customer for r in rentals.rental_fact_load(spark, str(tmp_path)).collect()}
    assert found == {1: False, 2: False, 3: True, 4: False}


def test_ties_for_max_reads_its_values_once(spark):
    rows = spark.createDataFrame([("a", 1, 0.1), ("a", 1, 0.2), ("a", 2, 0.3), ("b", 3, None), (None, 4, 1.0)], "k string, c int, v double")
    best = ties_for_max(rows.groupBy("k", "c").agg(F.sum("v").alias("s")), ["k"], "s")
    assert {(r.k, r.c) for r in best.collect()} == {("a", 1), (None, 4)}
    assert "Join" not in best._jdf.queryExecution().executedPlan().toString()
