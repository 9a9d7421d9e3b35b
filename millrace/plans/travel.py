"""Travel jobs over the daily ``travel_bookings`` and ``traveler_snapshots`` files.

Daily loads are stated as "apply the files in date order", but every one of
them is a function of the whole history that Spark computes in one pass:
quality gates are grouped aggregates per file date, SCD2 histories are
window ``lead``/``lag`` per customer over the applied files, and daily
accumulations are sums over the passing days.  The incremental one-file
operators (``millrace.operators.maintenance``) give the same tables when
folded file by file; the tests check that they agree.

One customer holds about 9% of bookings.  Running totals are therefore
computed over one row per (customer, day) before touching individual rows,
and the neighbours of a booking use a range-partitioned scan that splits a
hot customer over many tasks (``millrace.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.keys import consecutive_keys
from millrace.operators.maintenance import (change_feed, merge_upsert, scd2_by_date, scd2_by_date_replay,
                                            scd2_on_change, scd2_on_change_replay, state_as_of)
from millrace.operators.quality import check_constraints, foreign_key_orphans, verify_by_group
from millrace.operators.windows import frame_sums, ordered_neighbors, running_total, similar_value_sums
from millrace.session import job_folder
from millrace.sources.files import overwrite_partitions, read_if_exists, replace_table, write_partitioned
from millrace.sources.intake import FileFormat, load_checked_files
from millrace.sources.tables import read_table

BOOKING_COLUMNS = ["booking_id", "customer_id", "booking_date", "amount", "booking_type", "quantity", "discount",
                   "booking_status", "hotel_name", "flight_number", "file_date"]
SNAPSHOT_COLUMNS = ["customer_id", "customer_name", "customer_address", "phone_number", "email", "valid_from",
                    "valid_to", "file_date"]
TRACKED = ["customer_name", "email", "phone_number"]


def _bookings(spark, base) -> DataFrame:
    return read_table(spark, base, "travel_bookings")


def _snapshots(spark, base) -> DataFrame:
    return read_table(spark, base, "traveler_snapshots")


# --- quality gates ----------------------------------------------------------------------

def _non_negative(c: str):
    return F.col(c) >= 0


def booking_rules() -> list:
    """Row checks of a daily booking file (NULL passes the range checks)."""
    return [
        ("customer_id_complete", F.col("customer_id").isNotNull()),
        ("amount_complete", F.col("amount").isNotNull()),
        ("amount_non_negative", _non_negative("amount")),
        ("quantity_non_negative", _non_negative("quantity")),
        ("discount_non_negative", _non_negative("discount")),
    ]


def customer_rules() -> list:
    """Row checks of a daily customer file."""
    return [
        ("customer_name_complete", F.col("customer_name").isNotNull()),
        ("customer_address_complete", F.col("customer_address").isNotNull()),
        ("email_complete", F.col("email").isNotNull()),
    ]


def booking_checks(bookings: DataFrame) -> DataFrame:
    """Per file date and check: failing rows, status and the day's status."""
    return verify_by_group(bookings, "file_date", booking_rules(), key_unique="booking_id")


def customer_checks(customers: DataFrame) -> DataFrame:
    """The same report for the daily customer files."""
    return verify_by_group(customers, "file_date", customer_rules(), key_unique="customer_id")


def passing_days(report: DataFrame) -> DataFrame:
    """File dates whose every check succeeded."""
    return report.filter(F.col("day_status") == "Success").select("file_date").distinct()


def booking_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-day verification report of the booking file checks."""
    return booking_checks(_bookings(spark, base))


BOOKING_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT file_date, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id_complete,
         COUNT(*) FILTER (WHERE amount IS NULL) AS amount_complete,
         COUNT(*) FILTER (WHERE amount < 0) AS amount_non_negative,
         COUNT(*) FILTER (WHERE quantity < 0) AS quantity_non_negative,
         COUNT(*) FILTER (WHERE discount < 0) AS discount_non_negative
  FROM travel_bookings GROUP BY file_date),
u AS (
  SELECT file_date, SUM(c) AS booking_id_unique FROM (
    SELECT file_date, booking_id, COUNT(*) AS c FROM travel_bookings WHERE booking_id IS NOT NULL
    GROUP BY 1, 2 HAVING COUNT(*) > 1) x GROUP BY file_date),
l AS (
  SELECT d.file_date, d.n, v."check", v.failing_rows FROM d LEFT JOIN u ON u.file_date = d.file_date,
  LATERAL (VALUES ('has_rows', 0), ('booking_id_unique', COALESCE(u.booking_id_unique, 0)),
                  ('customer_id_complete', d.customer_id_complete), ('amount_complete', d.amount_complete),
                  ('amount_non_negative', d.amount_non_negative), ('quantity_non_negative', d.quantity_non_negative),
                  ('discount_non_negative', d.discount_non_negative)) v("check", failing_rows)),
s AS (SELECT *, CASE WHEN failing_rows = 0 AND n > 0 THEN 'Success' ELSE 'Error' END AS status FROM l)
SELECT file_date, "check", CAST(failing_rows AS BIGINT) AS failing_rows, status,
       CASE WHEN bool_and(status = 'Success') OVER (PARTITION BY file_date) THEN 'Success' ELSE 'Error' END
         AS day_status
FROM s
"""


# --- daily load ---------------------------------------------------------------------------

def booking_daily_load(spark: SparkSession, base: str, warehouse: str | None = None,
                       days: list | None = None) -> DataFrame:
    """Gate each day's booking and customer files, join the passing days, and
    accumulate cost (amount - discount) and quantity per booking type and
    customer.

    Writes: the check report of both files per day; the loaded bookings
    stamped with their ingestion time; the per-day sums partitioned by file
    date (a rerun of a day replaces its partition, so it never counts twice);
    the fact table summed over the day partitions; and the customer
    dimension updated by date from the passing days' customer files.
    ``days`` limits a run to those file dates (a daily run); the fact is
    always summed over every day loaded so far.
    """
    root = warehouse or job_folder(spark, "booking_load")
    bookings = _bookings(spark, base)
    customers = _snapshots(spark, base)
    if days is not None:
        wanted = [F.lit(d).cast("date") for d in days]
        bookings = bookings.filter(F.col("file_date").isin(wanted))
        customers = customers.filter(F.col("file_date").isin(wanted))
    b_report = booking_checks(bookings)
    c_report = customer_checks(customers)
    report = b_report.withColumn("file", F.lit("bookings")).unionByName(c_report.withColumn("file", F.lit("customers")))
    if days is None:
        report.coalesce(1).write.mode("overwrite").parquet(f"{root}/checks")
        report = spark.read.parquet(f"{root}/checks")
    else:
        report = replace_table(merge_upsert(read_if_exists(spark, f"{root}/checks"), report,
                                            ["file", "file_date", "check"]).coalesce(1), f"{root}/checks")
    passing = passing_days(report.filter(F.col("file") == "bookings")).join(
        passing_days(report.filter(F.col("file") == "customers")), "file_date")
    loaded = bookings.join(passing, "file_date", "left_semi")
    day_customers = customers.join(passing, "file_date", "left_semi")
    overwrite_partitions(loaded.withColumn("ingested_at", F.current_timestamp()), f"{root}/bookings_loaded",
                         ["file_date"])
    joined = loaded.join(day_customers.select("file_date", "customer_id"), ["file_date", "customer_id"]) \
        .filter(F.col("quantity") > 0)
    day_sums = joined.groupBy("file_date", "booking_type", "customer_id").agg(
        F.sum(F.col("amount") - F.col("discount")).cast("bigint").alias("total_amount_sum"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sum"))
    overwrite_partitions(day_sums, f"{root}/day_sums", ["file_date"])
    fact = spark.read.parquet(f"{root}/day_sums").groupBy("booking_type", "customer_id").agg(
        F.sum("total_amount_sum").cast("bigint").alias("total_amount_sum"),
        F.sum("total_quantity_sum").cast("bigint").alias("total_quantity_sum"))
    fact.write.mode("overwrite").parquet(f"{root}/fact")
    dim_path = f"{root}/customer_dim"
    if days is None:
        scd2_by_date_replay(day_customers.select(*SNAPSHOT_COLUMNS), ["customer_id"]).write.mode("overwrite") \
            .parquet(dim_path)
    else:
        # a daily run: the few passing days of the run are applied in date order
        for row in day_customers.select("file_date").distinct().orderBy("file_date").collect():
            stored = read_if_exists(spark, dim_path)
            if stored is not None and not stored.filter(F.col("file_date") == F.lit(row.file_date)).isEmpty():
                continue
            today = day_customers.filter(F.col("file_date") == F.lit(row.file_date)).select(*SNAPSHOT_COLUMNS)
            replace_table(scd2_by_date(stored, today, ["customer_id"]), dim_path)
    return spark.read.parquet(f"{root}/fact")


BOOKING_DAILY_LOAD_SQL = """
WITH bd AS (
  SELECT file_date FROM travel_bookings GROUP BY file_date
  HAVING COUNT(*) > 0 AND COUNT(*) = COUNT(DISTINCT booking_id) AND COUNT(customer_id) = COUNT(*)
     AND COUNT(amount) = COUNT(*) AND COUNT(*) FILTER (WHERE amount < 0 OR quantity < 0 OR discount < 0) = 0),
cd AS (
  SELECT file_date FROM traveler_snapshots GROUP BY file_date
  HAVING COUNT(*) > 0 AND COUNT(*) = COUNT(DISTINCT customer_id) AND COUNT(customer_name) = COUNT(*)
     AND COUNT(customer_address) = COUNT(*) AND COUNT(email) = COUNT(*))
SELECT b.booking_type, b.customer_id, CAST(SUM(b.amount - b.discount) AS BIGINT) AS total_amount_sum,
       CAST(SUM(b.quantity) AS BIGINT) AS total_quantity_sum
FROM travel_bookings b
JOIN bd ON bd.file_date = b.file_date JOIN cd ON cd.file_date = b.file_date
JOIN traveler_snapshots c ON c.file_date = b.file_date AND c.customer_id = b.customer_id
WHERE b.quantity > 0
GROUP BY b.booking_type, b.customer_id
"""


# --- customer dimensions ---------------------------------------------------------------------

def applied_customer_files(snapshots: DataFrame) -> DataFrame:
    """Rows of the customer files that pass the daily gate: each customer
    once per file and name, address and email present."""
    gate = snapshots.groupBy("file_date").agg(
        (F.count(F.lit(1)) == F.count_distinct("customer_id")).alias("unique_ids"),
        F.count_if(F.col("customer_name").isNull() | F.col("customer_address").isNull()
                   | F.col("email").isNull()).alias("missing"),
        F.count_if(F.col("customer_id").isNull()).alias("null_ids"))
    ok = gate.filter(F.col("unique_ids") & (F.col("missing") == 0) & (F.col("null_ids") == 0)).select("file_date")
    return snapshots.join(ok, "file_date", "left_semi")


def traveler_scd2_by_date(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Type-2 dimension built by closing each open row at the next applied
    file's valid_from and appending every incoming row; skipped files are
    reported."""
    root = warehouse or job_folder(spark, "scd2_by_date")
    snapshots = _snapshots(spark, base)
    applied = applied_customer_files(snapshots)
    snapshots.select("file_date").distinct().join(applied.select("file_date").distinct(), "file_date", "left_anti") \
        .write.mode("overwrite").parquet(f"{root}/skipped_files")
    dim = scd2_by_date_replay(applied.select(*SNAPSHOT_COLUMNS), ["customer_id"])
    dim.write.mode("overwrite").parquet(f"{root}/dimension")
    return spark.read.parquet(f"{root}/dimension").select(
        "customer_id", "file_date", "customer_name", "customer_address", "phone_number", "email", "valid_from",
        "valid_to")


TRAVELER_SCD2_BY_DATE_SQL = """
WITH g AS (
  SELECT file_date FROM traveler_snapshots GROUP BY file_date
  HAVING COUNT(*) = COUNT(DISTINCT customer_id) AND COUNT(customer_name) = COUNT(*)
     AND COUNT(customer_address) = COUNT(*) AND COUNT(email) = COUNT(*) AND COUNT(customer_id) = COUNT(*)),
a AS (SELECT t.* FROM traveler_snapshots t JOIN g ON g.file_date = t.file_date)
SELECT customer_id, file_date, customer_name, customer_address, phone_number, email, valid_from,
       CASE WHEN valid_to = DATE '9999-12-31' AND LEAD(file_date) OVER w IS NOT NULL
            THEN LEAD(valid_from) OVER w ELSE valid_to END AS valid_to
FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY file_date)
"""


def traveler_scd2_on_change(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Type-2 dimension opening a new version only when name, email or phone
    changes (null-safe); a file with two different rows for one customer is
    skipped whole.  Surrogate keys number the versions consecutively."""
    root = warehouse or job_folder(spark, "scd2_on_change")
    rows = _snapshots(spark, base).select(*SNAPSHOT_COLUMNS).distinct()
    conflicts = rows.groupBy("file_date", "customer_id").count().filter("count > 1").select("file_date").distinct()
    conflicts.write.mode("overwrite").parquet(f"{root}/skipped_files")
    applied = rows.join(conflicts, "file_date", "left_anti")
    versions = scd2_on_change_replay(applied, "customer_id", TRACKED, "file_date")
    keyed = consecutive_keys(versions, ["customer_id", "effective_date"], "customer_key")
    keyed.write.mode("overwrite").parquet(f"{root}/dimension")
    return spark.read.parquet(f"{root}/dimension").select(
        "customer_key", "customer_id", "effective_date", "customer_name", "email", "phone_number", "end_date",
        "is_current")


TRAVELER_SCD2_ON_CHANGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM traveler_snapshots),
bad AS (SELECT DISTINCT file_date FROM r GROUP BY file_date, customer_id HAVING COUNT(*) > 1),
a AS (SELECT * FROM r WHERE file_date NOT IN (SELECT file_date FROM bad)),
p AS (SELECT *, LAG(customer_name) OVER w AS pn, LAG(email) OVER w AS pe, LAG(phone_number) OVER w AS pp,
             ROW_NUMBER() OVER w AS k
      FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY file_date)),
s AS (SELECT * FROM p WHERE k = 1 OR pn IS DISTINCT FROM customer_name OR pe IS DISTINCT FROM email
                            OR pp IS DISTINCT FROM phone_number)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_id, file_date) AS BIGINT) AS customer_key, customer_id,
       file_date AS effective_date, customer_name, email, phone_number,
       LEAD(file_date) OVER (PARTITION BY customer_id ORDER BY file_date) AS end_date,
       LEAD(file_date) OVER (PARTITION BY customer_id ORDER BY file_date) IS NULL AS is_current
FROM s
"""

FEED_BEFORE = "2024-06-30"
FEED_AFTER = "2024-12-31"
STATE_TIE_BREAK = ["valid_from", "email", "phone_number", "customer_address", "customer_name"]
COMPARED = ["customer_name", "customer_address", "phone_number", "email", "valid_from"]


def traveler_change_feed(spark: SparkSession, base: str, before: str = FEED_BEFORE,
                         after: str = FEED_AFTER) -> DataFrame:
    """Inserts, deletes and update images between the customer state at two dates."""
    snapshots = _snapshots(spark, base)
    b = state_as_of(snapshots, "customer_id", "file_date", F.lit(before).cast("date"), STATE_TIE_BREAK)
    a = state_as_of(snapshots, "customer_id", "file_date", F.lit(after).cast("date"), STATE_TIE_BREAK)
    return change_feed(b, a, ["customer_id"], COMPARED).select(
        "customer_id", "change_type", "customer_name", "customer_address", "phone_number", "email", "valid_from")


def _state_sql(as_of: str) -> str:
    return f"""
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY file_date DESC,
         valid_from DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST,
         customer_address DESC NULLS LAST, customer_name DESC NULLS LAST) AS rn
  FROM traveler_snapshots WHERE file_date <= DATE '{as_of}') x WHERE rn = 1"""


TRAVELER_CHANGE_FEED_SQL = f"""
WITH b AS ({_state_sql(FEED_BEFORE)}), a AS ({_state_sql(FEED_AFTER)})
SELECT a.customer_id, 'insert' AS change_type, a.customer_name, a.customer_address, a.phone_number, a.email,
       a.valid_from FROM a WHERE a.customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL
SELECT b.customer_id, 'delete', b.customer_name, b.customer_address, b.phone_number, b.email, b.valid_from
FROM b WHERE b.customer_id NOT IN (SELECT customer_id FROM a)
UNION ALL
SELECT b.customer_id, 'update_preimage', b.customer_name, b.customer_address, b.phone_number, b.email, b.valid_from
FROM b JOIN a ON a.customer_id = b.customer_id
WHERE (b.customer_name, b.customer_address, b.phone_number, b.email, b.valid_from)
      IS DISTINCT FROM (a.customer_name, a.customer_address, a.phone_number, a.email, a.valid_from)
UNION ALL
SELECT a.customer_id, 'update_postimage', a.customer_name, a.customer_address, a.phone_number, a.email, a.valid_from
FROM b JOIN a ON a.customer_id = b.customer_id
WHERE (b.customer_name, b.customer_address, b.phone_number, b.email, b.valid_from)
      IS DISTINCT FROM (a.customer_name, a.customer_address, a.phone_number, a.email, a.valid_from)
"""


def traveler_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the customer file constraints, one row per constraint."""
    s = _snapshots(spark, base)
    return check_constraints(
        s, not_null=["customer_name", "customer_address", "email"], unique=[["customer_id", "file_date"]],
        checks=[("valid_range", F.col("valid_from") <= F.col("valid_to"))],
        names={"customer_id,file_date": "customer_file_unique"})


TRAVELER_CONSTRAINT_REPORT_SQL = """
SELECT 'customer_name_not_null' AS constraint_name, CAST(COUNT(*) - COUNT(customer_name) AS BIGINT) AS violations
FROM traveler_snapshots
UNION ALL SELECT 'customer_address_not_null', COUNT(*) - COUNT(customer_address) FROM traveler_snapshots
UNION ALL SELECT 'email_not_null', COUNT(*) - COUNT(email) FROM traveler_snapshots
UNION ALL SELECT 'valid_range', COUNT(*) FILTER (WHERE valid_from > valid_to) FROM traveler_snapshots
UNION ALL SELECT 'customer_file_unique', COALESCE(SUM(c), 0) FROM (
  SELECT COUNT(*) AS c FROM traveler_snapshots WHERE customer_id IS NOT NULL AND file_date IS NOT NULL
  GROUP BY customer_id, file_date HAVING COUNT(*) > 1) d
"""


def traveler_surrogate_keys(spark: SparkSession, base: str, start_after: int = 0) -> DataFrame:
    """Consecutive keys for customers in order of first appearance (then id),
    continuing after the largest key already assigned."""
    first = _snapshots(spark, base).groupBy("customer_id").agg(F.min("file_date").alias("first_file_date"))
    keyed = consecutive_keys(first, ["first_file_date", "customer_id"], "customer_key", start_after=start_after)
    return keyed.select("customer_id", "customer_key", "first_file_date")


TRAVELER_SURROGATE_KEYS_SQL = """
SELECT customer_id, CAST(ROW_NUMBER() OVER (ORDER BY first_file_date, customer_id) AS BIGINT) AS customer_key,
       first_file_date
FROM (SELECT customer_id, MIN(file_date) AS first_file_date FROM traveler_snapshots GROUP BY customer_id) f
"""


# --- booking analytics --------------------------------------------------------------------------

def booking_orphan_customers(spark: SparkSession, base: str) -> DataFrame:
    """Bookings whose customer appears in no customer file (NULL passes)."""
    return foreign_key_orphans(_bookings(spark, base), _snapshots(spark, base), "customer_id", "customer_id") \
        .select(*BOOKING_COLUMNS)


BOOKING_ORPHAN_CUSTOMERS_SQL = """
SELECT * FROM travel_bookings b
WHERE b.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM traveler_snapshots s WHERE s.customer_id = b.customer_id)
"""


def customer_booking_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total of amounts per customer by booking date; bookings of one
    date share the value.  Amounts are first summed per (customer, day), so
    the window sees one row per day of each customer, and the daily running
    totals are joined back to the bookings on (customer, day)."""
    rows = _bookings(spark, base).filter(F.col("booking_date").isNotNull()) \
        .select("booking_id", "customer_id", "booking_date", "amount", *[c for c in BOOKING_COLUMNS if c not in (
            "booking_id", "customer_id", "booking_date", "amount")]).distinct()
    out = running_total(rows, ["customer_id"], "booking_date", "amount", "running_amount")
    return out.select("booking_id", "customer_id", "booking_date", "amount",
                      F.col("running_amount").cast("bigint").alias("running_amount"))


CUSTOMER_BOOKING_RUNNING_TOTAL_SQL = """
SELECT booking_id, customer_id, booking_date, amount,
       CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY booking_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM (SELECT DISTINCT * FROM travel_bookings WHERE booking_date IS NOT NULL) b
"""


def booking_amount_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Each booking's previous and next amount for its customer (by booking
    date, NULL dates first, then booking id, then amount when one booking id
    repeats with different rows) and the change from the previous amount (a
    missing previous booking counts as 0)."""
    rows = _bookings(spark, base).distinct().select("booking_id", "customer_id", "booking_date", "amount")
    out = ordered_neighbors(rows, "customer_id", ["booking_date", "booking_id"], "amount")
    return out.select("booking_id", "customer_id", "amount", F.col("_prev").alias("previous_amount"),
                      F.col("_next").alias("next_amount"),
                      (F.col("amount") - F.when(F.col("_has_prev"), F.col("_prev")).otherwise(F.lit(0)))
                      .alias("amount_change"))


BOOKING_AMOUNT_NEIGHBORS_SQL = """
SELECT booking_id, customer_id, amount, LAG(amount) OVER w AS previous_amount, LEAD(amount) OVER w AS next_amount,
       amount - LAG(amount, 1, 0) OVER w AS amount_change
FROM (SELECT DISTINCT * FROM travel_bookings) b
WINDOW w AS (PARTITION BY customer_id ORDER BY booking_date ASC NULLS FIRST, booking_id, amount ASC NULLS FIRST)
"""


# --- daily operation ---------------------------------------------------------------------------

def apply_customer_file_by_date(spark: SparkSession, base: str, day, dimension: str) -> bool:
    """Daily run of the date-stamped dimension: gate the customer file of
    ``day`` and, if it passes, close open rows and append its rows in the
    dimension stored at ``dimension``.  Returns whether the file was applied.
    A day whose file was already applied is left as it is."""
    day = F.lit(day).cast("date")
    file = applied_customer_files(_snapshots(spark, base).filter(F.col("file_date") == day)) \
        .select(*SNAPSHOT_COLUMNS)
    if file.isEmpty():
        return False
    stored = read_if_exists(spark, dimension)
    if stored is not None and not stored.filter(F.col("file_date") == day).isEmpty():
        return True
    replace_table(scd2_by_date(stored, file, ["customer_id"]), dimension)
    return True


def apply_customer_file_on_change(spark: SparkSession, base: str, day, dimension: str) -> bool:
    """Daily run of the change-tracked dimension for the customer file of
    ``day``: skipped when the file holds two different rows for a customer;
    otherwise changed or new customers get a new current version.  Surrogate
    keys continue after the largest key stored."""
    day_col = F.lit(day).cast("date")
    rows = _snapshots(spark, base).filter(F.col("file_date") == day_col).select(*SNAPSHOT_COLUMNS).distinct()
    if rows.isEmpty() or not rows.groupBy("customer_id").count().filter("count > 1").isEmpty():
        return False
    stored = read_if_exists(spark, dimension)
    versions = None if stored is None else stored.drop("customer_key")
    nxt = scd2_on_change(versions, rows, "customer_id", TRACKED, day_col)
    if stored is None:
        keyed = consecutive_keys(nxt, ["customer_id", "effective_date"], "customer_key")
    else:
        known = nxt.join(stored.select("customer_id", "effective_date", "customer_key"),
                         ["customer_id", "effective_date"], "left")
        fresh = known.filter(F.col("customer_key").isNull()).drop("customer_key")
        top = stored.select(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
        keyed = known.filter(F.col("customer_key").isNotNull()).unionByName(
            consecutive_keys(fresh, ["customer_id", "effective_date"], "customer_key", start_after=top))
    replace_table(keyed, dimension)
    return True


def customer_booking_moving_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sum and mean over each booking and its neighbours, and the customer's mean, least and greatest amount so far.

    A hot customer is cut over many tasks for the neighbours, and summed per
    day before the running figures.
    """
    rows = _bookings(spark, base).filter("booking_date IS NOT NULL").distinct().select(
        "booking_id", "customer_id", "booking_date", "amount")
    near = ordered_neighbors(rows, "customer_id", ["booking_date", "booking_id"], "amount")
    frame = F.array_compact(F.array("_prev", "amount", "_next"))
    total = F.aggregate(frame, F.lit(0).cast("bigint"), lambda a, x: a + x)
    days = rows.groupBy("customer_id", "booking_date").agg(
        F.sum("amount").alias("s"), F.count("amount").alias("n"), F.min("amount").alias("low"), F.max("amount").alias("high"))
    so_far = Window.partitionBy("customer_id").orderBy("booking_date").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(
        F.col("customer_id").alias("_customer"), F.col("booking_date").alias("_day"),
        F.try_divide(F.sum("s").over(so_far), F.sum("n").over(so_far)).alias("running_avg"),
        F.min("low").over(so_far).alias("running_min"), F.max("high").over(so_far).alias("running_max"))
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("booking_date") == F.col("_day"))
    return near.join(running, same_day).select(
        "booking_id", "customer_id", "booking_date", "amount",
        F.when(F.size(frame) > 0, total).alias("moving_sum"),
        F.when(F.size(frame) > 0, total / F.size(frame)).alias("moving_avg"), "running_avg", "running_min", "running_max")


CUSTOMER_BOOKING_MOVING_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM travel_bookings WHERE booking_date IS NOT NULL)
SELECT booking_id, customer_id, booking_date, amount,
       CAST(SUM(amount) OVER near AS BIGINT) AS moving_sum, AVG(amount) OVER near AS moving_avg,
       AVG(amount) OVER so_far AS running_avg, MIN(amount) OVER so_far AS running_min, MAX(amount) OVER so_far AS running_max
FROM r
WINDOW near AS (PARTITION BY customer_id ORDER BY booking_date, booking_id, amount NULLS FIRST
                ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
       so_far AS (PARTITION BY customer_id ORDER BY booking_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def flight_search_features(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Flight searches with their weekend flag, lead-time class and completions per passenger, written to a table."""
    path = table or f"{job_folder(spark, 'flight_searches')}/features"
    searches = _bookings(spark, base).filter("lower(trim(booking_type)) = 'flight'").select(
        "booking_id", "flight_number", F.date_format("file_date", "E").alias("flight_day"),
        F.date_diff("file_date", "booking_date").alias("purchase_lead"), F.col("quantity").alias("num_passengers"),
        F.coalesce(F.col("booking_status") == "Completed", F.lit(False)).cast("int").alias("booking_complete"))
    lead = F.when(F.col("purchase_lead") < 7, "Last-Minute").when(F.col("purchase_lead") < 30, "Short-Term").otherwise(
        "Long-Term")
    searches.withColumns({
        "is_weekend": F.col("flight_day").isin("Sat", "Sun").cast("int"), "lead_time_category": lead,
        "booking_success_rate": F.try_divide("booking_complete", "num_passengers"),
    }).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FLIGHT_SEARCH_FEATURES_SQL = """
WITH s AS (SELECT booking_id, flight_number, strftime(file_date, '%a') AS flight_day,
                  CAST(file_date - booking_date AS INTEGER) AS purchase_lead, quantity AS num_passengers,
                  CAST(coalesce(booking_status = 'Completed', false) AS INTEGER) AS booking_complete
           FROM travel_bookings WHERE lower(trim(booking_type)) = 'flight')
SELECT *, CAST(flight_day IN ('Sat', 'Sun') AS INTEGER) AS is_weekend,
       CASE WHEN purchase_lead < 7 THEN 'Last-Minute' WHEN purchase_lead < 30 THEN 'Short-Term' ELSE 'Long-Term' END
           AS lead_time_category,
       CAST(booking_complete AS DOUBLE) / nullif(num_passengers, 0) AS booking_success_rate
FROM s
"""


BOOKING_FRAMES = {"before_and_after": (-1, 1), "with_previous": (-1, 0), "with_next": (0, 1), "two_before_to_next": (-2, 1),
                  "up_to_here": (None, 0), "from_here": (0, None), "all_bookings": (None, None)}


def customer_booking_frames(spark: SparkSession, base: str) -> DataFrame:
    """What a customer spent just before, around, up to, from and apart from each booking."""
    rows = _bookings(spark, base).filter("booking_date IS NOT NULL").distinct().select(
        "booking_id", "customer_id", "booking_date", "amount")
    summed = frame_sums(rows, "customer_id", ["booking_date", "booking_id", "amount"], "amount", BOOKING_FRAMES)
    return summed.withColumn("all_others", F.col("all_bookings") - F.col("amount"))


CUSTOMER_BOOKING_FRAMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM travel_bookings WHERE booking_date IS NOT NULL)
SELECT booking_id, customer_id, booking_date, amount,
       CAST(SUM(amount) OVER (o ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS BIGINT) AS before_and_after,
       CAST(SUM(amount) OVER (o ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS with_previous,
       CAST(SUM(amount) OVER (o ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS BIGINT) AS with_next,
       CAST(SUM(amount) OVER (o ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS BIGINT) AS two_before_to_next,
       CAST(SUM(amount) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS up_to_here,
       CAST(SUM(amount) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS from_here,
       CAST(SUM(amount) OVER (PARTITION BY customer_id) AS BIGINT) AS all_bookings,
       CAST(SUM(amount) OVER (PARTITION BY customer_id) - amount AS BIGINT) AS all_others
FROM r WINDOW o AS (PARTITION BY customer_id ORDER BY booking_date, booking_id, amount NULLS FIRST)
"""


def similar_booking_amounts(spark: SparkSession, base: str) -> DataFrame:
    """For each booking, the total of all bookings from 100 below to 200 above its amount."""
    rows = _bookings(spark, base).distinct().select("booking_id", "customer_id", "amount")
    return similar_value_sums(rows, "amount", 100, 200, "similar_amount_sum")


SIMILAR_BOOKING_AMOUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM travel_bookings)
SELECT booking_id, customer_id, amount, CASE WHEN amount IS NOT NULL THEN CAST(
         SUM(amount) OVER (ORDER BY amount RANGE BETWEEN 100 PRECEDING AND 200 FOLLOWING) AS BIGINT) END AS similar_amount_sum
FROM r
"""


def booking_customer_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each booking with its customer's details as they stood when the booking's file arrived.

    Versions are looked up once per customer and file date, so a customer with
    many bookings has at most as many rows to order as there are dates.
    """
    details = ["customer_name", "customer_address", "phone_number", "email"]
    order = ["valid_from", "email", "phone_number", "customer_address", "customer_name"]
    versions = _snapshots(spark, base).groupBy("customer_id", "file_date").agg(F.max(F.struct(*order)).alias("version"))
    bookings = _bookings(spark, base).select("booking_id", "customer_id", "file_date")
    dates = bookings.select("customer_id", "file_date").distinct()
    so_far = Window.partitionBy("customer_id").orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    known = versions.join(dates.withColumn("_booked", F.lit(True)), ["customer_id", "file_date"], "full").withColumn(
        "_latest", F.last(F.when(F.col("version").isNotNull(), F.struct(F.col("file_date").alias("version_date"), "version.*")),
                          ignorenulls=True).over(so_far)).where("_booked").select("customer_id", "file_date", "_latest")
    return bookings.join(known, ["customer_id", "file_date"], "left").select(
        "booking_id", "customer_id", "file_date", "_latest.version_date", *[f"_latest.{c}" for c in details])


BOOKING_CUSTOMER_AS_OF_SQL = """
WITH v AS (SELECT * FROM traveler_snapshots QUALIFY row_number() OVER (
             PARTITION BY customer_id, file_date
             ORDER BY valid_from DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC, customer_address DESC,
                      customer_name DESC) = 1)
SELECT b.booking_id, b.customer_id, b.file_date, v.file_date AS version_date, v.customer_name, v.customer_address,
       v.phone_number, v.email
FROM travel_bookings b ASOF LEFT JOIN v ON b.customer_id = v.customer_id AND b.file_date >= v.file_date
"""


def flight_insights(spark: SparkSession, base: str) -> DataFrame:
    """Searches, completions per passenger and purchase lead by airline and by lead-time class, in one pass."""
    searches = flight_search_features(spark, base).withColumn("airline", F.upper(F.substring("flight_number", 1, 2)))
    by_airline = F.grouping("airline") == 0
    return searches.groupingSets([["airline"], ["lead_time_category"]], "airline", "lead_time_category").agg(
        F.when(by_airline, "airline").otherwise("lead_time_category").alias("dimension"),
        F.when(by_airline, F.col("airline")).otherwise(F.col("lead_time_category")).alias("name"),
        F.count(F.lit(1)).alias("searches"), F.sum("is_weekend").alias("weekend_searches"),
        F.avg("booking_success_rate").alias("success_rate"), F.avg("purchase_lead").alias("mean_lead")).drop(
        "airline", "lead_time_category")


FLIGHT_INSIGHTS_SQL = f"""
WITH f AS ({FLIGHT_SEARCH_FEATURES_SQL}),
n AS (SELECT 'airline' AS dimension, upper(substr(flight_number, 1, 2)) AS name, * FROM f
      UNION ALL SELECT 'lead_time_category', lead_time_category, * FROM f)
SELECT dimension, name, COUNT(*) AS searches, CAST(SUM(is_weekend) AS BIGINT) AS weekend_searches,
       AVG(booking_success_rate) AS success_rate, AVG(purchase_lead) AS mean_lead
FROM n GROUP BY dimension, name
"""


BOOKING_FILE_SCHEMA = ("booking_id bigint, customer_id bigint, booking_date date, amount int, booking_type string, quantity int, "
                       "discount int, booking_status string, hotel_name string, flight_number string, file_date date")
#: Null is written as \N or as nothing, empty text as two quotes.
QUOTED = {"nullValue": r"\N", "quote": '"', "escape": '"', "multiLine": True,
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
BOOKING_FILE_FORMATS = [FileFormat("csv", "csv", {**QUOTED, "header": True}),
                        FileFormat("delimited", "csv", {**QUOTED, "header": False, "sep": "|"}), FileFormat("json", "json")]


def booking_file_intake(spark: SparkSession, inbox: str, warehouse: str | None = None) -> DataFrame:
    """Loads the booking files that have arrived in an inbox as CSV, delimited text and JSON lines into one table."""
    rows = load_checked_files(spark, inbox, warehouse or job_folder(spark, "booking_intake"), BOOKING_FILE_FORMATS,
                              BOOKING_FILE_SCHEMA, booking_rules(), "booking_id")
    return rows.select("format", *BOOKING_COLUMNS)
