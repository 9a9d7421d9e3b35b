"""Car-rental jobs over the nested daily ``rentals`` files.

Validation names every failed rule, nested fields included, in one
expression per row.  The fact load derives duration and amounts, turns dates
into ``yyyyMMdd`` keys, and flags rentals whose customer appears in the
customer files (a join on distinct customer ids, so the one pickup location
holding a large share of rows never becomes a join key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import date_key
from millrace.operators.quality import failed_rules, not_null_rules
from millrace.session import job_folder
from millrace.sources.tables import read_table

# validation rules of a rental record, each named by its field, in reporting order
RENTAL_FIELDS = ["rental_id", "customer_id", "car.make", "car.model", "car.year", "rental_period.start_date",
                 "rental_period.end_date", "rental_location.pickup_location", "rental_location.dropoff_location",
                 "amount", "quantity"]


def _rentals(spark, base) -> DataFrame:
    return read_table(spark, base, "rentals")


def rental_rules() -> list:
    return not_null_rules(RENTAL_FIELDS)


def rental_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rental rows failing validation, with every failed rule in order."""
    tagged = _rentals(spark, base).select("rental_id", "file_date", failed_rules(rental_rules()).alias("failed_rules"))
    return tagged.filter(F.size("failed_rules") > 0)


RENTAL_QUARANTINE_SQL = """
SELECT rental_id, file_date, r AS failed_rules FROM (
  SELECT rental_id, file_date, list_filter([
    CASE WHEN rental_id IS NULL THEN 'rental_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN car.make IS NULL THEN 'car.make' END, CASE WHEN car.model IS NULL THEN 'car.model' END,
    CASE WHEN car.year IS NULL THEN 'car.year' END,
    CASE WHEN rental_period.start_date IS NULL THEN 'rental_period.start_date' END,
    CASE WHEN rental_period.end_date IS NULL THEN 'rental_period.end_date' END,
    CASE WHEN rental_location.pickup_location IS NULL THEN 'rental_location.pickup_location' END,
    CASE WHEN rental_location.dropoff_location IS NULL THEN 'rental_location.dropoff_location' END,
    CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN quantity IS NULL THEN 'quantity' END],
    lambda x: x IS NOT NULL) AS r
  FROM rentals) t
WHERE len(r) > 0
"""


def rental_facts(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Derived rental facts for validated rows: duration in days, total,
    daily mean (half-up to 2 places, NULL for zero days), long-rental flag,
    date keys and whether the customer appears among ``customers``."""
    start, end = F.col("rental_period.start_date"), F.col("rental_period.end_date")
    duration = F.datediff(end, start)
    total = F.col("amount") * F.col("quantity")
    # the mean is rounded half-up on the exact decimal quotient, not on a binary double
    exact_total = F.col("amount").cast("decimal(24,6)") * F.col("quantity")
    known = customers.select("customer_id").distinct().withColumn("has_current_customer", F.lit(True))
    facts = valid.select(
        "rental_id", "customer_id", F.col("car.make").alias("make"), F.col("car.model").alias("model"),
        F.col("car.year").alias("car_year"), F.col("rental_location.pickup_location").alias("pickup_location"),
        F.col("rental_location.dropoff_location").alias("dropoff_location"),
        date_key(start).alias("start_date_key"), date_key(end).alias("end_date_key"), "amount", "quantity",
        duration.alias("rental_duration_days"), total.alias("total_rental_amount"),
        F.when(duration != 0, F.round(exact_total / duration, 2).cast("double")).alias("average_daily_rental_amount"),
        F.when(duration > 7, 1).otherwise(0).alias("is_long_rental"))
    return facts.join(known, "customer_id", "left").withColumn(
        "has_current_customer", F.coalesce("has_current_customer", F.lit(False))).select(
        "rental_id", "customer_id", "make", "model", "car_year", "pickup_location", "dropoff_location",
        "start_date_key", "end_date_key", "amount", "quantity", "rental_duration_days", "total_rental_amount",
        "average_daily_rental_amount", "is_long_rental", "has_current_customer")


def rental_fact_load(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Validate rentals (rejects to quarantine), merge the customer dimension
    first, then write the rental fact and return it.  A rerun replaces the fact."""
    from millrace.plans.travel import traveler_scd2_on_change
    root = warehouse or job_folder(spark, "rental_load")
    rentals = _rentals(spark, base)
    tagged = rentals.withColumn("failed_rules", failed_rules(rental_rules()))
    tagged.filter(F.size("failed_rules") > 0).write.mode("overwrite").parquet(f"{root}/quarantine")
    valid = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules").dropDuplicates(["rental_id"])
    dimension = traveler_scd2_on_change(spark, base, warehouse=f"{root}/customer_dim")
    rental_facts(valid, dimension.filter("is_current")).write.mode("overwrite").parquet(f"{root}/fact")
    return spark.read.parquet(f"{root}/fact")


RENTAL_FACT_LOAD_SQL = """
WITH s AS (SELECT DISTINCT * FROM traveler_snapshots),
skipped AS (SELECT file_date FROM s GROUP BY file_date, customer_id HAVING COUNT(*) > 1)
SELECT r.rental_id, r.customer_id, r.car.make AS make, r.car.model AS model, r.car.year AS car_year,
       r.rental_location.pickup_location AS pickup_location, r.rental_location.dropoff_location AS dropoff_location,
       CAST(strftime(r.rental_period.start_date, '%Y%m%d') AS INTEGER) AS start_date_key,
       CAST(strftime(r.rental_period.end_date, '%Y%m%d') AS INTEGER) AS end_date_key, r.amount, r.quantity,
       CAST(r.rental_period.end_date - r.rental_period.start_date AS INTEGER) AS rental_duration_days,
       r.amount * r.quantity AS total_rental_amount,
       CASE WHEN r.rental_period.end_date - r.rental_period.start_date <> 0
            THEN sign(r.amount * r.quantity) * sign(r.rental_period.end_date - r.rental_period.start_date)
                 * ((2 * abs(CAST(round(r.amount * r.quantity * 100) AS BIGINT))
                     + abs(r.rental_period.end_date - r.rental_period.start_date))
                    // (2 * abs(r.rental_period.end_date - r.rental_period.start_date))) / 100.0 END
         AS average_daily_rental_amount,
       CASE WHEN r.rental_period.end_date - r.rental_period.start_date > 7 THEN 1 ELSE 0 END AS is_long_rental,
       r.customer_id IN (SELECT customer_id FROM s WHERE file_date NOT IN (SELECT file_date FROM skipped)) AS has_current_customer
FROM (SELECT DISTINCT * FROM rentals) r
WHERE r.rental_id IS NOT NULL AND r.customer_id IS NOT NULL AND r.car.make IS NOT NULL AND r.car.model IS NOT NULL
  AND r.car.year IS NOT NULL AND r.rental_period.start_date IS NOT NULL AND r.rental_period.end_date IS NOT NULL
  AND r.rental_location.pickup_location IS NOT NULL AND r.rental_location.dropoff_location IS NOT NULL
  AND r.amount IS NOT NULL AND r.quantity IS NOT NULL
"""


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Every calendar date from the earliest to the latest rental start or
    end date, with a ``yyyyMMdd`` key and its parts."""
    r = _rentals(spark, base)
    bounds = r.select(F.least("rental_period.start_date", "rental_period.end_date").alias("lo"),
                      F.greatest("rental_period.start_date", "rental_period.end_date").alias("hi")) \
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(date_key("date").alias("date_key"), "date", F.year("date").alias("year"),
                       F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                       F.quarter("date").alias("quarter"))


DATE_DIMENSION_SQL = """
WITH b AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM (
  SELECT rental_period.start_date AS d FROM rentals UNION ALL SELECT rental_period.end_date FROM rentals) x)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
"""


def rental_amounts_by_car_make(spark: SparkSession, base: str) -> DataFrame:
    """Document-style grouping of the nested rental records: per car make
    (a nested field), the number of rentals, the mean and total amount read
    as doubles, over rentals picked up at an airport location."""
    from millrace.operators.documents import find_documents, group_documents
    airport = find_documents(_rentals(spark, base), {"rental_location.pickup_location": {"$exists": True}}) \
        .filter(F.col("rental_location.pickup_location").contains("Airport"))
    grouped = group_documents(airport, {"make": "car.make"},
                              {"avg_amount": ("avg", "amount"), "total_amount": ("sum", "amount"),
                               "rentals": ("count", "rental_id")})
    return grouped.select("make", F.col("rentals").cast("bigint"), "avg_amount", "total_amount")


RENTAL_AMOUNTS_BY_CAR_MAKE_SQL = """
SELECT car.make AS make, CAST(COUNT(rental_id) AS BIGINT) AS rentals,
       AVG(amount) AS avg_amount, SUM(amount) AS total_amount
FROM rentals
WHERE rental_location.pickup_location IS NOT NULL AND contains(rental_location.pickup_location, 'Airport')
GROUP BY car.make
"""
