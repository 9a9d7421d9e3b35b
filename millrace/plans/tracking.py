"""Parcel tracking jobs over the daily ``tracking_updates`` files.

Each ``file_date`` is one arriving file.  Loads are expressed as set
operations over all files at once (the state after loading files in date
order), which equals file-by-file processing but runs as one job; writes
use dynamic partition overwrite so reruns replace exactly their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.relational import dedupe_by_key
from millrace.session import job_folder
from millrace.sources.files import (incremental_extract, ingest_new_partitions, load_history, overwrite_partitions, read_if_exists,
                                   write_partitioned)
from millrace.sources.tables import read_table

TRACKING_COLUMNS = ["order_num", "tracking_num", "pck_recieved_date", "package_deliver_date", "status", "address",
                    "last_update_timestamp", "file_date"]


def _updates(spark, base) -> DataFrame:
    return read_table(spark, base, "tracking_updates")


def latest_file_rows(files: DataFrame, key: str, file_col: str = "file_date") -> DataFrame:
    """For each key, exactly the rows of the latest file that holds the key
    (repeats kept): the state after replacing rows by key file by file.

    The latest file per key is a grouped maximum (partially aggregated
    map-side); rows are then kept by an equi-join on (key, latest file), so a
    key with a large share of rows is spread over tasks by file date instead
    of being gathered into one window partition.
    """
    latest = files.groupBy(key).agg(F.max(file_col).alias(file_col))
    return files.join(latest, [key, file_col], "left_semi")


def order_tracking_load(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Stage each daily file once (a staging table partitioned by file date
    acts as the ledger of loaded files), then replace target rows by tracking
    number so each number keeps the rows of its latest file."""
    root = warehouse or job_folder(spark, "tracking_load")
    staged = ingest_new_partitions(_updates(spark, base), f"{root}/staging", "file_date")
    target = latest_file_rows(staged.select(*TRACKING_COLUMNS), "tracking_num")
    target.write.mode("overwrite").parquet(f"{root}/target")
    return spark.read.parquet(f"{root}/target").select(*TRACKING_COLUMNS)


ORDER_TRACKING_LOAD_SQL = """
SELECT t.* FROM tracking_updates t
JOIN (SELECT tracking_num, MAX(file_date) AS f FROM tracking_updates GROUP BY tracking_num) m
  ON m.tracking_num = t.tracking_num AND m.f = t.file_date
"""


def tracking_latest_per_order(spark: SparkSession, base: str) -> DataFrame:
    """One row per order: the latest update; ties to the latest file, then the
    smallest status, then the smallest address."""
    order = [F.desc("last_update_timestamp"), F.desc("file_date"), F.asc("status"), F.asc("address"),
             F.asc_nulls_first("pck_recieved_date"), F.asc_nulls_first("package_deliver_date"), F.asc("tracking_num")]
    return dedupe_by_key(_updates(spark, base), ["order_num"], order)


TRACKING_LATEST_PER_ORDER_SQL = """
SELECT order_num, tracking_num, pck_recieved_date, package_deliver_date, status, address, last_update_timestamp,
       file_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_num ORDER BY last_update_timestamp DESC, file_date DESC,
                                                              status ASC, address ASC,
                                                              pck_recieved_date ASC NULLS FIRST,
                                                              package_deliver_date ASC NULLS FIRST, tracking_num) AS rn
  FROM tracking_updates) t WHERE rn = 1
"""

EXTRACT_MARK = "2024-09-01 00:00:00"


def tracking_incremental_extract(spark: SparkSession, base: str, mark: str = EXTRACT_MARK,
                                 mark_table: str | None = None) -> DataFrame:
    """Rows newer than the high-water mark, each carrying the next mark; the
    next mark is also stored for the following run."""
    newer, next_mark = incremental_extract(_updates(spark, base), "last_update_timestamp", mark)
    path = mark_table or f"{job_folder(spark, 'tracking_marks')}/marks"
    spark.range(1).select(next_mark.alias("next_mark")).write.mode("append").parquet(path)
    return newer.withColumn("next_mark", next_mark)


TRACKING_INCREMENTAL_EXTRACT_SQL = f"""
SELECT *, COALESCE((SELECT MAX(last_update_timestamp) FROM tracking_updates
                    WHERE last_update_timestamp > TIMESTAMPTZ '{EXTRACT_MARK}+00'),
                   TIMESTAMPTZ '{EXTRACT_MARK}+00') AS next_mark
FROM tracking_updates WHERE last_update_timestamp > TIMESTAMPTZ '{EXTRACT_MARK}+00'
"""

HISTORY_START = "2024-02-01"
HISTORY_END = "2024-02-29"


def tracking_load_history(spark: SparkSession, base: str, start: str = HISTORY_START,
                          end: str = HISTORY_END) -> DataFrame:
    """Rows loaded per daily file in a date range."""
    return load_history(_updates(spark, base), "file_date", "last_update_timestamp", "order_num", start, end)


TRACKING_LOAD_HISTORY_SQL = f"""
SELECT file_date, CAST(COUNT(*) AS BIGINT) AS rows_loaded, CAST(COUNT(DISTINCT order_num) AS BIGINT) AS distinct_orders,
       MIN(last_update_timestamp) AS first_update, MAX(last_update_timestamp) AS last_update
FROM tracking_updates WHERE file_date BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}' GROUP BY file_date
"""

BACKFILL_START = "2024-03-01"
BACKFILL_END = "2024-03-31"


def backfill_partitions(source: DataFrame, path: str, date_col: str, start: str, end: str,
                        transform) -> None:
    """Recompute the dated partitions of ``[start, end]`` from one scan of the
    source and overwrite exactly those partitions; running it again gives
    the same partitions.  A date whose file no longer gives any row keeps an
    empty partition."""
    ranged = source.filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    fresh = transform(ranged)
    overwrite_partitions(fresh, path, [date_col])
    stored = read_if_exists(source.sparkSession, path)
    if stored is not None:
        dates = stored.select(F.col(date_col).cast("date")).distinct().filter(
            F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        for row in dates.join(fresh.select(date_col).distinct(), date_col, "left_anti").collect():  # days of the range
            fresh.limit(0).drop(date_col).write.mode("overwrite").parquet(f"{path}/{date_col}={row[0]}")


def tracking_backfill(spark: SparkSession, base: str, output: str | None = None, start: str = BACKFILL_START,
                      end: str = BACKFILL_END) -> DataFrame:
    """Backfill a month of daily files keeping delivered parcels, partition by
    partition; returns the partitions of the range."""
    path = output or f"{job_folder(spark, 'tracking_backfill')}/delivered"
    updates = _updates(spark, base)
    backfill_partitions(updates, path, "file_date", start, end, lambda df: df.filter(F.col("status") == "Delivered"))
    out = spark.read.schema(updates.schema).parquet(path)
    return out.filter(F.col("file_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))) \
        .select(*TRACKING_COLUMNS)


TRACKING_BACKFILL_SQL = f"""
SELECT * FROM tracking_updates
WHERE file_date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}' AND status = 'Delivered'
"""


def tracking_partitioned_export(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """All updates written as Parquet partitioned by file date then status,
    and read back with the input's schema."""
    path = output or f"{job_folder(spark, 'tracking_export')}/updates"
    updates = _updates(spark, base)
    write_partitioned(updates, path, ["file_date", "status"])
    return spark.read.schema(updates.schema).parquet(path).select(*TRACKING_COLUMNS)


TRACKING_PARTITIONED_EXPORT_SQL = "SELECT * FROM tracking_updates"
