"""Cinema booking jobs over captured changes (``ticket_changes``).

A booking's live image comes from replaying its changes in time order: an
INSERT sets the image, a DELETE removes it, and at one timestamp the DELETE
of an update applies before its INSERT.  That replay is one aggregate per
booking (the greatest change by time, then INSERT over DELETE), so the two
movies that hold a tenth of the rows each never gather in one task before
the per-movie aggregate, which is itself partially aggregated map-side.
Money is summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import ratio_half_up
from millrace.functions.times import utc_date
from millrace.operators.relational import latest_by_key, with_total_of_nothing
from millrace.session import job_folder
from millrace.sources.files import newer_rows, read_if_exists
from millrace.sources.tables import read_table

IMAGE_COLUMNS = ["customer_id", "movie_id", "booking_date", "status", "ticket_count", "ticket_price"]
MONEY = "decimal(20,2)"


def live_bookings(changes: DataFrame) -> DataFrame:
    """The live image of every booking whose last change is an INSERT."""
    ranked = changes.select("booking_id", "change_timestamp",
                            (F.col("change_type") == "INSERT").cast("int").alias("_is_insert"), *IMAGE_COLUMNS)
    last = latest_by_key(ranked, ["booking_id"], ["change_timestamp", "_is_insert", *IMAGE_COLUMNS])
    return last.filter(F.col("_is_insert") == 1).select("booking_id", *IMAGE_COLUMNS)


LIVE_BOOKINGS_SUBQUERY = """
SELECT booking_id, customer_id, movie_id, booking_date, status, ticket_count, ticket_price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY change_timestamp DESC,
           CASE WHEN change_type = 'INSERT' THEN 1 ELSE 0 END DESC, customer_id DESC, movie_id DESC,
           booking_date DESC, status DESC, ticket_count DESC, ticket_price DESC) AS rn
  FROM ticket_changes) c
WHERE rn = 1 AND change_type = 'INSERT'
"""


def _revenue():
    return F.col("ticket_price") * F.col("ticket_count")


def ticket_booking_insights(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Per-movie bookings, tickets sold, price sum, revenue and cancellations
    from each booking's latest live image.  The captured changes are
    appended to an events table and the insights table is refreshed from it.
    Changes at the last time loaded are read again, and repeated rows count once."""
    root = warehouse or job_folder(spark, "ticket_insights")
    changes = newer_rows(read_table(spark, base, "ticket_changes"), read_if_exists(spark, f"{root}/events"), "change_timestamp",
                         with_last=True)
    changes.write.mode("append").parquet(f"{root}/events")
    live = live_bookings(spark.read.parquet(f"{root}/events"))
    done = F.col("status") == "COMPLETED"
    insights = live.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.coalesce(F.sum(F.when(done, F.col("ticket_count"))), F.lit(0)).cast("bigint").alias("total_tickets_sold"),
        F.coalesce(F.sum(F.when(done, F.col("ticket_price"))), F.lit(0)).cast(MONEY).alias("price_sum"),
        F.coalesce(F.sum(F.when(done, _revenue())), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_if(F.col("status") == "CANCELLED").alias("total_cancellations"))
    insights.write.mode("overwrite").parquet(f"{root}/insights")
    return spark.read.parquet(f"{root}/insights")


TICKET_BOOKING_INSIGHTS_SQL = f"""
WITH live AS ({LIVE_BOOKINGS_SUBQUERY})
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS total_bookings,
       CAST(COALESCE(SUM(ticket_count) FILTER (WHERE status = 'COMPLETED'), 0) AS BIGINT) AS total_tickets_sold,
       CAST(COALESCE(SUM(ticket_price) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS price_sum,
       CAST(COALESCE(SUM(ticket_price * ticket_count) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(20,2))
         AS revenue,
       CAST(COUNT(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS total_cancellations
FROM live GROUP BY movie_id
"""

KPI_START = "2024-03-01"
KPI_END = "2024-05-31"


def ticket_kpis(spark: SparkSession, base: str, start: str = KPI_START, end: str = KPI_END) -> DataFrame:
    """Dashboard figures for live bookings dated in [start, end] (UTC dates):
    a total row, one row per status and one per movie, in one grouping-sets
    aggregate."""
    live = live_bookings(read_table(spark, base, "ticket_changes"))
    ranged = live.filter(utc_date("booking_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    figures = [F.count(F.lit(1)).alias("bookings"), F.sum("ticket_count").cast("bigint").alias("tickets"),
               F.sum(_revenue()).cast(MONEY).alias("revenue")]
    sets = with_total_of_nothing(ranged.groupingSets([[], ["status"], ["movie_id"]], "status", "movie_id").agg(
        *figures, F.grouping_id().alias("_gid")), ranged, figures, 3)
    dimension = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "status").otherwise("movie")
    value = F.when(F.col("_gid") == 1, F.col("status")).when(F.col("_gid") == 2, F.col("movie_id"))
    return sets.select(dimension.alias("dimension"), value.alias("value"), "bookings", "tickets", "revenue")


TICKET_KPIS_SQL = f"""
WITH live AS ({LIVE_BOOKINGS_SUBQUERY}),
r AS (SELECT * FROM live
      WHERE CAST(booking_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '{KPI_START}' AND DATE '{KPI_END}')
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS bookings,
       CAST(SUM(ticket_count) AS BIGINT) AS tickets, CAST(SUM(ticket_price * ticket_count) AS DECIMAL(20,2)) AS revenue
FROM r
UNION ALL
SELECT 'status', status, CAST(COUNT(*) AS BIGINT), CAST(SUM(ticket_count) AS BIGINT),
       CAST(SUM(ticket_price * ticket_count) AS DECIMAL(20,2)) FROM r GROUP BY status
UNION ALL
SELECT 'movie', movie_id, CAST(COUNT(*) AS BIGINT), CAST(SUM(ticket_count) AS BIGINT),
       CAST(SUM(ticket_price * ticket_count) AS DECIMAL(20,2)) FROM r GROUP BY movie_id
"""


def ticket_revenue_by_movie(spark: SparkSession, base: str) -> DataFrame:
    """Completed live bookings per movie: tickets, mean price (half-up, 2
    places), revenue, bookings over 50, and a revenue tier."""
    live = live_bookings(read_table(spark, base, "ticket_changes")).filter(F.col("status") == "COMPLETED")
    out = live.groupBy("movie_id").agg(
        F.sum("ticket_count").cast("bigint").alias("tickets"),
        ratio_half_up(F.sum("ticket_price"), F.count("ticket_price"), 2, scale=2).cast("decimal(10,2)").alias("mean_price"),
        F.sum(_revenue()).cast(MONEY).alias("revenue"),
        F.count_if(_revenue() > 50).alias("high_value_bookings"))
    tier = F.when(F.col("revenue") > 100, "High").when(F.col("revenue") > 50, "Medium").otherwise("Low")
    return out.withColumn("tier", tier)


TICKET_REVENUE_BY_MOVIE_SQL = f"""
WITH live AS ({LIVE_BOOKINGS_SUBQUERY})
SELECT movie_id, CAST(SUM(ticket_count) AS BIGINT) AS tickets,
       CAST(CAST((2 * CAST(SUM(ticket_price) * 100 AS BIGINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0)) / 100
            AS DECIMAL(10,2)) AS mean_price,
       CAST(SUM(ticket_price * ticket_count) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) FILTER (WHERE ticket_price * ticket_count > 50) AS BIGINT) AS high_value_bookings,
       CASE WHEN SUM(ticket_price * ticket_count) > 100 THEN 'High'
            WHEN SUM(ticket_price * ticket_count) > 50 THEN 'Medium' ELSE 'Low' END AS tier
FROM live WHERE status = 'COMPLETED' GROUP BY movie_id
"""
