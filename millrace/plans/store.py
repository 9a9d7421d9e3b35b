"""Store sales analysis over the order tables.

Bindings: an invoice is an ``orders`` row (total ``o_totalprice``, customer
``o_custkey``), an invoice line a ``lineitem`` row, a track a ``part``, an
artist ``p_brand``, a genre ``p_type`` and a country the customer's nation
``n_name``.  Each job reads only the columns it needs; aggregation happens
before joins wherever the join would otherwise carry every line, and small
dimensions (nation) are broadcast by Spark's size check, not by a hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.relational import (compare_all, not_in, numbered_top,
                                           ties_for_max)
from millrace.operators.udfs import sql_function
from millrace.sources.tables import read_table


def _t(spark, base, name, *cols):
    df = read_table(spark, base, name)
    return df.select(*cols) if cols else df


def delivered_orders_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Delivered ('F') order count for every customer; NULL where none."""
    delivered = (_t(spark, base, "orders", "o_custkey", "o_orderstatus")
                 .filter(F.col("o_orderstatus") == "F")
                 .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("delivered_orders")))
    customers = _t(spark, base, "customer", "c_custkey", "c_name")
    return customers.join(delivered, customers.c_custkey == delivered.o_custkey, "left") \
        .select("c_custkey", "c_name", "delivered_orders")


DELIVERED_ORDERS_PER_CUSTOMER_SQL = """
SELECT c.c_custkey, c.c_name, d.delivered_orders
FROM customer c
LEFT JOIN (SELECT o_custkey, CAST(COUNT(*) AS BIGINT) AS delivered_orders
           FROM orders WHERE o_orderstatus = 'F' GROUP BY o_custkey) d
  ON c.c_custkey = d.o_custkey
"""


def _invoices_with_country(spark, base, *order_cols) -> DataFrame:
    orders = _t(spark, base, "orders", "o_custkey", *order_cols)
    customer = _t(spark, base, "customer", "c_custkey", "c_nationkey")
    nation = _t(spark, base, "nation", "n_nationkey", F.col("n_name").alias("country"))
    return (orders.join(customer, orders.o_custkey == customer.c_custkey)
            .join(nation, F.col("c_nationkey") == F.col("n_nationkey")))


def invoices_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Number of invoices per billing country, most first."""
    return (_invoices_with_country(spark, base, "o_orderkey")
            .groupBy("country").agg(F.count(F.lit(1)).alias("invoices"))
            .orderBy(F.desc("invoices"), "country"))


INVOICES_PER_COUNTRY_SQL = """
SELECT n.n_name AS country, CAST(COUNT(*) AS BIGINT) AS invoices
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name
"""


def top_invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    """The three largest invoice totals, ranked 1-3 (a top-k report)."""
    totals = _t(spark, base, "orders", F.col("o_totalprice").alias("total")).filter(F.col("total").isNotNull())
    return numbered_top(totals, [F.desc("total")], 3).select(F.col("rank").cast("int"), "total")


TOP_INVOICE_TOTALS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o_totalprice DESC) AS INTEGER) AS rank, o_totalprice AS total
FROM orders WHERE o_totalprice IS NOT NULL
ORDER BY o_totalprice DESC LIMIT 3
"""


def _spend_per_customer(spark, base) -> DataFrame:
    spend = (_t(spark, base, "orders", "o_custkey", "o_totalprice")
             .groupBy("o_custkey").agg(F.sum("o_totalprice").alias("total_spent")))
    customer = _t(spark, base, "customer", "c_custkey", "c_name", "c_nationkey")
    return customer.join(spend, customer.c_custkey == spend.o_custkey).drop("o_custkey")


def best_customer_by_spend(spark: SparkSession, base: str) -> DataFrame:
    """The customer with the largest total spend; ties to the smallest key."""
    spend = _spend_per_customer(spark, base)
    return spend.orderBy(F.desc_nulls_last("total_spent"), "c_custkey").limit(1) \
        .select("c_custkey", "c_name", "total_spent")


BEST_CUSTOMER_BY_SPEND_SQL = """
SELECT c.c_custkey, c.c_name, s.total_spent
FROM customer c JOIN (SELECT o_custkey, SUM(o_totalprice) AS total_spent FROM orders GROUP BY o_custkey) s
  ON c.c_custkey = s.o_custkey
ORDER BY s.total_spent DESC NULLS LAST, c.c_custkey LIMIT 1
"""


def genre_buyers(spark: SparkSession, base: str, genre: str = "PROMO") -> DataFrame:
    """Distinct customers who bought at least one track of ``genre``."""
    parts = _t(spark, base, "part", "p_partkey", "p_type").filter(F.col("p_type") == genre)
    lines = _t(spark, base, "lineitem", "l_orderkey", "l_partkey")
    genre_orders = lines.join(parts, lines.l_partkey == parts.p_partkey, "left_semi")
    orders = _t(spark, base, "orders", "o_orderkey", "o_custkey")
    buyers = orders.join(genre_orders, orders.o_orderkey == genre_orders.l_orderkey, "left_semi")
    customer = _t(spark, base, "customer", "c_custkey", "c_name")
    return customer.join(buyers, customer.c_custkey == buyers.o_custkey, "left_semi")


GENRE_BUYERS_SQL = """
SELECT c.c_custkey, c.c_name FROM customer c
WHERE c.c_custkey IN (
  SELECT o.o_custkey FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
  JOIN part p ON p.p_partkey = l.l_partkey WHERE p.p_type = 'PROMO')
"""


def top_artists_by_track_count(spark: SparkSession, base: str) -> DataFrame:
    """Top ten artists by number of tracks, ranked 1-10."""
    counts = (_t(spark, base, "part", "p_brand").filter(F.col("p_brand").isNotNull())
              .groupBy("p_brand").agg(F.count(F.lit(1)).alias("track_count")))
    return numbered_top(counts, [F.desc("track_count"), F.asc("p_brand")], 10) \
        .select(F.col("rank").cast("int"), "p_brand", "track_count")


TOP_ARTISTS_BY_TRACK_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, p_brand) AS INTEGER) AS rank, p_brand,
       CAST(COUNT(*) AS BIGINT) AS track_count
FROM part WHERE p_brand IS NOT NULL GROUP BY p_brand
ORDER BY track_count DESC, p_brand LIMIT 10
"""


def tracks_above_average(spark: SparkSession, base: str) -> DataFrame:
    """Tracks longer than the average track (length is the retail price)."""
    part = _t(spark, base, "part", "p_partkey", "p_name", "p_retailprice")
    mean = part.select(F.avg("p_retailprice")).scalar()
    return part.filter(F.col("p_retailprice") > mean)


TRACKS_ABOVE_AVERAGE_SQL = """
SELECT p_partkey, p_name, p_retailprice FROM part
WHERE p_retailprice > (SELECT AVG(p_retailprice) FROM part)
"""


def top_artist_customer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's spend on the best-selling artist.

    The best seller is a one-row aggregate; the per-customer pass then keeps
    only that artist's lines before joining orders and customers.
    """
    part = _t(spark, base, "part", "p_partkey", "p_brand")
    lines = _t(spark, base, "lineitem", "l_orderkey", "l_partkey", "l_extendedprice")
    by_part = lines.groupBy("l_partkey").agg(F.sum("l_extendedprice").alias("spend"))
    brand_spend = by_part.join(part, by_part.l_partkey == part.p_partkey) \
        .groupBy("p_brand").agg(F.sum("spend").alias("spend"))
    best = brand_spend.orderBy(F.desc_nulls_last("spend"), F.asc_nulls_last("p_brand")).limit(1).select("p_brand")
    best_parts = part.join(best, "p_brand")
    artist_lines = lines.join(best_parts, lines.l_partkey == best_parts.p_partkey)
    orders = _t(spark, base, "orders", "o_orderkey", "o_custkey")
    per_customer = (artist_lines.join(orders, artist_lines.l_orderkey == orders.o_orderkey)
                    .groupBy("o_custkey", "p_brand").agg(F.sum("l_extendedprice").alias("amount_spent")))
    customer = _t(spark, base, "customer", "c_custkey", "c_name")
    return customer.join(per_customer, customer.c_custkey == per_customer.o_custkey) \
        .select("c_custkey", "c_name", "p_brand", "amount_spent")


TOP_ARTIST_CUSTOMER_SPEND_SQL = """
WITH best AS (
  SELECT p.p_brand FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
  GROUP BY p.p_brand ORDER BY SUM(l.l_extendedprice) DESC NULLS LAST, p.p_brand LIMIT 1)
SELECT c.c_custkey, c.c_name, p.p_brand, SUM(l.l_extendedprice) AS amount_spent
FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
JOIN best b ON b.p_brand = p.p_brand
JOIN orders o ON o.o_orderkey = l.l_orderkey
JOIN customer c ON c.c_custkey = o.o_custkey
GROUP BY c.c_custkey, c.c_name, p.p_brand
"""


def country_top_genre(spark: SparkSession, base: str) -> DataFrame:
    """Most purchased genre (line count) per country, ties kept.

    Lines meet their order and its country first, so ``lineitem`` is shuffled
    by order once; only counts per country and part are shuffled after that.
    """
    part = _t(spark, base, "part", "p_partkey", "p_type")
    lines = _t(spark, base, "lineitem", "l_orderkey", "l_partkey")
    located = _invoices_with_country(spark, base, "o_orderkey")
    counts = (lines.join(located, lines.l_orderkey == located.o_orderkey)
              .groupBy("country", "l_partkey").agg(F.count(F.lit(1)).alias("n"))
              .join(part, F.col("l_partkey") == part.p_partkey)
              .groupBy("country", "p_type").agg(F.sum("n").alias("purchases")))
    return ties_for_max(counts, ["country"], "purchases").select("country", "p_type", "purchases")


COUNTRY_TOP_GENRE_SQL = """
WITH c AS (
  SELECT n.n_name AS country, p.p_type, CAST(COUNT(*) AS BIGINT) AS purchases
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
  JOIN customer cu ON cu.c_custkey = o.o_custkey
  JOIN nation n ON n.n_nationkey = cu.c_nationkey
  JOIN part p ON p.p_partkey = l.l_partkey
  GROUP BY n.n_name, p.p_type)
SELECT country, p_type, purchases FROM c
WHERE purchases = (SELECT MAX(purchases) FROM c c2 WHERE c2.country = c.country)
"""


def country_top_customer(spark: SparkSession, base: str) -> DataFrame:
    """Top-spending customer per country, ties kept."""
    spend = _spend_per_customer(spark, base)
    nation = _t(spark, base, "nation", "n_nationkey", F.col("n_name").alias("country"))
    located = spend.join(nation, spend.c_nationkey == nation.n_nationkey)
    return ties_for_max(located, ["country"], "total_spent").select("country", "c_custkey", "c_name", "total_spent")


COUNTRY_TOP_CUSTOMER_SQL = """
WITH s AS (
  SELECT n.n_name AS country, c.c_custkey, c.c_name, SUM(o.o_totalprice) AS total_spent
  FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
  JOIN nation n ON n.n_nationkey = c.c_nationkey
  GROUP BY n.n_name, c.c_custkey, c.c_name)
SELECT country, c_custkey, c_name, total_spent FROM s
WHERE total_spent = (SELECT MAX(total_spent) FROM s s2 WHERE s2.country = s.country)
"""


def customers_not_in_pending(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose key is NOT IN the customers of pending orders (SQL NULL rules)."""
    pending = _t(spark, base, "orders", "o_custkey", "o_orderstatus").filter(F.col("o_orderstatus") == "P")
    customer = _t(spark, base, "customer", "c_custkey", "c_name")
    return not_in(customer, "c_custkey", pending, "o_custkey").select("c_custkey", "c_name")


CUSTOMERS_NOT_IN_PENDING_SQL = """
SELECT c_custkey, c_name FROM customer
WHERE c_custkey NOT IN (SELECT o_custkey FROM orders WHERE o_orderstatus = 'P')
"""


def parts_cheaper_than_all(spark: SparkSession, base: str, brand: str = "Brand#13") -> DataFrame:
    """Parts priced below every part of ``brand`` (``< ALL``)."""
    part = _t(spark, base, "part", "p_partkey", "p_brand", "p_retailprice")
    brand_prices = part.filter(F.col("p_brand") == brand)
    return compare_all(part, "p_retailprice", "<", brand_prices, "p_retailprice") \
        .select("p_partkey", "p_retailprice")


PARTS_CHEAPER_THAN_ALL_SQL = """
SELECT p_partkey, p_retailprice FROM part
WHERE p_retailprice < ALL (SELECT p_retailprice FROM part WHERE p_brand = 'Brand#13')
"""


def sales_by_year_status(spark: SparkSession, base: str) -> DataFrame:
    """Order totals, distinct orders and mean order value by year and status."""
    orders = _t(spark, base, "orders", "o_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate")
    return (orders.groupBy(F.year("o_orderdate").alias("year"), "o_orderstatus")
            .agg(F.sum("o_totalprice").alias("total_sales"),
                 F.count_distinct("o_orderkey").alias("distinct_orders"),
                 F.avg("o_totalprice").alias("avg_order_value"))
            .select(F.col("year").cast("int"), "o_orderstatus", "total_sales", "distinct_orders", "avg_order_value"))


SALES_BY_YEAR_STATUS_SQL = """
SELECT CAST(YEAR(o_orderdate) AS INTEGER) AS year, o_orderstatus, SUM(o_totalprice) AS total_sales,
       CAST(COUNT(DISTINCT o_orderkey) AS BIGINT) AS distinct_orders, AVG(o_totalprice) AS avg_order_value
FROM orders GROUP BY 1, 2
"""


def supplier_revenue_function(spark: SparkSession, base: str) -> DataFrame:
    """Defines the SQL function ``supplier_revenue(supplier key)``, and calls it for every supplier of the lines.

    Spark plans the function's subquery as one grouped join, however many
    suppliers a query asks for.  The function stays defined for the session.
    """
    _t(spark, base, "lineitem", "l_suppkey", "l_extendedprice").createOrReplaceTempView("supplier_lines")
    sql_function(spark, "supplier_revenue", [("supplier", "BIGINT")], "DOUBLE",
                 "(SELECT SUM(l_extendedprice) FROM supplier_lines WHERE l_suppkey = supplier)")
    return spark.sql("SELECT l_suppkey, supplier_revenue(l_suppkey) AS total_revenue FROM "
                     "(SELECT DISTINCT l_suppkey FROM supplier_lines WHERE l_suppkey IS NOT NULL)")


SUPPLIER_REVENUE_FUNCTION_SQL = """
SELECT l_suppkey, SUM(l_extendedprice) AS total_revenue FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY l_suppkey
"""
