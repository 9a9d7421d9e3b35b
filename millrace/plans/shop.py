"""Restaurant orders, shop products, delivery trips and news articles."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json import parse_messages
from millrace.functions.text import trim_to_last_sentence
from millrace.session import job_folder
from millrace.sources.files import read_if_exists
from millrace.sources.tables import read_table

ORDER_LINES = "order_id string, order_items array<struct<item_name: string, quantity: bigint, price: double>>"
MISSING = "unknown value"


def menu_item_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines, quantity and revenue per menu item; of repeated order messages the first one counts.

    Lines are summed per order and item first, so a popular item is spread over many tasks.
    """
    records = read_table(spark, base, "topic_messages").filter("topic = 'orders'")
    parsed = parse_messages(records, "value", ORDER_LINES, keep=["timestamp", "partition", "offset"])
    first = parsed.filter("_ok AND order_id IS NOT NULL").groupBy("order_id").agg(
        F.min_by("order_items", F.struct("timestamp", "partition", "offset")).alias("order_items"))
    lines = first.select("order_id", F.inline("order_items")).filter("item_name IS NOT NULL")
    per_order = lines.groupBy("item_name", "order_id").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum(F.col("quantity") * F.col("price")).alias("r"))
    return per_order.groupBy("item_name").agg(
        F.count("*").alias("orders"), F.sum("n").alias("lines"), F.sum("q").alias("quantity"), F.sum("r").alias("revenue"))


MENU_ITEM_SALES_SQL = """
WITH o AS (SELECT value ->> '$.order_id' AS order_id, value -> '$.order_items' AS items, "timestamp" AS t, "partition" AS p, "offset" AS f
           FROM (SELECT * FROM topic_messages WHERE topic = 'orders' AND json_valid(value) AND json_type(value) = 'OBJECT')),
f AS (SELECT * FROM o WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t, p, f) = 1),
l AS (SELECT order_id, unnest(CAST(items AS JSON[])) AS i FROM f WHERE json_type(items) = 'ARRAY'),
v AS (SELECT order_id, i ->> '$.item_name' AS item_name, CAST(i ->> '$.quantity' AS BIGINT) AS q,
             CAST(i ->> '$.price' AS DOUBLE) AS price FROM l)
SELECT item_name, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, CAST(SUM(q) AS BIGINT) AS quantity,
       SUM(q * price) AS revenue
FROM v WHERE item_name IS NOT NULL GROUP BY item_name
"""


def product_update_messages(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Publishes products changed since the stored mark as keyed JSON messages, and stores the next mark.

    Returns what was published, with the next mark.  Marks are kept in
    ``marks`` below the warehouse folder, messages in ``messages``.
    """
    root = warehouse or job_folder(spark, "product_updates")
    products = read_table(spark, base, "products")
    marks = read_if_exists(spark, f"{root}/marks")
    mark = marks.agg(F.max("mark")).first()[0] if marks is not None else None
    last = F.coalesce(F.lit(mark).cast("timestamp"), F.lit("1900-01-01 00:00:00").cast("timestamp"))
    latest = products.agg(F.max("last_updated")).first()[0]
    category = F.lower("category")
    price = F.when(category == "category a", F.round(F.col("price") / 2, 2)).otherwise(F.col("price"))
    changed = products.filter(F.col("last_updated") > last).select(
        F.col("id").cast("string").alias("key"), "name", category.alias("category"), price.cast("decimal(10,2)").alias("price"),
        "last_updated", F.lit(latest).cast("timestamp").alias("next_mark"))
    changed.select("key", F.to_json(F.struct("name", "category", "price", "last_updated")).alias("value")).write.mode(
        "append").parquet(f"{root}/messages")
    if latest is not None:
        spark.range(1).select(F.lit(latest).alias("mark")).write.mode("append").parquet(f"{root}/marks")
    return changed


PRODUCT_UPDATE_MESSAGES_SQL = """
SELECT CAST(id AS VARCHAR) AS "key", name, lower(category) AS category,
       CAST(CASE WHEN lower(category) = 'category a' THEN CAST((CAST(price * 100 AS BIGINT) + 1) // 2 AS DECIMAL(18, 0)) / 100
            ELSE price END AS DECIMAL(10, 2)) AS price,
       last_updated, (SELECT MAX(last_updated) FROM products) AS next_mark
FROM products WHERE last_updated IS NOT NULL
"""


def logistics_trip_store(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Every trip with its outcome: stored (first of its booking), duplicate, or rejected without a booking.

    Stored and rejected trips are appended to tables of their own.  A booking
    that an earlier run stored stays as it is, so neither loading the trips in
    parts nor loading them again changes the tables.
    """
    root = warehouse or job_folder(spark, "trips")
    trips = read_table(spark, base, "logistics_trips").fillna(MISSING, ["vehicle_no", "gps_provider"])
    first = trips.filter("booking_id IS NOT NULL").groupBy("booking_id").agg(F.min("trip_no").alias("first_trip"))
    known = read_if_exists(spark, f"{root}/stored")
    if known is not None:
        earlier = known.select("booking_id", F.col("trip_no").alias("known_trip"))
        first = first.join(earlier, "booking_id", "left").select(
            "booking_id", F.coalesce("known_trip", "first_trip").alias("first_trip"))
    outcome = F.when(F.col("booking_id").isNull(), "rejected").when(
        F.col("trip_no") == F.col("first_trip"), "stored").otherwise("duplicate")
    path = f"{root}/judged-{uuid4().hex}"  # the tables that the outcome depends on change below
    trips.join(first, "booking_id", "left").select(
        "trip_no", "booking_id", "vehicle_no", "gps_provider", "trip_start", outcome.alias("outcome")).write.parquet(path)
    judged = spark.read.parquet(path)
    for name in ("stored", "rejected"):
        new, table = judged.filter(F.col("outcome") == name).drop("outcome"), read_if_exists(spark, f"{root}/{name}")
        if table is not None:
            new = new.join(table.select("trip_no"), "trip_no", "left_anti")
        new.write.mode("append").parquet(f"{root}/{name}")
    return judged


LOGISTICS_TRIP_STORE_SQL = """
SELECT trip_no, booking_id, coalesce(vehicle_no, 'unknown value') AS vehicle_no,
       coalesce(gps_provider, 'unknown value') AS gps_provider, trip_start,
       CASE WHEN booking_id IS NULL THEN 'rejected'
            WHEN trip_no = MIN(trip_no) OVER (PARTITION BY booking_id) THEN 'stored' ELSE 'duplicate' END AS outcome
FROM logistics_trips
"""


def news_article_texts(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Articles cut back to their last full stop, written to a table, which is returned."""
    path = table or f"{job_folder(spark, 'articles')}/texts"
    read_table(spark, base, "documents").select(
        "doc_id", trim_to_last_sentence("text").alias("content"), "source").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


NEWS_ARTICLE_TEXTS_SQL = r"""
SELECT doc_id, coalesce(regexp_replace(text, '\.[^.]*$', '', 's'), '') AS content, source FROM documents
"""


ORDER_FIELDS = ("order_id string, order_date string, customer_id string, amount int, "
                "order_items array<struct<item_name: string, quantity: int, price: double>>")


def first_records(spark: SparkSession, base: str, topic: str, schema: str, key: str) -> DataFrame:
    """The parsed fields of a topic's first record of each key, by broker timestamp, partition and offset."""
    records = read_table(spark, base, "topic_messages").filter(F.col("topic") == topic)
    parsed = parse_messages(records, "value", schema, keep=["timestamp", "partition", "offset"])
    valid = parsed.filter(F.col("_ok") & F.col("order_id").isNotNull() & F.col(key).isNotNull())
    fields = F.struct(*valid.drop("timestamp", "partition", "offset", "_ok", key).columns)
    return valid.groupBy(key).agg(F.min_by(fields, F.struct("timestamp", "partition", "offset")).alias("_first")).select(
        key, "_first.*")


def customer_purchase_items(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Writes the purchase history of each customer as a nested JSON document, and flattens the documents to their items."""
    path = f"{warehouse or job_folder(spark, 'purchases')}/documents"
    orders = first_records(spark, base, "orders", ORDER_FIELDS, "order_id")
    documents = orders.groupBy("customer_id").agg(F.collect_list(
        F.struct("order_id", "order_date", F.col("order_items").alias("items"))).alias("purchases"))
    documents.write.mode("overwrite").json(path)
    purchases = spark.read.schema(documents.schema).json(path).select("customer_id", F.explode("purchases").alias("order"))
    items = purchases.select("customer_id", "order.order_id", "order.order_date", F.posexplode("order.items").alias("at", "item"))
    return items.select("customer_id", "order_id", "order_date", (F.col("at") + 1).alias("item_no"), "item.*")


RECORDS_OF_TOPIC_SQL = """
{name} AS (SELECT value ->> '$.{key}' AS key_id, * FROM (
             SELECT * FROM topic_messages WHERE topic = '{name}' AND json_valid(value) AND json_type(value) = 'OBJECT')
           WHERE value ->> '$.{key}' IS NOT NULL AND value ->> '$.order_id' IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY value ->> '$.{key}' ORDER BY "timestamp", "partition", "offset") = 1)"""


CUSTOMER_PURCHASE_ITEMS_SQL = f"""
WITH {RECORDS_OF_TOPIC_SQL.format(name="orders", key="order_id")},
l AS (SELECT value ->> '$.customer_id' AS customer_id, key_id AS order_id, value ->> '$.order_date' AS order_date,
             CAST(value -> '$.order_items' AS JSON[]) AS items
      FROM orders WHERE json_type(value -> '$.order_items') = 'ARRAY'),
i AS (SELECT customer_id, order_id, order_date, unnest(range(1, len(items) + 1)) AS item_no, unnest(items) AS item FROM l)
SELECT customer_id, order_id, order_date, CAST(item_no AS INTEGER) AS item_no, item ->> '$.item_name' AS item_name,
       CAST(item ->> '$.quantity' AS INTEGER) AS quantity, CAST(item ->> '$.price' AS DOUBLE) AS price
FROM i
"""


def order_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What each order cost, what was paid for it in all, and whether the two agree."""
    orders = first_records(spark, base, "orders", ORDER_FIELDS, "order_id").select(
        "order_id", F.col("amount").alias("order_amount"), F.lit(True).alias("_ordered"))
    payments = first_records(spark, base, "payments", "payment_id string, order_id string, amount int", "payment_id")
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"))
    cost, total = F.col("order_amount"), F.col("paid_amount")
    outcome = (F.when(F.col("_ordered").isNull(), "no order").when(cost.isNull(), "unknown").when(F.col("payments") == 0, "unpaid")
               .when(total < cost, "underpaid").when(total == cost, "settled").otherwise("overpaid"))
    return orders.join(paid, "order_id", "full").fillna(0, ["payments", "paid_amount"]).select(
        "order_id", "order_amount", "payments", "paid_amount", outcome.alias("outcome"))


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {RECORDS_OF_TOPIC_SQL.format(name="orders", key="order_id")}, {RECORDS_OF_TOPIC_SQL.format(name="payments", key="payment_id")},
o AS (SELECT key_id AS order_id, TRY_CAST(value ->> '$.amount' AS INTEGER) AS order_amount, true AS ordered FROM orders),
p AS (SELECT value ->> '$.order_id' AS order_id, COUNT(*) AS payments,
             CAST(coalesce(SUM(TRY_CAST(value ->> '$.amount' AS INTEGER)), 0) AS BIGINT) AS paid_amount FROM payments GROUP BY 1),
j AS (SELECT order_id, order_amount, ordered, coalesce(payments, 0) AS payments, coalesce(paid_amount, 0) AS paid_amount
      FROM o FULL JOIN p USING (order_id))
SELECT order_id, order_amount, payments, paid_amount,
       CASE WHEN ordered IS NULL THEN 'no order' WHEN order_amount IS NULL THEN 'unknown' WHEN payments = 0 THEN 'unpaid'
            WHEN paid_amount < order_amount THEN 'underpaid' WHEN paid_amount = order_amount THEN 'settled'
            ELSE 'overpaid' END AS outcome
FROM j
"""


def logistics_ingest(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Stores new trips, and counts stored trips and their vehicles per GPS provider, whatever the provider's case."""
    stored = logistics_trip_store(spark, base, warehouse).filter("outcome = 'stored'")
    return stored.groupBy(F.lower("gps_provider").alias("gps_provider")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("vehicle_no").alias("vehicles"))


LOGISTICS_INGEST_SQL = f"""
SELECT lower(gps_provider) AS gps_provider, COUNT(*) AS trips, COUNT(DISTINCT vehicle_no) AS vehicles
FROM ({LOGISTICS_TRIP_STORE_SQL}) t WHERE outcome = 'stored' GROUP BY 1
"""
