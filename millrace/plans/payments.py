"""Payment jobs over the ``payment_changes`` change feed and ``merchants``.

The feed holds inserts, update pre- and post-images and deletes, committed in
hourly versions.  The current table is rebuilt by one aggregate per
transaction (see :func:`millrace.operators.maintenance.current_state`); the
version filter of time travel reaches the Parquet scan.  Merchant-level
results aggregate before anything is joined, so the merchant holding a tenth
of the rows is collapsed map-side; ``merchants`` is a fixed reference table
that Spark's size check broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.operators.maintenance import change_feed, current_state, latest_images, merge_upsert, version_history
from millrace.operators.relational import group_concat, pivot_counts, rollup_levels
from millrace.operators.windows import share_of_total, trailing_days
from millrace.session import job_folder
from millrace.sources.files import newer_rows, read_if_exists, replace_table
from millrace.sources.tables import read_table, read_table_stream
from millrace.streaming.jobs import run_to_sink, stream_static_join
from millrace.streaming.keyed_state import reduce_by_key_across_batches

PAYMENT_COLUMNS = ["transaction_id", "upi_id", "merchant_id", "transaction_amount", "transaction_timestamp",
                   "transaction_status"]
MERCHANT_ATTRIBUTES = ["merchant_name", "merchant_category", "merchant_country"]
STATUSES = ["pending", "completed", "failed", "refunded"]

CURRENT_STATE_SQL_TEMPLATE = """
SELECT transaction_id, upi_id, merchant_id, transaction_amount, transaction_timestamp, transaction_status,
       _commit_version
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
                                   ORDER BY _commit_version DESC,
                                            CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END DESC) AS rn
      FROM payment_changes
      WHERE _change_type IN ('insert', 'update_postimage', 'delete') {version_filter}) c
WHERE rn = 1 AND _change_type <> 'delete'
"""


def _changes(spark, base) -> DataFrame:
    return read_table(spark, base, "payment_changes")


def _current(spark, base, as_of: int | None = None) -> DataFrame:
    cur = current_state(_changes(spark, base), "transaction_id", as_of=as_of)
    return cur.select(*PAYMENT_COLUMNS, "_commit_version")


def payments_current_state(spark: SparkSession, base: str) -> DataFrame:
    """The payments table rebuilt by applying the whole change feed."""
    return _current(spark, base)


PAYMENTS_CURRENT_STATE_SQL = CURRENT_STATE_SQL_TEMPLATE.format(version_filter="")

AS_OF_VERSION = 4392


def payments_as_of_version(spark: SparkSession, base: str, version: int = AS_OF_VERSION) -> DataFrame:
    """The payments table as it stood at commit ``version`` (time travel)."""
    return _current(spark, base, as_of=version)


PAYMENTS_AS_OF_VERSION_SQL = CURRENT_STATE_SQL_TEMPLATE.format(
    version_filter=f"AND _commit_version <= {AS_OF_VERSION}")


def payment_version_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per commit version: time and counts of inserted, updated and deleted rows."""
    return version_history(_changes(spark, base))


PAYMENT_VERSION_HISTORY_SQL = """
SELECT _commit_version AS version, MAX(_commit_timestamp) AS commit_timestamp,
       CAST(COUNT(*) FILTER (WHERE _change_type = 'insert') AS BIGINT) AS inserted,
       CAST(COUNT(*) FILTER (WHERE _change_type = 'update_postimage') AS BIGINT) AS updated,
       CAST(COUNT(*) FILTER (WHERE _change_type = 'delete') AS BIGINT) AS deleted,
       CAST(COUNT(*) AS BIGINT) AS change_rows
FROM payment_changes GROUP BY _commit_version
"""


def payment_daily_rollup(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Two chained loads: the latest image of every payment, and daily amounts and status counts of the settled ones.

    A run reads the commit versions that the first table lacks.  Payments that
    are no longer settled stay in it, so that they leave the daily figures.
    """
    root = warehouse or job_folder(spark, "payment_rollup")
    known = read_if_exists(spark, f"{root}/latest")
    changes = newer_rows(_changes(spark, base), known, "_commit_version")
    staged = latest_images(changes, "transaction_id").select(*PAYMENT_COLUMNS, "_commit_version")
    latest = replace_table(merge_upsert(known, staged, ["transaction_id"]), f"{root}/latest")
    settled = latest.filter(F.col("transaction_status").isin("completed", "refunded"))
    daily = settled.groupBy(utc_date("transaction_timestamp").alias("transaction_date")).agg(
        F.sum("transaction_amount").alias("total_amount"),
        F.count_if(F.col("transaction_status") == "completed").alias("completed_transactions"),
        F.count_if(F.col("transaction_status") == "refunded").alias("refunded_transactions"))
    return replace_table(daily, f"{root}/daily")


PAYMENT_DAILY_ROLLUP_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY _commit_version DESC) AS rn
                 FROM payment_changes WHERE _change_type IN ('insert', 'update_postimage')) x
  WHERE rn = 1 AND transaction_status IN ('completed', 'refunded'))
SELECT CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
       SUM(transaction_amount) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE transaction_status = 'completed') AS BIGINT) AS completed_transactions,
       CAST(COUNT(*) FILTER (WHERE transaction_status = 'refunded') AS BIGINT) AS refunded_transactions
FROM f GROUP BY 1
"""


def enrich_with_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join of payment rows to merchant attributes (NULL when unknown)."""
    return payments.join(merchants.select("merchant_id", *MERCHANT_ATTRIBUTES), "merchant_id", "left")


def merchant_payment_enrich_merge(spark: SparkSession, base: str, target: str | None = None,
                                  load_time=None) -> DataFrame:
    """Stage insert and post-image rows, enrich them with merchant attributes,
    stamp the load time and upsert them into the target by transaction.

    A run stages the commit versions that the target lacks, with the latest
    image per transaction; deletes never remove target rows.
    """
    path = target or f"{job_folder(spark, 'enriched_payments')}/target"
    known = read_if_exists(spark, path)
    changes = newer_rows(_changes(spark, base), known, "_commit_version")
    latest_images(changes, "transaction_id").select(*PAYMENT_COLUMNS, "_commit_version").write.mode("overwrite").parquet(
        f"{path}.staging")
    merchants = read_table(spark, base, "merchants")
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    enriched = enrich_with_merchants(spark.read.parquet(f"{path}.staging"), merchants).withColumn("loaded_at", stamp)
    return replace_table(merge_upsert(known, enriched, ["transaction_id"]), path).select(
        *PAYMENT_COLUMNS, *MERCHANT_ATTRIBUTES, "loaded_at")


MERCHANT_PAYMENT_ENRICH_MERGE_ROWS_SQL = """
SELECT p.transaction_id, p.upi_id, p.merchant_id, p.transaction_amount, p.transaction_timestamp,
       p.transaction_status, m.merchant_name, m.merchant_category, m.merchant_country
FROM (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY _commit_version DESC) rn
                     FROM payment_changes WHERE _change_type IN ('insert', 'update_postimage')) x WHERE rn = 1) p
LEFT JOIN merchants m ON m.merchant_id = p.merchant_id
"""


def merchant_amount_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Current amounts by merchant country and category, with country
    subtotals (level 1) and a grand total (level 0)."""
    cur = enrich_with_merchants(_current(spark, base), read_table(spark, base, "merchants"))
    out = rollup_levels(cur, ["merchant_country", "merchant_category"],
                        [F.count(F.lit(1)).alias("transactions"),
                         F.sum("transaction_amount").alias("total_amount")])
    return out.select("level", "merchant_country", "merchant_category", "transactions", "total_amount")


MERCHANT_AMOUNT_ROLLUP_SQL = """
WITH cur AS ({current})
SELECT CAST(2 - GROUPING(m.merchant_country) - GROUPING(m.merchant_category) AS INTEGER) AS level,
       m.merchant_country, m.merchant_category, CAST(COUNT(*) AS BIGINT) AS transactions,
       SUM(c.transaction_amount) AS total_amount
FROM cur c LEFT JOIN merchants m ON m.merchant_id = c.merchant_id
GROUP BY ROLLUP (m.merchant_country, m.merchant_category)
""".format(current=PAYMENTS_CURRENT_STATE_SQL)


def merchant_trailing_week(spark: SparkSession, base: str) -> DataFrame:
    """Per merchant and UTC day, completed amount and its trailing
    seven-calendar-day sum (days without payments count as zero)."""
    cur = _current(spark, base).filter(F.col("transaction_status") == "completed")
    daily = cur.groupBy("merchant_id", utc_date("transaction_timestamp").alias("day")).agg(
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("day_amount"))
    return trailing_days(daily, ["merchant_id"], "day", "day_amount", 7, "trailing_7d_amount")


MERCHANT_TRAILING_WEEK_SQL = """
WITH cur AS ({current}),
d AS (SELECT merchant_id, CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
             COALESCE(SUM(transaction_amount), 0.0) AS day_amount
      FROM cur WHERE transaction_status = 'completed' GROUP BY 1, 2)
SELECT merchant_id, day, day_amount,
       SUM(day_amount) OVER (PARTITION BY merchant_id ORDER BY day
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_7d_amount
FROM d
""".format(current=PAYMENTS_CURRENT_STATE_SQL)


def merchant_share_of_total(spark: SparkSession, base: str) -> DataFrame:
    """Each merchant's share of all completed amount in the current state."""
    cur = _current(spark, base).filter(F.col("transaction_status") == "completed")
    per_merchant = cur.groupBy("merchant_id").agg(F.sum("transaction_amount").alias("completed_amount"))
    return share_of_total(per_merchant, "completed_amount", "share")


MERCHANT_SHARE_OF_TOTAL_SQL = """
WITH cur AS ({current}),
m AS (SELECT merchant_id, SUM(transaction_amount) AS completed_amount FROM cur
      WHERE transaction_status = 'completed' GROUP BY merchant_id)
SELECT merchant_id, completed_amount,
       completed_amount / NULLIF((SELECT SUM(completed_amount) FROM m), 0) AS share
FROM m
""".format(current=PAYMENTS_CURRENT_STATE_SQL)


def merchant_status_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Current payment counts per merchant, one column per status, gaps 0."""
    cur = _current(spark, base).select("merchant_id", "transaction_status")
    return pivot_counts(cur, ["merchant_id"], "transaction_status", STATUSES)


MERCHANT_STATUS_PIVOT_SQL = """
WITH cur AS ({current})
SELECT merchant_id,
       CAST(COUNT(*) FILTER (WHERE transaction_status = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE transaction_status = 'completed') AS BIGINT) AS completed,
       CAST(COUNT(*) FILTER (WHERE transaction_status = 'failed') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE transaction_status = 'refunded') AS BIGINT) AS refunded
FROM cur GROUP BY merchant_id
""".format(current=PAYMENTS_CURRENT_STATE_SQL)


def merchant_categories_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Sorted, comma-joined distinct merchant categories per country, and the
    number of merchants there."""
    m = read_table(spark, base, "merchants").select("merchant_country", "merchant_category")
    cats = group_concat(m, ["merchant_country"], "merchant_category").withColumnRenamed(
        "merchant_category", "categories")
    counts = m.groupBy("merchant_country").agg(F.count(F.lit(1)).alias("merchant_count"))
    return cats.join(counts, "merchant_country").select("merchant_country", "categories", "merchant_count")


MERCHANT_CATEGORIES_BY_COUNTRY_SQL = """
SELECT merchant_country,
       COALESCE(string_agg(DISTINCT merchant_category, ',' ORDER BY merchant_category), '') AS categories,
       CAST(COUNT(*) AS BIGINT) AS merchant_count
FROM merchants GROUP BY merchant_country
"""


def payment_changes_to_messages(spark: SparkSession, base: str, topic_path: str | None = None) -> DataFrame:
    """Each change row as a keyed JSON message (key: transaction, version and
    change type joined by '|'), published to an output topic folder.  A rerun replaces them."""
    changes = _changes(spark, base)
    key = F.concat_ws("|", "transaction_id", F.col("_commit_version").cast("string"), "_change_type")
    value = F.to_json(F.struct(*changes.columns),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"})
    messages = changes.select(key.alias("key"), value.alias("value"))
    path = topic_path or f"{job_folder(spark, 'topic')}/payment_change_messages"
    messages.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- streams -----------------------------------------------------------------------------

def merchant_sales_partial(batch: DataFrame) -> DataFrame:
    """Per merchant, completed sales and negated refunds of counted rows
    (inserts and post-images); NULL amounts add nothing."""
    counted = batch.filter(F.col("_change_type").isin("insert", "update_postimage"))
    status = F.col("transaction_status")
    return counted.groupBy("merchant_id").agg(
        F.coalesce(F.sum(F.when(status == "completed", F.col("transaction_amount"))), F.lit(0.0)).alias("total_sales"),
        (F.lit(0.0) - F.coalesce(F.sum(F.when(status == "refunded", F.col("transaction_amount"))), F.lit(0.0)))
        .alias("total_refunds"))


def merchant_sales_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("merchant_id").agg(F.sum("total_sales").alias("total_sales"),
                                               F.sum("total_refunds").alias("total_refunds"))


def merchant_net_sales(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Streaming merchant totals from the change feed: each micro-batch's
    sums are merged into the buckets of its merchants.  The checkpoint makes a
    restart resume after the last committed batch."""
    root = warehouse or job_folder(spark, "merchant_net_sales")
    stream = read_table_stream(spark, base, "payment_changes")
    totals = reduce_by_key_across_batches(stream, ["merchant_id"], merchant_sales_partial, root, combine=merchant_sales_combine)
    net = (F.col("total_sales") + F.col("total_refunds")).alias("net_sales")
    return totals.select("merchant_id", "total_sales", "total_refunds", net)


MERCHANT_NET_SALES_SQL = """
SELECT merchant_id,
       COALESCE(SUM(transaction_amount) FILTER (WHERE transaction_status = 'completed'), 0.0) AS total_sales,
       0.0 - COALESCE(SUM(transaction_amount) FILTER (WHERE transaction_status = 'refunded'), 0.0) AS total_refunds,
       COALESCE(SUM(transaction_amount) FILTER (WHERE transaction_status = 'completed'), 0.0)
         - COALESCE(SUM(transaction_amount) FILTER (WHERE transaction_status = 'refunded'), 0.0) AS net_sales
FROM payment_changes WHERE _change_type IN ('insert', 'update_postimage')
GROUP BY merchant_id
"""


def corrected_totals_partial(batch: DataFrame) -> DataFrame:
    """Per merchant, payments added (new images) less payments taken back (old images and deletes), in cents."""
    sign = F.when(F.col("_change_type").isin("insert", "update_postimage"), 1).otherwise(-1)
    amount = F.coalesce(F.col("transaction_amount").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")) * sign

    def balance(status: str, value):
        return F.sum(F.when(F.col("transaction_status") == status, value).otherwise(0))

    return batch.groupBy("merchant_id").agg(
        balance("completed", sign).alias("completed_payments"),
        balance("completed", amount).cast("decimal(20,2)").alias("total_sales"),
        (-balance("refunded", amount)).cast("decimal(20,2)").alias("total_refunds"))


def corrected_totals_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("merchant_id").agg(F.sum("completed_payments").alias("completed_payments"), *(
        F.sum(c).cast("decimal(20,2)").alias(c) for c in ("total_sales", "total_refunds")))


def merchant_corrected_totals(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Streaming merchant totals that take back what later changes and deletions undo.

    After every micro-batch they equal totals of the payments as they then stand.
    """
    root = warehouse or job_folder(spark, "merchant_corrected_totals")
    return reduce_by_key_across_batches(read_table_stream(spark, base, "payment_changes"), ["merchant_id"],
                                        corrected_totals_partial, root, combine=corrected_totals_combine)


MERCHANT_CORRECTED_TOTALS_SQL = """
WITH c AS (SELECT merchant_id, transaction_status AS status,
                  CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END AS sign,
                  coalesce(CAST(transaction_amount AS DECIMAL(18, 2)), 0) AS amount FROM payment_changes)
SELECT merchant_id, CAST(coalesce(SUM(sign) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS completed_payments,
       CAST(coalesce(SUM(sign * amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20, 2)) AS total_sales,
       CAST(-coalesce(SUM(sign * amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(20, 2)) AS total_refunds
FROM c GROUP BY merchant_id
"""

STREAM_JOIN_COLUMNS = ["transaction_id", "_commit_version", "_change_type", "merchant_id", "transaction_amount",
                       "transaction_status", *MERCHANT_ATTRIBUTES]


def payment_stream_merchant_join(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Every change record as it arrives, left-joined to merchant attributes,
    appended to a sink table with a checkpoint."""
    root = warehouse or job_folder(spark, "payment_stream_join")
    stream = read_table_stream(spark, base, "payment_changes")
    merchants = read_table(spark, base, "merchants").select("merchant_id", *MERCHANT_ATTRIBUTES)
    joined = stream_static_join(stream, merchants, ["merchant_id"]).select(*STREAM_JOIN_COLUMNS)
    run_to_sink(joined, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(joined.schema).parquet(f"{root}/out")


PAYMENT_STREAM_MERCHANT_JOIN_SQL = """
SELECT p.transaction_id, p._commit_version, p._change_type, p.merchant_id, p.transaction_amount,
       p.transaction_status, m.merchant_name, m.merchant_category, m.merchant_country
FROM payment_changes p LEFT JOIN merchants m ON m.merchant_id = p.merchant_id
"""


# --- time travel by time and changes between versions --------------------------------------

AS_OF_TIME = "2024-06-30 23:59:59"


def payments_as_of_time(spark: SparkSession, base: str, at: str = AS_OF_TIME) -> DataFrame:
    """The payments table as of a point in time: the state at the last
    commit version whose commit time is at or before ``at``."""
    changes = _changes(spark, base)
    version = changes.filter(F.col("_commit_timestamp") <= F.lit(at).cast("timestamp")) \
        .select(F.max("_commit_version")).scalar()
    return current_state(changes, "transaction_id", as_of=version).select(*PAYMENT_COLUMNS, "_commit_version")


PAYMENTS_AS_OF_TIME_SQL = CURRENT_STATE_SQL_TEMPLATE.format(
    version_filter=f"""AND _commit_version <= (SELECT MAX(_commit_version) FROM payment_changes
                                             WHERE _commit_timestamp <= TIMESTAMPTZ '{AS_OF_TIME}+00')""")


def payment_changes_between_versions(spark: SparkSession, base: str, start: int = AS_OF_VERSION,
                                     end: int | None = None) -> DataFrame:
    """The net change feed that turns the payments table at version
    ``start`` into the table at ``end`` (default: the latest): inserts,
    deletes, and pre- and post-images of transactions whose values changed."""
    changes = _changes(spark, base)
    before = current_state(changes, "transaction_id", as_of=start).select(*PAYMENT_COLUMNS)
    after = current_state(changes, "transaction_id", as_of=end).select(*PAYMENT_COLUMNS)
    compared = [c for c in PAYMENT_COLUMNS if c != "transaction_id"]
    return change_feed(before, after, ["transaction_id"], compared)


def _state_at(version_filter: str) -> str:
    return CURRENT_STATE_SQL_TEMPLATE.format(version_filter=version_filter)


PAYMENT_CHANGES_BETWEEN_VERSIONS_SQL = f"""
WITH b AS ({_state_at(f"AND _commit_version <= {AS_OF_VERSION}")}), a AS ({_state_at("")})
SELECT a.transaction_id, 'insert' AS change_type, a.upi_id, a.merchant_id, a.transaction_amount,
       a.transaction_timestamp, a.transaction_status
FROM a WHERE a.transaction_id NOT IN (SELECT transaction_id FROM b)
UNION ALL
SELECT b.transaction_id, 'delete', b.upi_id, b.merchant_id, b.transaction_amount, b.transaction_timestamp,
       b.transaction_status
FROM b WHERE b.transaction_id NOT IN (SELECT transaction_id FROM a)
UNION ALL
SELECT b.transaction_id, 'update_preimage', b.upi_id, b.merchant_id, b.transaction_amount, b.transaction_timestamp,
       b.transaction_status
FROM b JOIN a ON a.transaction_id = b.transaction_id
WHERE (b.upi_id, b.merchant_id, b.transaction_amount, b.transaction_timestamp, b.transaction_status)
      IS DISTINCT FROM (a.upi_id, a.merchant_id, a.transaction_amount, a.transaction_timestamp, a.transaction_status)
UNION ALL
SELECT a.transaction_id, 'update_postimage', a.upi_id, a.merchant_id, a.transaction_amount, a.transaction_timestamp,
       a.transaction_status
FROM b JOIN a ON a.transaction_id = b.transaction_id
WHERE (b.upi_id, b.merchant_id, b.transaction_amount, b.transaction_timestamp, b.transaction_status)
      IS DISTINCT FROM (a.upi_id, a.merchant_id, a.transaction_amount, a.transaction_timestamp, a.transaction_status)
"""
