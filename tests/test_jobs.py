"""Jobs whose result has no SQL statement beside it: checked by round trips, hand-built
rows and restarts."""

import datetime as dt
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from millrace.plans import payments, travel
from tests.compare import assert_same_rows, duck_connect


def _topic_folder(records):
    """A data folder holding one topic_messages table made of ``records``."""
    folder = tempfile.mkdtemp(prefix="topic-")
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    table = pa.table({
        "topic": [r[0] for r in records],
        "partition": pa.array([0] * len(records), pa.int32()),
        "offset": pa.array(list(range(len(records))), pa.int64()),
        "key": [None] * len(records),
        "value": [r[1] for r in records],
        "timestamp": pa.array([ts + dt.timedelta(seconds=i) for i in range(len(records))],
                              pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, f"{folder}/topic_messages.parquet")
    return folder


def test_payment_changes_to_messages_round_trip(spark, sf_small):
    msgs = payments.payment_changes_to_messages(spark, sf_small).collect()
    source = spark.read.parquet(f"{sf_small}/payment_changes.parquet").collect()
    assert len(msgs) == len(source)
    by_key = {m.key: json.loads(m.value) for m in msgs}
    for row in source[:200]:
        key = f"{row.transaction_id}|{row._commit_version}|{row._change_type}"
        value = by_key[key]
        for name, v in row.asDict().items():
            if v is None:
                assert name not in value
            elif isinstance(v, dt.datetime):
                assert value[name].endswith("Z") and value[name].startswith(v.strftime("%Y-%m-%dT%H:%M:%S"))
            else:
                assert value[name] == v


def test_merchant_payment_enrich_merge_rows(spark, sf_medium):
    out = payments.merchant_payment_enrich_merge(spark, sf_medium)
    assert out.filter(F.col("loaded_at").isNull()).count() == 0
    assert_same_rows(out.drop("loaded_at"), duck_connect(sf_medium), payments.MERCHANT_PAYMENT_ENRICH_MERGE_ROWS_SQL)


def test_merchant_net_sales_restart_does_not_double_count(spark, sf_small):
    root = tempfile.mkdtemp(prefix="net-sales-")
    first = sorted(tuple(r) for r in payments.merchant_net_sales(spark, sf_small, warehouse=root).collect())
    again = sorted(tuple(r) for r in payments.merchant_net_sales(spark, sf_small, warehouse=root).collect())
    assert first == again and first


def test_booking_daily_load_rerun_is_idempotent(spark, sf_small):
    root = tempfile.mkdtemp(prefix="daily-load-")
    first = sorted(tuple(r) for r in travel.booking_daily_load(spark, sf_small, warehouse=root).collect())
    again = sorted(tuple(r) for r in travel.booking_daily_load(spark, sf_small, warehouse=root).collect())
    assert first == again


def test_upsert_jobs_rerun_against_their_targets(spark, sf_small):
    root = tempfile.mkdtemp(prefix="upserts-")
    first = sorted(tuple(r) for r in payments.payment_daily_rollup(spark, sf_small, warehouse=root).collect())
    again = sorted(tuple(r) for r in payments.payment_daily_rollup(spark, sf_small, warehouse=root).collect())
    assert first == again
    target = f"{root}/enriched"
    first_count = payments.merchant_payment_enrich_merge(spark, sf_small, target=target).count()
    b = payments.merchant_payment_enrich_merge(spark, sf_small, target=target)
    assert first_count == b.count() == b.select("transaction_id").distinct().count()


def test_medallion_rerun_ingests_each_file_once(spark, sf_small):
    from millrace.plans import clinic
    root = tempfile.mkdtemp(prefix="medallion-")
    first = clinic.medallion_tables(spark, sf_small, warehouse=root)["bronze"].count()
    again = clinic.medallion_tables(spark, sf_small, warehouse=root)
    source = spark.read.parquet(f"{sf_small}/admissions.parquet").count()
    assert first == again["bronze"].count() == again["silver"].count() == source
    gold = again["gold_by_diagnosis"].agg(F.sum("patient_count")).first()[0]
    assert gold == source


def test_daily_dimension_runs_equal_the_replay(spark, sf_small):
    root = tempfile.mkdtemp(prefix="daily-dim-")
    snaps = spark.read.parquet(f"{sf_small}/traveler_snapshots.parquet")
    days = [r.file_date for r in snaps.select("file_date").distinct().orderBy("file_date").limit(6).collect()]
    for day in days:
        travel.apply_customer_file_by_date(spark, sf_small, day, f"{root}/by_date")
        travel.apply_customer_file_on_change(spark, sf_small, day, f"{root}/on_change")
    travel.apply_customer_file_by_date(spark, sf_small, days[-1], f"{root}/by_date")
    subset = f"{root}/subset"
    snaps.filter(F.col("file_date").isin(days)).write.parquet(f"{subset}/traveler_snapshots.parquet")
    by_date = spark.read.parquet(f"{root}/by_date").select(*travel.traveler_scd2_by_date(spark, subset).columns)
    assert sorted(map(tuple, by_date.collect()), key=str) == \
        sorted(map(tuple, travel.traveler_scd2_by_date(spark, subset).collect()), key=str)
    cols = ["customer_id", "effective_date", "customer_name", "email", "phone_number", "end_date", "is_current"]
    daily = spark.read.parquet(f"{root}/on_change")
    replay = travel.traveler_scd2_on_change(spark, subset)
    assert sorted(map(tuple, daily.select(*cols).collect()), key=str) == \
        sorted(map(tuple, replay.select(*cols).collect()), key=str)
    keys = daily.agg(F.min("customer_key"), F.max("customer_key"), F.count_distinct("customer_key"),
                     F.count(F.lit(1))).first()
    assert keys[0] == 1 and keys[1] == keys[2] == keys[3]


def test_booking_load_day_by_day_equals_all_days(spark, sf_small):
    days = [r.file_date for r in spark.read.parquet(f"{sf_small}/travel_bookings.parquet")
            .select("file_date").distinct().orderBy("file_date").limit(8).collect()]
    root = tempfile.mkdtemp(prefix="day-by-day-")
    for day in days:
        travel.booking_daily_load(spark, sf_small, warehouse=root, days=[day])
    travel.booking_daily_load(spark, sf_small, warehouse=root, days=[days[3]])
    stepwise = sorted(map(tuple, spark.read.parquet(f"{root}/fact").collect()), key=str)
    at_once = sorted(map(tuple, travel.booking_daily_load(spark, sf_small, days=days).collect()), key=str)
    assert stepwise == at_once and stepwise


def test_booking_load_daily_dimension_matches_replay(spark, sf_small):
    days = [r.file_date for r in spark.read.parquet(f"{sf_small}/travel_bookings.parquet")
            .select("file_date").distinct().orderBy("file_date").limit(5).collect()]
    daily, once = tempfile.mkdtemp(prefix="dim-daily-"), tempfile.mkdtemp(prefix="dim-once-")
    for day in days + days[:1]:
        travel.booking_daily_load(spark, sf_small, warehouse=daily, days=[day])
    travel.booking_daily_load(spark, sf_small, warehouse=once, days=days)
    a = sorted(map(tuple, spark.read.parquet(f"{daily}/customer_dim").collect()), key=str)
    b = sorted(map(tuple, spark.read.parquet(f"{once}/customer_dim").collect()), key=str)
    assert a == b
