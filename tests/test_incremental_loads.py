"""Loads that add what is new to stored results, against one pass over everything."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import clinic, payments, tickets
from tests.compare import assert_same_rows, duck_connect


def test_patient_growth_file_by_file_equals_a_recount(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/admissions.parquet")
    dates = [r.file_date for r in rows.select("file_date").distinct().orderBy("file_date").collect()]
    for i, until in enumerate((dates[0], dates[len(dates) // 3], dates[-1], dates[-1])):
        rows.where(F.col("file_date") <= F.lit(until)).write.parquet(f"{tmp_path}/{i}/admissions.parquet")
        found = clinic.diagnosis_patient_growth(spark, f"{tmp_path}/{i}", f"{tmp_path}/counts")
    assert_same_rows(found, duck_connect(sf_small), clinic.DIAGNOSIS_PATIENT_GROWTH_SQL)


@pytest.mark.parametrize("job, table, column, sql", [
    (tickets.ticket_booking_insights, "ticket_changes", "change_timestamp", tickets.TICKET_BOOKING_INSIGHTS_SQL),
    (payments.payment_daily_rollup, "payment_changes", "_commit_version", payments.PAYMENT_DAILY_ROLLUP_SQL),
    (payments.merchant_payment_enrich_merge, "payment_changes", "_commit_version", payments.MERCHANT_PAYMENT_ENRICH_MERGE_ROWS_SQL),
])
def test_a_feed_in_parts_loads_as_at_once(spark, sf_small, tmp_path, job, table, column, sql):
    """The second run is given only what is new and the last value again, as a table that has dropped its old files."""
    feed, merchants = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in (table, "merchants"))
    cut = feed.select(column).orderBy(column).offset(feed.count() // 2).first()[0]
    for name, part in (("a", F.col(column) <= F.lit(cut)), ("b", F.col(column) >= F.lit(cut)), ("c", F.lit(True))):
        feed.where(part).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        merchants.write.parquet(f"{tmp_path}/{name}/merchants.parquet")
        found = job(spark, f"{tmp_path}/{name}", f"{tmp_path}/tables")
    assert_same_rows(found.drop("loaded_at"), duck_connect(sf_small), sql)
