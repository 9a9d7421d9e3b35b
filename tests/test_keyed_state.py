"""Keyed tables kept by streams: what a micro-batch rewrites, replays, and totals that are taken back."""

import os
import shutil

from pyspark.sql import functions as F

from millrace.plans import payments
from tests.compare import assert_same_rows, duck_connect

SCHEMA = "id long, n long"


def total(df):
    return df.groupBy("id").agg(F.sum("n").alias("n"))


def arrive(spark, tmp_path, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", True).parquet(f"{tmp_path}/in")


def test_corrected_totals_equal_a_recount_after_every_run(spark, sf_small, tmp_path):
    """Versions arrive in four parts; after each, the totals equal those of all versions so far."""
    feed = spark.read.parquet(f"{sf_small}/payment_changes.parquet")
    cuts = feed.selectExpr("percentile_approx(_commit_version, array(0.2, 0.5, 0.8, 1.0))").first()[0]
    low = -1
    for i, high in enumerate(cuts):
        folder = f"{tmp_path}/data/payment_changes.parquet"
        feed.where(f"_commit_version > {low} AND _commit_version <= {high}").coalesce(1).write.mode("append").parquet(folder)
        feed.where(f"_commit_version <= {high}").coalesce(1).write.parquet(f"{tmp_path}/so_far{i}")
        part, = (f for f in os.listdir(f"{tmp_path}/so_far{i}") if f.endswith(".parquet"))
        os.makedirs(f"{tmp_path}/tables{i}")
        shutil.copy(f"{tmp_path}/so_far{i}/{part}", f"{tmp_path}/tables{i}/payment_changes.parquet")
        found = payments.merchant_corrected_totals(spark, f"{tmp_path}/data", f"{tmp_path}/job")
        assert_same_rows(found, duck_connect(f"{tmp_path}/tables{i}"), payments.MERCHANT_CORRECTED_TOTALS_SQL)
        low = high
