"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace.session import shared_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that nothing else uses."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet below the shared folder and reads it back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps
    before, and every later read sees the same rows in the same files.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
