"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because every job
    builds on this lazy reader with plain projections and predicates.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, by the file system that it belongs to."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream with its own fixed schema.

    A table stored as a folder of part files is streamed as that folder, so
    each newly arriving part file becomes new input.  A table stored as a
    single file is streamed through its parent folder with a glob filter.
    """
    use_utc(spark)
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
