"""File sources and sinks: text formats, partitioned and bucketed layouts,
incremental loads, and JDBC stores.

Writers use Spark's own committers, so a failed or retried task never leaves
partial output visible; partition overwrites are dynamic, so a rerun replaces
only the partitions present in its input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --- reading text formats -----------------------------------------------------


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """CSV with a declared schema, or an inferred one when none is given."""
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                    quote: str = '"', escape: str = '"', header: bool = True) -> DataFrame:
    """CSV whose quoted fields may hold separators, escaped quotes and line breaks."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("quote", quote).option("escape", escape).option("multiLine", True).csv(path))


def read_delimited_collections(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                               field_sep: str = ",", item_sep: str = "|", kv_sep: str = ":") -> DataFrame:
    """Headerless delimited text whose fields hold arrays or maps.

    ``columns`` pairs a name with ``string``, ``int``, ``array`` (items split
    on ``item_sep``) or ``map`` (``key<kv_sep>value`` items).  Separators are
    taken literally, even when they are regular-expression characters.
    """
    raw = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n, _ in columns])) \
        .option("sep", field_sep).option("header", False).csv(path)
    item = re.escape(item_sep)
    out = []
    for name, kind in columns:
        c = F.col(name)
        if kind == "array":
            out.append(F.split(c, item).alias(name))
        elif kind == "map":
            out.append(F.str_to_map(c, F.lit(item), F.lit(re.escape(kv_sep))).alias(name))
        elif kind == "string":
            out.append(c)
        else:
            out.append(c.try_cast(kind).alias(name))
    return raw.select(*out)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    drop_malformed: bool = False) -> DataFrame:
    """Newline-delimited JSON with a declared (possibly nested) schema."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE").json(path)


def read_json_document(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A file holding one JSON array (or object) spread over many lines."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def load_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Align ``df`` to ``target`` matching column names without regard to
    case; target columns missing from ``df`` become NULL."""
    lookup = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = lookup.get(f.name.lower())
        value = F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


# --- writing -----------------------------------------------------------------------


def convert_format(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Rewrite rows as Parquet or ORC and read them back with the same schema."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False, quote_all: bool = False) -> None:
    """CSV export.  ``single_file`` coalesces to one writer task, which is
    only sensible for small results such as reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("quoteAll", quote_all).csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines with ISO-8601 UTC timestamps."""
    df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def cluster_for_write(df: DataFrame, cols: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Range-partition rows by the output partition columns, then by a hash of the others.

    Each write task then covers a contiguous run of output partitions and
    writes one file per partition it holds, while the hash lets the ranges cut
    a partition value with an outsized share of rows over several tasks.
    The explicit task count keeps adaptive execution from folding a write of
    many small partitions into a single task.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c, kind in df.dtypes if c not in cols and "map<" not in kind]
    return df.repartitionByRange(n, *cols, *([F.xxhash64(*others)] if others else []))


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """Partitioned Parquet, clustered by the partition columns first; an overwrite replaces the whole table."""
    (cluster_for_write(df, cols).write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*cols).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (cluster_for_write(df, cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, keys: Sequence[str],
                   sort: Sequence[str] | None = None) -> DataFrame:
    """A table hash-bucketed by ``keys`` and sorted within buckets, stored at
    ``path``.  Two tables bucketed alike on the join key join without a shuffle."""
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)  # one file per bucket
    writer = writer.sortBy(*(sort or keys))
    writer.option("path", path).mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def append_with_new_columns(df: DataFrame, path: str) -> DataFrame:
    """Append a batch that may carry new columns; existing files are not
    rewritten, and reading merges the schemas by name (older rows get NULL)."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.option("mergeSchema", True).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write the next version of a table that ``df`` may itself read.

    The new rows go to a fresh sibling folder first and are read back from
    there, so the old version is never overwritten while it is being read;
    the table is then rewritten from the staged copy.
    """
    import shutil
    import uuid
    staged = f"{path}.next-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").parquet(staged)
    spark = df.sparkSession
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    if "://" not in staged or staged.startswith("file:"):
        # the staged copy was made by this call; on shared object stores a
        # lifecycle rule on the ``.next-`` prefix removes it instead
        shutil.rmtree(staged.replace("file:", ""), ignore_errors=True)
    return spark.read.parquet(path)


def refresh_summary(summary: DataFrame, path: str) -> DataFrame:
    """Recompute a materialised aggregate and replace its stored copy."""
    return replace_table(summary, path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with the schema it was written with."""
    return spark.read.schema(schema).parquet(path)


def manifest_roundtrip(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Export as CSV parts with a manifest of the files written, then load
    exactly the files named in the manifest.  Returns (manifest, reloaded)."""
    spark = df.sparkSession
    df.write.mode("overwrite").option("header", True).csv(f"{path}/data")
    files = (spark.read.schema(df.schema).option("header", True).csv(f"{path}/data")
             .select(F.col("_metadata.file_path").alias("file")).distinct())
    files.write.mode("overwrite").json(f"{path}/manifest")
    manifest = spark.read.json(f"{path}/manifest")
    names = [r.file for r in manifest.collect()]
    return manifest, spark.read.schema(df.schema).option("header", True).csv(names)


# --- incremental loads ----------------------------------------------------------


def ingest_new_partitions(incoming: DataFrame, target: str, partition_col: str) -> DataFrame:
    """Append only the partitions of ``incoming`` that ``target`` lacks.

    Each value of ``partition_col`` stands for one arriving file.  Loaded
    values are kept in a small ledger table beside the target (one row per
    loaded file), so finding new files never scans the loaded data.  The
    ledger is written after the data: a run that fails in between loads those
    files again on the next run, and dynamic partition overwrite replaces
    them whole, so every file ends up loaded exactly once.
    """
    spark = incoming.sparkSession
    ledger_path = f"{target}_loaded"
    ledger = read_if_exists(spark, ledger_path)
    fresh = incoming
    if ledger is not None:
        # one value per file that has arrived since, found in one column; the filter then skips the other row groups
        arrived = incoming.select(partition_col).distinct().join(ledger, partition_col, "left_anti").collect()
        if not arrived:
            return spark.read.parquet(target)
        fresh = incoming.filter(F.col(partition_col).isin([row[0] for row in arrived]))
    overwrite_partitions(fresh, target, [partition_col])
    # the ledger needs only the partition column, which the scan reads alone
    fresh.select(partition_col).distinct().withColumn("loaded_at", F.current_timestamp()) \
        .write.mode("append").parquet(ledger_path)
    return spark.read.parquet(target)


def newer_rows(incoming: DataFrame, target: DataFrame | None, column: str, with_last: bool = False) -> DataFrame:
    """Rows of a growing feed that a table loaded from it lacks: those beyond the table's greatest ``column``.

    The table is its own mark, so a failed load is simply done again.  With
    ``with_last`` the rows at that value come again, for feeds whose next part
    may share it.
    """
    last = target.agg(F.max(column)).first()[0] if target is not None else None
    if last is None:
        return incoming
    return incoming.filter(F.col(column) >= F.lit(last) if with_last else F.col(column) > F.lit(last))


def load_history(df: DataFrame, file_col: str, ts_col: str, key_col: str, start, end) -> DataFrame:
    """Rows loaded per file within a date range, with distinct keys and the
    first and last update time."""
    ranged = df.filter(F.col(file_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return ranged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct(key_col).alias("distinct_orders"),
        F.min(ts_col).alias("first_update"),
        F.max(ts_col).alias("last_update"),
    )


def incremental_extract(df: DataFrame, ts_col: str, last_seen) -> tuple[DataFrame, object]:
    """Rows strictly newer than the mark, and the next mark as a column
    expression (the greatest extracted time, or the old mark when none).

    The filter reaches the scan, so only newer row groups are read.
    """
    mark = F.lit(last_seen).cast(df.schema[ts_col].dataType)
    newer = df.filter(F.col(ts_col) > mark)
    next_mark = F.coalesce(newer.select(F.max(ts_col)).scalar(), mark)
    return newer, next_mark


def rebalance(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the partition count; rows are unchanged."""
    return df.repartition(n) if shuffle else df.coalesce(n)


# --- outside stores -------------------------------------------------------------


def store_read(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Read from an outside store through its Spark connector (``jdbc`` and
    file formats ship with Spark; others need their connector on the classpath)."""
    return spark.read.format(fmt).options(**options).load()


def store_write(df: DataFrame, fmt: str, options: dict[str, str], mode: str = "append") -> None:
    """Write to an outside store; ``overwrite`` with ``truncate`` keeps the
    table definition and replaces its rows."""
    df.write.format(fmt).options(**options).mode(mode).save()
