"""Keyed message sources and sinks, and newly arriving files.

Topic and queue connectors are Spark data sources selected by ``format``
(``kafka`` ships as a separate Spark package); whatever the source, records
arrive as ``key`` / ``value`` columns and payloads are parsed with a fixed
schema.  Avro values written by a schema-registry serializer carry a 5-byte
frame (magic byte and schema id) before the Avro body.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.avro import decode_avro
from millrace.functions.json import parse_object

REGISTRY_FRAME_BYTES = 5


def read_messages(spark: SparkSession, fmt: str, options: Mapping[str, str], schema: T.StructType | str,
                  value_col: str = "value", source_schema: T.StructType | str | None = None) -> DataFrame:
    """A message stream with its JSON payload parsed into columns (plus
    ``_ok``), keeping the record coordinates the source provides.  Sources
    with a fixed record layout (brokers) need no ``source_schema``; file
    sources of landed records do."""
    reader = spark.readStream.format(fmt).options(**options)
    if source_schema is not None:
        reader = reader.schema(source_schema)
    raw = reader.load()
    keep = [c for c in raw.columns if c != value_col]
    text = F.col(value_col).cast("string")
    return raw.select(*keep, text.alias(value_col), parse_object(text, schema).alias("_m")).select(
        *keep, value_col, "_m.*")


def to_messages(df: DataFrame, key_cols: Sequence[str], sep: str = "|",
                timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> DataFrame:
    """Rows as keyed messages: the key joins the key columns with ``sep`` and
    the value is the whole row as JSON (NULL fields omitted)."""
    key = F.concat_ws(sep, *[F.col(c).cast("string") for c in key_cols])
    value = F.to_json(F.struct(*df.columns), {"timestampFormat": timestamp_format, "ignoreNullFields": "true"})
    return df.select(key.alias("key"), value.alias("value"))


def registry_schema_id(value: Column | str) -> Column:
    """Schema id of a registry-framed value (bytes 2-5, big-endian)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("int")


def registry_body(value: Column | str) -> Column:
    """The Avro body of a registry-framed value (the frame removed)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.substring(c, REGISTRY_FRAME_BYTES + 1, 2 ** 31 - 1)


def decode_registry_avro(value: Column, writer_schema: Column, fields: str) -> Column:
    """The fields of a registry-framed Avro value; null if it has no frame or can't be decoded."""
    framed = (F.octet_length(value) > REGISTRY_FRAME_BYTES) & (F.substring(value, 1, 1) == F.lit(b"\0"))
    return decode_avro(F.when(framed, registry_body(value)), writer_schema, fields)


def ingest_new_files(spark: SparkSession, source: str, fmt: str, schema: T.StructType, target: str,
                     checkpoint: str, options: Mapping[str, str] | None = None,
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """Load every file that has arrived in ``source`` exactly once.

    A file stream with a checkpoint remembers which files were loaded; the
    ``availableNow`` trigger loads what is there and stops, so a scheduled
    run picks up only new files.  Returns the target table.
    """
    from millrace.streaming.jobs import run_to_sink
    stream = spark.readStream.schema(schema).options(**(options or {})).format(fmt).load(source) \
        .withColumn("_source_file", F.col("_metadata.file_path")).withColumn("_loaded_at", F.current_timestamp())
    run_to_sink(stream, target, checkpoint, partition_by=partition_by)
    return spark.read.parquet(target)
