"""Decoding Avro records whose writer schema travels with each row, as a registry hands it out."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Reads a value at a place of some bytes; returns it and the place after it.
Reader = Callable[[bytes, int], tuple[object, int]]


def read_long(data: bytes, at: int) -> tuple[int, int]:
    """A variable-length zigzag number."""
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value >> 1 ^ -(value & 1), at
        shift += 7


def read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = read_long(data, at)
    if size < 0 or at + size > len(data):
        raise IndexError("the record is cut short")
    return data[at:at + size], at + size


def read_text(data: bytes, at: int) -> tuple[str, int]:
    value, at = read_bytes(data, at)
    return value.decode(), at


def _fixed(layout: str) -> Reader:
    size = struct.calcsize(layout)
    return lambda data, at: (struct.unpack_from(layout, data, at)[0], at + size)


PLAIN: dict[str, Reader] = {"null": lambda data, at: (None, at), "boolean": _fixed("<?"), "int": read_long, "long": read_long,
                            "float": _fixed("<f"), "double": _fixed("<d"), "bytes": read_bytes, "string": read_text}


def value_reader(schema) -> Reader:
    """The reader of a parsed schema: plain types, unions and records; logical types read as what they are stored as."""
    if isinstance(schema, list):
        options = list(map(value_reader, schema))

        def union(data: bytes, at: int):
            chosen, at = read_long(data, at)
            if not 0 <= chosen < len(options):
                raise IndexError("no such type in the union")
            return options[chosen](data, at)
        return union
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        fields = [(field["name"], value_reader(field["type"])) for field in schema["fields"]]

        def record(data: bytes, at: int):
            out = {}
            for name, read in fields:
                out[name], at = read(data, at)
            return out, at
        return record
    if kind not in PLAIN:
        raise ValueError(f"no reader for the Avro type {kind}")
    return PLAIN[kind]


@lru_cache(maxsize=1000)
def record_reader(schema: str) -> Reader:
    return value_reader(json.loads(schema))


def decode_record(data: bytes | None, schema: str | None) -> dict | None:
    """The fields of a record; None where either is missing or the bytes are not exactly one record."""
    if data is None or schema is None:
        return None
    try:
        value, end = record_reader(schema)(data, 0)
    except (IndexError, struct.error, UnicodeDecodeError):
        return None
    return value if end == len(data) else None


def decode_avro(data: Column, writer_schema: Column, fields: str) -> Column:
    """Struct of the named ``fields`` (a DDL string) of Avro records; null where a row can't be decoded.

    Fields that a writer doesn't know are null, so rows of older and newer
    writers can be mixed.
    """
    returns = StructType.fromDDL(fields)
    kind = to_arrow_type(returns)

    def run(values: pa.Array, schemas: pa.Array) -> pa.Array:
        return pa.array(map(decode_record, values.to_pylist(), schemas.to_pylist()), kind)

    return arrow_udf(run, returns)(data, writer_schema)
