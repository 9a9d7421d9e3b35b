"""General column helpers: date parts and arithmetic, safe casts and fills,
collection access, nested flattening and wrapped JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_parts(col: Column | str, prefix: str = "") -> list[Column]:
    """Year, month, day, hour, date and English weekday name of an instant."""
    c = _c(col)
    return [F.year(c).alias(f"{prefix}year"), F.month(c).alias(f"{prefix}month"),
            F.dayofmonth(c).alias(f"{prefix}day"), F.hour(c).alias(f"{prefix}hour"),
            F.to_date(c).alias(f"{prefix}date"), F.date_format(c, "EEEE").alias(f"{prefix}weekday")]


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_c(end), _c(start))


def hours_after(ts: Column | str, hours: int) -> Column:
    """An instant shifted by whole hours."""
    return F.timestamp_add("HOUR", F.lit(hours), _c(ts))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_c(numerator), _c(denominator))


def cast_and_fill(df: DataFrame, casts: Mapping[str, str] | None = None, defaults: Mapping[str, object] | None = None,
                  fill_strings: str | None = None) -> DataFrame:
    """Cast columns (unconvertible values become NULL), then fill NULLs with
    per-column defaults and, optionally, every string column with one value."""
    out = df
    for name, dtype in (casts or {}).items():
        out = out.withColumn(name, F.col(name).try_cast(dtype))
    if defaults:
        out = out.fillna(dict(defaults))
    if fill_strings is not None:
        strings = [f.name for f in out.schema.fields if isinstance(f.dataType, T.StringType)]
        out = out.fillna(fill_strings, subset=strings)
    return out


def element(col: Column | str, index: int) -> Column:
    """Zero-based array element, NULL when out of range."""
    return F.get(_c(col), index)


def lookup(col: Column | str, key: str) -> Column:
    """Map value for ``key``, NULL when absent."""
    return F.try_element_at(_c(col), F.lit(key))


def flatten_nested(df: DataFrame, array_paths: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Explode nested arrays level by level: each path names an array inside
    the previous level's element (``items``, then ``items.tags``).  A row with
    an empty or NULL array at any level is dropped, as an inner explode does.
    Struct fields of the last level are expanded into columns."""
    out = df.select(*keep, *[c for c in df.columns if c not in keep])
    current = None
    for i, path in enumerate(array_paths):
        source = F.col(path) if current is None else F.col(f"{current}.{path.split('.')[-1]}")
        name = f"_level{i}"
        out = out.withColumn(name, F.explode(source))
        current = name
    if current is None:
        return out
    element_type = out.schema[current].dataType
    if isinstance(element_type, T.StructType):
        return out.select(*keep, f"{current}.*")
    return out.select(*keep, F.col(current).alias(array_paths[-1].split(".")[-1]))


def decode_wrapped_json(col: Column | str, schema: T.StructType | str, base64: bool = False) -> Column:
    """Parse a JSON payload, first decoding base64 text when ``base64``."""
    c = _c(col)
    text = F.cast("string", F.unbase64(c)) if base64 else c
    return F.from_json(text, schema)


def like(col: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """SQL ``LIKE`` with ``%`` and ``_``; case-sensitive unless ``ignore_case``."""
    c = _c(col)
    return c.ilike(pattern) if ignore_case else c.like(pattern)


def matches(col: Column | str, pattern: str, ignore_case: bool = True) -> Column:
    """Regular-expression search, case-insensitive by default."""
    return _c(col).rlike(("(?i)" if ignore_case else "") + pattern)
