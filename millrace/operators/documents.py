"""Document-style queries over nested rows.

A filter ``spec`` is a mapping from dotted field paths to a value (equality)
or to an operator mapping (``$gt``, ``$gte``, ``$lt``, ``$lte``, ``$ne``,
``$in``, ``$exists``); ``$and`` / ``$or`` hold lists of specs.  Specs compile
to ordinary Column predicates, so they push down and run in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    "$gt": lambda c, v: c > v,
    "$gte": lambda c, v: c >= v,
    "$lt": lambda c, v: c < v,
    "$lte": lambda c, v: c <= v,
    "$ne": lambda c, v: ~c.eqNullSafe(F.lit(v)),
    "$in": lambda c, v: c.isin(list(v)),
    "$exists": lambda c, v: c.isNotNull() if v else c.isNull(),
}


def spec_to_column(spec: Mapping) -> Column:
    """Compile a document filter spec into a predicate."""
    cond = F.lit(True)
    for key, value in spec.items():
        if key == "$and":
            part = F.lit(True)
            for sub in value:
                part = part & spec_to_column(sub)
        elif key == "$or":
            part = F.lit(False)
            for sub in value:
                part = part | spec_to_column(sub)
        elif isinstance(value, Mapping):
            part = F.lit(True)
            for op, operand in value.items():
                part = part & _OPS[op](F.col(key), operand)
        else:
            part = F.col(key) == F.lit(value)
        cond = cond & part
    return cond


def find_documents(df: DataFrame, spec: Mapping) -> DataFrame:
    """Rows matching a document filter spec (a NULL comparison does not match)."""
    return df.filter(F.coalesce(spec_to_column(spec), F.lit(False)))


def group_documents(df: DataFrame, by: Mapping[str, str], aggs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Group by dotted paths and aggregate: ``by`` maps output names to paths,
    ``aggs`` maps output names to (function, path) with function one of
    ``sum``, ``avg``, ``min``, ``max``, ``count``; summed and compared values
    are read as doubles (unconvertible values count as NULL), ``count``
    counts the non-NULL values as stored."""
    fns = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
    keys = [F.col(path).alias(name) for name, path in by.items()]
    measures = [(F.count(F.col(path)) if fn == "count" else fns[fn](F.col(path).try_cast("double"))).alias(name)
                for name, (fn, path) in aggs.items()]
    return df.groupBy(*keys).agg(*measures)


def route_events(df: DataFrame, body_col: str, schema, prefix: Mapping[str, str] | None = None,
                 numeric: Mapping[str, Mapping[str, float]] | None = None,
                 template: Mapping[str, str] | None = None) -> DataFrame:
    """Event routing: parse a JSON body, keep events whose fields start with
    the given prefixes and satisfy numeric bounds (``{"amount": {"$gt": 10}}``),
    then remap fields into the target shape (``template`` maps output names
    to dotted paths of the parsed body)."""
    parsed = df.withColumn("_body", F.from_json(F.col(body_col), schema))
    cond = F.lit(True)
    for path, start in (prefix or {}).items():
        cond = cond & F.col(f"_body.{path}").startswith(start)
    for path, bounds in (numeric or {}).items():
        for op, v in bounds.items():
            cond = cond & _OPS[op](F.col(f"_body.{path}"), v)
    kept = parsed.filter(F.coalesce(cond, F.lit(False)))
    if not template:
        return kept.select("_body.*")
    return kept.select(*[F.col(f"_body.{path}").alias(name) for name, path in template.items()])


def distinct_values(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Distinct combinations of the given document paths."""
    return df.select(*[F.col(p).alias(p.replace(".", "_")) for p in paths]).distinct()
