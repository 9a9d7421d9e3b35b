"""User-defined functions, in the order to prefer them: SQL functions (stay
in the JVM), vectorised pandas UDFs (Arrow batches), and ``mapInPandas`` for
record-to-record functions that may drop records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_function(spark: SparkSession, name: str, params: Sequence[tuple[str, str]], returns: str, body: str) -> None:
    """Register a temporary SQL function; ``body`` is a SQL expression and may
    hold a scalar subquery (``RETURN (SELECT ...)``)."""
    args = ", ".join(f"{p} {t}" for p, t in params)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str):
    """A vectorised UDF: ``fn`` maps a pandas Series batch to a Series."""
    return F.pandas_udf(fn, return_type)


def map_records(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType | str) -> DataFrame:
    """Apply a record-to-record function; returning ``None`` drops the record.

    Records travel to Python in Arrow batches per partition; ``fn`` is a
    small per-record helper, and the output must fit ``schema``.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.names

    def run(batches):
        for pdf in batches:
            out = [r for r in (fn(rec) for rec in pdf.to_dict("records")) if r is not None]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, out_schema)
