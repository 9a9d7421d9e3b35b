"""Row-level table edits (insert, update, delete, schema changes) as
DataFrame-to-DataFrame functions; the caller writes the result as the next
version of the table.  Views and named tables go through the catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Append rows; table columns the rows omit take their default or NULL."""
    defaults = defaults or {}
    fields = {f.name: f.dataType for f in table.schema.fields}
    filled = rows
    for name, dtype in fields.items():
        if name not in rows.columns:
            filled = filled.withColumn(name, F.lit(defaults.get(name)).cast(dtype))
    return table.unionByName(filled.select(*[F.col(n).cast(t).alias(n) for n, t in fields.items()]))


def update_where(table: DataFrame, cond: Column, sets: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on the rows where ``cond`` is true (NULL leaves the row)."""
    hit = F.coalesce(cond, F.lit(False))
    values = {name: value if isinstance(value, Column) else F.lit(value) for name, value in sets.items()}
    return table.withColumns({name: F.when(hit, value.cast(table.schema[name].dataType)).otherwise(F.col(name))
                              for name, value in values.items()})


def delete_where(table: DataFrame, cond: Column | None = None) -> DataFrame:
    """Drop the rows where ``cond`` is true; a NULL condition keeps the row.
    Without a condition the table is emptied (truncate)."""
    if cond is None:
        return table.limit(0)
    return table.filter(~F.coalesce(cond, F.lit(False)))


def evolve_schema(table: DataFrame, add: Mapping[str, str] | None = None, widen: Mapping[str, str] | None = None,
                  drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Add NULL columns, widen types, drop and rename columns."""
    out = table
    for name, dtype in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(dtype))
    for name, dtype in (widen or {}).items():
        out = out.withColumn(name, F.col(name).cast(dtype))
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def define_view(spark: SparkSession, name: str, query: DataFrame | str) -> DataFrame:
    """Register a temporary view from a DataFrame or SQL text and return it."""
    df = spark.sql(query) if isinstance(query, str) else query
    df.createOrReplaceTempView(name)
    return spark.table(name)


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema_ddl: str | None = None) -> DataFrame:
    """A catalog table over files in place (dropping it leaves the files)."""
    columns = f"({schema_ddl})" if schema_ddl else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def save_table(df: DataFrame, name: str, mode: str = "append", path: str | None = None) -> DataFrame:
    """Create, append to or overwrite a named table (stored at ``path`` when given)."""
    writer = df.write.mode(mode)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
