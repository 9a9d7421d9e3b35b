"""Window shapes with the frame semantics the jobs depend on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import shared_root


def running_total(df: DataFrame, part: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Running sum in which rows tied on ``order`` share one value (the
    RANGE-frame result; a ROWS frame would split them).

    Values are first summed per (part, order value) with map-side partial
    aggregation, the running sum runs over those per-value totals, and the
    totals are joined back on (part, order).  The window then holds one row
    per distinct order value of a group (for dates, one per day), so a group
    holding a large share of the rows no longer lands in one task whole.
    NULL values are ignored; the total stays NULL until a value appears.
    """
    part = list(part)
    totals = df.groupBy(*part, order).agg(F.sum(value).alias("_step"))
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = totals.withColumn(out, F.sum("_step").over(w)).drop("_step")
    keys = [*part, order]
    right = running.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], out)
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)]
    return df.alias("_l").join(right, cond, "left").select("_l.*", out)


def neighbors(df: DataFrame, part: Sequence[str], order: Sequence[Column], value: str,
              prev_col: str, next_col: str) -> DataFrame:
    """The previous and next ``value`` within each partition by ``order``."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(prev_col, F.lag(value).over(w)).withColumn(next_col, F.lead(value).over(w))


def trailing_days(df: DataFrame, part: Sequence[str], day: str, value: str, days: int, out: str) -> DataFrame:
    """Sum of ``value`` over the ``days`` calendar days ending at each row's
    day; missing days count as zero because the frame is by date value."""
    w = Window.partitionBy(*part).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Each row's share of the column total (NULL when the total is 0).

    The total is a scalar subquery over the (already aggregated) input, not
    an unpartitioned window, so rows never gather in one task.
    """
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, F.try_divide(F.col(value), F.when(total != 0, total)))


def ordered_neighbors(df: DataFrame, part: str, order: Sequence[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """Previous and next ``value`` within each ``part`` group, ordered by
    ``order`` ascending (NULLs first), as ``_prev`` / ``_next``, plus
    ``_has_prev`` telling a missing previous row from a NULL value.

    A plain window puts every row of a group in one task, so one hot key
    stalls the stage.  Here the rows are range-partitioned on
    ``(part, order)``, which cuts a hot group into many contiguous slices.
    Neighbours are found inside each slice; then the first and last row of
    every slice (two rows per partition, a table bounded by the partition
    count) patch the rows at slice edges with the value across the edge.
    """
    order = list(order)
    keys = [part, *order, value]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # materialised once so the neighbour scan and the edge table see the same slices
    shared_root(df.sparkSession)  # checkpoints need a folder
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid", part).orderBy(*order, value)
    local = (ranged.withColumn("_prev", F.lag(value).over(w))
             .withColumn("_next", F.lead(value).over(w))
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("_pid", part))))
    edges = ranged.groupBy("_pid").agg(
        F.min(F.struct(*[F.col(k) for k in keys])).alias("_first"),
        F.max(F.struct(*[F.col(k) for k in keys])).alias("_last"))
    across = Window.orderBy("_pid")
    fixes = edges.select(
        "_pid",
        F.col(f"_first.{part}").alias("_first_part"),
        F.col(f"_last.{part}").alias("_last_part"),
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"))
    joined = local.join(F.broadcast(fixes), "_pid")
    from_before = ((F.col("_rn") == 1) & F.col(part).eqNullSafe(F.col("_first_part"))
                   & F.col("_before").isNotNull() & F.col(part).eqNullSafe(F.col(f"_before.{part}")))
    from_after = ((F.col("_rn") == F.col("_cnt")) & F.col(part).eqNullSafe(F.col("_last_part"))
                  & F.col("_after").isNotNull() & F.col(part).eqNullSafe(F.col(f"_after.{part}")))
    return joined.select(
        *df.columns,
        F.when(from_before, F.col(f"_before.{value}")).otherwise(F.col("_prev")).alias("_prev"),
        F.when(from_after, F.col(f"_after.{value}")).otherwise(F.col("_next")).alias("_next"),
        ((F.col("_rn") > 1) | from_before).alias("_has_prev"))


def total_excluding_current(df: DataFrame, part: Sequence[str], value: str, out: str) -> DataFrame:
    """The group total minus the row's own value (NULL values count as 0)."""
    w = Window.partitionBy(*part)
    return df.withColumn(out, F.sum(value).over(w) - F.coalesce(F.col(value), F.lit(0)))


def value_range_sum(df: DataFrame, part: Sequence[str], order: str, value: str, below: int, above: int,
                    out: str) -> DataFrame:
    """Sum of ``value`` over rows whose ``order`` lies within ``below`` under
    and ``above`` over the current row's (a frame by value, not by rows)."""
    w = Window.partitionBy(*part).orderBy(order).rangeBetween(-below, above)
    return df.withColumn(out, F.sum(value).over(w))


def _plus(*values: Column) -> Column:
    """Sum of the values that aren't null; null if all are."""
    first, *others = values
    for other in others:
        first = F.coalesce(first + other, first, other)
    return first


def frame_sums(df: DataFrame, part: str, order: Sequence[str], value: str,
               frames: dict[str, tuple[int | None, int | None]], partitions: int | None = None) -> DataFrame:
    """Adds sums of ``value`` over ROWS frames of each ``part`` group, cutting hot groups over many tasks.

    ``frames`` names each frame's first and last row relative to the current
    one; None is the end of the group, which needs the other bound to be 0 or
    None.  ``order`` (ascending, nulls first) has to be a total order of the
    group up to equal rows.  The sums equal those of a plain window.

    The rows are range-partitioned into slices.  A group that reaches over
    several slices borrows the few rows that its frames need from the slices
    around, and carries its sums from slice to slice.  Both are tables of a
    few rows per slice.  Sums up to the end of a group run backwards from its
    last row, as Spark adds a frame that ends there anew for every row.
    """
    near = {name: frame for name, frame in frames.items() if None not in frame}
    reach = max((abs(bound) for frame in near.values() for bound in frame), default=0)
    shared_root(df.sparkSession)  # checkpoints need a folder
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = df.repartitionByRange(n, part, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()

    ends = slices.groupBy("_slice").agg(F.min(F.struct(part)).alias("first"), F.max(F.struct(part)).alias("last"))
    by_slice = Window.orderBy("_slice")  # one row per slice
    cut = ends.withColumn("before", F.lag("last").over(by_slice)).where("first = before").select(
        F.col(f"first.{part}").alias("_cut")).distinct()
    of_cut = slices.join(F.broadcast(cut), F.col(part).eqNullSafe(F.col("_cut"))).drop("_cut")

    totals = of_cut.groupBy("_slice", part).agg(F.sum(value).alias("_own"), F.count(F.lit(1)).alias("_rows"))
    along = Window.partitionBy(part).orderBy("_slice")
    carried = totals.select(
        F.col("_slice").alias("_at"), F.col(part).alias("_of"), "_rows",
        F.sum("_own").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.sum("_own").over(along.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
        F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))

    here = Window.partitionBy("_slice", part).orderBy(*order)
    back = Window.partitionBy("_slice", part).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    rows = slices.withColumn("_borrowed", F.lit(False))
    if reach:
        keep = ["_slice", *dict.fromkeys([part, *order, value])]
        first = of_cut.select(*keep).withColumn("_i", F.row_number().over(here)).where(F.col("_i") <= reach)
        last = of_cut.select(*keep).withColumn("_j", F.row_number().over(back)).where(F.col("_j") <= reach)
        place = carried.select("_at", "_of", "_start", "_rows")

        def placed(edge: DataFrame, position: Column) -> DataFrame:
            same = (F.col("_slice") == F.col("_at")) & F.col(part).eqNullSafe(F.col("_of"))
            return edge.join(place, same).select(*keep, position.alias("_position"))

        edges = placed(first, F.col("_start") + F.col("_i")).union(
            placed(last, F.col("_start") + F.col("_rows") + 1 - F.col("_j"))).distinct()
        until = F.col("_start") + F.col("_rows")
        beside = (F.col("_position").between(F.col("_start") + 1 - reach, F.col("_start"))
                  | F.col("_position").between(until + 1, until + reach))
        borrowed = edges.join(place, F.col(part).eqNullSafe(F.col("_of")) & beside).withColumn("_slice", F.col("_at"))
        rows = rows.unionByName(borrowed.select(*keep, F.lit(True).alias("_borrowed")), allowMissingColumns=True)

    # Borrowed rows lie before or after all others of their slice, also where they equal them.
    summed = rows.withColumns({"_place": F.row_number().over(here)} | {
        name: F.sum(value).over(here.rowsBetween(*frame)) for name, frame in near.items()})
    summed = summed.where("not _borrowed").drop("_borrowed")
    wide = {name: frame for name, frame in frames.items() if None in frame}
    if wide:
        same = (F.col("_slice") == F.col("_at")) & F.col(part).eqNullSafe(F.col("_of"))
        summed = summed.join(F.broadcast(carried), same, "left")
        for name, (lower, upper) in wide.items():
            if {lower, upper} - {0, None}:
                raise ValueError(f"frame {name} needs the current row or the group's end as its other bound")
            own = Window.partitionBy("_slice", part)
            if upper == 0 or lower == 0:
                own = own.orderBy("_place" if upper == 0 else F.desc("_place")).rowsBetween(
                    Window.unboundedPreceding, Window.currentRow)
            parts = [F.sum(value).over(own)] + ["_earlier"] * (lower is None) + ["_later"] * (upper is None)
            summed = summed.withColumn(name, _plus(*[F.col(p) if isinstance(p, str) else p for p in parts]))
    return summed.select(*df.columns, *frames)


def similar_value_sums(df: DataFrame, value: str, below: int, above: int, out: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows from ``below`` under to ``above`` over the row's own value.

    Equal values are added up first.  The totals are cut into slices of the
    value's range, and each slice borrows those of its neighbours, so that no
    task holds more than three slices.  Null values have no sum and count in none.
    """
    width = max(below, above, 1)
    totals = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("long").alias("_value")).agg(
        F.sum(value).alias("_total"))
    home = F.floor(F.col("_value") / width).cast("long")
    lent = totals.withColumn("_home", home).withColumn("_slice", F.explode(F.array(*[F.col("_home") + i for i in (-1, 0, 1)])))
    frame = Window.partitionBy("_slice").orderBy("_value").rangeBetween(-below, above)
    sums = lent.withColumn(out, F.sum("_total").over(frame)).where("_slice = _home").select("_value", out)
    return df.join(sums, F.col(value).cast("long") == F.col("_value"), "left").select(*df.columns, out)
