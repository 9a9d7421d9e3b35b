"""Relational operators that need more than one Spark call.

Plain projections, filters, joins and aggregates are written directly with the
DataFrame API in the jobs; this module holds the shapes with SQL subtleties
(null-aware ``NOT IN``, ``ALL`` / ``ANY``), hierarchy walks, and the top-k
forms that must keep ties or stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import shared_root

_COMPARE = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is ``NOT IN`` the values of ``sub.sub_col``.

    SQL semantics: one NULL in the subquery makes the predicate unknown for
    every row, and a NULL ``col`` never qualifies.  The membership test is an
    ordinary shuffled anti join on the distinct values (no null-aware nested
    loop), gated by a one-row NULL count evaluated as a scalar subquery.
    """
    values = sub.select(F.col(sub_col).alias("_v"))
    null_count = values.select(F.count_if(F.col("_v").isNull())).scalar()
    distinct_values = values.filter(F.col("_v").isNotNull()).distinct()
    kept = df.filter(F.col(col).isNotNull()).join(
        distinct_values, F.col(col) == F.col("_v"), "left_anti")
    return kept.filter(null_count == 0)


def compare_all(df: DataFrame, col: str, op: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows where ``col <op> ALL (SELECT sub_col FROM sub)`` is true.

    True for any non-null value when the set is empty; never true when the set
    holds a NULL; otherwise the comparison against the set's min or max.
    One aggregate row (count, NULL count, min, max) is computed once.
    """
    stats = sub.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(sub_col).isNull()).alias("nulls"),
                    F.min(sub_col).alias("lo"), F.max(sub_col).alias("hi"))
    n = stats.select("n").scalar()
    nulls = stats.select("nulls").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    c = F.col(col)
    if op in ("<", "<="):
        bound = _COMPARE[op](c, lo)
    elif op in (">", ">="):
        bound = _COMPARE[op](c, hi)
    elif op == "=":
        bound = (c == lo) & (lo == hi)
    elif op == "!=":
        return not_in(df, col, sub, sub_col)
    else:
        raise ValueError(f"unsupported comparison {op!r}")
    return df.filter(c.isNotNull() & ((n == 0) | ((nulls == 0) & bound)))


def compare_any(df: DataFrame, col: str, op: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows where ``col <op> ANY (SELECT sub_col FROM sub)`` is true (false on an empty set)."""
    if op == "=":
        values = sub.select(F.col(sub_col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
        return df.join(values, F.col(col) == F.col("_v"), "left_semi")
    stats = sub.agg(F.min(sub_col).alias("lo"), F.max(sub_col).alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    c = F.col(col)
    if op in ("<", "<="):
        return df.filter(_COMPARE[op](c, hi))
    if op in (">", ">="):
        return df.filter(_COMPARE[op](c, lo))
    if op == "!=":
        return df.filter((c != lo) | (c != hi))
    raise ValueError(f"unsupported comparison {op!r}")


def descendants(edges: DataFrame, node: str, parent: str, root, checkpoint: bool = True,
                max_depth: int | None = None) -> DataFrame:
    """The subtree under ``root`` as ``(node, parent, level)``; the root is level 1.

    A breadth-first frontier walk: each level is one equi-join of the current
    frontier with the parent links, minus nodes already reached (so cycles
    end).  The loop runs once per tree level, not per row; each level is
    checkpointed once, so the reached set is a union of short lineages.
    """
    links = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent")).distinct()
    if checkpoint:
        shared_root(edges.sparkSession)  # checkpoints need a folder
        links = links.checkpoint()
    start = links.filter(F.col("node") == F.lit(root)).select(
        "node", F.lit(None).cast(links.schema["parent"].dataType).alias("parent"),
        F.lit(1).alias("level")).dropDuplicates(["node"])
    levels = [start.checkpoint() if checkpoint else start]
    level = 1
    while max_depth is None or level < max_depth:
        level += 1
        reached = levels[0]
        for lv in levels[1:]:
            reached = reached.unionByName(lv)
        step = (links.join(levels[-1].select(F.col("node").alias("parent")), "parent")
                .join(reached.select("node"), "node", "left_anti")
                .select("node", "parent", F.lit(level).alias("level"))
                .dropDuplicates(["node"]))
        if checkpoint:
            step = step.checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def classify_nodes(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Label each distinct node LEAF (nobody names it as parent; tested first),
    ROOT (its parent is not a node) or INNER."""
    nodes = df.select(F.col(node).alias("node"), F.col(parent).alias("parent")).dropDuplicates(["node"])
    named = df.select(F.col(parent).alias("node")).filter(F.col("node").isNotNull()).distinct() \
        .withColumn("has_child", F.lit(True))
    known = nodes.select(F.col("node").alias("parent")).withColumn("parent_known", F.lit(True))
    labeled = nodes.join(named, "node", "left").join(known, "parent", "left")
    node_type = (F.when(F.col("has_child").isNull(), "LEAF")
                 .when(F.col("parent_known").isNull(), "ROOT")
                 .otherwise("INNER"))
    return labeled.select("node", node_type.alias("node_type"))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, remaining columns breaking ties.

    A single aggregate of ``max(struct(order..., rest...))``: partial
    aggregation collapses each key map-side, so a hot key costs one row per
    map task in the shuffle rather than all of its rows.
    """
    keys = _cols(keys)
    order = _cols(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (which should be total)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def top_k_per_group(df: DataFrame, part: Sequence[str], order: Sequence[Column], k: int,
                    ties: str = "row") -> DataFrame:
    """Top ``k`` rows per group: ``row`` keeps exactly k, ``rank`` keeps tied
    winners, ``dense`` keeps the top k distinct values.  Spark plans a
    partial group limit before the shuffle for these filters."""
    fn = {"row": F.row_number, "rank": F.rank, "dense": F.dense_rank}[ties]
    w = Window.partitionBy(*_cols(part)).orderBy(*order)
    return df.withColumn("_r", fn().over(w)).filter(F.col("_r") <= k).drop("_r")


def ties_for_max(df: DataFrame, part: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group (all ties kept); null values never do.

    The values are computed once and ranked, so sums of doubles are compared
    with themselves.  Spark keeps only the leaders of each task before the
    shuffle.
    """
    return top_k_per_group(df.filter(F.col(value).isNotNull()), part, [F.col(value).desc()], 1, ties="rank")


def top_dense_ranks(df: DataFrame, order: Column, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows in the top ``k`` dense ranks of one global ordering.

    The unpartitioned window is guarded by Spark's window group limit: each
    map task keeps only its own top-k ranks before rows meet in one task, so
    that task sees at most ``k`` distinct values per input partition.
    """
    w = Window.orderBy(order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= k)


def numbered_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def with_total_of_nothing(grouped: DataFrame, df: DataFrame, aggs: Sequence[Column], total_id: int,
                          grouping_col: str = "_gid") -> DataFrame:
    """Adds the grand total over no rows where a grouping-sets aggregate of empty input has none.

    ``total_id`` is the grand total's grouping id.  The total of nothing is
    computed without reading ``df``.
    """
    nothing = df.limit(0).agg(*aggs).withColumn(grouping_col, F.lit(total_id).cast("bigint"))
    both = grouped.withColumn("_found", F.lit(True)).unionByName(
        nothing.withColumn("_found", F.lit(False)), allowMissingColumns=True)
    total = F.col(grouping_col) == total_id
    found = F.max(F.when(total, F.col("_found"))).over(Window.partitionBy(F.when(total, 0).otherwise(F.xxhash64(
        *[c for c, kind in grouped.dtypes if "map<" not in kind]))))
    return both.withColumn("_any", found).filter(F.col("_found") | ~F.coalesce("_any", F.lit(True))).drop("_found", "_any")


def rollup_levels(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                  level_col: str = "level") -> DataFrame:
    """Subtotals and a grand total over ``keys`` with an explicit level.

    Level ``len(keys)`` is the full grouping and level 0 the grand total.  The
    level comes from ``grouping_id``, so a NULL key value stays an ordinary
    group value, told apart from a subtotal.
    """
    keys = _cols(keys)
    out = with_total_of_nothing(df.rollup(*keys).agg(*aggs, F.grouping_id().alias("_gid")), df, aggs, 2 ** len(keys) - 1)
    n = len(keys)
    level = F.lit(n)
    for i in range(n):
        # each rolled-up key sets one bit, counted from the last key
        level = level - F.col("_gid").bitwiseAND(1 << i).cast("boolean").cast("int")
    return out.withColumn(level_col, level.cast("int")).drop("_gid")


def pivot_counts(df: DataFrame, keys: Sequence[str], col: str, values: Sequence[str]) -> DataFrame:
    """Row counts per key and value, one column per listed value, gaps 0.

    The values are passed in, so no extra job discovers them.
    """
    out = df.groupBy(*_cols(keys)).pivot(col, list(values)).count()
    return out.fillna(0, subset=list(values)).select(
        *_cols(keys), *[F.col(v).cast("bigint").alias(v) for v in values])


def group_concat(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",",
                 distinct: bool = True) -> DataFrame:
    """Per group, the (distinct) non-null values sorted and joined with ``sep``."""
    gather = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*_cols(keys)).agg(F.array_join(F.array_sort(gather), sep).alias(col))


def array_membership_join(left: DataFrame, right: DataFrame, value_col: str, array_col: str,
                          how: str = "inner") -> DataFrame:
    """Join where ``left.value_col`` is an element of ``right.array_col``.

    Exploding the distinct elements turns the theta join into an equi-join.
    """
    exploded = right.withColumn("_elem", F.explode(F.array_distinct(F.col(array_col))))
    return left.join(exploded, left[value_col] == exploded["_elem"], how).drop("_elem")


def broadcast_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a side that is broadcast while it is small.

    There is no hint: Spark compares the side's size in bytes with
    ``spark.sql.autoBroadcastJoinThreshold``, also while the query runs, and
    shuffles both sides beyond it.
    """
    return big.join(small, on, how)


def generate_series(spark, start: int, stop: int, step: int = 1, name: str = "n") -> DataFrame:
    """Integers from ``start`` to ``stop`` inclusive, generated in parallel."""
    return spark.range(start, stop + 1, step).withColumnRenamed("id", name)


def top_k_distinct(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` largest distinct values of a column (a top-k report)."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(F.desc(col)).limit(k)


def distinct_parents(df: DataFrame, child: str, parent: str, name: str | None = None) -> DataFrame:
    """Rows of ``df`` that some row names as its parent (self join on the
    parent key), each once: for example the managers of employees."""
    parents = df.select(F.col(parent).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    return df.join(parents, df[child] == parents["_p"], "left_semi")


def aggregate_all(df: DataFrame, *aggs: Column) -> DataFrame:
    """Whole-table aggregates as one row (no grouping key)."""
    return df.agg(*aggs)


def observed(df: DataFrame, name: str, *metrics: Column):
    """Attach named metrics computed while ``df`` is evaluated (no extra
    pass); read them from the returned Observation after an action."""
    from pyspark.sql import Observation
    observation = Observation(name)
    return df.observe(observation, *metrics), observation
