"""Table maintenance as functions from DataFrames to the next table state.

Parquet tables cannot be updated in place, so upserts, slowly changing
dimensions, change feeds and time travel are each a DataFrame that a job
writes as the next version of the table.  Every function is a declarative
plan (joins, aggregates, windows); none loops over rows on the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.relational import dedupe_by_key, latest_by_key

OPEN_END = _dt.date(9999, 12, 31)

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# --- keyed writes ---------------------------------------------------------

def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence[str] | None = None) -> DataFrame:
    """SCD1 upsert: matched target rows take every new value, the rest insert.

    With ``order`` the source keeps its greatest row per key; without it the
    source must already be unique per key.  The plan is an anti join of the
    target against the source keys plus a union, so untouched rows pass
    through without being compared column by column.
    """
    keys = _cols(keys)
    if order:
        source = latest_by_key(source, keys, _cols(order))
    if target is None:
        return source
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def replace_by_key(target: DataFrame | None, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every target row whose key occurs in the stage, then append the
    whole stage (duplicate stage keys are kept).  The first run creates it."""
    keys = _cols(keys)
    if target is None:
        return stage
    kept = target.join(stage.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(stage, allowMissingColumns=True)


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                     order: Sequence[Column]) -> DataFrame:
    """First write wins: new keys insert their first row by ``order``; keys
    already present are left alone."""
    keys = _cols(keys)
    first = dedupe_by_key(source, keys, order)
    if target is None:
        return first
    fresh = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def accumulate_fact(fact: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                    sums: Sequence[str]) -> DataFrame:
    """Add a batch's sums to the stored sums per key (SQL ``sum`` semantics:
    a key whose values are all NULL keeps NULL)."""
    keys = _cols(keys)
    both = delta if fact is None else fact.select(*keys, *sums).unionByName(delta.select(*keys, *sums))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def apply_events(events: DataFrame, keys: Sequence[str], seq: Sequence[str], kind: str,
                 puts: Sequence[str], deletes: Sequence[str]) -> DataFrame:
    """Current state from put and delete events: the last applicable event per
    key wins and the key survives only if that event is a put.  Events of any
    other kind are ignored."""
    keys = _cols(keys)
    usable = events.filter(F.col(kind).isin(list(puts) + list(deletes)))
    for k in keys:
        usable = usable.filter(F.col(k).isNotNull())
    last = latest_by_key(usable, keys, _cols(seq))
    return last.filter(F.col(kind).isin(list(puts)))


# --- change feeds and versions ---------------------------------------------

def current_state(changes: DataFrame, key: str, version: str = "_commit_version",
                  change_type: str = "_change_type", as_of: int | None = None) -> DataFrame:
    """Replay a change feed into the table it describes.

    Per key, the row with the highest version among inserts, post-images and
    deletes wins (a delete outranks a post-image of the same version); the key
    is absent when that row is a delete.  Pre-images never count.  ``as_of``
    limits the replay to versions at or below it (time travel); the filter
    reaches the Parquet scan.
    """
    live = changes.filter(F.col(change_type).isin(INSERT, POSTIMAGE, DELETE))
    if as_of is not None:
        live = live.filter(F.col(version) <= F.lit(as_of))
    ranked = live.withColumn("_is_delete", (F.col(change_type) == DELETE).cast("int"))
    last = latest_by_key(ranked, [key], [version, "_is_delete"])
    return last.filter(F.col("_is_delete") == 0).drop("_is_delete")


def latest_images(changes: DataFrame, key: str, version: str = "_commit_version",
                  change_type: str = "_change_type") -> DataFrame:
    """Per key, its insert or post-image row of the highest version; deletes
    are ignored (an upsert target that never removes rows)."""
    images = changes.filter(F.col(change_type).isin(INSERT, POSTIMAGE))
    return latest_by_key(images, [key], [version])


def version_history(changes: DataFrame, version: str = "_commit_version",
                    change_type: str = "_change_type",
                    commit_ts: str = "_commit_timestamp") -> DataFrame:
    """One row per version: commit time and counts of each kind of change."""
    ct = F.col(change_type)
    return changes.groupBy(F.col(version).alias("version")).agg(
        F.max(commit_ts).alias("commit_timestamp"),
        F.count_if(ct == INSERT).alias("inserted"),
        F.count_if(ct == POSTIMAGE).alias("updated"),
        F.count_if(ct == DELETE).alias("deleted"),
        F.count(F.lit(1)).alias("change_rows"),
    )


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str],
                compared: Sequence[str], change_col: str = "change_type") -> DataFrame:
    """Rows that turn ``before`` into ``after``: inserts, deletes, and a pre-
    and post-image for every key whose compared columns differ null-safely.

    One full outer join on the keys; each side is packed into a struct so the
    two images travel together and are exploded into rows at the end.
    """
    keys = _cols(keys)
    cols = list(compared)
    b = before.select(*keys, F.struct(*cols).alias("_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"))
    joined = b.join(a, keys, "full")
    same = F.col("_b").eqNullSafe(F.col("_a"))
    events = F.when(F.col("_b").isNull(), F.array(F.struct(F.lit(INSERT).alias("t"), F.col("_a").alias("v")))) \
        .when(F.col("_a").isNull(), F.array(F.struct(F.lit(DELETE).alias("t"), F.col("_b").alias("v")))) \
        .when(~same, F.array(F.struct(F.lit(PREIMAGE).alias("t"), F.col("_b").alias("v")),
                             F.struct(F.lit(POSTIMAGE).alias("t"), F.col("_a").alias("v"))))
    out = joined.select(*keys, F.explode(events).alias("_e"))
    return out.select(*keys, F.col("_e.t").alias(change_col), *[F.col(f"_e.v.{c}").alias(c) for c in cols])


def apply_change_feed(before: DataFrame, feed: DataFrame, keys: Sequence[str],
                      change_col: str = "change_type") -> DataFrame:
    """Apply a feed made by :func:`change_feed` to ``before``."""
    keys = _cols(keys)
    touched = feed.select(*keys).distinct()
    kept = before.join(touched, keys, "left_anti")
    added = feed.filter(F.col(change_col).isin(INSERT, POSTIMAGE)).drop(change_col)
    return kept.unionByName(added.select(*before.columns))


def state_as_of(snapshots: DataFrame, key: str, file_col: str, as_of, tie_break: Sequence[str]) -> DataFrame:
    """Per key, its row from the latest file dated on or before ``as_of``;
    within that file the greatest row by ``tie_break`` (NULLs lowest)."""
    eligible = snapshots.filter(F.col(file_col) <= F.lit(as_of))
    return latest_by_key(eligible, [key], [file_col, *tie_break])


# --- slowly changing dimensions --------------------------------------------

def scd2_by_date(dim: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One daily step of a date-stamped type-2 dimension.

    Every open dimension row (``valid_to`` 9999-12-31) of an incoming key is
    closed at the incoming ``valid_from``; then all incoming rows are
    appended, even when identical to the row they close.
    """
    keys = _cols(keys)
    if dim is None:
        return incoming
    closed = _close_open_rows(dim, incoming, keys, valid_from, valid_to)
    return closed.select(*dim.columns).unionByName(incoming.select(*dim.columns))


def _close_open_rows(dim: DataFrame, incoming: DataFrame, keys: list[str], valid_from: str,
                     valid_to: str) -> DataFrame:
    starts = incoming.select(*keys, F.col(valid_from).alias("_new_from"), F.lit(True).alias("_hit"))
    joined = dim.join(starts, keys, "left")
    is_open = F.col(valid_to) == F.lit(OPEN_END)
    return joined.withColumn(
        valid_to,
        F.when(is_open & F.col("_hit").isNotNull(), F.col("_new_from")).otherwise(F.col(valid_to)),
    )


def scd2_by_date_replay(files: DataFrame, keys: Sequence[str], file_col: str = "file_date",
                        valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The dimension after applying every file of ``files`` with :func:`scd2_by_date`.

    Folding file by file closes a key's open row at the next applied file
    that holds the key, so the whole history is one window ``lead`` per key,
    computed in a single pass instead of one job per file.  Each file must
    hold a key at most once.
    """
    keys = _cols(keys)
    w = Window.partitionBy(*keys).orderBy(file_col)
    nxt = F.lead(F.struct(F.col(valid_from).alias("f"))).over(w)
    is_open = F.col(valid_to) == F.lit(OPEN_END)
    return files.withColumn("_next", nxt).withColumn(
        valid_to, F.when(is_open & F.col("_next").isNotNull(), F.col("_next.f")).otherwise(F.col(valid_to))
    ).drop("_next")


def scd2_on_change(dim: DataFrame | None, incoming: DataFrame, key: str, tracked: Sequence[str],
                   as_of: str | Column, effective: str = "effective_date", end: str = "end_date",
                   current: str = "is_current") -> DataFrame:
    """One step of a change-tracked type-2 dimension (without surrogate keys).

    A key with no current row gets a new current row; a key whose current row
    differs null-safely in a tracked column gets that row closed at ``as_of``
    and a new current row; an unchanged key gets nothing.
    """
    tracked = list(tracked)
    as_of = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    fresh = incoming.select(key, *tracked).withColumns(
        {effective: as_of, end: F.lit(None).cast("date"), current: F.lit(True)})
    if dim is None:
        return fresh
    cur = dim.filter(F.col(current))
    cmp = F.lit(True)
    for c in tracked:
        cmp = cmp & F.col(f"_n.{c}").eqNullSafe(F.col(f"_c.{c}"))
    pairs = fresh.alias("_n").join(cur.alias("_c"), F.col(f"_n.{key}") == F.col(f"_c.{key}"), "left")
    changed = pairs.filter(F.col(f"_c.{key}").isNull() | ~cmp).select("_n.*")
    closing = changed.select(key).withColumn("_close", F.lit(True))
    updated = dim.join(closing, key, "left").withColumn(
        end, F.when(F.col(current) & F.col("_close").isNotNull(), as_of).otherwise(F.col(end))
    ).withColumn(
        current, F.when(F.col(current) & F.col("_close").isNotNull(), F.lit(False)).otherwise(F.col(current))
    ).drop("_close")
    return updated.select(*fresh.columns).unionByName(changed.select(*fresh.columns))


def scd2_on_change_replay(appearances: DataFrame, key: str, tracked: Sequence[str], file_col: str,
                          effective: str = "effective_date", end: str = "end_date",
                          current: str = "is_current") -> DataFrame:
    """The dimension after applying every file with :func:`scd2_on_change`.

    ``appearances`` holds one row per key per applied file.  A version starts
    wherever the tracked values differ null-safely from the key's previous
    appearance (the current row always equals the previous appearance), and
    it ends at the next version's start.  Two window passes per key.
    """
    tracked = list(tracked)
    w = Window.partitionBy(key).orderBy(file_col)
    prev = F.lag(F.struct(*tracked)).over(w)
    starts = appearances.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*tracked)))
    wv = Window.partitionBy(key).orderBy(file_col)
    nxt = F.lead(file_col).over(wv)
    return starts.select(key, F.col(file_col).alias(effective), *tracked, nxt.alias(end)).withColumn(
        current, F.col(end).isNull())


# --- versioned tables --------------------------------------------------------

def read_as_of(versions: DataFrame, version: int | None = None, ts=None, version_col: str = "_version",
               ts_col: str = "_commit_timestamp", op_col: str = "_operation") -> DataFrame:
    """A table stored as versioned batches, read as of a version or a time.

    Each batch carries its version, commit time and operation (``append`` or
    ``overwrite``); the state is every batch from the last overwrite at or
    before the target up to the target.
    """
    if version is None and ts is None:
        target = versions.select(F.max(version_col)).scalar()
    elif version is not None:
        target = F.lit(version)
    else:
        target = versions.filter(F.col(ts_col) <= F.lit(ts)).select(F.max(version_col)).scalar()
    upto = versions.filter(F.col(version_col) <= target)
    base = upto.filter(F.col(op_col) == "overwrite").select(F.max(version_col)).scalar()
    start = F.coalesce(base, F.lit(-(2 ** 62)))
    return upto.filter(F.col(version_col) >= start)
