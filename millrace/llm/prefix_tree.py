"""The tree of shared beginnings of many chat conversations.

Conversations are sorted by the digests of their prefixes, so those that begin
alike lie side by side.  Each row knows how many turns it shares with the one
before (LCP); a prefix of ``depth`` turns belongs to the rows around it between
which no LCP falls below ``depth``.  A sparse table of range minima finds both
ends of that interval by binary search, for every prefix on its own.

Spark sorts the conversations into slices, and each task reads its slice in
blocks of bounded size.  Prefixes that reach over the edge of a block leave
partial figures there, which are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function
from millrace.llm.tables import write_and_read
from millrace.session import shared_root

BLOCK_TURNS = 200_000
FIGURES = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
PARTS = f"key binary, parent_key binary, depth int, whole boolean, parent_conv_id long, {FIGURES}"
ENDS = "key binary, first_id long, ids array<long>"


class RangeMinimum:
    """Least value of any range of ``values``, from a table of the minima over ranges of 1, 2, 4, ..."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of the ranges from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - 2**k])
        return out

    def reach(self, start: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, going by ``step`` (1 or -1), are at least ``limit``."""
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1) if len(self.levels[0]) else ():
            first = start + count if step > 0 else start - count - 2**k + 1
            inside = (first >= 0) & (first < len(self.levels[k]))
            count += np.where(inside & (self.levels[k][np.where(inside, first, 0)] >= limit), 2**k, 0)
        return count


def member_intervals(shared: RangeMinimum, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of those that share the first ``depths`` turns of ``rows``.

    Value i of ``shared`` is the LCP of rows i and i + 1.
    """
    return rows - shared.reach(rows - 1, depths, -1), rows + shared.reach(rows, depths, 1)


def shared_turns(offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """LCP of each row and the next, for rows of prefix digests that lie end to end in ``keys``."""
    sizes = np.diff(offsets)
    both = np.minimum(sizes[:-1], sizes[1:])
    place = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    same = keys[np.repeat(offsets[:-2], both) + place] == keys[np.repeat(offsets[1:-1], both) + place]
    return np.bincount(np.repeat(np.arange(len(both)), both), same, len(both)).astype(np.int64)


def block_prefixes(ids: np.ndarray, offsets: np.ndarray, keys: np.ndarray, weights: np.ndarray, before: int,
                   after: int) -> dict[str, np.ndarray]:
    """Every prefix of a block of sorted conversations, with the figures of its members in the block.

    ``before`` and ``after`` are the LCPs with the rows around the block, -1
    where there is none.  Figures of a prefix that goes on beyond the block
    can be added to those of its other blocks, except for the least id.
    """
    sizes, between = np.diff(offsets), shared_turns(offsets, keys)
    shared, least_id = RangeMinimum(between), RangeMinimum(ids)
    previous, following = np.concatenate([[before], between]), np.concatenate([between, [after]])
    new = previous + 1  # least depth that begins with this row
    new[0] = 0  # longer prefixes of the block before go on here
    count = np.maximum(sizes + 1 - new, 0)
    first_prefix = np.cumsum(count) - count
    rows = np.repeat(np.arange(len(ids)), count)
    depths = np.arange(count.sum()) - np.repeat(first_prefix - new, count)
    left, right = member_intervals(shared, rows, depths)

    parents = np.maximum(depths - 1, 0)
    parent_row, _ = member_intervals(shared, rows, parents)
    parent = first_prefix[parent_row] + parents - new[parent_row]
    begins = depths > previous[rows]
    children = np.bincount(parent[begins & (depths > 0)], minlength=len(rows))

    def total(values: np.ndarray) -> np.ndarray:
        until = np.concatenate([[0], np.cumsum(values)])
        return until[right + 1] - until[left]

    until = np.concatenate([[0], np.cumsum(weights)])

    def weight(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Weight of the first ``turns`` turns of a row."""
        return until[offsets[row] + turns] - until[offsets[row]]

    row = np.arange(len(ids))
    full = weight(row, sizes)
    members = right - left + 1
    once = total(full - weight(row, np.maximum(previous, 0)))
    above = np.maximum(parents - np.maximum(previous[rows], 0), 0)  # turns of the first member that begin above the prefix
    once -= weight(rows, np.maximum(previous[rows], 0) + above) - weight(rows, np.maximum(previous[rows], 0))
    ids_of = least_id.least(left, right)
    whole = ~((rows == 0) & (depths <= before)) & ~((right == len(ids) - 1) & (depths <= after))
    key = np.where(depths > 0, offsets[rows] + depths - 1, -1)
    return {"key": key, "parent_key": np.where(depths > 1, key - 1, -1), "depth": depths, "whole": whole,
            "parent_known": whole[parent] & (depths > 0), "parent_conv_id": ids_of[parent], "conv_id": ids_of,
            "n_convs": members, "n_children": children, "n_leaves": total(following < sizes),
            "saved_tokens": total(full) - members * weight(rows, parents) - once}


def sorted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations in the order of their prefixes, in slices that stay as they are.

    Adds ``keys``, a digest of each prefix, and ``weights``, the UTF-8 bytes
    of each turn; ``shared_before`` and ``shared_after`` are the LCPs around
    the slice.  Equal conversations are ordered by id, so that a large group of
    them spreads over many slices.
    """
    spark = conversations.sparkSession
    shared_root(spark)  # checkpoints need a folder

    def text(value):
        return F.coalesce(value.cast("string"), F.lit(""))

    turns = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), lambda t: F.struct(
        F.sha2(F.concat(F.length(text(t.role)), F.lit(" "), text(t.role), text(t.text)).cast("binary"), 256).alias("digest"),
        F.octet_length(text(t.text)).cast("long").alias("weight")))

    def make():
        def prefixes(digests: pa.Array) -> pa.Array:
            return pa.array([list(accumulate(row, lambda key, digest: blake2b(key + digest.encode(), digest_size=16).digest(),
                                             initial=b""))[1:] for row in digests.to_pylist()], pa.list_(pa.binary()))
        return prefixes

    rows = conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")).select(
        "conv_id", batch_function(make, "array<binary>")(F.col("turns.digest")).alias("keys"),
        F.col("turns.weight").alias("weights"))
    stored = write_and_read(rows, "conversations")
    slices = stored.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id").withColumn(
        "slice", F.spark_partition_id()).checkpoint()
    edges = slices.groupBy("slice").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))  # one row per slice
    order = Window.orderBy("slice")

    def shared(one, other):
        same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
        return F.when(one.isNull() | other.isNull(), -1).otherwise(F.size(same))

    around = edges.select("slice", F.lag("last").over(order).alias("previous"), "first", "last",
                          F.lead("first").over(order).alias("next")).select(
        "slice", shared(F.col("previous"), F.col("first")).alias("shared_before"),
        shared(F.col("last"), F.col("next")).alias("shared_after"))
    return slices.join(F.broadcast(around), "slice").drop("slice")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids, offsets, keys, weights and outer LCPs of each block of at most ``BLOCK_TURNS`` turns or one conversation."""
    def arrays(rows: pa.Table):
        keys, weights = rows["keys"].combine_chunks(), rows["weights"].combine_chunks()
        flat = keys.flatten().cast(pa.binary(16))
        offsets = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))])
        data = np.frombuffer(flat.buffers()[1] or b"", "V16", len(flat), 16 * flat.offset) if len(flat) else np.zeros(0, "V16")
        return rows["conv_id"].to_numpy(), offsets, data, weights.flatten().to_numpy(zero_copy_only=False)

    held, before = None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        cost = np.cumsum(table["keys"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        cuts = [0, *(1 + np.flatnonzero(np.diff(cost // BLOCK_TURNS))).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            part = table.slice(a, b - a)
            if held is None:
                before = part["shared_before"][0].as_py()
            else:
                ids, offsets, keys, _ = arrays(pa.concat_tables([held.slice(len(held) - 1), part.slice(0, 1)]))
                after = int(shared_turns(offsets, keys)[0])
                yield *arrays(held), before, after
                before = after
            held = part
    if held is not None:
        yield *arrays(held), before, held["shared_after"][0].as_py()


def _binary(keys: np.ndarray, at: np.ndarray) -> pa.Array:
    """The keys at the places ``at``, with an empty one for -1."""
    data = np.concatenate([keys, np.zeros(1, "V16")])[at]
    offsets = np.concatenate([[0], np.cumsum(np.where(at < 0, 0, 16))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[at >= 0].tobytes())])


def _prefix_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, offsets, keys, weights, before, after in _blocks(batches):
        found = block_prefixes(ids, offsets, keys, weights, before, after)
        figures = [pa.array(found[name], pa.int64()) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
        yield pa.RecordBatch.from_arrays(
            [_binary(keys, found["key"]), _binary(keys, found["parent_key"]), pa.array(found["depth"], pa.int32()),
             pa.array(found["whole"]), pa.array(found["parent_conv_id"], pa.int64(), mask=~found["parent_known"]), *figures],
            names=["key", "parent_key", "depth", "whole", "parent_conv_id", "conv_id", "n_convs", "n_children", "n_leaves",
                   "saved_tokens"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, offsets, keys, *_ in _blocks(batches):
        last = np.where(np.diff(offsets) > 0, offsets[1:] - 1, -1)
        ending = np.concatenate([keys, np.zeros(1, "V16")])[last]
        starts = np.flatnonzero(np.concatenate([[True], (ending[1:] != ending[:-1]) | ((last[1:] < 0) != (last[:-1] < 0))]))
        lists = pa.ListArray.from_arrays(np.concatenate([starts, [len(ids)]]).astype(np.int32), pa.array(ids, pa.int64()))
        yield pa.RecordBatch.from_arrays([_binary(keys, last[starts]), pa.array(ids[starts], pa.int64()), lists],
                                         names=["key", "first_id", "ids"])


def prefix_nodes(ordered: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``sorted_conversations``, the empty one included.

    ``key`` and ``parent_key`` identify it and the one a turn shorter (null for
    the root); ``conv_id`` is its least member, ``n_convs`` counts them.
    ``n_leaves`` and ``saved_tokens``, the bytes that storing each shared turn
    once would save, cover everything that begins with it.
    """
    parts = write_and_read(ordered.mapInArrow(_prefix_parts, PARTS), "prefixes")
    merged = parts.where("not whole").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    split = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    nodes = parts.where("whole").unionByName(merged, allowMissingColumns=True).drop("whole")
    root = F.col("depth") == 0
    return nodes.withColumn("parent_key", F.when(~root, F.col("parent_key"))).join(split, "parent_key", "left").withColumn(
        "parent_conv_id", F.when(~root, F.coalesce("parent_conv_id", "found"))).drop("found")


def ending_conversations(ordered: DataFrame) -> DataFrame:
    """``key`` of each prefix that is a whole conversation, with the ids of those in order.

    A large group of equal conversations has many rows, in the order of ``first_id``.
    """
    return ordered.mapInArrow(_ends, ENDS)
