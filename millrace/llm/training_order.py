"""Token sequences in a reproducible random order, as shards of fixed-size records.

A keyed Feistel permutation of the sequences' numbers gives their order, so no
sort key is drawn or stored.  A shard holds the records of a range of slots end
to end, each at a multiple of the record size, so a reader can stop anywhere
and resume.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function


@dataclass(frozen=True)
class Permutation:
    """A permutation of 0 to ``size`` - 1 that depends on ``key``.

    The Feistel network permutes the next power of 4; values that leave the
    range go through it again until they come back.
    """

    size: int
    key: int = 0
    rounds: int = 6

    @property
    def half_bits(self) -> int:
        return max((max(self.size - 1, 1).bit_length() + 1) // 2, 1)

    def _mixed(self, half: np.ndarray, turn: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            x = half + np.uint64((self.key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03 + 1) % 2**64)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return (x ^ (x >> np.uint64(31))) & np.uint64((1 << self.half_bits) - 1)

    def _network(self, values: np.ndarray, turns) -> np.ndarray:
        bits, low = np.uint64(self.half_bits), np.uint64((1 << self.half_bits) - 1)
        left, right = values >> bits, values & low
        for turn in turns:
            left, right = right, left ^ self._mixed(right, turn)
        return left << bits | right

    def _walk(self, values: np.ndarray, step) -> np.ndarray:
        out = step(values.astype(np.uint64))
        while len(away := np.flatnonzero(out >= self.size)):
            out[away] = step(out[away])
        return out.astype(np.int64)

    def slots(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, lambda v: self._network(v, range(self.rounds)))

    def positions(self, slots: np.ndarray) -> np.ndarray:
        """The inverse of ``slots``."""
        bits, low = np.uint64(self.half_bits), np.uint64((1 << self.half_bits) - 1)

        def swapped(values: np.ndarray) -> np.ndarray:
            return (values & low) << bits | values >> bits

        return self._walk(slots, lambda v: swapped(self._network(swapped(v), reversed(range(self.rounds)))))


def narrow_ids(tokens: Column) -> Column:
    """Little-endian 32-bit ids as 16-bit ones; ids of 65,536 and more are an error."""
    def make():
        def convert(batch: pa.Array) -> pa.Array:
            lists = [np.frombuffer(ids or b"", "<u4") for ids in batch.to_pylist()]
            if any(len(ids) and ids.max() > 0xFFFF for ids in lists):
                raise ValueError("an id does not fit into 16 bits")
            return pa.array([ids.astype("<u2").tobytes() for ids in lists], pa.binary())
        return convert

    return batch_function(make, "binary")(tokens)


def _shards(batches: Iterator[pa.RecordBatch], record_bytes: int) -> Iterator[pa.RecordBatch]:
    """Joins the records of each shard; they come in order."""
    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        records = [data or b"" for data in rows["tokens"].to_pylist()]
        ends = pa.array([0, len(rows)], pa.int32())
        return pa.RecordBatch.from_arrays([
            rows["shard"].combine_chunks()[:1], pa.array([len(rows)], pa.int64()),
            pa.ListArray.from_arrays(ends, rows["source"].combine_chunks()),
            pa.ListArray.from_arrays(ends, pa.array(map(len, records), pa.int32())),
            pa.array([b"".join(data.ljust(record_bytes, b"\0") for data in records)], pa.binary())],
            names=["shard", "n_records", "sources", "lengths", "records"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch["shard"].to_numpy()
        cuts = [0, *(1 + np.flatnonzero(np.diff(shard))).tolist(), len(shard)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and end > begin and held[0]["shard"][0].as_py() != shard[begin]:
                yield joined(held)
                held = []
            if end > begin:
                held.append(batch.slice(begin, end - begin))
    if held:
        yield joined(held)


def write_shards(sequences: DataFrame, record_bytes: int, path: str, shards: int, key: int = 0,
                 tokens: str = "tokens") -> DataFrame:
    """Writes the sequences in a random order that depends on ``key``, as about equal ``shards``, and returns where each lies.

    The result has the other columns of ``sequences``, ``slot`` (its place in
    the whole order: every number from 0 once), ``shard``, ``byte_offset`` and
    ``length_bytes``.  In ``path``, a Parquet table in the order of ``shard``,
    ``records`` holds the records of a shard end to end: ``tokens``, filled up
    with zero bytes to ``record_bytes``, with the true ``lengths`` beside them.
    A reader can thus start anywhere.  Null tokens count as empty, and longer
    ones than a record are an error.

    A sequence's number is its place in the input, by partition and row; the
    permutation scatters these numbers evenly over their range, so ranges of
    equal width are the shards.  That needs neither a count nor a sample, and
    moves every sequence once.  The input's rows have to come in the same
    order each time they are computed, as from files.
    """
    spark = sequences.sparkSession
    order = Permutation(max(sequences.rdd.getNumPartitions(), 1) << 33, key)

    def make():
        return lambda positions: pa.array(order.slots(positions.to_numpy(zero_copy_only=False)), pa.int64())

    size = F.octet_length(tokens)
    checked = F.when(size > record_bytes, F.raise_error(F.format_string(
        f"tokens of %d bytes do not fit a record of {record_bytes}", size))).otherwise(F.col(tokens))
    others = sequences.drop(tokens)
    rows = sequences.select(F.struct(*others.columns).alias("source"), checked.alias("tokens"),
                            batch_function(make, "long")(F.monotonically_increasing_id()).alias("number"))
    tasks = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1))
    width = -(-order.size // shards)
    placed = rows.withColumn("shard", F.floor(F.col("number") / width).cast("long")).repartitionById(
        tasks, F.floor(F.col("shard") * tasks / shards).cast("int")).sortWithinPartitions("number")
    source = others.schema.simpleString()
    schema = f"shard long, n_records long, sources array<{source}>, lengths array<int>, records binary"
    placed.select("shard", "source", "tokens").mapInArrow(lambda batches: _shards(batches, record_bytes), schema).write.option(
        "compression", "zstd").parquet(path)

    before = F.sum("n_records").over(Window.orderBy("shard")) - F.col("n_records")  # one row per shard
    index = spark.read.parquet(path)
    starts = index.select("shard", before.alias("first_slot"))
    placed = index.select("shard", F.posexplode(F.arrays_zip("sources", "lengths")).alias("at", "record")).join(starts, "shard")
    return placed.select("record.sources.*", (F.col("first_slot") + F.col("at")).alias("slot"), "shard",
                         (F.col("at").cast("long") * record_bytes).alias("byte_offset"), F.col("record.lengths").alias("length_bytes"))
