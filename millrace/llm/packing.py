"""Packing tokenised documents into sequences of a fixed length.

Best fit runs over the histogram of lengths, not over documents: the plan says
how many sequences take how many pieces of each length, and where.  It has a
few rows per length however large the corpus is.  Each piece then takes the
planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function, worker_state
from millrace.llm.tables import write_and_read
from millrace.llm.token_counts import byte_letters

#: The split pattern of byte-level vocabularies in the style of GPT-2.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "array<struct<start: long, length: int, tokens: binary>>"
CACHED_CHUNKS = 250_000


class ChunkTokenizer(dict):
    """Token ids of texts by a byte-level vocabulary, as little-endian 32-bit integers.

    A space that stands before a sign always begins a token, so what lies
    between two such spaces has the same ids in every text and is kept.
    Special strings in a text become their own ids.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        described = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in described["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def direct(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all", disallowed_special=()), "<i4").tobytes()

    def __missing__(self, chunk: str) -> bytes | None:
        """The ids of a chunk with the space before it; None if white space goes on after that space."""
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = None if not chunk or chunk[0].isspace() else self.direct(" " + chunk)
        return ids

    def encode(self, text: str) -> bytes:
        first, *chunks = text.split(" ")
        found = list(map(self.__getitem__, chunks))
        return self.direct(text) if None in found else self.direct(first) + b"".join(found)


def tokenize_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 2,
                    text: str = "text") -> DataFrame:
    """One row per piece of a document: ``piece``, ``start``, ``length`` and ``tokens``.

    A document is its token ids and ``end_id``; null texts count as empty.
    Only documents over ``capacity`` tokens are cut: all pieces but the first
    then have ``capacity`` tokens.  ``tokens`` has little-endian 32-bit ids.
    The text is left out; input columns of the new names are replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<i4").tobytes()

    def make():
        tokenizer = worker_state(ChunkTokenizer, vocabulary)

        def cut(value: str | None) -> list[dict]:
            ids = tokenizer.encode(value or "") + end
            n = len(ids) // 4
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            return [{"start": a, "length": b - a, "tokens": ids[4 * a:4 * b]} for a, b in zip(starts, [*starts[1:], n])]

        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("tokens", pa.binary())]))
        return lambda texts: pa.array([cut(t) for t in texts.to_pylist()], kind)

    others = [c for c in docs.columns if c not in (text, "piece", "start", "length", "tokens")]
    cut = docs.select(*others, batch_function(make, PIECES)(F.col(text)).alias("_pieces"))
    return cut.select(*others, F.posexplode_outer("_pieces").alias("piece", "_piece")).select(
        *others, "piece", "_piece.start", "_piece.length", "_piece.tokens")


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts: rows of (length, first rank, end rank, first sequence, pieces in each, offset).

    Sequences with equal room are kept as ranges of sequence numbers.  The
    tightest room that fits a length takes as many pieces of it as go in,
    since the room left is then the tightest of all.
    """
    plan, rooms, ranges, opened = [], [], {}, 0  # rooms: sorted; ranges: room -> [(first sequence, count)]

    def put(room: int, first: int, count: int) -> None:
        if count and room:
            if room not in ranges:
                ranges[room] = []
                insort(rooms, room)
            ranges[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count = -(-left // (capacity // length))
                put(capacity, opened, count)
                opened += count
                continue
            room = rooms[at]
            first, count = ranges[room].pop()
            if not ranges[room]:
                del ranges[room], rooms[at]
            each = min(room // length, left)
            used = min(count, left // each)
            plan.append((length, rank, rank + used * each, first, each, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, count - used)
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: each piece's sequence, and its place there without gaps.

    Input columns of these names are replaced.  Lengths that are null or not
    from 1 to ``capacity`` get null in both.  The pieces are written once to
    the shared folder, which fixes their order, and numbered by file part and
    length, so that no task gathers all pieces of a frequent length.
    """
    row, group = F.col("_row"), [length, "_part"]
    marked = pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id())
    stored = write_and_read(marked, "pieces").withColumn("_part", F.shiftright(row, 33))
    counts = stored.where(F.col(length).between(1, capacity)).groupBy(*group).agg(F.count("*").alias("_count"))
    before = F.sum("_count").over(Window.partitionBy(length).orderBy("_part")) - F.col("_count")
    ranked = stored.join(counts.select(*group, before.alias("_before")), group, "left").withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy(*group).orderBy("_row")) - 1)
    histogram = {r[0]: r[1] for r in counts.groupBy(length).agg(F.sum("_count")).collect()}  # at most `capacity` rows
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), "_length int, _from long, _until long, _first long, _each long, _offset int")
    place = F.col("_rank") - F.col("_from")
    fits = (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_until"))
    return ranked.join(F.broadcast(plan), fits, "left").select(
        *[c for c in marked.columns if c != "_row"],
        (F.col("_first") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col(length)).cast("long").alias("offset"))
