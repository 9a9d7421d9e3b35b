"""Groups of documents whose word shingles have a high Jaccard similarity, found exactly.

The join treats small and large sets differently.  A small set lists all its
subsets that are large enough to be its overlap with a partner, so partners
share one.  A large set looks itself up in the inverted lists of its rarest
shingles, as many as make sure that partners meet in at least ``MET`` lists.
The set size at which lists become cheaper than subsets follows from their
costs.  The shingles of all documents are counted first, and those that many
documents share come last, which keeps the lists short however large the corpus
is.  Any order of the shingles gives the same groups.

Sets that meet in a list are first compared with the pivot of that list only,
the one with the most common shingles.  That links groups of copies, however
large, with as many comparisons as they have members.  Pairs that are still in
different groups come next, so no link between groups is missed.  Those in a
short list are all compared.  The sets of a long list may be alike without
linking, so there the join runs on their differences from the pivot: a set that
doesn't link to the pivot shares part of its difference with each set that it
does link to, and differences meet in lists of their own, rarest first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function
from millrace.llm.components import connected_components
from millrace.llm.tables import write_and_read

#: Inverted lists in which two similar large sets meet at least.
MET = 3
#: Shingles are counted by the first 40 bits of their hashes.
CODE_SHIFT = np.uint64(24)
#: Places in the bitmap that tells which texts to make sets of.
ID_PLACES = 1 << 26


def scrambled(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles; a shorter text is one shingle, an empty one has none.

    Bytes know only ASCII: ``lower`` changes A-Z, and ``split`` parts words at
    the space and the controls 9 to 13.
    """
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:len(found) - size + 1 + i]
    found = np.sort(scrambled(total))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


@dataclass(frozen=True)
class SimilarityJoin:
    """Documents link when ``100 * intersection >= percent * union`` of their ``words``-word shingles.

    ``list_cost`` is the cost of one entry in an inverted list, which is read,
    joined and compared, against that of one subset.  Shingles in more than
    ``frequent`` documents come last, the most frequent ones at the end.  At
    most ``max_frequent`` of them are broadcast, the most frequent ones.  Sets
    are compared in places of about ``part`` sets, or twice as many.  Lists of
    more than ``long_list`` sets join on differences.
    """

    words: int = 5
    percent: int = 80
    list_cost: int = 8
    frequent: int = 8
    max_frequent: int = 4_000_000
    part: int = 2048
    long_list: int = 64

    def missing(self, n: int) -> int:
        """The most shingles of a set of ``n`` that a partner can lack."""
        return n * (100 - self.percent) // 100

    def subsets(self, n: int) -> int:
        return sum(comb(n, k) for k in range(self.missing(n) + 1))

    @cached_property
    def boundary(self) -> int:
        """The least set size for which inverted lists cost less than listing subsets."""
        n = 1
        while self.subsets(n) <= self.list_cost * (self.missing(n) + MET):
            n += 1
        return n

    def subset_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Hashes of the subsets of a small set that can be its overlap with a partner."""
        n = len(hashes)
        if not n or n >= self.boundary:
            return hashes[:0]
        with np.errstate(over="ignore"):
            mixed = scrambled(hashes, 1)
            gone = [np.array(list(combinations(range(n), k)), np.int64).reshape(comb(n, k), k)
                    for k in range(self.missing(n) + 1)]
            return np.concatenate([scrambled(mixed.sum(dtype=np.uint64) - mixed[g].sum(axis=1, dtype=np.uint64), 2)
                                   for g in gone])

    def rarest(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The shingles, by their ``counts``, whose lists a large set looks itself up in.

        Sets just under the boundary have lists too, as they may meet larger ones.
        """
        n = len(hashes)
        if not n or 100 * n < self.percent * self.boundary:
            return hashes[:0]
        return hashes[np.argsort(counts, kind="stable")[:self.missing(n) + MET]]

    def differences(self, hashes: np.ndarray, pivot: np.ndarray, linked: bool,
                    common: Callable[[np.ndarray], np.ndarray]) -> tuple[int, np.ndarray]:
        """The size of a set's difference from its pivot, and the rarest part of that difference.

        Sets A and B with differences a and b link if a and b have at least
        ``(a + b - r * (A + B)) / 2`` shingles in common, where r is
        ``(100 - percent) / (100 + percent)``.  Of two sets in different groups
        one doesn't link to the pivot, which gives the least overlap from each
        side.  Partners share one of the shingles that come before it.
        """
        new, gone = (np.setdiff1d(*pair, assume_unique=True) for pair in ((hashes, pivot), (pivot, hashes)))
        size, less, more = len(new) + len(gone), 100 - self.percent, 100 + self.percent
        if linked:
            overlap = (more * size + less * (len(pivot) - len(hashes))) // (2 * more) + 1
        else:
            overlap = -((less * (len(hashes) + len(pivot)) - more * size) // 200)
        # a shingle of the pivot that most sets have is one that few lack
        rarity = np.concatenate([common(new), 1 + common(pivot).max() - common(gone)])
        found = np.concatenate([new, gone])
        return size, found[np.lexsort((found, rarity))[:max(size - overlap + 1, 0)]]

    def differences_allow(self, x: str, y: str) -> Column:
        """Whether two sets can link whose differences have nothing in common before their places ``at``."""
        left = F.least(F.col(f"{x}.gap") - F.col(f"{x}.at"), F.col(f"{y}.gap") - F.col(f"{y}.at"))
        return ((100 + self.percent) * (F.col(f"{x}.gap") + F.col(f"{y}.gap") - 2 * left)
                <= (100 - self.percent) * (F.col(f"{x}.n") + F.col(f"{y}.n")))

    def least_met(self, one: Column, other: Column) -> Column:
        """Lists in which partners of these sizes meet at least.

        Of two sets, take the one whose last list comes first in the order.
        Each of its lists holds the partner too, unless the partner lacks that
        shingle, and it lacks no more than the sizes allow.
        """
        shared = F.ceil(self.percent * (one + other) / (100 + self.percent))

        def met(n: Column) -> Column:
            return F.least(n, F.floor(n * (100 - self.percent) / 100) + MET) - (n - shared)

        large = F.greatest(one, other) >= self.boundary
        return F.when(large, F.greatest(F.least(met(one), met(other)), F.lit(1))).otherwise(1)

    def linked(self, one: np.ndarray, other: np.ndarray) -> bool:
        low, high = sorted((len(one), len(other)))
        if 100 * low < self.percent * high:
            return False
        shared = low + high - len(np.union1d(one, other))
        return 100 * shared >= self.percent * (low + high - shared)


def commonness(hashes: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts`` of hashes whose first 40 bits are among the sorted ``frequent`` ones, and 0 for others."""
    if not len(frequent):
        return np.zeros(len(hashes), np.int64)
    codes = hashes >> CODE_SHIFT
    at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    return np.where(frequent[at] == codes, counts[at], 0).astype(np.int64)


def _node(hashes: np.ndarray) -> int | None:
    """One integer that stands for a whole set; equal sets have the same."""
    if not len(hashes):
        return None
    with np.errstate(over="ignore"):
        return int(scrambled(scrambled(hashes, 5).sum(dtype=np.uint64)[None], len(hashes)).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *(a.view(np.int64) for a in arrays)]))


def _profiles(join: SimilarityJoin, frequent: Broadcast) -> Callable[..., Column]:
    """Struct of ``node``, ``n`` (set size), ``central`` (how common its shingles are) and ``keys``.

    Keys are the subsets of a small set and the lists of a large one.
    """
    def make():
        def convert(texts: pa.Array) -> pa.Array:
            sets = [shingles(t.as_py() or "", join.words) for t in texts]
            counts = [commonness(s, *frequent.value) for s in sets]
            keys = [np.concatenate([join.subset_keys(s), join.rarest(s, c)]) for s, c in zip(sets, counts)]
            central = [float(np.log1p(c).sum() / max(len(c), 1)) for c in counts]
            return pa.StructArray.from_arrays(
                [pa.array(map(_node, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array(central, pa.float32()), _lists(keys)], ["node", "n", "central", "keys"])
        return convert

    return batch_function(make, "node long, n long, central float, keys array<long>")


def _hashes(join: SimilarityJoin) -> Callable[..., Column]:
    """Struct of ``node`` and the sorted ``hashes`` of its set."""
    def make():
        def convert(texts: pa.Array) -> pa.Array:
            sets = [shingles(t.as_py() or "", join.words) for t in texts]
            return pa.StructArray.from_arrays([pa.array(map(_node, sets), pa.int64()),
                                               pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "hashes"])
        return convert

    return batch_function(make, "node long, hashes binary")


def _id_place(doc_id: str) -> Column:
    """The place of an id in the bitmap, from 1 on."""
    return 1 + F.pmod(F.xxhash64(doc_id), F.lit(ID_PLACES))


def _sets_of(texts: DataFrame, owners: DataFrame, join: SimilarityJoin) -> DataFrame:
    """``node`` and sorted ``hashes`` of the sets of the texts whose ``doc_id`` is an ``owner``, and of few others.

    A bitmap of the owners, whose size doesn't depend on their number, goes to
    every task.  So texts are read in place, and neither they nor the sets of
    all other texts are moved to find those of the owners.
    """
    place = _id_place("owner")
    rows = owners.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bitmap = np.zeros((ID_PLACES // 32768, 4096), np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy() - 1
            owned = batch["text"].filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            sets = [shingles(t.as_py() or "", join.words) for t in owned]
            yield pa.record_batch([pa.array(map(_node, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                  ["node", "hashes"])

    return texts.select(_id_place("doc_id").alias("place"), "text").mapInArrow(make, "node long, hashes binary")


def frequent_shingles(texts: DataFrame, join: SimilarityJoin) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of the shingles that many documents share, and in how many of all documents they are.

    Shingles travel in four bytes each, as blocks for ranges of codes, and each
    range is counted in one place.  There are more ranges for more documents.
    """
    bits = 8 + (texts.count() >> 20).bit_length()
    starts = np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([shingles(t.as_py() or "", join.words) for t in batch["text"]] or [starts[:0]]))
            codes = (found >> CODE_SHIFT).astype(np.uint32)  # the range tells the first bits
            blocks = np.split(codes, np.searchsorted(found, starts[1:]))
            full = [i for i, block in enumerate(blocks) if len(block)]
            yield pa.record_batch([pa.array(full, pa.int32()), pa.array([blocks[i].tobytes() for i in full], pa.binary())],
                                  ["range", "codes"])

    def count(blocks: pa.Table) -> pa.Table:
        codes = np.sort(np.concatenate([np.frombuffer(block.as_py(), np.uint32) for block in blocks["codes"]]))
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        counts = np.diff(np.append(first, len(codes)))
        many = counts > join.frequent
        prefix = blocks["range"][0].as_py() >> (bits - 8) << 32
        return pa.table({"code": codes[first[many]].astype(np.int64) + prefix, "count": counts[many].astype(np.int32)})

    counts = texts.select("text").mapInArrow(deal, "range int, codes binary").groupBy("range").applyInArrow(
        count, "code long, count int")
    rows = write_and_read(counts, "shingle-counts").orderBy(F.desc("count"), "code").limit(join.max_frequent).toArrow()
    codes = rows["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], rows["count"].to_numpy()[order]


def _compared(pairs: DataFrame, texts: DataFrame, members: DataFrame, join: SimilarityJoin, frequent: Broadcast) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are similar, as ``linked`` ones.

    Pairs with ``differ`` come back in any case, with the set size ``n`` of
    ``a``, the size ``gap`` of its difference from its pivot ``b``, and ``keys``
    for the rarest part of that difference.

    Sets are made again from the texts of one owner each, for the nodes in
    ``pairs`` alone.  Nodes that pairs connect are compared in one place, so a
    set travels once, not once per pair.  A large group of connected nodes is
    cut into parts, and each two of its parts are compared in a place of their own.
    """
    places = connected_components(pairs)
    sizes = places.groupBy("component").agg(F.ceil(F.count("*") / join.part).alias("parts"))
    split = write_and_read(places.join(sizes, "component").select(
        "node", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part"),
        # small groups share places, as there may be very many
        F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(
            pairs.count() // join.part + 12))).alias("place")), "set-places")

    owners = members.join(split, "node").groupBy("node").agg(F.min("doc_id").alias("owner"))
    sets = _sets_of(texts, owners, join)
    sent = sets.join(split, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "hashes", "place", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    ends = [split.select(F.col("node").alias(end), F.col("place").alias(f"place_{end}"), F.col("part").alias(f"part_{end}"))
            for end in "ab"]
    asked = pairs.join(ends[0], "a").join(ends[1], "b").select(
        "a", "b", "differ", F.col("place_a").alias("place"), F.least("part_a", "part_b").alias("low"), F.greatest("part_a", "part_b").alias("high"))

    def compare(held: pa.Table, rows: pa.Table) -> pa.Table:
        hashes = {node: np.frombuffer(data, np.uint64)
                  for node, data in zip(held["node"].to_pylist(), held["hashes"].to_pylist())}
        found = []
        for a, b, differ in zip(*(rows[name].to_pylist() for name in ("a", "b", "differ"))):
            linked, gap, keys = join.linked(hashes[a], hashes[b]), 0, np.zeros(0, np.uint64)
            if differ:
                gap, rare = join.differences(hashes[a], hashes[b], linked, lambda s: commonness(s, *frequent.value))
                keys = scrambled(rare ^ scrambled(np.array([b]), 3), 4)
            if linked or differ:
                found.append((a, b, linked, len(hashes[a]), gap, keys))
        *columns, keys = zip(*found) if found else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        return pa.table([*map(pa.array, columns, kinds), _lists(keys)], ["a", "b", "linked", "n", "gap", "keys"])

    place = ["place", "low", "high"]
    return sent.groupBy(*place).cogroup(asked.groupBy(*place)).applyInArrow(
        compare, "a long, b long, linked boolean, n long, gap long, keys array<long>")


def _across_groups(lists: DataFrame, groups: DataFrame, join: SimilarityJoin, label: str) -> tuple[DataFrame, Column]:
    """The lists that hold sets of different groups, and the condition on which two sets ``x`` and ``y`` of a list can link."""
    labelled = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("key")
    open_lists = write_and_read(labelled.join(mixed, "key"), label)
    smaller, larger = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    return open_lists, ((F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
                        & (F.col("x.component") != F.col("y.component")) & (100 * smaller >= join.percent * larger))


def _grouped(docs: DataFrame, join: SimilarityJoin, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``node``, ``n``, ``component`` (of nodes) and ``component_id`` (its smallest id) of each row."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(texts, join))
    sets = write_and_read(texts.select("doc_id", _profiles(join, frequent)(F.col("text")).alias("s")).select("doc_id", "s.*"),
                          "set-profiles")
    members = sets.select("doc_id", "node", "n")
    # both sides of the join need the same columns, so that Spark moves the entries once
    entries = sets.select("node", "n", "central", F.explode("keys").alias("key")).repartition("key")
    shared = entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("greatest"), F.max(
        F.struct("central", "node", "n")).alias("pivot")).where("least < greatest").select("key", F.col("pivot.node").alias("pivot"))
    lists = write_and_read(entries.join(shared, "key").distinct(), "inverted-lists").drop("central")
    long = write_and_read(lists.groupBy("key").count().where(F.col("count") > join.long_list).select(
        "key", F.lit(True).alias("long")), "long-lists")

    met = lists.where("node <> pivot").join(long, "key", "left").groupBy("node", "pivot", "n").agg(
        F.count("*").alias("lists"), F.max(F.coalesce("long", F.lit(False))).alias("differ"))
    first = write_and_read(met.where(F.col("differ") | (2 * F.col("lists") >= join.least_met(F.col("n"), F.col("n")))).select(
        F.col("node").alias("a"), F.col("pivot").alias("b"), "differ"), "first-pairs")
    compared = write_and_read(_compared(first, texts, members, join, frequent), "first-links")
    links = compared.where("linked").select("a", "b")
    groups = connected_components(links)

    short, apart = _across_groups(lists.join(long, "key", "left_anti").select("key", "node", "n"), groups, join, "open-lists")
    close = short.alias("x").join(short.alias("y"), apart).groupBy(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.n").alias("one"), F.col("y.n").alias("other")).count(
    ).where(F.col("count") >= join.least_met(F.col("one"), F.col("other"))).select("a", "b")
    differences = compared.where("size(keys) > 0").select(F.col("a").alias("node"), "n", "gap", F.posexplode("keys").alias("at", "key"))
    open_differences, apart = _across_groups(differences, groups, join, "open-differences")
    alike = open_differences.alias("x").join(open_differences.alias("y"), apart & join.differences_allow("x", "y")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    second = write_and_read(close.union(alike).distinct().withColumn("differ", F.lit(False)), "second-pairs")
    more = write_and_read(_compared(second, texts, members, join, frequent).select("a", "b"), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "node", "n", "component", F.coalesce("smallest", "doc_id").alias("component_id"))


def similar_groups(docs: DataFrame, join: SimilarityJoin = SimilarityJoin(), doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id a document reaches by links.

    Null texts count as empty; empty texts have no shingles and are alone.
    Repeated ids keep their rows.
    """
    return _grouped(docs, join, doc_id, text).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each_group(docs: DataFrame, join: SimilarityJoin = SimilarityJoin(), doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Rows that repeat an id are judged by their own texts; those that repeat an
    id and its shingles count as one.  Documents without an id stay.
    """
    groups = _grouped(docs.where(F.col(doc_id).isNotNull()), join, doc_id, text)
    ids = groups.groupBy(F.col("doc_id").alias(doc_id)).agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    # written first, so that Spark knows their size and need not shuffle the texts for a few ids
    dropped = write_and_read(ids.where((F.col("first") != F.col(doc_id)) & (F.col("rows") == 1)).select(doc_id), "dropped-ids")
    repeated = write_and_read(ids.where("rows > 1").select(doc_id), "repeated-ids")
    stay = docs.join(dropped, doc_id, "left_anti")
    if repeated.isEmpty():
        return stay.select(*docs.columns)
    firsts = groups.where(F.col("component_id") == F.col("doc_id")).groupBy("doc_id", "component").agg(
        F.min("node").alias("node")).select(F.col("doc_id").alias(doc_id), F.col("node").alias("_node"))
    kept = write_and_read(firsts.join(repeated, doc_id, "left_semi"), "kept-repeats").alias("kept")
    rows = docs.join(repeated, doc_id, "left_semi").withColumn("_node", _hashes(join)(F.col(text))["node"]).alias("rows")
    once = rows.join(kept, (F.col(f"rows.{doc_id}") == F.col(f"kept.{doc_id}")) & F.col("rows._node").eqNullSafe(
        F.col("kept._node")), "left_semi").dropDuplicates([doc_id, "_node"])
    return stay.join(repeated, doc_id, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))
