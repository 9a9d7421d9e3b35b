"""How the tokens of two vocabularies correspond in the same texts.

Both token streams of a batch lie end to end as Arrow arrays.  Their byte
offsets, found by cumulative sums, are joined to find where tokens of both
end together; these places cut a text into the smallest groups that both
vocabularies spell alike.  A second join links the tokens inside each group.

How often two tokens correspond is counted over the whole corpus.  Each batch
counts its own distinct pairs, Spark adds these up, and the totals return to
the batches that hold the pairs, so no row travels per token.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function, worker_state
from millrace.llm.packing import SPLIT
from millrace.llm.token_counts import byte_letters

PAIRS = "array<struct<a: int, b: int, n_docs: long>>"
ALIGNMENT = (f"struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, batch: binary, pairs: {PAIRS}, "
             "places: array<int>, links: array<long>>")
#: Groups with more token pairs than this first count equal tokens, as runs of one sign can make very large groups.
SMALL_GROUP = 64


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _cut(values: pa.Array, rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Joins the binary or string ``values`` between each two of the places ``rows``."""
    offsets = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)[rows] if len(values) else np.zeros(len(rows), np.int32)
    return pa.Array.from_buffers(kind, len(rows) - 1, [None, pa.py_buffer(offsets.tobytes()), values.buffers()[2] or pa.py_buffer(b"")])


class TokenAligner:
    """Aligns a byte-level vocabulary A (JSON) and a piece vocabulary B (a sentencepiece model)."""

    def __init__(self, files: tuple[str, bytes]):
        described = json.loads(files[0])
        special, letters = {t["content"] for t in described["added_tokens"]}, byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in described["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = pa.array(tokens), pa.array(map(self._piece, range(self.pieces.vocab_size())), pa.binary())
        ids = range(max(map(len, self.bytes)))
        self.texts = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in ids])
        self.n_ids = len(ids)

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of a space and each text in A, and of the text in B; none where either doesn't spell exactly that."""
        a = [self.encoding.encode_to_numpy(f" {text}", disallowed_special=()) if text else () for text in texts]
        b = [ids if text else () for text, ids in zip(texts, self.pieces.encode(texts, num_threads=1))]
        exact = pa.array([f" {text}".encode() if text else b"" for text in texts], pa.binary())
        right = np.ones(len(texts), bool)
        for ids, spelled in ((a, self.bytes[0]), (b, self.bytes[1])):
            flat, until = self._flat(ids)
            right &= pc.equal(_cut(spelled.take(flat), until, pa.binary()), exact).to_numpy(zero_copy_only=False)
        return tuple(pa.ListArray.from_arrays(until.astype(np.int32), flat) for flat, until in (
            self._flat([i if r else () for i, r in zip(ids, right)]) for ids in (a, b)))

    @staticmethod
    def _flat(ids: list) -> tuple[pa.Array, np.ndarray]:
        until = _offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        parts = [i if isinstance(i, np.ndarray) else np.array(i, np.int32) for i in ids]
        return pa.array(np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int32)), until

    def align(self, texts: pa.Array) -> pa.Array:
        """The ``ALIGNMENT`` of each text; its ``places`` point into the ``pairs`` that the first text holds for all."""
        tokens = self.encode([text or "" for text in texts.to_pylist()])
        ends = [pc.cumulative_sum(pc.binary_length(spelled).take(ids.flatten()).cast(pa.int64()))
                for spelled, ids in zip(self.bytes, tokens)]
        # Both streams have the same bytes, so an offset in the batch is the same place of the same text.
        both = pa.table({"end": ends[0], "a": np.arange(len(ends[0]))}).join(
            pa.table({"end": ends[1], "b": np.arange(len(ends[1]))}), "end", join_type="inner", use_threads=False)
        last = [np.zeros(len(e), bool) for e in ends]
        for flags, side in zip(last, "ab"):
            flags[both[side].to_numpy()] = True
        group = [np.cumsum(flags) - flags for flags in last]

        n = [np.diff(ids.offsets.to_numpy()).astype(np.int64) for ids in tokens]
        text_of = pc.list_parent_indices(tokens[0]).to_numpy()
        text_of_group = text_of[last[0]]
        place, text, links, pairs = self._links(tokens, group, text_of_group)
        until = np.searchsorted(text, np.arange(len(texts) + 1))
        n_links = _offsets(links)[until]
        batch, first = uuid.uuid4().bytes, pa.array([0, *[len(pairs)] * len(texts)], pa.int32())
        columns = {
            "n_a": n[0], "n_b": n[1], "n_groups": np.bincount(text_of_group, minlength=len(texts)), "n_links": np.diff(n_links),
            "groups": self._written(tokens, group, last, n), "batch": pa.array([batch] * len(texts), pa.binary()),
            "pairs": pa.ListArray.from_arrays(first, pairs), "places": pa.ListArray.from_arrays(until.astype(np.int32), place),
            "links": pa.ListArray.from_arrays(until.astype(np.int32), links)}
        return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()],
                                          names=list(columns))

    @staticmethod
    def _links(tokens: tuple, group: list[np.ndarray], text_of_group: np.ndarray) -> tuple:
        """Place of the pair, text and number of links of each distinct pair of a text, by text; and the distinct pairs."""
        size = [np.bincount(g, minlength=len(text_of_group)) for g in group]
        large = size[0] * size[1] > SMALL_GROUP
        sides = []
        for name, ids, of in zip("ab", tokens, group):
            rows = pa.table({"group": of, name: ids.flatten(), f"n_{name}": np.ones(len(of), np.int64)})
            if large.any():
                counted = rows.filter(pa.array(large[of])).group_by(["group", name], use_threads=False).aggregate(
                    [(f"n_{name}", "sum")]).rename_columns({f"n_{name}_sum": f"n_{name}"}).select(rows.column_names)
                rows = pa.concat_tables([rows.filter(pa.array(~large[of])), counted])
            sides.append(rows)
        links = sides[0].join(sides[1], "group", join_type="inner", use_threads=False).combine_chunks()
        pair = pa.array(links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()).dictionary_encode()
        found = pa.table({
            "key": text_of_group[links["group"].to_numpy()].astype(np.int64) << 32 | pair.indices.to_numpy(),
            "n": links["n_a"].to_numpy() * links["n_b"].to_numpy()}).group_by("key", use_threads=False).aggregate(
            [("n", "sum")]).sort_by("key")
        key = found["key"].to_numpy()
        place, ids = (key & 0xFFFFFFFF).astype(np.int32), pair.dictionary.to_numpy()
        pairs = pa.StructArray.from_arrays([
            pa.array((ids >> 32).astype(np.int32)), pa.array((ids & 0xFFFFFFFF).astype(np.int32)),
            pa.array(np.bincount(place, minlength=len(ids)), pa.int64())], names=["a", "b", "n_docs"])
        return place, key >> 32, found["n_sum"].to_numpy(), pairs

    def _written(self, tokens: tuple, group: list[np.ndarray], last: list[np.ndarray], n: list[np.ndarray]) -> pa.Array:
        """The groups of each text, like ``a1,a2|b1;a3|b2,b3``."""
        closes = _offsets(n[1])[1:][n[1] > 0] - 1  # last token of each text
        sign_b = np.where(last[1], 2, 0)
        sign_b[closes] = 3
        before = [np.concatenate([[0], np.flatnonzero(flags) + 1]) for flags in last]  # tokens before each group
        code = np.empty(len(group[0]) + len(group[1]), np.int64)
        code[np.arange(len(group[0])) + before[1][group[0]]] = tokens[0].flatten().to_numpy() + self.n_ids * last[0]
        code[np.arange(len(group[1])) + before[0][group[1] + 1]] = tokens[1].flatten().to_numpy() + self.n_ids * sign_b
        return _cut(self.texts.take(pa.array(code)), _offsets(n[0] + n[1]), pa.string())


def align_texts(docs: DataFrame, byte_vocabulary: str, piece_model: str, text: str = "text",
                name: str = "alignment") -> DataFrame:
    """Adds a struct: tokens of each text in both vocabularies, their common groups and links, and the groups as text.

    Texts that are null or empty, or that a vocabulary changes, have no tokens.
    """
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    return docs.withColumn(name, batch_function(lambda: worker_state(TokenAligner, shared).align, ALIGNMENT)(F.col(text)))


def _with_totals(texts: pa.Table, counted: pa.Table) -> pa.Table:
    """Adds up the corpus counts of the links of each text of a batch."""
    places, links = (pc.struct_field(texts["alignment"].combine_chunks(), c) for c in ("places", "links"))
    until = _offsets(places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    at, n = places.flatten().to_numpy(zero_copy_only=False), links.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(counted["pos"].to_numpy())
    count, best = counted["count"].to_numpy()[order], counted["best"].to_numpy()[order]
    for name, value in (("n_best", n * (count == best)[at]), ("count_sum", n * count[at])):
        texts = texts.append_column(name, pa.array(np.diff(_offsets(value)[until]), pa.int64()))
    return texts.drop_columns(["batch", "alignment"])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to stored rows of ``align_texts`` and drops ``alignment``.

    The count of two tokens is the number of rows that link them.  ``count_sum``
    adds it up over all links of a row; ``n_best`` are the links whose count no
    other partner of their A token exceeds.  The input is read twice and has
    to be the same each time, so it should be a written table.
    """
    pairs = aligned.where(F.size("alignment.pairs") > 0).select(
        F.col("alignment.batch").alias("batch"), F.posexplode("alignment.pairs").alias("pos", "pair")).select(
        "batch", "pos", "pair.a", "pair.b", "pair.n_docs")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    counted = pairs.join(counts.join(best, "a"), ["a", "b"]).select("batch", "pos", "count", "best")
    rows = aligned.withColumn("batch", F.col("alignment.batch"))
    schema = rows.drop("batch", "alignment", "n_best", "count_sum").withColumns(
        {"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    return rows.drop("n_best", "count_sum").groupBy("batch").cogroup(counted.groupBy("batch")).applyInArrow(_with_totals, schema)
