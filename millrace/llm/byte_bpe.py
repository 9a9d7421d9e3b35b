"""Byte-level byte-pair encoding and decoding, without regular expressions.

Texts of a batch lie end to end as one array of code points.  Array
comparisons of neighbouring character classes give the token boundaries, and
the byte slices between them go through a bounded cache to the pair merging.
"""

from __future__ import annotations

import base64
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function, worker_state
from millrace.llm.pair_merging import MergeTable

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
#: Unicode white space besides the space itself.
BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_SLICES = 500_000


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[BLANKS] = BLANK
    table[32] = SPACE
    return table


def _equals(points: np.ndarray, shift: int, letter: str) -> np.ndarray:
    """Whether the code point ``shift`` places on is ``letter``."""
    out = np.zeros(len(points), bool)
    out[:len(points) - shift] = points[shift:] == ord(letter)
    return out


def token_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Marks the code points at which a piece begins that is encoded on its own.

    Pieces are runs of letters, of numbers or of other signs, each with one
    space before it; the contractions 's 't 're 've 'm 'll 'd; and white space.
    ``first`` marks the first code point of each text.

    Contractions reach over the letters after them.  Every code point maps the
    end of the open contraction, x, to max(x, own end).  Such functions compose
    associatively, so one running maximum evaluates them all.
    """
    if not len(points):
        return np.zeros(0, bool)
    kind = classes[points]
    blank = kind >= SPACE
    before = np.concatenate([[BLANK], kind[:-1]])
    last = np.concatenate([first[1:], [True]])
    blank_after = np.concatenate([blank[1:], [True]]) | last
    starts = first | np.where(blank, (before < SPACE) | ~blank_after, (before != kind) & (before != SPACE))
    quotes = np.flatnonzero(starts & (points == ord("'")) & ~last)
    if len(quotes):
        near = points[np.minimum(quotes[:, None] + np.arange(1, 3), len(points) - 1)]
        joined = ~last[np.minimum(quotes + 1, len(points) - 1)]
        one = np.isin(near[:, 0], [ord(c) for c in "stmd"])
        two = joined & np.any([(near[:, 0] == ord(a)) & (near[:, 1] == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
        length = np.zeros(len(points), np.int64)
        length[quotes] = np.where(one, 2, np.where(two, 3, 0))
        place = np.arange(len(points))
        end = np.maximum.accumulate(place + length)
        inside = (place < end) & (length == 0)
        ended = np.concatenate([[False], end[:-1] == place[1:]]) & np.concatenate([[False], place[:-1] < end[:-1]])
        starts = (starts & ~inside) | (ended & (kind == LETTER))
    return starts


class ByteBpe:
    """Encodes and decodes by the ranks in ``rank_file``, the bytes of a tiktoken file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        pairs = [(a, b, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None]
        left, right, rank = np.array(pairs).T
        self.table = MergeTable(left, right, rank, rank)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.classes = character_classes()
        self.cache: dict[bytes, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _learn(self, slices: list[bytes]) -> None:
        lengths = np.fromiter(map(len, slices), np.int64, len(slices))
        ids, sizes = self.table.merge(self.of_byte[np.frombuffer(b"".join(slices), np.uint8)], lengths)
        ends, data = (4 * np.cumsum(sizes)).tolist(), ids.astype("<i4").tobytes()
        self.cache.update(zip(slices, (data[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin and the last one's end."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(lengths) - lengths
        first = np.zeros(len(points), bool)
        first[begins[lengths > 0]] = True
        starts = np.flatnonzero(token_starts(points, first, self.classes))
        sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        cuts = np.concatenate([(np.cumsum(sizes) - sizes)[starts], [sizes.sum()]]).tolist()
        data = joined.encode()
        slices = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        needed = set(slices)
        new = [s for s in needed if s not in self.cache]
        if len(self.cache) + len(new) > CACHED_SLICES:
            self.cache.clear()
            new = list(needed)
        if new:
            self._learn(new)
        found = list(map(self.cache.__getitem__, slices))
        until = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        return np.frombuffer(b"".join(found), "<i4"), until[np.searchsorted(starts, np.concatenate([begins, [len(points)]]))]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids end to end, and the offset of each id in them, with the end."""
        sizes = self.sizes[ids]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return self.bytes[np.repeat(self.places[ids] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def _rank_function(docs: DataFrame, rank_file: str, returns: str, convert):
    """Column function ``convert(codec, array)``, with one codec per worker from the broadcast file."""
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        codec = worker_state(ByteBpe, shared)
        return lambda batch: convert(codec, batch)

    return batch_function(make, returns)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text as an array; null and empty texts have none."""
    def encode(codec: ByteBpe, texts: pa.Array) -> pa.Array:
        ids, offsets = [], [np.zeros(1, np.int64)]
        for i in range(0, len(texts), 500):
            part, until = codec.encode([t or "" for t in texts.slice(i, 500).to_pylist()])
            ids.append(part)
            offsets.append(until[1:] + offsets[-1][-1])
        return pa.ListArray.from_arrays(np.concatenate(offsets).astype(np.int32),
                                        np.concatenate([np.zeros(0, np.int32), *ids]))

    return docs.withColumn(name, _rank_function(docs, rank_file, "array<int>", encode)(F.col(text)))


def decode_ids(encoded: DataFrame, rank_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Adds the bytes that an array of ids stands for; null counts as no ids."""
    def decode(codec: ByteBpe, lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([]) if lists.null_count else lists
        until = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        data, offsets = codec.decode(lists.flatten().to_numpy(zero_copy_only=False))
        return pa.Array.from_buffers(pa.binary(), len(lists), [
            None, pa.py_buffer(offsets[until].astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])

    return encoded.withColumn(name, _rank_function(encoded, rank_file, "binary", decode)(F.col(ids)))
