"""Token counts of texts under a word-end byte-pair vocabulary.

Words that a task has not met before are merged together, batch by batch, in
ragged arrays; counts of known words come from a bounded cache.  The
vocabulary file is one of the ``tokenizers`` library with an NFC, white space
and lower case normaliser and a word-end mark; special strings inside a text
count as one token each, as that library does by default.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function, worker_state
from millrace.llm.pair_merging import MergeTable

#: Unicode white space, as the vocabulary's patterns see it.
BLANK = r"\t-\r \x85\xa0  -     　"
CACHED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenCounter:
    """Counts the tokens of texts by the vocabulary in the JSON text ``vocabulary``."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        model, end = described["model"], described["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        columns = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges])
        self.table = MergeTable(columns[:, 0], columns[:, 1], np.arange(len(merges)), columns[:, 2])
        self.inner, self.last = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for letter, byte in byte_letters().items():
            self.inner[byte], self.last[byte] = ids[letter], ids[letter + end]
        special = "|".join(regex.escape(t["content"]) for t in described["added_tokens"])
        self.special = regex.compile(special) if special else None
        self.words = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{BLANK}\p{{L}}\p{{N}}]+")
        self.cache: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
        return self.words.findall(text.lower())

    def _learn(self, words: list[str]) -> None:
        """Merges all new words at once and keeps their counts."""
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        data = np.frombuffer(b"".join(coded), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        self.cache.update(zip(words, self.table.merge(symbols, lengths)[1].tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        counts, split = [0] * len(texts), []
        for i, text in enumerate(texts):
            if self.special and "<" in text and (found := len(self.special.findall(text))):
                counts[i] = found
                split.append([word for part in self.special.split(text) for word in self._words(part)])
            else:
                split.append(self._words(text))
        needed = set().union(*split)
        new = [word for word in needed if word not in self.cache]
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = list(needed)
        if new:
            self._learn(new)
        known = self.cache.__getitem__
        return [n + sum(map(known, words)) for n, words in zip(counts, split)]


def with_token_counts(docs: DataFrame, vocabulary_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text as ``name``; null counts as empty, 0 tokens."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = worker_state(WordTokenCounter, vocabulary)

        def count(texts: pa.Array) -> pa.Array:
            return pa.array([n for part in _parts(texts) for n in counter.count(part)], pa.int64())
        return count

    return docs.withColumn(name, batch_function(make, "long")(F.col(text)))


def _parts(texts: pa.Array, size: int = 1000) -> list[list[str]]:
    return [[t or "" for t in texts.slice(i, size).to_pylist()] for i in range(0, len(texts), size)]
