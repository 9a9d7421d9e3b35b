"""Operators on texts, against plain versions and the tokenizer libraries."""

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import byte_bpe, packing, quality, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\n", "a", "a b", "don't  we'll 's's", " x\t y\n \nz ", "same line\nsame line\n\n \nother",
         "to be or not to be or not to be", "<|endoftext|> a<|startoftext|>b", "é１ ΑΣ 中文 ß　x", "ab" * 3000,
         "one two three " * 400, "#$% <| a*b |", "'" * 9, "a\x1cb c"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above with ids, a repeated row, and columns named like the operators' own."""
    rows = [(i, t, "en", 1) for i, t in enumerate([*TEXTS, TEXTS[9]])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_text_counts(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.profile_text(docs).select("text", *names).collect():
        assert tuple(row)[1:] == plain_counts(row.text), row.text


def test_quality_keeps_prose_and_rejects_noise(spark):
    """The prose and the noise are made up for the test."""
    rng = np.random.default_rng(1)
    common, rare = quality.COMMON_WORDS["en"], ["river", "stone", "walked", "evening", "small", "house", "under"]

    def prose(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n)) + "."

    rows = [(i, prose(200), "en") for i in range(30)]
    rows += [(100, " | ".join(f"Cell{i}" for i in range(150)), "en"), (101, "".join(f"NO{i}!! " for i in range(99)), "en"),
             (102, "too short", "en"), (103, "spam and eggs " * 40, "en"), (104, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(30))
    assert quality.keep_good_documents(docs.where("false")).count() == 0


def test_digits_alone_are_not_prose(spark):
    """The texts are made up for the test."""
    prose = [" ".join(f"the w{i}x{k} of y{i}x{k} and" for k in range(20)) for i in range(30)]
    rows = [(i, t, "en") for i, t in enumerate([*prose, " ".join(map(str, range(1000, 1080))), ""])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == set(range(30))


def test_byte_encoding_equals_the_library(docs):
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for row in byte_bpe.decode_ids(encoded, path).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.where("false"), path), path).count() == 0


def test_token_counts_equal_the_library(docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.with_token_counts(docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_pieces_hold_the_library_tokens(docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.tokenize_pieces(docs, path, capacity=16)
    by_doc = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.tokens, "<i4").tolist()
        assert row.length == len(ids) <= 16 and (row.piece == 0 or len(ids) == 16)
        assert row.start == len(by_doc.setdefault(row.doc_id, []))
        by_doc[row.doc_id] += ids
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert by_doc == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}


def test_packing_leaves_no_gaps_and_few_sequences(spark):
    rng = np.random.default_rng(2)
    lengths = [int(n) for n in rng.integers(1, 101, 3000)] + [100] * 500
    pieces = spark.createDataFrame([(i, n, i) for i, n in enumerate(lengths)] + [(-1, None, 0), (-2, 101, 0)],
                                   "id int, length int, offset int").repartition(5)
    packed = packing.pack(pieces, capacity=100)
    assert packed.where("length is null or length > 100").where("sequence_id is null and offset is null").count() == 2
    filled = {}
    for row in packed.where("sequence_id is not null").orderBy("sequence_id", "offset").collect():
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= 100
    assert len(filled) <= 1.02 * sum(lengths) / 100 + 1
    assert packing.pack(pieces.where("false"), capacity=100).count() == 0


def test_maximal_segments_equal_their_definition():
    """Each round takes the best remaining stretch, as the definition of maximal segments does."""
    def plain(scores):
        if not scores:
            return []
        stretches = [(sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best, negative_length, negative_start = max(stretches, key=lambda s: (round(s[0], 9), s[1], s[2]))
        if best <= 1e-9:
            return []
        a = -negative_start
        b = a - negative_length
        return plain(scores[:a]) + [(a, round(best, 6))] + [(b + i, s) for i, s in plain(scores[b:])]

    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = [float(rng.uniform(0.5, 3)) if rng.random() < 0.3 else -1.0 for _ in range(25)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        found = [(hits[a][0], round(s, 6)) for a, _, s in toxicity.maximal_segments(hits, 1.0)]
        assert found == plain(scores)


def test_toxicity_on_held_out_texts(spark):
    """Texts and insults are made up for the test."""
    rng = np.random.default_rng(4)
    plain = [f"word{i}" for i in range(300)]
    insults = ["blarghead", "snotface", "dunderclod"]

    def text(toxic):
        words = list(rng.choice(plain, 80))
        for i in range(4 * toxic):
            words[30 + 3 * i] = insults[i % 3]
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id < 400"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), model)
    wrong = scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count()
    assert wrong <= 2
    row = scored.where("toxic = 1").first()
    passage = row.passages[0]
    assert row.text[passage.start:passage.end].split()[0] in insults
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "id int, text string")
    assert all(0 <= r.score < 0.5 and r.passages == [] for r in toxicity.score_toxicity(odd, model).collect())
    unknown = toxicity.train_toxicity(docs.where("toxic = 0"))
    assert toxicity.score_toxicity(odd, unknown).count() == 3


def test_passages_of_words_that_stood_before(spark):
    """Texts and insults are made up for the test."""
    insults = ["blarghead", "snotface", "dunderclod", "wormbrain", "muckpuddle"]
    model = toxicity.ToxicityModel(dict.fromkeys(insults, 4.0), {}, 1.0, -2.0, toxicity.ToxicityRules())
    gap, dense = " plain" * 300 + " ", " ".join(insults)
    texts = {"scattered": gap.join(["", *insults, ""]), "scattered, then dense": gap.join([*insults, dense]),
             "twice": gap.join(["", dense, dense, ""]), "one word": (" plain" * 20 + " blarghead") * 100}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r.name: r for r in toxicity.score_toxicity(docs, model).collect()}
    passages = {name: [r.text[p.start:p.end] for p in r.passages] for name, r in found.items()}
    assert passages == {"scattered": [], "scattered, then dense": [dense], "twice": [dense, dense], "one word": []}
    assert {name for name, r in found.items() if r.score >= 0.5} == {"scattered, then dense", "twice"}
