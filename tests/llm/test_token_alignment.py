"""Token alignment against a plain version with the tokenizers' own results."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from millrace.llm import jobs


def plain_alignment(texts: dict) -> dict:
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    groups, links = {}, {}
    for i, text in texts.items():
        a, b = [], []
        if text:
            found = a_model.encode(" " + text, add_special_tokens=False)
            a = [(n, bytes(letters[c] for c in token)) for n, token in zip(found.ids, found.tokens)]
            b = [(n, bytes([int(p[3:5], 16)]) if b_model.is_byte(n) else p.replace("▁", " ").encode())
                 for n, p in ((n, b_model.id_to_piece(n)) for n in b_model.encode(text))]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode() if text else True:
            a = b = []
        ends = [{sum(len(t) for _, t in side[:k + 1]) for k in range(len(side))} for side in (a, b)]
        groups[i] = []
        sides = []
        for side in (a, b):
            cut, at = [[]], 0
            for n, token in side:
                at += len(token)
                cut[-1].append(n)
                if at in ends[0] & ends[1]:
                    cut.append([])
            sides.append(cut[:-1])
        groups[i] = list(zip(*sides))
        links[i] = Counter((x, y) for one, other in groups[i] for x in one for y in other)
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = {}
    for i, found in links.items():
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in groups[i])
        out[i] = (sum(len(one) for one, _ in groups[i]), sum(len(other) for _, other in groups[i]), len(groups[i]),
                  sum(found.values()), sum(n for p, n in found.items() if counts[p] == best[p[0]]),
                  sum(n * counts[p] for p, n in found.items()), hashlib.sha256(written.encode()).hexdigest() if written else "")
    return out


def test_token_correspondence_equals_plain_version(spark, tmp_path):
    """The texts are made up for the test."""
    pick = random.Random(3)
    words = ["the", "house", "straße", "été", "don't", "I'll", "123456", "==", "漢字", "😀", "<s>", "<|endoftext|>", "\n", "\t", "  ",
             "Ａ", "▁", "<0x41>", "internationalisation", " ", "é"]
    texts = {i: pick.choice(["", " "]) + " ".join(pick.choices(words[:1 + i % len(words)], k=pick.randrange(1, 40))) for i in range(150)}
    texts |= {900: None, 901: "", 902: " ", 903: "=" * 3000, 904: "a" * 999, 905: " " * 50, 906: texts[3], 907: "\u0000"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r[1:]) for r in jobs.token_correspondence(spark, str(tmp_path)).collect()}
    expected = plain_alignment(texts)
    assert found.keys() == expected.keys()
    assert {i: (found[i], expected[i]) for i in found if found[i] != expected[i]} == {}


def test_token_correspondence_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.token_correspondence(spark, str(tmp_path)).count() == 0
