"""Operators on chat conversations; all turns are made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import chat_format, jobs, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"
PARTS = ["<", "[", "\\", "<|im_end|>", "<|im_sep|>", "<|im_start|>", "</s>", "[INST]", "[/INST]", "s>", "INST]", "|im_end|>",
         "a", "é", "😀", "\n", " ", "<\\\\/s>", "$1"]


def odd_turns(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = [(c, t, pick.choice(["user", "assistant", "assistant", None, "<s>", "a\nb"]),
             "".join(pick.choices(PARTS, k=pick.randrange(8)))) for c in range(60) for t in range(pick.randrange(1, 9))]
    return rows + [(None, 1, "user", "x"), (None, None, "assistant", None), (3, 0, None, None), *rows[:9]]


def in_order(rows: list[tuple]) -> dict:
    """The turns of each conversation, null turns first, null texts and roles as empty."""
    sort = sorted((c is not None, c or 0, t is not None, t or 0, r or "", x or "") for c, t, r, x in rows)
    return {k[1] if k[0] else None: [(r, x) for *_, r, x in turns] for k, turns in itertools.groupby(sort, lambda s: s[:2])}


def test_formatted_conversations_read_back(spark):
    rows = odd_turns(1)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("formatted", F.lit(1)).repartition(5)
    out = chat_format.format_conversations(table)
    found = out.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_trained_texts(
        F.col("formatted"), F.col("loss_runs")).alias("trained")).collect()
    expected = in_order(rows)
    assert len(found) == len(expected)
    for row in found:
        turns = expected[row.conv_id]
        assert [tuple(t) for t in row.turns] == turns
        assert row.trained == [x for r, x in turns if r == "assistant" and x]
        blocks = [r for r, _ in itertools.groupby(turns, lambda t: t[0])]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(blocks)
        assert row.formatted.count("<|im_sep|>") == len(turns)
        assert not any(c in row.formatted for c in chat_format.ChatTemplate().reserved)


def test_chat_digests(spark):
    rows = [(1, 1, "assistant", "</s>b"), (1, 0, "user", "a"), (1, 2, "assistant", "é"), (2, 0, "user", None)]
    found = {r.conv_id: r for r in jobs.chat_round_trip(spark.createDataFrame(rows, SCHEMA)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1].turns_sha256 == digest("user\na\nassistant\n</s>b\nassistant\né\n") and found[1].n_turns == 3
    assert found[1].loss_sha256 == digest("</s>bé") and found[1].loss_chars == 6
    assert (found[2].turns_sha256, found[2].loss_sha256, found[2].loss_chars) == (digest("user\n\n"), digest(""), 0)
    assert jobs.chat_round_trip(spark.createDataFrame([], SCHEMA)).count() == 0


def test_control_strings_must_be_separable():
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(start="<<start>>")


def plain_tree(conversations: dict) -> dict:
    """All figures of every prefix, from the list of its members."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    out = {}
    for prefix, ids in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        children = {p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in under) for p in under}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        out[min(ids), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(ids), children[prefix], sum(not n for n in children.values()),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block_turns", [1, 7, 200_000])
def test_prefix_tree_equals_member_lists(spark, monkeypatch, block_turns):
    pick = random.Random(block_turns)
    conversations = {i: [(pick.choice("ua"), pick.choice(["é", "bb", ""])) for _ in range(pick.randrange(6))] for i in range(90)}
    conversations |= {i: [("u", "é")] * 4 for i in range(200, 260)} | {-3: [], 300: [("u", "é")] * 60}
    rows = [(i, [(r or None, x or None) for r, x in turns] or None, "x") for i, turns in conversations.items()]
    table = spark.createDataFrame([*rows, (None, [("u", "x")], "x")],
                                  "conv_id long, turns array<struct<role string, text string>>, depth string").repartition(7)
    parts = prefix_tree._prefix_parts, prefix_tree._ends

    def with_blocks(run):
        def bounded(batches):
            prefix_tree.BLOCK_TURNS = block_turns
            return run(batches)
        return bounded

    monkeypatch.setattr(prefix_tree, "_prefix_parts", with_blocks(parts[0]))
    monkeypatch.setattr(prefix_tree, "_ends", with_blocks(parts[1]))
    found = {(r.conv_id, r.depth): tuple(r[2:]) for r in jobs.conversation_tree(table).collect()}
    assert found == plain_tree(conversations)


def test_prefix_tree_of_nothing(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")
    assert jobs.conversation_tree(empty).count() == 0
    assert [tuple(r) for r in jobs.conversation_tree(empty.union(spark.createDataFrame([(1, None)], empty.schema))).collect()] == [
        (1, 0, None, 1, 0, 1, 0, hashlib.sha256(b"1").hexdigest())]


def test_member_intervals():
    values = np.random.default_rng(0).integers(0, 5, 50)
    shared = prefix_tree.RangeMinimum(values)
    rows, depths = (a.ravel() for a in np.meshgrid(np.arange(51), np.arange(6)))
    left, right = prefix_tree.member_intervals(shared, rows, depths)
    for row, depth, first, last in zip(rows, depths, left, right):
        assert (values[first:last] >= depth).all() and first <= row <= last
        assert first == 0 or values[first - 1] < depth
        assert last == 50 or values[last] < depth
