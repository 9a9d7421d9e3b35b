"""Chat conversations as training text with a loss mask, by column expressions only.

The turns of a conversation are collected and sorted, adjacent turns of one
role are merged into one block, and the blocks are joined to one text.  The
template's control strings never occur inside a formatted text: where a turn
says one, a backslash parts it, and reading back takes that backslash out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A block is ``start`` role ``text`` words ``end``, with ``text`` again before each further turn of the role.

    ``reserved`` are control strings of other templates and vocabularies,
    parted in texts as well.  Turns of the role ``trained`` count for the loss.
    """

    start: str = "<|im_start|>"
    text: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<|startoftext|>", "<|endoftext|>")
    trained: str = "assistant"

    def __post_init__(self):
        first = {c[:1] for c in self.controls} | {"\\"}
        if "" in first or any(first & set(c[1:]) for c in self.controls):
            raise ValueError("a control string is empty, or repeats a character that control strings begin with")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.text, self.end, *self.reserved)

    @cached_property
    def _pattern(self) -> tuple[str, str]:
        """What a control string begins with, and how it goes on after any number of backslashes."""
        first = "|".join(sorted({re.escape(c[0]) for c in self.controls}))
        return f"({first})", rf"(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in self.controls)}))"

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash after the first character of each control string."""
        first, rest = self._pattern
        return F.regexp_replace(text, first + rest, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        first, rest = self._pattern
        return F.regexp_replace(text, first + r"\\" + rest, "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_runs`` of every conversation in rows of ``conv_id``, ``turn``, ``role``, ``text``.

    ``loss_runs`` alternates between the number of characters without loss and
    the number with loss; what follows the last run has none.

    Rows are ordered by turn (null first), then role and text.  A null role or
    text counts as empty, repeated rows are turns of their own, and rows
    without ``conv_id`` form one conversation.  Other columns are left out.  A
    conversation has to fit into one row.
    """
    rows = turns.select("conv_id", F.struct("turn", *(
        template.escape(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("role", "text"))).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    opening = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i - 1).role != F.get("turns", i).role))
    merged = F.transform("opening", lambda i, k: F.struct(
        F.get("turns", i).role.alias("role"),
        F.transform(F.slice("turns", i + 1, F.coalesce(F.get("opening", k + 1), F.size("turns")) - i),
                    lambda t: t.text).alias("texts")))
    blocks = sorted_turns.withColumn("opening", opening).select("conv_id", merged.alias("blocks"))

    def written(block: Column) -> Column:
        return F.concat(F.lit(template.start), block.role, F.lit(template.text),
                        F.array_join(block.texts, template.text), F.lit(template.end))

    def runs(block: Column, k: Column) -> Column:
        head = F.length(block.role) + len(template.start + template.text) + F.when(k > 0, len(template.end)).otherwise(0)
        trained = block.role == template.escape(F.lit(template.trained))

        def run(text: Column, i: Column) -> Column:
            mark, size = F.when(i == 0, head).otherwise(len(template.text)), F.length(text)
            return F.when(trained, F.array(mark, size)).otherwise(F.array(mark + size, F.lit(0)))

        return F.flatten(F.transform(block.texts, run))

    return blocks.select("conv_id", F.array_join(F.transform("blocks", written), "").alias("formatted"),
                         F.flatten(F.transform("blocks", runs)).alias("loss_runs"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made of."""
    def turns(block: Column) -> Column:
        parts = F.split(block, re.escape(template.text), -1)
        role = template.unescape(F.substring(F.get(parts, F.lit(0)), len(template.start) + 1, 2**31 - 1))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda text: F.struct(
            role.alias("role"), template.unescape(text).alias("text")))

    blocks = F.split(formatted, re.escape(template.end), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def read_trained_texts(formatted: Column, loss_runs: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The texts under the loss mask, in order."""
    def step(seen: Column, k: Column) -> Column:
        begin, size = seen.until + F.get(loss_runs, 2 * k), F.get(loss_runs, 2 * k + 1)
        text = F.array(template.unescape(F.substring(formatted, begin + 1, size)))
        return F.struct((begin + size).alias("until"), F.when(size > 0, F.concat(seen.texts, text)).otherwise(
            seen.texts).alias("texts"))

    none = F.struct(F.lit(0).alias("until"), F.array().cast("array<string>").alias("texts"))
    pairs = F.slice(F.sequence(F.lit(0), F.size(loss_runs)), F.lit(1), F.floor(F.size(loss_runs) / 2).cast("int"))
    return F.aggregate(pairs, none, step, lambda seen: seen.texts)
