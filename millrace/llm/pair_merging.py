"""Byte-pair merging of many short sequences at once, in ragged numpy arrays."""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max


class MergeTable:
    """Ranks and results of the symbol pairs that merge.

    ``left``, ``right``, ``rank`` and ``result`` have one entry per pair;
    lower ranks merge first.  A pair is found in a hash table with one place
    per hash; the few pairs whose place is taken lie in a sorted array.
    """

    BITS = 22

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, result: np.ndarray):
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        order = np.argsort(keys)
        self.keys, self.rank, self.result = keys[order], rank[order].astype(np.int32), result[order].astype(np.int32)
        places, firsts = np.unique(self._place(self.keys), return_index=True)
        self.table = np.full(1 << self.BITS, -1, np.int32)
        self.table[places] = firsts
        self.others = np.setdiff1d(np.arange(len(keys), dtype=np.int32), firsts)
        self.other_keys = self.keys[self.others]

    def _place(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, -1 where it does not merge."""
        keys = left.astype(np.int64) << 32 | right
        at = self.table[self._place(keys)]
        missed = np.flatnonzero((at >= 0) & (self.keys[at] != keys))
        if len(missed):
            at[missed] = -1
            if len(self.others):
                near = np.minimum(np.searchsorted(self.other_keys, keys[missed]), len(self.others) - 1)
                at[missed] = np.where(self.other_keys[near] == keys[missed], self.others[near], -1)
        return at

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges each sequence until no pair of it is left; returns the symbols and lengths that remain.

        ``symbols`` holds all sequences end to end, none of them empty.  Every
        round merges all places of each sequence's lowest-ranked pair, the
        left one where two overlap, and sets finished sequences aside.
        """
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        names = np.arange(len(lengths))
        symbols, lengths = symbols.astype(np.int32), lengths.astype(np.int64)
        pairs = np.full(len(symbols), -1, np.int32)
        if len(symbols) > 1:
            pairs[:-1] = self.find(symbols[:-1], symbols[1:])
        while len(lengths):
            starts = np.cumsum(lengths) - lengths
            pairs[starts + lengths - 1] = -1
            ranks = np.where(pairs >= 0, self.rank[pairs], NONE)
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest != NONE
            if not going.all():
                inside = np.repeat(going, lengths)
                done.append((names[~going], lengths[~going], symbols[~inside]))
                names, lowest, lengths = names[going], lowest[going], lengths[going]
                symbols, pairs, ranks = symbols[inside], pairs[inside], ranks[inside]
                if not len(lengths):
                    break
            chosen = ranks == np.repeat(lowest, lengths)
            places = np.flatnonzero(chosen)
            first = np.diff(places, prepend=-2) > 1
            run = np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = self.result[pairs[places]]
            stay = np.ones(len(symbols), bool)
            stay[places + 1] = False
            lengths = lengths - np.add.reduceat(~stay, np.cumsum(lengths) - lengths)
            moved = (np.cumsum(stay) - 1)[places]
            symbols, pairs = symbols[stay], pairs[stay]
            for at in (moved[moved > 0] - 1, moved[moved < len(symbols) - 1]):
                pairs[at] = self.find(symbols[at], symbols[at + 1])
            if len(symbols) and moved[-1] == len(symbols) - 1:
                pairs[-1] = -1
        return _in_order(done)


def _in_order(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences that finished in several rounds, back in their first order."""
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    names, lengths, symbols = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(names)
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    ends = np.cumsum(sizes)
    return symbols[np.repeat(starts - (ends - sizes), sizes) + np.arange(len(symbols))], sizes
