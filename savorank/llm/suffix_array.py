"""Enhanced suffix arrays of many short sequences at once, built with NumPy inside a task.

The sequences lie one after another in one array of symbols. Suffixes end where their sequence ends.
Ranks double their reach in every step (Manber and Myers), and only suffixes that are still tied are sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix positions in lexicographic order, and the length each shares with the one before it.

    ``offsets`` are the n + 1 bounds of the sequences. Symbols compare by value.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.diff(offsets)
    ends = np.repeat(offsets[1:], sizes)
    order = np.argsort(symbols, kind="stable")
    rank = _group_starts(symbols[order], np.arange(size), order)
    levels, reach, longest = [rank], 1, int(sizes.max())
    array = order
    while reach < longest:
        tied_slots = _tied(rank[array])
        if not len(tied_slots):
            break
        tied = array[tied_slots]
        ahead = tied + reach
        inside = ahead < ends[tied]
        key = (rank[tied].astype(np.int64) << 32) | np.where(inside, rank[np.minimum(ahead, size - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        array[tied_slots] = tied[order]
        rank = _group_starts(key[order], tied_slots, tied[order], rank.copy())
        levels.append(rank)
        reach *= 2
    return array, _shared_lengths(array, levels, ends)


def _tied(ranks: np.ndarray) -> np.ndarray:
    same = ranks[1:] == ranks[:-1]
    tied = np.zeros(len(ranks), bool)
    tied[1:] |= same
    tied[:-1] |= same
    return np.flatnonzero(tied)


def _group_starts(keys: np.ndarray, slots: np.ndarray, at: np.ndarray, rank: np.ndarray | None = None) -> np.ndarray:
    """Write to each position in ``at`` the slot where its group of equal (sorted) keys starts."""
    rank = np.empty(len(at), np.int32) if rank is None else rank
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return rank


def _shared_lengths(array: np.ndarray, levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    shared = np.zeros(len(array), np.int64)
    if len(array) < 2:
        return shared
    pair = np.flatnonzero(levels[0][array[1:]] == levels[0][array[:-1]]) + 1
    x, y = array[pair].copy(), array[pair - 1].copy()
    end_x, end_y = ends[x], ends[y]
    for level in range(len(levels) - 1, -1, -1):
        rank, step = levels[level], 1 << level
        fits = (x + step <= end_x) & (y + step <= end_y)
        same = fits & (rank[np.minimum(x, len(rank) - 1)] == rank[np.minimum(y, len(rank) - 1)])
        x += same * step
        y += same * step
    shared[pair] = x - array[pair]
    return shared


def common_prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first slot, last slot) of every interval of the common-prefix tree that is ``least`` deep.

    A stack holds the open intervals while the shared lengths are scanned once, so inner intervals come first.
    """
    stack: list[tuple[int, int]] = []
    slots = np.flatnonzero(shared >= least)
    last = -2
    for slot, length in zip(slots.tolist(), shared[slots].tolist()):
        if slot != last + 1:
            while stack:
                depth, left = stack.pop()
                yield depth, left, last
        left = slot - 1
        while stack and stack[-1][0] > length:
            depth, left = stack.pop()
            yield depth, left, slot - 1
        if not stack or stack[-1][0] < length:
            stack.append((length, left))
        last = slot
    while stack:
        depth, left = stack.pop()
        yield depth, left, last


def maximal_repeats(symbols: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, start positions) of every repeat of at least ``least`` symbols that no symbol extends.

    An interval can't be extended to the right by construction. It can't be extended to the left if its
    occurrences follow different symbols, or if one of them opens its sequence.
    """
    array, shared = suffix_array(symbols, offsets)
    opens = np.zeros(len(symbols) + 1, bool)
    opens[offsets] = True
    for length, left, right in common_prefix_intervals(shared, least):
        starts = array[left:right + 1]
        if opens[starts].any() or (symbols[starts - 1] != symbols[starts[0] - 1]).any():
            yield length, starts
