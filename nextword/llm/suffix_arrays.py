"""Suffix arrays of many short byte strings at once, and what their suffixes have in common."""

from __future__ import annotations

import numpy as np

#: Stands after every string; UTF-8 never holds this byte.
STOP = 0xFF


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, rank)`` of all suffixes of ``data``, refined as by Larsson and Sadakane.

    Suffixes start out grouped by their first eight bytes. Each round sorts the groups that are not yet
    single by the rank of what follows, which doubles the compared length; settled suffixes are
    not touched again.
    """
    size = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    first = np.zeros(size, np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i : i + size]
    order = np.argsort(first)
    first = first[order]
    begins = np.concatenate(([True], first[1:] != first[:-1]))
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(begins, np.arange(size), 0))
    reach = 8
    while True:
        single = begins & np.append(begins[1:], True)
        places = np.flatnonzero(~single)
        if not len(places):
            return order, rank
        open_ = order[places]
        after = np.where(open_ + reach < size, rank[np.minimum(open_ + reach, size - 1)] + 1, 0)
        both = rank[open_] << 32 | after  # one number sorts much faster than two columns
        sorting = np.argsort(both)
        open_, both = open_[sorting], both[sorting]
        order[places] = open_
        begins[places] = np.concatenate(([True], both[1:] != both[:-1]))
        rank[open_] = np.maximum.accumulate(np.where(begins[places], places, 0))
        reach *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before, up to ``limit``.

    Kasai's observation, taken for all strings side by side: moving on by one byte within a string loses at most
    one common byte, so each string carries its length along and only ever extends it.
    """
    size = len(data)
    padded = np.concatenate((data, np.arange(limit + 1) % 2)).astype(np.int16)
    ends = np.append(starts[1:], size)
    common = np.zeros(size, np.int64)
    at, length, end = starts.copy(), np.zeros(len(starts), np.int64), ends
    while len(at):
        before = np.where(rank[at] > 0, order[rank[at] - 1], size)
        active = np.flatnonzero((before < size) & (length < limit))
        while len(active):
            here, there = at[active] + length[active], before[active] + length[active]
            same = (here < size) & (there < size) & (padded[np.minimum(here, size)] == padded[np.minimum(there, size)])
            active = active[same]
            length[active] += 1
            active = active[length[active] < limit]
        length[before == size] = 0
        common[rank[at]] = length
        at, length = at + 1, np.maximum(length - 1, 0)
        left = at < end
        at, length, end = at[left], length[left], end[left]
    return common
