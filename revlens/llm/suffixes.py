"""Suffix arrays by induced sorting, and the prefixes that neighbouring suffixes share."""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes`` in the order of the suffixes that begin there, in linear time.

    The last code must be 0 and the only 0. A suffix is small if it comes before the next one,
    else large. The substrings from one leftmost small suffix to the next are sorted and
    numbered; where numbers repeat, their sequence is sorted in the same way. All other suffixes
    follow from the leftmost small ones in two passes.
    """
    n = len(codes)
    if n == 1:
        return np.zeros(1, dtype=np.int64)
    rises = np.append(np.sign(np.diff(codes.astype(np.int64))), 1)
    # Equal codes rise or fall with the next different pair.
    following = np.minimum.accumulate(np.where(rises != 0, np.arange(n), n)[::-1])[::-1]
    small = rises[following] > 0
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.cumsum(np.bincount(codes))

    order = _induced(codes, small, ends, leftmost)
    is_leftmost = np.zeros(n, dtype=bool)
    is_leftmost[leftmost] = True
    in_order = order[is_leftmost[order]]
    numbers = np.zeros(n, dtype=np.int64)
    numbers[in_order] = np.cumsum(_differ_from_last(codes, in_order, leftmost)) - 1
    reduced = numbers[leftmost]
    if reduced.max() + 1 < len(reduced):
        in_order = leftmost[suffix_array(reduced)]
    return _induced(codes, small, ends, in_order)


def _differ_from_last(codes: np.ndarray, in_order: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Whether each substring in a sorted list differs from the one before it."""
    length = np.zeros(len(codes), dtype=np.int64)
    length[leftmost] = np.diff(leftmost, append=len(codes) - 1) + 1
    new = np.ones(len(in_order), dtype=bool)
    size = length[in_order]
    alike = np.flatnonzero(size[1:] == size[:-1]) + 1
    step = 0
    while len(alike):
        alike = alike[codes[np.minimum(in_order[alike] + step, len(codes) - 1)] == codes[np.minimum(in_order[alike - 1] + step, len(codes) - 1)]]
        step += 1
        new[alike[size[alike] == step]] = False
        alike = alike[size[alike] > step]
    return new


def _induced(codes: np.ndarray, small: np.ndarray, ends: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in theirs.

    A suffix that is larger than the next one comes, among those of its first code, in the
    order of the next ones; so do the small ones, from the other end.
    """
    n = len(codes)
    order = np.full(n, -1, dtype=np.int64)
    first = codes[leftmost]
    by_code = np.argsort(first, kind="stable")
    first = first[by_code]
    last_of_code = np.searchsorted(first, first, side="right")
    order[ends[first] - last_of_code + np.arange(len(first))] = leftmost[by_code]

    _passed(order, codes, ~small, np.concatenate([[0], ends[:-1]]), 1)
    _passed(order, codes, small, ends - 1, -1)
    order[0] = n - 1
    return order


def _passed(order: np.ndarray, codes: np.ndarray, wanted: np.ndarray, place: np.ndarray, step: int) -> None:
    """Go through ``order`` and put the ``wanted`` suffix before each one in the next free ``place`` of its code.

    As many places are handled at once as don't wait for one another. Where a code is repeated
    over and over, each place waits for the last, and some are handled one by one.
    """
    n = len(order)
    i, width = 0 if step > 0 else n - 1, 256
    while 0 <= i < n:
        ahead = order[i : i + width] if step > 0 else order[max(0, i - width + 1) : i + 1][::-1]
        before = ahead - 1
        source = np.flatnonzero((before >= 0) & wanted[before])
        before = before[source]
        code = codes[before]
        by_code = np.argsort(code, kind="stable")
        grouped = code[by_code]
        target = np.empty(len(code), dtype=np.int64)
        target[by_code] = place[grouped] + step * (np.arange(len(code)) - np.searchsorted(grouped, grouped))
        free = min(len(ahead), int(((target - i) * step).min(initial=n)))
        now = slice(0, int(np.searchsorted(source, free)))
        order[target[now]] = before[now]
        place[code[now]] = target[now] + step  # of a repeated code, the last one stays
        i, width = i + step * free, min(max(2 * free, 64), 1 << 16)
        if free < 8:
            stop = min(n, i + 256) if step > 0 else max(-1, i - 256)
            for at in range(i, stop, step):
                j = order[at] - 1
                if j >= 0 and wanted[j]:
                    order[place[codes[j]]] = j
                    place[codes[j]] += step
            i = stop


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every place of ``data`` (bytes), what its suffix shares with the one before it in ``order``.

    In the order of the text, the shared length drops by one from place to place wherever the
    two suffixes also have the same byte in front. Only the other places are compared.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (before < 1) | (at == 0) | (data[at - 1] != data[np.maximum(before, 1) - 1])
    # Eight bytes at every place; behind the end, places differ.
    padded = np.concatenate([data.astype(np.uint64), np.zeros(8, np.uint64)])
    eight = padded[:n].copy()
    for k in range(1, 8):
        eight |= padded[k : n + k] << np.uint64(8 * k)
    shared = np.zeros(n, dtype=np.int64)
    open_ = np.flatnonzero(fresh & (before >= 0))
    step = 0
    while len(open_):
        inside = np.maximum(open_, before[open_]) + step < n
        open_ = open_[inside]
        differ = eight[open_ + step] ^ eight[before[open_] + step]
        low = differ & (~differ + np.uint64(1))
        shared[open_] = step + np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)).astype(np.int64) // 8)
        open_ = open_[differ == 0]
        step += 8
    shared = np.minimum(shared, n - np.maximum(at, before))
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return shared[last] - (at - last)
