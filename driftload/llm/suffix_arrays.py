"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

A suffix is larger (L) or smaller (S) than the one after it. The leftmost of each run of
S suffixes are sorted first, by their substrings and then recursively; the order of all
others follows from theirs in two linear passes, one upwards and one downwards.

Each pass goes by buckets of suffixes that start alike: with the same symbol, of the same
kind, and as far from the end of a run of that symbol. A suffix then never follows from
one of its own bucket, so a whole bucket is handled by a few array operations, and so are
neighbouring buckets that don't feed each other.
"""

from __future__ import annotations

import numpy as np

_NONE = np.iinfo(np.int32).max


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2... for each count in turn."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class _Buckets:
    """Kinds and buckets of all suffixes of a text, and the groups of buckets a pass handles at once."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
        lengths = np.diff(ends, prepend=-1)
        rises = np.append(text[ends[:-1] + 1] > text[ends[:-1]], False)
        self.smaller = np.repeat(rises, lengths)
        # In a run, L suffixes grow with their distance from its end, S suffixes shrink.
        distance = np.repeat(ends, lengths) - np.arange(n)
        longest = int(distance.max()) + 1
        code = (text.astype(np.int64) * 2 + self.smaller) * longest
        code += np.where(self.smaller, longest - 1 - distance, distance)
        order = np.sort((code << 32) | np.arange(n)) if code[-1] >= 0 and int(code.max()) < 1 << 31 else None
        if order is None:
            ranks = np.unique(code, return_inverse=True)[1]
            order = np.sort((ranks << 32) | np.arange(n))
        places, code = order & 0xFFFFFFFF, order >> 32
        new = np.append(True, code[1:] != code[:-1])
        self.starts = np.append(np.flatnonzero(new), n)
        self.of = np.empty(n, np.uint16 if len(self.starts) <= 1 << 16 else np.int32)  # short ones sort faster
        self.of[places] = np.cumsum(new) - 1
        # Lowest L bucket and highest S bucket that each bucket feeds.
        before = self.of[places - 1].astype(np.int32)
        none = places == 0
        small = self.smaller[places - 1]
        up = np.minimum.reduceat(np.where(none | small, _NONE, before), self.starts[:-1])
        down = np.maximum.reduceat(np.where(none | ~small, -1, before), self.starts[:-1])
        self.upward = self._groups(up.tolist())
        last = len(down) - 1
        mirrored = [last - x if x >= 0 else _NONE for x in reversed(down.tolist())]
        self.downward = [(last + 1 - b, last + 1 - a) for a, b in self._groups(mirrored)]

    @staticmethod
    def _groups(feeds: list[int]) -> list[tuple[int, int]]:
        groups, first, limit = [], 0, _NONE
        for bucket, fed in enumerate(feeds):
            if limit <= bucket:
                groups.append((first, bucket))
                first, limit = bucket, _NONE
            limit = min(limit, fed)
        return [*groups, (first, len(feeds))]


def _induce(buckets: _Buckets, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in theirs."""
    of, starts = buckets.of, buckets.starts
    n = len(of)
    count = np.arange(n)
    out = np.full(n, -1, np.int32)

    def place(found: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes at the next free places of their buckets, in the order given."""
        into = of[found]
        order = into.argsort(kind="stable")
        into = into[order]
        first = count[: len(into)].copy()
        first[1:] *= into[1:] != into[:-1]
        to = free[into] + step * (count[: len(into)] - np.maximum.accumulate(first))
        out[to] = found[order]
        free[into] = to + step

    # Whether an L or an S suffix comes before each one; the last entry stands for empty places.
    smaller_before = np.append(np.append(False, buckets.smaller[:-1]), False)
    larger_before = ~smaller_before
    larger_before[[0, n]] = False
    if len(leftmost):
        place(leftmost, starts[:-1].copy(), 1)
    heads, tails = starts[:-1].copy(), starts[1:] - 1
    place(np.array([n - 1], np.int32), heads, 1)  # the last suffix follows from the empty one
    for a, b in buckets.upward:
        found = out[starts[a] : starts[b]]
        found = found[larger_before[found]]
        if len(found):
            place(found - 1, heads, 1)
    for a, b in buckets.downward:
        found = out[starts[a] : starts[b]][::-1]
        found = found[smaller_before[found]]
        if len(found):
            place(found - 1, tails, -1)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order. `text` holds integers from 0 to 2^30."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    buckets = _Buckets(text)
    smaller = buckets.smaller
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        by_substring = _induce(buckets, leftmost)
        number = np.full(n, -1, np.int32)
        number[leftmost] = np.arange(len(leftmost))
        number = number[by_substring]
        number = number[number >= 0]
        del by_substring
        ordered = leftmost[number]
        lengths = np.diff(np.append(leftmost, n))[number]
        names = np.cumsum(_differs(text, ordered, lengths)) - 1
        if names[-1] + 1 < len(leftmost):
            reduced = np.empty(len(leftmost), np.int32)
            reduced[number] = names
            ordered = leftmost[suffix_array(reduced)]
        leftmost = ordered
    return _induce(buckets, leftmost)


def _differs(text: np.ndarray, ordered: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For substrings in order (each with the symbol behind it): whether each differs from the one before."""
    closed = np.append(text.astype(np.int32), np.int32(-1))
    differs = np.append(True, lengths[1:] != lengths[:-1])
    left = np.flatnonzero(~differs)
    step = 0
    while len(left):
        same = closed[ordered[left] + step] == closed[ordered[left - 1] + step]
        differs[left[~same]] = True
        left = left[same & (step < lengths[left])]
        step += 1
    return differs


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position of a byte text: the suffix before its own in order, and their common length.

    Positions whose predecessors agree with those of the neighbour have a common prefix
    one shorter than the position before, so only the others are compared. The first
    suffix in order has no neighbour: itself, length 0.
    """
    n = len(text)
    neighbour = np.empty(n, np.int32)
    neighbour[order[1:]] = order[:-1]
    neighbour[order[0]] = order[0]
    at = np.arange(n)
    counted = (at == 0) | (neighbour == 0) | (text[at - 1] != text[neighbour - 1]) | (neighbour == at)
    counted[1:] |= neighbour[:-1] == at[:-1]
    at = np.flatnonzero(counted)
    padded = np.append(text.astype(np.uint8), np.zeros(16, np.uint8))
    eight = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    lengths = np.zeros(len(at), np.int64)
    open_ = np.flatnonzero(neighbour[at] != at)
    while len(open_):
        a, b = at[open_] + lengths[open_], neighbour[at[open_]] + lengths[open_]
        differing = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
        lowest = differing & (~differing + np.uint64(1))
        equal = np.where(differing == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64) // 8)
        equal = np.minimum(equal, n - np.maximum(a, b))
        lengths[open_] += equal
        open_ = open_[equal == 8]
    gaps = np.diff(np.append(at, n))
    return neighbour, np.repeat(lengths, gaps) - _ranges(gaps)
