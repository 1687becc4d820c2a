"""Merging front-coded runs of sorted strings with a loser tree.

All strings have the same length.  A front-coded run keeps for each string
only how much it shares with the one before and the bytes after that.  The
tree remembers for each waiting string how much it shares with the last one
that left, so no byte known to be equal is compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared lengths and remaining bytes of sorted strings, given as rows of bytes."""
    differs = np.ones((len(strings), strings.shape[1] + 1), dtype=bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    shared = differs.argmax(axis=1).astype(np.uint8)
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]]


def merge_runs(runs: list[tuple[bytes, bytes]], size: int) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs of strings of ``size`` bytes.

    Yields for each string, in order, what it shares with the one before, its
    run and its place in the run.
    """
    k = len(runs)
    ends, at, offset = [len(r[0]) for r in runs], [0] * k, [0] * k
    heads = [rest[:size] for _, rest in runs]
    offset = [size] * k
    shared = [0 if n else -1 for n in ends]  # with the last string that left; -1: the run is over

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = shared[a], shared[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0 or x == size:
            return (a, b) if a < b else (b, a)
        p, q = heads[a], heads[b]
        if p == q:
            a, b = (a, b) if a < b else (b, a)
            shared[b] = size
            return a, b
        other = int.from_bytes(p[x:]) ^ int.from_bytes(q[x:])
        if p > q:
            a, b = b, a
        shared[b] = size - (other.bit_length() + 7) // 8
        return a, b

    leaves = 1 << max(0, k - 1).bit_length()
    losers, winners = [-1] * leaves, [*([-1] * leaves), *range(k), *([-1] * (leaves - k))]
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if b < 0 else play(a, b)
    best = winners[1]
    while shared[best] >= 0:
        place = at[best]
        yield shared[best], best, place
        place += 1
        at[best] = place
        if place == ends[best]:
            shared[best] = -1
        else:
            codes, rest = runs[best]
            same = shared[best] = codes[place]
            start = offset[best]
            offset[best] = start + size - same
            heads[best] = heads[best][:same] + rest[start:offset[best]]
        node = (leaves + best) >> 1
        while node:
            other = losers[node]
            if other >= 0:
                best, losers[node] = play(best, other)
            node >>= 1
