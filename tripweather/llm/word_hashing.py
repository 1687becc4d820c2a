"""Hashes of every word in a batch of texts, computed on their UTF-8 bytes.

A word is a maximal run of bytes outside a separator set.  All separators
used here are ASCII, and no byte of a longer UTF-8 character is ASCII, so
splitting bytes equals splitting characters.  The 64-bit hash of a word is a
polynomial over random values of its bytes; all words of a batch come out of
one running sum, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII but digits and letters; capital letters are folded before the split.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: ASCII capitals as small letters, every other byte as it is.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Bytes that are hashed at once.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for every i below ``n`` (at least)."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known


def shards(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut a batch of texts into runs of whole texts of about ``max_bytes`` each."""
    sizes = np.array([0 if x is None else x for x in pc.binary_length(texts).to_pylist()], dtype=np.int64)
    groups = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts[a:b]


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line feed; where each starts.

    A null text counts as empty.  The starts have one entry more than there
    are texts: the length of the whole.
    """
    parts = [b"" if x is None else x for x in texts.cast(pa.large_binary()).to_pylist()]
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)), out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8), starts


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: bytes
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of joined texts: their hashes, byte positions and the first word of each text.

    ``data`` and ``starts`` come from :func:`joined_bytes`; a line feed must
    be among the separators.  The third result has one entry more than there
    are texts, so ``first[i]:first[i + 1]`` are the words of text ``i``.
    """
    data = np.frombuffer(data.tobytes().translate(FOLD), dtype=np.uint8)
    is_word = np.ones(256, dtype=np.int8)
    is_word[list(separators)] = 0
    edges = np.diff(is_word[data], prepend=np.int8(0), append=np.int8(0))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = np.empty(len(begin), dtype=np.uint64)
    first = 0
    while first < len(begin):  # in blocks, so that a very long text needs no more memory
        last = max(first + 1, int(np.searchsorted(begin, begin[first] + BLOCK_BYTES)))
        low, high = int(begin[first]), int(end[last - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[low:high]] * powers(_BASE, high - low)[:high - low], out=sums[1:])
        at, to = begin[first:last] - low, end[first:last] - low
        hashes[first:last] = mix((sums[to] - sums[at]) * powers(_UNBASE, high - low + 1)[at])
        first = last
    return hashes, begin, np.searchsorted(begin, starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = mix(total + words[k:k + n]) * np.uint64(_BASE) if k else words[:n] * np.uint64(_BASE)
    return mix(total)
