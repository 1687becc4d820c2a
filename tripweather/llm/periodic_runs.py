"""Stretches of text that repeat with a period, such as a phrase pasted over and over.

A run is a stretch of consecutive words in which every word equals the one a
period further on, over two periods at least, and which no neighbour extends.

Runs are found by block convolution.  At each scale the words are cut into
blocks of ``size`` words, and a run whose period lies between ``2 * size - 1``
and ``4 * size - 2`` holds a whole block that occurs again one period later.
The sum of squared differences between a block and each place of the window
behind it is a correlation, computed for all blocks at once by a number
theoretic transform; it is zero where the block occurs.  Such a distance is
the seed of a run, which is then extended to both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweather.llm.word_hashing import shards

#: Modulus of the transform and one of its primitive roots.  Sums of 64 products
#: of residues stay below 2**53, so floating-point matrix products are exact.
MODULUS, ROOT = 7 * 2**20 + 1, 3
#: Points that are transformed by one matrix product.
MATRIX = 64
#: Words of the largest blocks: the modulus has transforms of up to 2**20 points.
LARGEST = 1 << 18
#: Points that are transformed at once, few enough for the processor's cache.
POINTS = 1 << 15
#: Moduli and base of the hashes that compare stretches of words.
_PRIMES, _BASE = (2**31 - 1, 2**31 - 19), 1_000_003

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def residues(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53 modulo ``MODULUS``, between minus and plus half of it."""
    whole = x * (1 / MODULUS)
    np.rint(whole, out=whole)
    whole *= -MODULUS
    whole += x
    return whole


@cache
def _powers(points: int, rows: int, columns: int) -> np.ndarray:
    """``root**(i * j)`` for a root of unity of order ``points``."""
    root, table = pow(ROOT, (MODULUS - 1) // points, MODULUS), np.ones(points, dtype=np.int64)
    filled = 1
    while filled < points:  # in doubled stretches
        table[filled:2 * filled] = table[:filled] * pow(root, filled, MODULUS) % MODULUS
        filled *= 2
    return residues(table[np.outer(np.arange(rows), np.arange(columns)) % points].astype(float))


def transform(x: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row; the row length is a power of two."""
    rows, points = x.shape
    if points <= MATRIX:
        return residues(x @ _powers(points, points, points))
    rest = points // MATRIX
    parts = residues(_powers(MATRIX, MATRIX, MATRIX) @ x.reshape(rows, MATRIX, rest))
    parts = residues(parts * _powers(points, MATRIX, rest))
    return transform(parts.reshape(-1, rest)).reshape(rows, MATRIX, rest).transpose(0, 2, 1).reshape(rows, points)


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int, nearest: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` words at ``starts`` occur again: blocks and distances.

    Looks at ``places`` distances from ``nearest`` on; ``codes`` must reach
    behind the last of them.  Where the sum of squared differences is a
    multiple of the modulus by chance, a place is reported wrongly.
    """
    points = 4 * size
    squares = np.concatenate([[0], np.cumsum(residues(codes * codes))])
    found = [(starts[:0], starts[:0])]
    step = max(1, POINTS // points)
    for at in range(0, len(starts), step):
        here = starts[at:at + step]
        blocks = np.zeros((len(here), points))
        blocks[:, :size] = codes[here[:, None] + np.arange(size)]
        windows = np.zeros((len(here), points))
        windows[:, :places + size - 1] = codes[here[:, None] + np.arange(nearest, nearest + places + size - 1)]
        product = residues(transform(blocks) * np.roll(transform(windows)[:, ::-1], 1, axis=1))
        common = residues(transform(product)[:, :places] * pow(points, -1, MODULUS))
        ends = here[:, None] + np.arange(nearest, nearest + places)
        own = squares[here + size] - squares[here]
        differ = residues(own[:, None] + squares[ends + size] - squares[ends] - 2 * common)
        row, place = np.nonzero(differ == 0)
        found.append((here[row], place + nearest))
    return tuple(np.concatenate(x) for x in zip(*found))


class Stretches:
    """Compares stretches of a word sequence by their hashes modulo two primes.

    Words are numbers below 2**31; of larger ones, ``more`` has the second half.
    """

    def __init__(self, codes: np.ndarray, more: np.ndarray | None = None):
        self.sums, self.powers = [], []
        for prime, codes in zip(_PRIMES, (codes, codes if more is None else more)):
            power, filled = np.ones(len(codes) + 1, dtype=np.int64), 1
            while filled < len(power):
                more = min(filled, len(power) - filled)
                power[filled:filled + more] = power[:more] * pow(_BASE, filled, prime) % prime
                filled += more
            self.powers.append(power)
            self.sums.append(np.concatenate([[0], np.cumsum((codes + 1) * power[:-1] % prime)]))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` equal those from ``b``, which lie further on."""
        same = np.ones(len(a), dtype=bool)
        for prime, sums, powers in zip(_PRIMES, self.sums, self.powers):
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, forwards or (``step`` -1) backwards."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            length = (low + high + 1) // 2
            back = length if step < 0 else 0
            same = self.equal(a - back, b - back, length)
            low, high = np.where(same, length, low), np.where(same, high, length - 1)
        return low


def find_runs(codes: np.ndarray, first: np.ndarray, least: int, largest: int = LARGEST) -> np.ndarray:
    """Runs of ``least`` words or more (six at least) in texts laid end to end: start, end and period.

    ``codes`` numbers the words so that equal words have equal numbers, and
    ``first`` has the first word of each text and the length of the whole.
    """
    runs = np.zeros((0, 3), dtype=np.int64)
    words = np.diff(first)
    longest = int(words.max(initial=0))
    if longest < least:
        return runs
    stretches, size = Stretches(codes), 2
    while (nearest := 1 if size == 2 else 2 * size - 1) <= longest // 2:
        furthest = longest // 2 if size == largest else min(4 * size - 2, longest // 2)
        for low in range(nearest, furthest + 1, 3 * size):
            places = min(3 * size, furthest + 1 - low)
            blocks = np.where(words >= max(least, 2 * low), (words - low) // size, 0)  # that end, one period on, within the text
            text = np.repeat(np.arange(len(words)), blocks)
            starts = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * size
            ends = np.concatenate([codes, np.full(low + places + size, -1)]).astype(float)
            at, period = occurrences(ends, starts, size, low, places)
            runs = np.concatenate([runs, _extended(stretches, first, runs, at, period, size, least)])
        if size == largest:
            break
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)  # the same stretch with a multiple of its period is no other run
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _extended(stretches: Stretches, first: np.ndarray, runs: np.ndarray, at: np.ndarray, period: np.ndarray,
              size: int, least: int) -> np.ndarray:
    """Runs around blocks that occur again ``period`` words later."""
    text = np.searchsorted(first, at, side="right") - 1
    inside = at + period + size <= first[text + 1]
    # A block and its copy within a run of a period up to the block's length only tell of a multiple of that period.
    known = runs[runs[:, 2] <= size]
    if len(known):
        known = known[np.argsort(known[:, 0])]
        reach = np.concatenate([[-1], np.maximum.accumulate(known[:, 1])])
        inside &= reach[np.searchsorted(known[:, 0], at, side="right")] < at + period + size
    at, period, text = at[inside], period[inside], text[inside]
    # Of neighbouring blocks with the same distance one is enough.
    order = np.lexsort((at, period))
    at, period, text = at[order], period[order], text[order]
    alone = np.ones(len(at), dtype=bool)
    alone[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + size) | (text[1:] != text[:-1])
    at, period, text = at[alone], period[alone], text[alone]
    end = at + stretches.common(at, at + period, first[text + 1] - at - period, 1) + period
    start = at - stretches.common(at, at + period, at - first[text], -1)
    long = (end - at - period >= size) & (end - start >= np.maximum(least, 2 * period))
    return np.unique(np.stack([start, end, period], axis=1)[long], axis=0)


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by single spaces."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return " ".join(words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k])


def _with_runs(text: Column, least: int) -> Column:
    @F.arrow_udf(_RUNS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for texts in shards(batch, 4 << 20):
                split = [_WORDS.findall(t or "") for t in texts.to_pylist()]
                first = np.cumsum([0, *map(len, split)])
                number: dict[str, int] = {}
                codes = np.fromiter((number.setdefault(w, len(number)) for words in split for w in words), np.int64, first[-1])
                runs = find_runs(codes, first, least)
                cuts = np.searchsorted(runs[:, 0], first)
                for words, begin, a, b in zip(split, first.tolist(), cuts.tolist(), cuts[1:].tolist()):
                    own = sorted((s - begin, e - s, p) for s, e, p in runs[a:b].tolist())
                    rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in own],
                                 "collapsed": _collapsed(words, own)})
            kind = pa.struct([("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), ("collapsed", pa.string())])
            yield pa.array(rows, kind)

    return found(text)


def with_runs(docs: DataFrame, *, text: str = "text", least: int = 12, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of each text and the text without their repetitions.

    ``runs`` lists start (a word number from 0), length and smallest period, in
    words, of every run of ``least`` words or more, by start and then period.
    ``collapsed`` keeps the first period of each run and all words outside
    runs, joined by single spaces.  Words are separated by ASCII white space.
    A null or blank text has no runs and an empty collapsed text.  Every row is
    treated by itself, so repeated rows and an empty table need no care; columns
    of the two names are replaced.
    """
    if least < 6:
        raise ValueError("runs have six words at least")
    return docs.withColumn("__found", _with_runs(F.col(text), least)).withColumns(
        {runs: F.col("__found.runs"), collapsed: F.col("__found.collapsed")}).drop("__found")


def document_runs(docs: DataFrame, *, id: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period;
    without a run its four columns are null.  ``exponent_milli`` is how often the
    period fits, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return with_runs(docs.select(id, "text")).withColumn("longest", longest).select(
        id, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
