"""Removing training documents that repeat test items word for word.

Each shard of training text gets a suffix array: all positions where a word
starts, sorted by the words that follow.  Every suffix of every test item is
looked up in it by binary search and extended to its longest verbatim match,
so a match comes with its place in the document and in the item.

Words are compared by 64-bit hashes; capitals A-Z count as small letters and
anything but digits, letters and non-ASCII characters separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.llm.periodic_runs import Stretches
from tripweather.llm.word_hashing import NOT_ALPHANUMERIC, joined_bytes, shards, word_hashes
from tripweather.sources.tables import read_table

#: Words by which an array is sorted; longer matches are measured by hashes of their words.
SORTED_WORDS = 4
#: Pairs of a position and a test suffix that are compared at once, to bound memory.
MOST_PAIRS = 1 << 20
MATCH = ("array<struct<document_word:int,length:int,item_word:int,item_id:string>>")
_MATCH_TYPE = pa.list_(pa.struct([("document_word", pa.int32()), ("length", pa.int32()),
                                  ("item_word", pa.int32()), ("item_id", pa.string())]))


@dataclass
class TestSuffixes:
    """The words of some test items, one item after the other."""

    words: np.ndarray      # hash of each word
    rest: np.ndarray       # words from here to the end of the item
    place: np.ndarray      # position in the item
    item: np.ndarray       # index of the item
    window: np.ndarray     # words that a match must have
    ids: list[str | None]

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None], min_words: int) -> TestSuffixes:
        words, _, first = word_hashes(*joined_bytes(pa.array(texts, pa.string())), NOT_ALPHANUMERIC)
        sizes = np.diff(first)
        item = np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(words)) - first[:-1][item]
        return cls(words, sizes[item] - place, place, item, np.minimum(sizes, min_words)[item], ids)


def _prefix_codes(words: np.ndarray, bits: int) -> np.ndarray:
    """The next words of every position in a few bits each, the first word highest."""
    code = np.zeros(len(words), dtype=np.uint64)
    short = words >> np.uint64(64 - bits)
    for k in range(SORTED_WORDS):
        code <<= np.uint64(bits)
        code[:max(0, len(words) - k)] |= short[k:]
    return code


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Positions of all words, sorted by the words that follow.

    An entry holds the coded next words above the position itself, so that
    one plain sort orders it.  Also returned: the bits of a position and of
    a word's code.
    """
    position_bits = max(1, int(len(words)).bit_length())
    bits = (64 - position_bits) // SORTED_WORDS
    entries = (_prefix_codes(words, bits) << np.uint64(position_bits)) | np.arange(len(words), dtype=np.uint64)
    entries.sort()
    return entries, position_bits, bits


def _bisect(values: np.ndarray, target: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """In each sorted stretch ``low`` to ``high`` the place of a target, before or after values equal to it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        here = values[np.minimum(middle, len(values) - 1)]
        right = open_ & ((here <= target) if after else (here < target))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def find_matches(words: np.ndarray, first: np.ndarray, tests: TestSuffixes) -> dict[str, np.ndarray]:
    """Longest verbatim matches of all test suffixes in a shard.

    ``first`` has the first word of each document and the end.  A match that
    could start a word earlier is left out, as the longer one holds it.  So
    positions with the same next words are sorted by the word before, and a
    suffix skips those that have its own; a word repeated all over a document and
    an item then costs no more than other text.
    """
    starts = np.flatnonzero(tests.rest >= tests.window)
    found = [tuple(np.zeros(0, np.int64) for _ in range(3))]
    if len(words) and len(starts):
        entries, position_bits, bits = suffix_array(words)
        codes = _prefix_codes(tests.words, bits)[starts] << np.uint64(position_bits)
        known = np.minimum(tests.window[starts], SORTED_WORDS)
        loose = ((SORTED_WORDS - known) * bits + position_bits).astype(np.uint64)
        low = np.searchsorted(entries, (codes >> loose) << loose)
        high = np.searchsorted(entries, codes | ((np.uint64(1) << loose) - np.uint64(1)), side="right")
        test, low, high = (x[high > low] for x in (starts, low, high))
        if len(test):
            found += _longest(words, first, tests, entries, position_bits, test, low, high)
    return dict(zip(("at", "test", "length"), map(np.concatenate, zip(*found))))


def _longest(words: np.ndarray, first: np.ndarray, tests: TestSuffixes, entries: np.ndarray, position_bits: int,
             test: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The matches of some suffixes with the entries from ``low`` to ``high``, in parts of about ``MOST_PAIRS``."""
    places = (entries & np.uint64((1 << position_bits) - 1)).astype(np.int64)
    before = np.where(np.isin(places, first), np.uint64(0), words[places - 1])
    order = np.lexsort((before, entries >> np.uint64(position_bits)))
    places, before = places[order], before[order]
    inner = tests.place[test] > 0  # an item's first word has none before
    same = [np.where(inner, _bisect(before, tests.words[test - 1], low, high, after), high) for after in (False, True)]
    test, low, high = np.concatenate([test, test]), np.concatenate([low, same[1]]), np.concatenate([same[0], high])
    halves = [np.concatenate([words, tests.words]) >> np.uint64(shift) & np.uint64((1 << 31) - 2) for shift in (33, 1)]
    stretches = Stretches(*(h.astype(np.int64) for h in halves))
    part = np.cumsum(high - low) // MOST_PAIRS
    for k in np.unique(part[high > low]):
        own, counts = np.flatnonzero(part == k), (high - low)[part == k]
        pair = np.repeat(own, counts)
        at = places[low[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)]
        suffix = test[pair]
        most = np.minimum(tests.rest[suffix], first[np.searchsorted(first, at, side="right")] - at)
        length = stretches.common(at, len(words) + suffix, most, 1)
        long = length >= tests.window[suffix]
        yield at[long], suffix[long], length[long]


def _match_column(text: Column, tests, shard_bytes: int) -> Column:
    """Word count and matches of each text with the broadcast test suffixes."""

    @F.arrow_udf(f"struct<n_words:bigint,matches:{MATCH}>")
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, lists = [], []
            for texts in shards(batch, shard_bytes):
                words, _, first = word_hashes(*joined_bytes(texts), NOT_ALPHANUMERIC)
                counts.append(np.diff(first))
                found, t = find_matches(words, first, tests.value), tests.value
                order = np.argsort(found["at"], kind="stable")
                at, test, length = (found[k][order] for k in ("at", "test", "length"))
                document = np.searchsorted(first, at, side="right") - 1
                rows = pa.StructArray.from_arrays(
                    [pa.array(at - first[document], pa.int32()), pa.array(length, pa.int32()),
                     pa.array(t.place[test], pa.int32()),
                     pa.array([t.ids[i] for i in t.item[test]], pa.string())],
                    names=["document_word", "length", "item_word", "item_id"])
                lists.append(pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(document, np.arange(len(texts) + 1)), pa.int32()), rows))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
                 pa.concat_arrays([pa.array([], _MATCH_TYPE), *(x.cast(_MATCH_TYPE) for x in lists)])],
                names=["n_words", "matches"])

    return matched(text)


def with_test_matches(docs: DataFrame, tests: DataFrame, *, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", min_words: int = 10, column: str = "test_matches",
                      block_bytes: int = 16 << 20, shard_bytes: int = 8 << 20) -> DataFrame:
    """Add a struct column with a document's words, hit words and matches.

    ``column`` holds ``n_words``, ``n_hit`` (words inside any match) and
    ``matches`` (place in the document, words, place in the item, item).  A
    match has at least ``min_words`` words, or all words of a shorter item.

    The test items are a stated query set: they are searched in blocks of at
    most about ``block_bytes`` of text, so each broadcast is bounded however
    many items there are.  Null and empty texts have no words and no matches;
    items without words match nothing; repeated documents each get their own
    matches; an empty item table gives documents without matches.
    """
    spark = docs.sparkSession
    items = tests.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text != ''")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    parts = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        suffixes = TestSuffixes.of([r["id"] for r in rows], [r["text"] for r in rows], min_words)
        parts.append(_match_column(F.col(text), spark.sparkContext.broadcast(suffixes), shard_bytes))
    found = docs.withColumn(column, F.array(*parts))
    matches = F.array_sort(F.flatten(F.transform(column, lambda p: p["matches"])))
    hit = F.aggregate(
        matches, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda s, m: F.struct(
            F.greatest(s["end"], m["document_word"] + m["length"]).alias("end"),
            (s["hit"] + F.greatest(F.lit(0), m["document_word"] + m["length"]
                                   - F.greatest(s["end"], m["document_word"]))).alias("hit")),
        lambda s: s["hit"])
    return found.withColumn(column, F.struct(
        F.col(column)[0]["n_words"].alias("n_words"), hit.alias("n_hit"), matches.alias("matches")))


def without_test_items(docs: DataFrame, tests: DataFrame, **options) -> DataFrame:
    """The documents that share no run of words with a test item; columns stay as they are."""
    column = "__test_matches"
    return with_test_matches(docs, tests, column=column, **options).where(
        F.col(column)["n_hit"] == 0).drop(column)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words shared with test items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_test_matches(docs, read_table(spark, data_dir, "benchmark"))
    m = F.col("test_matches")
    return found.select("doc_id", m["n_words"].alias("n_words"), m["n_hit"].alias("n_hit"),
                        F.array_sort(F.array_distinct(m["matches"]["item_id"])).alias("items"),
                        m["matches"].alias("matches")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "matches")
