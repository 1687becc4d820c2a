"""Judging URLs by a list of canonical URL prefixes.

A blocked Bloom filter of the list passes the few lookups that may hit, and
an exact hash join with the list removes the false positives among them.  The
filter has a fixed largest size: a longer list lets more lookups through to
the join, but changes no verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripweather.sources.tables import read_table

#: A block is one cache line: eight 64-bit words, one bit of each for an entry.
WORDS = 8
ENTRIES_PER_BLOCK = 32
MAX_FILTER_BYTES = 8 << 20

#: The site rules that :func:`page_verdicts` applies.
SITE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter words of each hash and its bit in each of them."""
    h = hashes.view(np.uint64)
    words = ((h >> np.uint64(32)) % np.uint64(blocks) * np.uint64(WORDS))[:, None] + np.arange(WORDS, dtype=np.uint64)
    seeds = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, 2 * WORDS, 2, dtype=np.uint64)
    return words.astype(np.int64), np.uint64(1) << ((h[:, None] * seeds) >> np.uint64(58))


def bloom_filter(keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Blocked Bloom filter of a column of 64-bit hashes, at most ``max_bytes`` large."""
    blocks = max(1, min(-(-keys.count() // ENTRIES_PER_BLOCK), max_bytes // (8 * WORDS)))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(blocks * WORDS, dtype=np.uint64)
        for batch in batches:
            words, bits = _bits(batch.column(0).to_numpy(), blocks)
            np.bitwise_or.at(own, words.ravel(), bits.ravel())
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(own[at].view(np.int64))], names=["word", "bits"])

    found = keys.mapInArrow(filled, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = found.toArrow()
    whole = np.zeros(blocks * WORDS, dtype=np.uint64)
    whole[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return whole


def listed_prefixes(urls: DataFrame, entries: DataFrame, *, url: str = "url", prefix: str = "prefix",
                    verdict: str = "verdict", max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """The longest listed prefix of every distinct URL that has one.

    ``entries`` lists canonical prefixes ``host/path``: such an entry fits
    the host and its subdomains where the URL's path starts with the entry's.
    Returns the URL, ``rule`` and ``verdict``.  Null entries are skipped, and
    an entry listed with several verdicts has the last of them in the
    alphabet (``block`` over ``allow``).  Null URLs are never listed.
    """
    listed = (entries.where(F.col(prefix).isNotNull() & F.col(verdict).isNotNull())
              .groupBy(F.col(prefix).alias("rule")).agg(F.max(verdict).alias("verdict")))
    slash = F.instr("rule", "/")
    shapes = listed.select(  # how many labels an entry's host has, and how long its path is
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        F.when(slash > 0, F.length("rule") - slash + 1).otherwise(0).alias("size")).distinct().groupBy("labels").agg(
            F.collect_list("size").alias("sizes")).collect()
    spark = urls.sparkSession
    known = spark.sparkContext.broadcast(bloom_filter(listed.select(F.xxhash64("rule")), max_filter_bytes))

    @F.arrow_udf("boolean")
    def may_be_listed(hashes: pa.Array) -> pa.Array:
        words, bits = _bits(hashes.to_numpy(zero_copy_only=False), len(known.value) // WORDS)
        return pa.array(((known.value[words] & bits) != 0).all(axis=1))

    # A host is cut only to as many labels as some entry has, and its path only to the lengths of such entries.
    labels = F.size(F.split("host", r"\."))

    def cuts(shape: Row) -> Column:
        host = F.substring_index("host", ".", -shape.labels)
        sizes = F.filter(F.array(*map(F.lit, sorted(shape.sizes))), lambda size: size <= F.length("path"))
        return F.when(labels >= shape.labels, F.transform(sizes, lambda size: F.concat(host, F.substring("path", F.lit(1), size))))

    none = F.array().cast("array<string>")
    lookups = (urls.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct()
               .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
               .select("url", F.explode(F.concat(none, *(F.coalesce(cuts(r), none) for r in shapes))).alias("rule")))
    possible = lookups.where(may_be_listed(F.xxhash64("rule")))
    hits = possible.join(listed, "rule")
    return hits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("hit")).select(
        F.col("url").alias(url), "hit.rule", "hit.verdict")


def with_verdicts(pages: DataFrame, entries: DataFrame, *, url: str = "url", default: str = "allow",
                  **options) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The verdict is that of the longest listed prefix, or ``default`` for a
    URL that is not listed, null, or without ``://``.  Columns of these names
    are replaced; repeated rows are all kept.
    """
    own = pages.drop("host", "path", "rule", "verdict")
    found = listed_prefixes(own, entries, url=url, **options)
    return own.join(found, url, "left").select(
        *(F.col(c) for c in own.columns), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
        "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site rules let into the corpus, with the rule that decided."""
    rules = spark.createDataFrame(list(SITE_RULES), "prefix string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict")
