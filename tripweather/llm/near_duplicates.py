"""Groups of near-duplicate documents, found by a multi-index Hamming join.

A document's signature has ``VALUES`` min-hash values of ``BITS`` bits over
its word shingles.  Two signatures are close when few values differ.  They
are split into chunks; with at most ``2 * CHUNKS - 1`` differing values some
chunk has at most one (pigeonhole), so each chunk is looked up once for every
single value left out.  All pairs within that distance meet under a key.

Documents that meet, directly or through others, form a cluster.  Within it
links are confirmed on the full shingle sets.  Equal sets are merged before
all that, and large clusters are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.llm.components import connected_components
from tripweather.llm.word_hashing import WHITE_SPACE, joined_bytes, mix, shards, window_hashes, word_hashes
from tripweather.session import checkpoint_dir
from tripweather.sources.tables import read_table

CHUNKS, CHUNK_VALUES, BITS = 8, 5, 16
VALUES = CHUNKS * CHUNK_VALUES
#: Documents of a cluster that are compared in one block.
BLOCK_ROWS = 1000

_random = np.random.default_rng(20240202)
_SEEDS = _random.integers(1, 1 << 63, (2, VALUES), dtype=np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64) | np.uint64(1)
_SIGNED = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,keys:array<bigint>>"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Hashes of each text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    words, _, first = word_hashes(*joined_bytes(texts), WHITE_SPACE)
    windows, sets = window_hashes(words, size), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(windows[a:b - size + 1]))
        else:
            sets.append(window_hashes(words[a:b], b - a) ^ np.uint64(b - a) if b > a else words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash values of some sets that are not empty, one row each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat, found = np.concatenate(sets), np.empty((len(sets), VALUES), dtype=np.uint64)
    for k in range(VALUES):
        found[:, k] = np.minimum.reduceat((flat ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)
    return mix(found) & np.uint64((1 << BITS) - 1)


def lookup_keys(found: np.ndarray) -> np.ndarray:
    """For each signature the keys of its chunks, with each single value left out in turn."""
    terms = (found.reshape(len(found), CHUNKS, CHUNK_VALUES) + np.uint64(1)) * _PLACES
    return mix(terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms + (_PLACES >> np.uint64(7))).reshape(len(found), -1)


def _signed(text: Column, size: int) -> Column:
    @F.arrow_udf(_SIGNED)
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((0, 3), np.int64)]
            keys = [np.zeros((0, VALUES), np.int64)]
            for texts in shards(batch, 4 << 20):
                sets = shingle_sets(texts, size)
                own = np.zeros((len(sets), VALUES), np.int64)
                full = np.flatnonzero([len(s) for s in sets])
                if len(full):
                    own[full] = lookup_keys(signatures([sets[i] for i in full])).view(np.int64)
                keys.append(own)
                parts.append(np.array([(len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                                        int(mix(s).sum(dtype=np.uint64).view(np.int64))) for s in sets], np.int64))
            n, a, b = np.concatenate(parts).T
            flat = np.concatenate(keys)
            yield pa.StructArray.from_arrays(
                [pa.array(n), pa.array(a), pa.array(b), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(flat) + 1) * VALUES, pa.int32()), pa.array(flat.ravel()))],
                names=["n_shingles", "set_a", "set_b", "keys"])

    return signed(text)


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others.

    Sets are linked when their intersection has ``percent`` of their union.
    Each set reached is compared with all that are not reached yet, so no
    component is missed, and a group of alike sets takes few steps.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    starts = np.cumsum(sizes) - sizes
    root, has = np.full(len(sets), -1), np.zeros(int(codes.max()) + 1, dtype=bool)
    left = np.arange(len(sets))
    flat, edges = codes, starts
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], todo = first, [first]
        while todo:
            at = todo.pop()
            open_ = root[left] < 0
            if open_.sum() < 0.7 * len(left):  # look only at what is left
                left = left[open_]
                flat = np.concatenate([codes[starts[i]:starts[i] + sizes[i]] for i in left]) if len(left) else codes[:0]
                edges = np.cumsum(sizes[left]) - sizes[left]
                open_ = np.ones(len(left), dtype=bool)
            if not len(left):
                return root
            own = codes[starts[at]:starts[at] + sizes[at]]
            has[own] = True
            common = np.add.reduceat(has[flat], edges, dtype=np.int64)
            has[own] = False
            new = left[open_ & (100 * common >= percent * (sizes[at] + sizes[left] - common))]
            root[new] = first
            todo.extend(new.tolist())
    return root


def _linked_in_blocks(size: int, percent: int):
    """Task over rows sorted by block: links from each document to the first of its component there."""

    def links(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        sets = [s for part in shards(pa.array([r[1] for r in rows], pa.string()), 4 << 20) for s in shingle_sets(part, size)]
        root = link_block(sets, percent)
        linked = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            for key, number, text in zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                if key != block:
                    if len(rows) > 1:
                        yield links(rows)
                    block, rows = key, []
                if not rows or rows[-1][0] != number:  # repeated rows have the same number
                    rows.append((number, text))
        if len(rows) > 1:
            yield links(rows)

    return run


def _grouped(docs: DataFrame, id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """Rows of ``id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts with equal shingle sets form a class with a number of its own, so it
    does not matter if an id belongs to several texts.  Of each component the
    text with the smallest id is kept, and so is each text without shingles.
    """
    checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = own.select("id", "text_hash", _signed(F.col("text"), shingle_words).alias("s")).select("id", "text_hash", "s.*").checkpoint()
    same, doc = ["n_shingles", "set_a", "set_b"], ["id", "text_hash"]
    classes = (signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min(F.struct(*doc)).alias("doc"), F.first("keys").alias("keys"))
               .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    keyed = classes.select("number", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("number").alias("b"), F.max("number").alias("last")).where("b < last").select("key", "b")
    # All that a text meets is linked with the smallest of them, so most texts have one link.
    near = keyed.join(met, "key").groupBy("number").agg(F.collect_set("b").alias("near"))  # VALUES numbers at most
    clusters = connected_components(near.select(
        F.explode(F.array_union("near", F.array("number"))).alias("a"), F.array_min("near").alias("b")).where("a <> b").distinct())

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(  # blocks are compared two by two
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block))
    dealt = clusters.join(sizes, "component").select(F.col("id").alias("number"), "component", block.alias("block"), F.explode(others).alias("other"))
    pairs = dealt.join(classes.select("number", "doc.*"), "number").join(own, doc).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "number", "text")
    links = pairs.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "number").mapInArrow(
        _linked_in_blocks(shingle_words, percent), "a bigint, b bigint")
    groups = connected_components(links).withColumnRenamed("id", "number")
    named = classes.join(groups, "number", "left").select(*same, "doc", F.coalesce("component", "number").alias("component"))
    first = named.groupBy("component").agg(F.min("doc").alias("first"))
    found = signed.join(named.join(first, "component").select(*same, "first"), same, "left")
    return found.select(*doc, "n_shingles", F.coalesce("first.id", "id").alias("component_id"),
                        (F.col("first").isNull() | (F.struct(*doc) == F.col("first"))).alias("kept"))


def near_duplicate_groups(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Documents are linked when the intersection of their shingle sets has at
    least ``percent`` of the union; links join up.  Null, empty and blank
    texts have no shingles and are linked with nothing.  Repeated rows are
    kept and share a component.  Ids are whole numbers; a row without one is looked
    up among the others but links nothing.
    """
    return _grouped(docs, id, text, shingle_words, percent).select(F.col("id").alias(id), "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                            percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows are chosen by id and text, so an id that belongs to two different texts
    loses neither.  Of rows with the same id and text one stays; rows without an
    id all stay.
    """
    found = _grouped(docs, id, text, shingle_words, percent).where("id IS NOT NULL").groupBy("id", "text_hash").agg(
        F.first("kept").alias("kept"), F.count("*").alias("copies")).checkpoint()
    row = [F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("text_hash")]
    marked = docs.select(F.struct(*docs.columns).alias("row"), *row)
    once = marked.join(found.where("NOT kept OR copies > 1"), ["id", "text_hash"], "left_anti")
    repeated = marked.join(found.where("kept AND copies > 1"), ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"])
    return once.unionByName(repeated).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 85 % in common."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
