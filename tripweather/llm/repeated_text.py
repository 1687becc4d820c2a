"""Removing passages that occur more than once anywhere in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere
goes.  Sorting all suffixes would find these strings, but not all are needed:

1. In each window of ``LENGTH`` bytes the anchor is the place with the lowest
   hash of the next ``GRAM`` bytes.  Equal windows have the same anchor, so
   only suffixes at anchors, about one in 85, are sorted.
2. Tasks sort their suffixes into front-coded runs, exchange them by range
   and merge them with loser trees.  Suffixes that share ``GRAM`` bytes come
   out together.  Where the whole surroundings are equal too, all windows of
   the anchor are repeated.
3. Where only some surroundings are equal, they are compared window by window.
   Those of a very common text are too many for one task; there each window
   goes to a task by its own hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.llm.suffix_merge import front_code, merge_runs
from tripweather.llm.word_hashing import _BASE, _UNBASE, _VALUES, joined_bytes, mix, powers, shards
from tripweather.session import checkpoint_dir
from tripweather.sources.tables import read_table

LENGTH = 200
GRAM = 32
#: Text of one sorted run, and of one range of the merge.
RUN_BYTES, RANGE_BYTES = 32 << 20, 16 << 20
#: Documents whose anchors place the bounds between ranges.
SAMPLED_DOCS = 1000
#: Different surroundings of one anchor text that one task compares.
MOST_CONTEXTS = 50_000

#: Surroundings are known to be repeated, or have to be compared, or serve others to compare with.
REPEATED, OPEN, BOTH = 0, 1, 2
_RUN = ("range int, shared binary, rest binary, ids array<bigint>, first array<int>, windows array<int>, "
        "around array<bigint>, many array<boolean>")
_MARK = "id bigint, first int, windows int, kind int, gram bigint, contexts int"


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the byte ranges from ``start`` to ``end``."""
    return mix((sums[end] - sums[start]) * powers(_UNBASE, len(sums))[:len(sums)][start])


def anchors(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of joined texts: document, place, first window, number of windows and a hash of all they cover."""
    sizes = np.diff(starts) - 1
    if not len(data) or sizes.max(initial=0) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("document", "at", "first", "windows", "around")}
    sums = _sums(data)
    bits = np.uint64(max(1, len(data).bit_length()))
    n = len(data) - GRAM + 1
    low = (_hashes(sums, slice(0, n), slice(GRAM, GRAM + n)) >> bits << bits) | np.arange(n, dtype=np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    whole = np.zeros(len(data) + 1, dtype=np.int8)  # windows that end within their document
    long = sizes >= LENGTH
    np.add.at(whole, starts[:-1][long], 1)
    np.add.at(whole, (starts[:-1] + sizes - LENGTH + 1)[long], -1)
    window = np.flatnonzero(np.cumsum(whole[:len(low)], dtype=np.int8))
    at = (low[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    first, count = window[new], np.diff(np.append(new, len(at)))
    around = mix(_hashes(sums, first, first + count - 1 + LENGTH) + ((at[new] - first) * 1024 + count).astype(np.uint64))
    return {"document": np.searchsorted(starts, first, side="right") - 1, "at": at[new], "first": first,
            "windows": count, "around": around}


def _anchor_rows(ids: pa.Array, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    """Anchors of a batch with document ids, places in the document and the strings to sort."""
    done = 0
    for part in shards(texts, 2 << 20):
        data, starts = joined_bytes(part)
        found = anchors(data, starts)
        own = ids[done:done + len(part)].to_numpy(zero_copy_only=False)
        done += len(part)
        yield {"ids": own[found["document"]], "first": found["first"] - starts[found["document"]],
               "windows": found["windows"], "around": found["around"].view(np.int64) if len(found["around"]) else found["around"],
               "strings": data[found["at"][:, None] + np.arange(GRAM)]}


def _prefix(strings: np.ndarray, word: int = 0) -> np.ndarray:
    """Eight bytes of each string as a number that sorts like them."""
    return np.ascontiguousarray(strings[:, 8 * word:8 * word + 8]).view(">u8").ravel().astype(np.uint64)


def _sorted_runs(bounds: np.ndarray):
    """Task that turns documents into front-coded sorted runs, cut by range."""

    def run_rows(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        a = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
        order = np.lexsort((a["around"], *(_prefix(a["strings"], w) for w in (3, 2, 1, 0))))
        a = {k: v[order] for k, v in a.items()}
        equal = np.zeros(len(order), dtype=bool)
        equal[1:] = (a["around"][1:] == a["around"][:-1]) & (a["strings"][1:] == a["strings"][:-1]).all(axis=1)
        many = np.append(equal[1:], False)
        rows = []
        if equal.any():  # all but the first of equal surroundings are known to be repeated here
            rows.append({"range": int(a["around"][0] % max(1, len(bounds) + 1)),
                         **{k: a[k][equal] for k in ("ids", "first", "windows")}})
        a, many = {k: v[~equal] for k, v in a.items()}, many[~equal]
        cuts = [0, *np.searchsorted(_prefix(a["strings"]), bounds).tolist(), len(many)]
        for k, (x, y) in enumerate(zip(cuts, cuts[1:])):
            if y > x:
                shared, rest = front_code(a["strings"][x:y])
                rows.append({"range": k, "shared": shared.tobytes(), "rest": rest.tobytes(), "many": many[x:y],
                             **{c: a[c][x:y] for c in ("ids", "first", "windows", "around")}})
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("range", pa.int32()), ("shared", pa.binary()), ("rest", pa.binary()), ("ids", pa.list_(pa.int64())),
            ("first", pa.list_(pa.int32())), ("windows", pa.list_(pa.int32())), ("around", pa.list_(pa.int64())),
            ("many", pa.list_(pa.bool_()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts += [p for p in _anchor_rows(batch.column(0), batch.column(1)) if len(p["ids"])]
            size += batch.column(1).nbytes
            if size >= RUN_BYTES and parts:
                yield run_rows(parts)
                parts, size = [], 0
        if parts:
            yield run_rows(parts)

    return run


def _marks(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a range; marks for all anchors whose text occurs again."""
    schema = pa.schema([("id", pa.int64()), ("first", pa.int32()), ("windows", pa.int32()), ("kind", pa.int32()),
                        ("gram", pa.int64()), ("contexts", pa.int32())])
    runs = []
    for r in rows:
        if r["shared"] is None:
            n = len(r["ids"])
            yield pa.RecordBatch.from_arrays([pa.array(r["ids"], pa.int64()), pa.array(r["first"], pa.int32()), pa.array(
                r["windows"], pa.int32()), *(pa.array(np.zeros(n, t)) for t in (np.int32, np.int64, np.int32))], schema=schema)
        else:
            runs.append(r)
    if not runs:
        return
    around, many = [r["around"] for r in runs], [r["many"] for r in runs]
    out: list[tuple[int, int, int, int, int]] = []  # run, place, kind, gram, contexts

    def close(group: list[tuple[int, int]]) -> None:
        counts = Counter()
        for r, i in group:
            counts[around[r][i]] += 2 if many[r][i] else 1
        gram, told = around[group[0][0]][group[0][1]], set()
        for r, i in group:
            s = around[r][i]
            if len(counts) == 1:
                kind = REPEATED
            elif counts[s] == 1:
                kind = OPEN
            else:  # one of the equal surroundings stands for them in the comparison
                kind = REPEATED if s in told else BOTH
                told.add(s)
            out.append((r, i, kind, gram, len(counts)))

    group: list[tuple[int, int]] = []
    for shared, r, i in merge_runs([(x["shared"], x["rest"]) for x in runs], GRAM):
        if shared < GRAM and group:
            if len(group) > 1 or many[group[0][0]][group[0][1]]:
                close(group)
            group = []
        group.append((r, i))
    if len(group) > 1 or group and many[group[0][0]][group[0][1]]:
        close(group)
    if out:
        yield pa.RecordBatch.from_arrays([
            pa.array([runs[r]["ids"][i] for r, i, *_ in out], pa.int64()),
            pa.array([runs[r]["first"][i] for r, i, *_ in out], pa.int32()),
            pa.array([runs[r]["windows"][i] for r, i, *_ in out], pa.int32()),
            *(pa.array([x[k] for x in out], t) for k, t in ((2, pa.int32()), (3, pa.int64()), (4, pa.int32())))], schema=schema)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of each range in turn; rows come sorted by range."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["range"] != row["range"]:
                yield from _marks(rows)
                rows = []
            rows.append(row)
    if rows:
        yield from _marks(rows)


def _window_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place within the row and hash of every window of some surroundings."""
    data, starts = joined_bytes(table["bytes"].combine_chunks())
    sizes = table["windows"].to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = starts[:-1][row] + place
    return row, place, _hashes(_sums(data), at, at + LENGTH)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the surroundings as a row of its own."""
    for batch in batches:
        if len(batch):
            row, place, hashes = _window_hashes(pa.Table.from_batches([batch]))
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array(batch.column("id").to_numpy()[row]),
                pa.array(batch.column("first").to_numpy()[row] + place, pa.int32())], names=["hash", "id", "first"])


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occur in several surroundings; rows come sorted by gram."""
    schema = pa.schema([("id", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])

    def compared(table: pa.Table) -> pa.RecordBatch:
        row, place, hashes = _window_hashes(table)
        _, code, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        hit = counts[code] > 1
        row, place = row[hit], place[hit]
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        return pa.RecordBatch.from_arrays([
            pa.array(table["id"].to_numpy()[row[new]]),
            pa.array(table["first"].to_numpy()[row[new]] + place[new], pa.int32()),
            pa.array(np.diff(np.append(new, len(row))), pa.int32())], schema=schema)

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        grams = batch.column("gram").to_numpy()
        if sum(map(len, kept)) + len(batch) >= 10_000:
            last = np.flatnonzero(np.diff(grams)) + 1  # cut only between grams
            if len(last):
                yield compared(pa.Table.from_batches([*kept, batch.slice(0, last[-1])]))
                kept, batch = [], batch.slice(last[-1])
        kept.append(batch)
    if sum(map(len, kept)):
        yield compared(pa.Table.from_batches(kept))


def _range_bounds(docs: DataFrame, ranges: int) -> np.ndarray:
    """Where ranges begin: quantiles over the anchors of some documents, chosen by their ids."""
    step = max(1, docs.count() // SAMPLED_DOCS)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _anchor_rows(batch.column(0), batch.column(1)):
                found = _prefix(rows["strings"])[:: max(1, len(rows["ids"]) // 5000)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["prefix"])

    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).mapInArrow(prefixes, "prefix bigint").toArrow()
    found = np.sort(sample["prefix"].to_numpy().view(np.uint64))
    return np.unique(found[np.arange(1, ranges) * len(found) // ranges]) if len(found) else found


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove from the documents ``id`` and ``text``: ``id``, ``first`` and ``windows``.

    A range covers ``windows`` strings of ``LENGTH`` bytes from ``first`` on.
    ``docs`` should be dealt out by id, as it is read by id twice.
    """
    checkpoint_dir(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = _range_bounds(docs, max(4, total // RANGE_BYTES))
    runs = docs.mapInArrow(_sorted_runs(bounds), _RUN)
    marks = runs.repartition(len(bounds) + 1, "range").sortWithinPartitions("range").mapInArrow(_merged, _MARK).checkpoint()
    around = marks.where(F.col("kind") != REPEATED)
    common = F.col("contexts") > MOST_CONTEXTS

    def surroundings(of: DataFrame) -> DataFrame:
        return docs.join(of, "id").select("gram", "id", "first", "windows", F.substr(
            F.encode("text", "UTF-8"), F.col("first") + 1, F.col("windows") + LENGTH - 1).alias("bytes"))

    equal = surroundings(around.where(~common)).repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _equal_windows, "id bigint, first int, windows int")
    if not around.where(common).isEmpty():
        single = surroundings(around.where(common)).mapInArrow(_single_windows, "hash bigint, id bigint, first int")
        again = single.groupBy("hash").count().where("count > 1").select("hash")
        equal = equal.unionByName(single.join(again, "hash", "left_semi").select("id", "first", F.lit(1).alias("windows")))
    return marks.where(F.col("kind") != OPEN).select("id", "first", "windows").unionByName(equal)


def _cut(texts: pa.Array, first: pa.Array, windows: pa.Array) -> pa.Array:
    """Each text without its ranges."""
    rows = []
    for text, a, n in zip(texts.cast(pa.binary()), first.to_pylist(), windows.to_pylist()):
        text = text.as_py() or b""
        parts, at, removed, spans = [], 0, 0, 0
        for start, count in sorted(zip(a or [], n or [])):
            end = start + count - 1 + LENGTH
            if start > at or not spans:
                parts.append(text[at:start])
                spans, at = spans + 1, start
            removed += max(0, end - at)
            at = max(at, end)
        rows.append({"n_bytes": len(text), "n_removed": removed, "n_spans": spans, "kept": b"".join([*parts, text[at:]])})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text", column: str = "unrepeated") -> DataFrame:
    """Add a struct column with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each text.

    Texts are taken as UTF-8 bytes and a match never crosses documents; what
    is kept may end within a character.  Null and short texts stay whole.
    Ids are whole numbers; rows that repeat an id must repeat its text.
    """
    own = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = repeated_ranges(own).groupBy("id").agg(F.collect_list(F.struct("first", "windows")).alias("__ranges"))
    r = F.col("__ranges")
    cut = F.arrow_udf(_cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    return docs.join(ranges.withColumnRenamed("id", "__id"), F.col(id).cast("long") == F.col("__id"), "left").withColumn(
        column, cut(F.col(text), r["first"], r["windows"])).drop("__id", "__ranges")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    docs = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "unrepeated.n_bytes", "unrepeated.n_removed", "unrepeated.n_spans",
                       F.sha2("unrepeated.kept", 256).alias("kept_sha256"))
