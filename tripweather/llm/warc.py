"""Writing pages to WARC archives from many tasks, and reading them back.

Records are range-sorted by key into shards whose bounds depend on the keys
alone, so the same input always gives the same archives.  A task writes under
temporary names; only the files of tasks that succeeded enter the manifest,
and only those get their final names.  Files left by lost tasks are in no
manifest and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.session import work_dir
from tripweather.sources.tables import read_table

#: Payloads shorter than this are always written in full.
LEAST_REVISIT_BYTES = 1000
#: Keys looked at to place the bounds between shards.
SAMPLED_KEYS = 20_000
MANIFEST = "shard int, part int, temporary string, name string, records bigint, bytes bigint"
RECORD = ("key bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
          "refers_to bigint")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(key: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{digest}')}>"


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _member(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own; equal records give equal bytes."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block
                           + b"\r\n\r\n") + packer.flush()


def record_bytes(key: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that only names the response with the same one."""
    target = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or f"urn:page:{key}")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode())
    if refers_to is None:
        block += payload
    return _member({
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(key, digest),
        "WARC-Date": date, "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _base32(digest), "WARC-Block-Digest": _base32(hashlib.sha1(block).hexdigest()),
        "WARC-Profile": _PROFILE if refers_to is not None else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if refers_to is not None else None,
        "Page-Key": key, "Page-Refers-To": refers_to}, block)


def _write_shards(folder: str, roll_bytes: int, date: str):
    """Task that writes its sorted rows to files and returns their manifest rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        done: list[dict] = []
        out, mark = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["refers_to"] is not None:  # sorts before the pages that it is about
                    mark = row
                    continue
                same = mark and (mark["key"], mark["digest"]) == (row["key"], row["digest"])
                if out is None or done[-1]["shard"] != row["shard"] or done[-1]["bytes"] >= roll_bytes:
                    part = done[-1]["part"] + 1 if done and done[-1]["shard"] == row["shard"] else 0
                    name = f"pages-{row['shard']:05d}-{part:05d}.warc.gz"
                    done.append({"shard": row["shard"], "part": part, "temporary": f"{name}.{uuid.uuid4().hex}",
                                 "name": name, "records": 0, "bytes": 0})
                    if out is not None:
                        out.close()
                    out = files.open_output_stream(f"{root}/{done[-1]['temporary']}")
                    info = _member({"WARC-Type": "warcinfo", "WARC-Date": date, "WARC-Filename": name,
                                    "WARC-Record-ID": _record_id(part, f"{row['shard']}"),
                                    "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    out.write(info)
                    done[-1]["bytes"] += len(info)
                data = record_bytes(row["key"], row["url"], (row["payload"] or "").encode(), row["digest"],
                                    mark["refers_to"] if same else None, date)
                out.write(data)
                done[-1]["bytes"] += len(data)
                done[-1]["records"] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([
            ("shard", pa.int32()), ("part", pa.int32()), ("temporary", pa.string()), ("name", pa.string()),
            ("records", pa.int64()), ("bytes", pa.int64())]))

    return write


def write_warc(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
               rows_per_shard: int = 5_000, roll_bytes: int = 256 << 20,
               date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages to a new folder that all executors can reach; returns the manifest.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one
    with the largest key is a response and the others revisit it.  Null
    payloads are empty ones; null URLs get a name made from the key; rows
    repeated under one key are each written.  Keys are whole numbers and a
    row without one is an error.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("key", F.coalesce("key", F.raise_error(F.lit("a page without a key")).cast("long")))
    digest = F.sha1(F.encode("payload", "UTF-8"))
    narrow = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("key", digest.alias("digest"))
    last = narrow.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    marks = narrow.join(last, "digest").where("key < refers_to").select("key", "digest", "refers_to")

    n = rows.count()
    sampled = sorted(r[0] for r in rows.where(
        F.pmod(F.xxhash64("key"), F.lit(max(1, n // SAMPLED_KEYS))) == 0).select("key").distinct().collect())
    shards = max(1, -(-n // rows_per_shard))
    bounds = np.unique(np.array([sampled[k * len(sampled) // shards] for k in range(1, shards)] if sampled else [],
                                dtype=np.int64))

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    both = marks.selectExpr("key", "digest", "0 AS kind", "refers_to", "CAST(NULL AS string) AS url",
                            "CAST(NULL AS string) AS payload").unionByName(
        rows.select("key", digest.alias("digest"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("refers_to"),
                    "url", "payload"))
    dealt = both.withColumn("shard", shard_of("key")).repartition(len(bounds) + 1, "shard").sortWithinPartitions(
        "shard", "key", "digest", "kind", "url")
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    manifest = f"{folder}/manifest"
    dealt.mapInArrow(_write_shards(folder, roll_bytes, date), MANIFEST).write.parquet(manifest)
    written = spark.read.schema(MANIFEST).parquet(manifest)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # a repeated task finds the file already under its final name
                if store.get_file_info(f"{top}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{top}/{row['temporary']}", f"{top}/{row['name']}")
            yield batch

    written.mapInArrow(commit, MANIFEST).agg(F.sum("records")).collect()
    return written


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x), payload


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The page records of the archives in a manifest, with digests taken from what was read.

    A response whose payload does not match its stated digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        fields, http, payload = parse_record(member)
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        full = fields["WARC-Type"] == "response"
                        if full and digest != hashlib.sha1(payload).hexdigest():
                            raise ValueError(f"{name}: a payload differs from its digest")
                        rows.append({
                            "key": int(fields["Page-Key"]), "url": fields["WARC-Target-URI"],
                            "record_type": fields["WARC-Type"], "payload_digest": digest,
                            "payload_bytes": len(payload) if full else int(http["Content-Length"]),
                            "refers_to": int(fields["Page-Refers-To"]) if "Page-Refers-To" in fields else None})
                        if len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # one task for each archive: the manifest itself is far too small for Spark to deal it out
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    folder = work_dir(spark, "warc", uuid.uuid4().hex[:12])
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return read_warc(write_warc(pages, folder), folder).selectExpr(
        "key AS page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
