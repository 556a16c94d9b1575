"""Write web pages to WARC archives and read such archives one record at a time.

An archive is a row of gzip members, one for each record. The reader never
holds an archive: it unpacks a member in small steps, reads the record's head,
takes as many bytes as its Content-Length says, and checks them against the
record's digests.

Archives lie in any store that pyarrow reaches by URI (a shared folder, HDFS, S3).
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.session import settle, work_dir

READ_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, intact boolean"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member; a revisit, which ``refers_to`` another record, leaves its payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = ["WARC-Type: response"]
    if refers_to is None:
        block += payload
    else:
        kind = ["WARC-Type: revisit", f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
    target = [f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', uri)}"] if uri else []
    head = ["WARC/1.1", *kind, f"WARC-Record-ID: <{record_id}>", *target, "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: {digest}",
            f"WARC-Block-Digest: {_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over its unpacked bytes. Each has to be read before the next."""
    waiting = stream.read(READ_BYTES)

    def unpacked() -> Iterator[bytes]:
        nonlocal waiting
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not waiting:
                waiting = stream.read(READ_BYTES)
                if not waiting:
                    raise EOFError("the archive ends within a record")
            out = unpacker.decompress(waiting, READ_BYTES)
            waiting = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if out:
                yield out
        waiting = waiting or stream.read(READ_BYTES)

    while waiting:
        yield unpacked()


def _head(text: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", text).decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Each record's head, its block, and whether the block has the length and digest that the head gives."""
    for member in _members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            part = next(member, None)
            if part is None:
                raise ValueError("a record has no end of its head")
            data += part
        head = _head(bytes(data[:end]))
        length = int(head["content-length"])
        del data[:end + 4]
        for part in member:
            if len(data) < length:
                data += part
        block = bytes(data[:length])
        intact = len(block) == length and head.get("warc-block-digest", _digest(block)) == _digest(block)
        yield head, block, intact


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part, number, out, written, target = TaskContext.get().partitionId(), 0, None, 0, ""

    def close() -> pa.RecordBatch:
        """Give the finished archive its name; a repeated task replaces it by an equal one."""
        out.close()
        store.move(target + ending, target)
        return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{target.rsplit('/', 1)[1]}"]})

    ending = f".{uuid.uuid4().hex}"
    for batch in batches:
        for at in range(0, len(batch), 200):
            for row in batch.slice(at, 200).to_pylist():
                if out is None:
                    target = f"{root}/pages-{part:06d}-{number:04d}.warc.gz"
                    out, written, number = store.open_output_stream(target + ending, compression=None), 0, number + 1
                refers_to = None if row["kept"] is None or row["kept"] == row["page_id"] else f"urn:page:{row['kept']}"
                digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
                record = pack_record(f"urn:page:{'' if row['page_id'] is None else row['page_id']}", row["url"], row["payload"], digest, refers_to)
                out.write(record)
                written += len(record)
                if written >= ARCHIVE_BYTES:
                    yield close()
                    out = None
    if out is not None:
        yield close()


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 1000) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``, a URI.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least ``revisit_from`` bytes, that with the largest page_id
    is stored; the others refer to it. Rows that repeat its page_id, or have
    none, are stored too. Returns the ``archive`` names, none for an empty table.
    Other columns are ignored.
    """
    payload = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.length("payload") >= revisit_from
    stored = rows.filter(large).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    placed = rows.join(stored, "digest", "left").withColumn("kept", F.when(F.col("page_id").isNotNull(), F.col("kept")))
    return settle(placed.mapInArrow(functools.partial(_write, folder=folder), "archive string"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(archive)
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for head, block, intact in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    named = head.get("warc-payload-digest", "")
                    digest = base64.b32decode(named.removeprefix("sha1:")).hex() if named.startswith("sha1:") else None
                    revisit = head.get("warc-type") == "revisit"
                    if not revisit and digest is not None:
                        intact = intact and hashlib.sha1(payload).hexdigest() == digest
                    length = int(_head(http).get("content-length", 0)) if revisit else len(payload)
                    rows.append((head.get("warc-record-id", "").strip("<>"), head.get("warc-type"), head.get("warc-target-uri"), head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, None if revisit else payload, length, digest, intact))
                    held += len(payload)
                    if held >= 1 << 23 or len(rows) >= 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in ``archives`` (column archive), each archive read by one task.

    ``payload`` is what follows the HTTP head, null for revisits, whose
    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) still tell of the
    full payload. ``intact`` is false where a length or digest doesn't match. An
    archive that ends within a record stops the job.
    """
    return archives.select("archive").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, read the archives back, and tell how each page is stored."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, f"warc/{uuid.uuid4().hex}"))
    records = read_archives(archives.repartition(max(1, archives.count()), "archive"))
    page = lambda name: F.regexp_extract(name, "^urn:page:(.+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact")
