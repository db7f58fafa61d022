"""Web archives (WARC 1.1) written in shards, and read back.

The same pages give the same files, byte for byte, however Spark deals the work:
shards are ranges of ``page_id`` found from a fixed sample, records are sorted, and
every record's headers, id and digests are made anew from its content.

A task writes each file under a temporary name and gives it its final name when it is
complete, so a task that is repeated puts the same file in the same place.  The
manifest, written last, lists the files that belong to the archive; readers go by it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.session import ship_package

from .common import stored, text_slices

SHARD_BYTES = 1 << 25
FILE_BYTES = 1 << 23
SAMPLES_PER_SHARD = 50
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, record_id string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                date: str) -> bytes:
    """One archive record.  A revisit holds the reply's headers, without the payload
    that the response of page ``refers_to`` has."""
    digest = _sha1(payload)
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if not revisit:
        block += payload
    # Header lines hold no control characters or spaces.
    target = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Page-ID": page_id,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "WARC-Refers-To-Page-ID": refers_to if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


class ShardFiles:
    """The files of one shard, each under a temporary name until it is complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.out, self.done = shard, limit, None, []

    def add(self, record: bytes) -> None:
        """Appends a record as a gzip member of its own, so that readers can start at any."""
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        if self.out and self.bytes + len(member) > self.limit:
            self.close()
        if not self.out:
            self.temporary = f"{self.folder}/_{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.digest = self.store.open_output_stream(
                self.temporary, compression=None), 0, 0, hashlib.sha256()
        self.out.write(member)
        self.digest.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def close(self) -> None:
        if self.out:
            self.out.close()
            name = f"pages-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.store.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((name, self.records, self.bytes, self.digest.hexdigest()))
            self.out = None


def _shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """First ``page_id`` of each shard but the first.  Which pages are sampled depends
    on their ids alone; about 50 ids a shard reach the driver."""
    size = F.coalesce(F.octet_length("payload"), F.lit(0)) + 500
    total, count = pages.agg(F.sum(size), F.count("*")).first()
    shards = -(-(total or 0) // shard_bytes)
    if shards < 2:
        return np.empty(0, np.int64)
    one_in = max(1, count // (shards * SAMPLES_PER_SHARD))
    chosen = pages.where((F.pmod(F.xxhash64("page_id"), F.lit(one_in)) == 0) & F.col("page_id").isNotNull())
    table = chosen.select("page_id", size.alias("size")).toArrow().sort_by("page_id")
    ids, filled = table["page_id"].to_numpy(), np.cumsum(table["size"].to_numpy())
    if not len(ids):
        return np.empty(0, np.int64)
    return np.unique(ids[np.searchsorted(filled, filled[-1] * np.arange(1, shards) / shards)])


def _shard_of(bounds: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.to_numpy(), "right").astype(np.int32))

    return shard(F.coalesce("page_id", F.lit(-1 << 63)))


def write_warc(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_revisit: int = 0,
               shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` of all pages into the new ``folder``.

    Returns the manifest: ``file``, ``records``, ``bytes`` and ``sha256``.  ``folder``
    is on storage that all machines share and that pyarrow can open.  Null html is an
    empty payload.  Of pages with equal payloads of ``least_revisit`` bytes or more,
    the one with the smallest ``page_id`` is written whole and the others as revisits
    of it; rows that repeat that ``page_id`` are all written whole.  Rows without a
    ``page_id`` come first, and are whole where no page with one has their payload.  An
    empty table gives an archive without files; other columns are ignored.

    Shards hold about ``shard_bytes`` of payload and are cut into files of at most
    ``file_bytes`` compressed bytes (one record at least).
    """
    spark = pages.sparkSession
    ship_package(spark)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    firsts = (rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null"))
    firsts = stored(firsts.drop("copies"), "repeated-payloads")
    bounds = _shard_bounds(rows, shard_bytes)
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    marked = rows.join(firsts, "digest", "left").select(
        _shard_of(bounds).alias("shard"), "page_id", "url", "digest", "payload", "first", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None
        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                files = files or ShardFiles(folder, row["shard"], file_bytes)
                files.add(warc_record(row["page_id"], row["url"], row["payload"], row["first"], row["revisit"], date))
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "sha256"), f)) for f in files.done])

    written = (marked.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("page_id", "url", "digest")
               .mapInArrow(write, MANIFEST))
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """Contents of the gzip members of a stream, one after another."""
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


def read_record(record: bytes) -> dict:
    """Columns of one record; fails when a digest or a length does not fit its content."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    if record[len(head) + 4 + len(block):] != b"\r\n\r\n" or fields["WARC-Block-Digest"] != f"sha1:{_sha1(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    reply, payload = block.split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(re.search(rb"Content-Length: (\d+)", reply)[1])
    if not revisit and (digest, length) != (_sha1(payload), len(payload)):
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    number = {name: int(fields[name]) if name in fields else None for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")}
    return {"page_id": number["WARC-Page-ID"], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"], "refers_to": number["WARC-Refers-To-Page-ID"],
            "payload_bytes": length, "payload_digest": digest, "payload": None if revisit else payload}


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archive in ``folder``: ``page_id``, ``url`` (control characters
    and spaces percent-encoded), ``record_type``, ``record_id``, ``refers_to`` (the
    response's ``page_id``), size and digest of the whole payload, and the payload itself
    (null for revisits, or when not asked for).  Each file is read as a stream by one task."""
    ship_package(spark)
    schema = RECORDS if with_payload else RECORDS.removesuffix(", payload binary")
    names = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for record in _members(stream):
                        row = read_record(record)
                        rows.append({column: row[column] for column in names})
                        size += len(record)
                        if size > 1 << 22:
                            yield _records(rows)
                            rows, size = [], 0
                    if rows:
                        yield _records(rows)

    def _records(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        types = pa.schema([(column.split()[0], kinds[column.split()[1]]) for column in schema.split(", ")])
        return pa.RecordBatch.from_pylist(rows, types)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    tasks = max(1, min(files.count(), 10_000))
    return files.repartition(tasks).mapInArrow(read, schema)
