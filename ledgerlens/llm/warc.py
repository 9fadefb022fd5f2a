"""WARC archives as a Spark data source, with duplicate payloads stored as revisits.

``read_archives`` plans one partition per archive file. Equality filters on the
record type and on any header column are pushed into the reader if the session
has ``spark.sql.python.filterPushdown.enabled`` on. The reader parses a record's headers first and steps over the payload unless the
record passes the filters and the payload is asked for.

Files are opened through Arrow's file systems, so they may lie in any store
that both the driver and the executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from ledgerlens.llm.expressions import rekeyed
from ledgerlens.session import checkpoint_root

#: Column and WARC header of everything but the payload.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "warc_date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
_PREFIX = "urn:record:"


def arrow_uri(path: str) -> str:
    """Arrow's name for a Hadoop path: object stores have other schemes there."""
    scheme, found, rest = path.partition("://")
    return {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + found + rest


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(arrow_uri(path))


@dataclass
class ArchiveFile(InputPartition):
    """One archive file to read."""

    path: str


@dataclass
class WrittenArchive(WriterCommitMessage):
    """A finished file of one task, under its temporary name."""

    path: str | None


def gzip_member(record: bytes) -> bytes:
    """``record`` compressed on its own, with both lengths in the header's field ``sl``.

    Readers that know the field step to the next record without inflating.
    """
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    return (b"\x1f\x8b\x08\x04\0\0\0\0\x04\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 32, len(record))
            + body + struct.pack("<II", zlib.crc32(record), len(record)))


class InflatedMember(io.RawIOBase):
    """The gzip member that starts where ``source`` stands, inflated only as far as it is read."""

    def __init__(self, source: io.BufferedReader):
        self.source, self.start, self.inflate = source, source.tell(), zlib.decompressobj(31)
        self.waiting = source.read(24)
        known = self.waiting[3:4] == b"\x04" and self.waiting[12:14] == b"sl"
        self.length = struct.unpack("<I", self.waiting[16:20])[0] if known else None

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while not self.inflate.eof:
            data = self.waiting or self.source.read(1 << 14)
            if not data:
                raise EOFError("the last record is cut off")
            found = self.inflate.decompress(data, len(target))
            self.waiting = self.inflate.unconsumed_tail
            if found:
                target[:len(found)] = found
                return len(found)
        return 0

    def end(self) -> int:
        """Where the next member starts."""
        if self.length is not None:
            return self.start + self.length
        while self.readinto(bytearray(1 << 16)):
            pass
        return self.source.tell() - len(self.inflate.unused_data)


def read_headers(source: io.BufferedIOBase) -> dict | None:
    """Headers of the next block in lower case, its first line under ``""``; None at the end.

    ``size`` has the number of bytes read.
    """
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    if not line:
        return None
    found, size = {"": line.decode("utf-8", "replace").strip()}, len(line)
    while (line := source.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
        size += len(line)
    return found | {"size": size + len(line)}


class WarcReader(DataSourceReader):
    """Reads archive files record by record, headers first."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set[str]] = {}

    def partitions(self) -> list[ArchiveFile]:
        store, root = _store(self.path)
        files = store.get_file_info(fs.FileSelector(root))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))] \
            or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = _store(self.path)
        with store.open_input_file(partition.path) as raw:
            size, source, at = raw.size(), io.BufferedReader(raw, 1 << 20), 0
            while at < size:
                source.seek(at)
                packed = partition.path.endswith(".gz")
                record = io.BufferedReader(member := InflatedMember(source), 1 << 14) if packed else source
                head = read_headers(record)
                if head is None:
                    return
                if not head[""].startswith("WARC/"):
                    raise ValueError(f"{partition.path}: no record starts with {head['']!r}")
                row = [head.get(name.lower()) for name in HEADERS.values()]
                length, taken = int(head["content-length"]), 0
                after = None if packed else source.tell() + length
                if after is not None and after > size:
                    raise ValueError(f"{partition.path}: the last record is cut off")
                if all(row[list(HEADERS).index(c)] in some for c, some in self.wanted.items()):
                    http = {}
                    if head.get("content-type", "").startswith("application/http"):
                        http = read_headers(record) or {}
                        taken = http["size"]
                    payload = record.read(length - taken) if self.with_payload and row[0] != "revisit" else None
                    yield (*row, int(http.get("content-length", length - taken)), payload)
                at = member.end() if packed else after


class FilteringWarcReader(WarcReader):
    """Takes over equality filters on header columns; Spark accepts it only with its setting on."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[column] = self.wanted.get(column, values) & values


class WarcWriter(DataSourceWriter):
    """Writes columns record_id, target_uri, warc_date, refers_to and payload, one file per task.

    A record with ``refers_to`` becomes a revisit: it keeps the digest and
    the HTTP headers, with the payload's length, but not the payload.
    """

    def __init__(self, path: str, compress: bool):
        self.path, self.compress, self.run = path, compress, uuid.uuid4().hex

    def write(self, rows: Iterator) -> WrittenArchive:
        store, root = _store(self.path)
        context = TaskContext.get()
        name = f"{root}/{self.run}-{context.partitionId():06d}-{context.taskAttemptId()}.open"
        target = None
        for row in rows:
            if target is None:
                store.create_dir(root, recursive=True)
                target = store.open_output_stream(name, buffer_size=1 << 20)
            payload = bytes(row["payload"] or b"")
            http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                    f"Content-Length: {len(payload)}\r\n\r\n").encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            again = row["refers_to"] is not None
            body = http if again else http + payload
            values = {"WARC-Type": "revisit" if again else "response", "WARC-Record-ID": row["record_id"],
                      "WARC-Target-URI": row["target_uri"], "WARC-Date": row["warc_date"],
                      "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": row["refers_to"],
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                      "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
            lines = [f"{k}: {' '.join(v.split())}" for k, v in values.items() if v is not None]
            record = ("\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n").encode() + body + b"\r\n\r\n"
            target.write(gzip_member(record) if self.compress else record)
        if target is not None:
            target.close()
        return WrittenArchive(name if target is not None else None)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        """Only now files get their final names, so readers never see those of failed tasks."""
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)  # also without any row
        for m in messages:
            if m is not None and m.path:
                store.move(m.path, m.path.removesuffix(".open") + (".warc.gz" if self.compress else ".warc"))


class WarcSource(DataSource):
    """The ``warc`` format.

    Option ``payload`` (default true) says whether to return payloads, and
    ``pushdown`` (default false) whether the session lets readers filter.
    When writing, ``compress`` (default true) packs each record with gzip.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        kind = FilteringWarcReader if self.options.get("pushdown", "false").lower() == "true" else WarcReader
        return kind(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("compress", "true").lower() == "true")


def with_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for repeated payloads of ``min_bytes`` or more, the largest id that has them.

    NULL on that page itself and on pages with a payload of their own. NULL
    html is an empty payload. Ids are reduced before the shuffle, and only
    payloads that occur twice are joined back.
    """
    digest = F.sha1(F.coalesce(html, F.lit("")))
    again = (pages.where(F.octet_length(F.coalesce(html, F.lit(""))) >= min_bytes).groupBy(digest.alias("digest"))
             .agg(F.max(page_id).alias("_last"), F.count("*").alias("_n")).where("_n > 1")
             .select(rekeyed("digest").alias("_digest"), "_last"))
    return (pages.withColumn("_digest", rekeyed(digest)).join(again, "_digest", "left")
            .withColumn("refers_to", F.when(F.col("_last") != F.col(page_id), F.col("_last")))
            .drop("_digest", "_last"))


def _name(page_id: str) -> Column:
    return F.concat(F.lit(f"<{_PREFIX}"), F.col(page_id).cast("string"), F.lit(">"))


def _id(record_name: str) -> Column:
    return F.regexp_extract(record_name, f"^<{_PREFIX}(.*)>$", 1)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0, compress: bool = True) -> None:
    """Archive every page into ``folder``: one response or revisit record each."""
    pages.sparkSession.dataSource.register(WarcSource)
    (with_revisits(pages, page_id, html, min_bytes)
     .select(_name(page_id).alias("record_id"), F.col(url).alias("target_uri"), F.lit(date).alias("warc_date"),
             _name("refers_to").alias("refers_to"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
     .write.format("warc").option("compress", str(compress).lower()).mode("append").save(folder))


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all archives in ``folder``, digests bare, ids as they were given to the writer."""
    spark.dataSource.register(WarcSource)
    records = (spark.read.format("warc").option("payload", str(payload).lower())
               .option("pushdown", spark.conf.get("spark.sql.python.filterPushdown.enabled")).load(folder))
    return (records.withColumn("record_id", _id("record_id")).withColumn("refers_to", _id("refers_to"))
            .withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha1:", "")))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the storage that driver and executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
