"""Web archives (WARC), written and read through a Python data source.

The reader plans partitions over the archive files, takes predicates on header fields
from Spark, parses a record's header first, and passes over payloads that a predicate
excludes or that the query doesn't ask for. Every record is compressed by itself and
carries its length (gzip's extra field ``sl``), so the rest of an unwanted one is never
read.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)

HEADER_FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
                 "payload_digest": "WARC-Payload-Digest", "page_id": "Page-ID", "refers_to": "Refers-To-Page-ID"}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_FIELDS) + ", http_header string, payload binary"
# RFC 4648 letters in the order of Spark's digits for base 32.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PARTITION_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Start of a gzip member whose extra field is its compressed and full length, and the length of that start.
MEMBER, MEMBER_HEAD = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0", 24


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, the usual form of payload digests."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def record_text(kind: Column, date: Column, page: Column, uri: Column, digest: Column, first: Column, payload: Column) -> Column:
    """One whole record. A revisit holds only the HTTP header and names the ``first`` page (``page_id, url``) with its payload."""

    def safe(text: Column) -> Column:
        return F.regexp_replace(text, r"[\x00-\x20\x7f]", "%20")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    block = F.when(kind == "response", F.concat(http, payload)).otherwise(http)
    revisit = kind == "revisit"
    # A page without address is named by its record.
    fields = [("WARC-Type: ", kind), ("WARC-Record-ID: ", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))), ("WARC-Date: ", date),
              ("WARC-Target-URI: ", F.coalesce(safe(uri), F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none"))))),
              ("WARC-Payload-Digest: sha1:", digest), ("WARC-Profile: ", F.when(revisit, SAME_PAYLOAD)),
              ("WARC-Refers-To-Target-URI: ", F.when(revisit, safe(first["url"]))), ("Page-ID: ", page.cast("string")),
              ("Refers-To-Page-ID: ", F.when(revisit, first["page_id"].cast("string"))),
              ("Content-Type: application/http; msgtype=", F.lit("response")),
              ("Content-Length: ", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(name), value) for name, value in fields]  # null, and left out, without a value
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) into gzip archives below ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` only the page with the smallest
    id is stored; the others revisit it. A null page has an empty payload. Rows without
    ``page_id`` are stored in full, as are repeated ids.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digested = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    firsts = (digested.filter(F.octet_length("html") >= min_revisit_bytes).groupBy(F.col("digest").alias("same"))
              .agg(F.min_by(F.struct("page_id", "url"), "page_id").alias("first"), F.max("page_id").alias("last"))
              .filter("first.page_id <> last"))
    joined = digested.join(firsts, F.col("digest") == F.col("same"), "left")
    kind = F.when(F.col("page_id") > F.col("first.page_id"), "revisit").otherwise("response")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    (joined.select(record_text(kind, date, F.col("page_id"), F.col("url"), F.col("digest"), F.col("first"), F.col("html")).cast("binary").alias("record"))
     .write.format("warc").mode("append").save(path))


def member(record: bytes) -> bytes:
    """A record compressed by itself, its lengths in front."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    return MEMBER + struct.pack("<II", len(body), len(record)) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; only those of the tasks that count get their final one."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = open_path(self.path)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/.{name}", compression=None) as out:
            for batch in iterator:
                for record in batch.column(0):
                    out.write(member(record.as_py()))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = open_path(self.path)
        system.create_dir(root, recursive=True)
        for m in filter(None, messages):
            system.move(f"{root}/.{m.name}", f"{root}/{m.name}")


class Member(io.RawIOBase):
    """The text of one compressed record, read no further than asked for."""

    def __init__(self, raw, length: int):
        self.raw, self.left, self.inflate = raw, length, zlib.decompressobj(-15)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self.inflate.eof:
            source = self.inflate.unconsumed_tail or self.raw.read(min(self.left, 1 << 14))
            if not self.inflate.unconsumed_tail:
                self.left -= len(source)
            if not source:
                raise EOFError("an archive ends early")
            data = self.inflate.decompress(source, len(buffer))
        buffer[:len(data)] = data
        return len(data)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality tests on header fields; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADER_FIELDS:
                self.wanted.append((f.attribute[0], set(f.value) if isinstance(f, In) else {f.value}))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Files in name order, small ones together."""
        system, root = open_path(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        groups: list[list[str]] = []
        room = 0
        for info in sorted(found, key=lambda x: x.path):
            if info.is_file and info.size and not info.base_name.startswith(("_", ".")):
                if info.size > room:
                    groups.append([])
                    room = PARTITION_BYTES
                groups[-1].append(info.path)
                room -= info.size
        return [Files(g) for g in groups] or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = open_path(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                while (head := raw.read(MEMBER_HEAD)).startswith(MEMBER):
                    length, _ = struct.unpack("<II", head[-8:])
                    following = raw.tell() + length + 8
                    yield from self.records(io.BufferedReader(Member(raw, length)), only_one=True)
                    raw.seek(following)
                raw.seek(-len(head), io.SEEK_CUR)
                if head:  # an archive from elsewhere
                    yield from self.records(gzip.GzipFile(fileobj=raw) if head.startswith(b"\x1f\x8b") else io.BufferedReader(raw))

    def records(self, stream, only_one: bool = False) -> Iterator[tuple]:
        """The wanted records of a stream. One without a valid length gives a row of type ``malformed``."""
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the empty lines between records, or what follows a malformed header
            header = dict(self.fields(stream))
            length = header.get("content-length", "")
            values = {name: header.get(field.lower()) for name, field in HEADER_FIELDS.items()}
            if not (length.isascii() and length.isdigit()):
                values["record_type"], length, header = "malformed", "0", {}
            left = int(length)
            if all(values[name] in accepted for name, accepted in self.wanted):
                http = b""
                if header.get("content-type", "").startswith("application/http"):
                    while left and not http.endswith(b"\r\n\r\n"):
                        line = stream.readline(left)
                        if not line:
                            raise EOFError(f"a record of {self.path} ends early")
                        http += line
                        left -= len(line)
                payload = None
                if self.with_payload:
                    payload, left = stream.read(left), 0
                yield (*values.values(), http.decode("latin-1"), payload)
            if only_one:
                return
            stream.seek(left, io.SEEK_CUR)

    @staticmethod
    def fields(stream) -> Iterator[tuple[str, str]]:
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            yield name.lower(), value.strip()


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """A file system of any kind that Arrow knows, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payload`` = ``false`` passes over all payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives below ``path``, with header predicates pushed to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """A row for each archived page: size and digest of its full payload, type, and the page it revisits.

    Responses are measured on the payload itself. Revisits have none; theirs come from
    the headers, so their records are read without payloads.
    """

    def page(column: str) -> Column:
        return F.col(column).cast("bigint")

    responses = read_archives(spark, path).filter(F.col("record_type") == "response")
    revisits = read_archives(spark, path, payload=False).filter(F.col("record_type") == "revisit")
    return (responses.select(page("page_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                             base32_sha1(F.col("payload")).alias("payload_digest"), "record_type",
                             F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(
                page("page_id").alias("page_id"),
                F.regexp_extract("http_header", "Content-Length: ([0-9]+)", 1).cast("long").alias("payload_bytes"),
                F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                page("refers_to").alias("refers_to"))))
