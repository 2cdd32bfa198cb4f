"""WARC archives as a Spark data source that can be written and read.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` known; `register` does so
and turns on filter push-down.  Each record is a gzip member of its own that notes its
compressed length, so a reader can look at the headers of a record and jump over the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from fleetscope.llm.tables import read
from fleetscope.session import scratch_folder

SCHEMA = ("type string, record_id string, uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI", "date": "WARC-Date",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
ENCLOSED = {"record_id", "refers_to"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
_PIECE = 1 << 16


# --- one record -------------------------------------------------------------------------

def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(value: str) -> str:
    """Control characters would end a header line; they are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def record_bytes(row: dict) -> bytes:
    """One compressed record.  A revisit has the HTTP head of its page, but no payload."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        if row[column] is not None:
            value = _header_value(row[column])
            value = f"<{value}>" if column in ENCLOSED else f"sha1:{value}" if column == "payload_digest" else value
            lines.append(f"{name}: {value}")
    if row["type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    whole = "\r\n".join(lines).encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(whole) + packer.flush()
    # gzip header with an extra field "sl": compressed length of the member, length of the record
    total = 10 + 2 + 12 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, total, len(whole) & 0xFFFFFFFF)
            + packed + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF))


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is skipped."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Member:
    """A record in a file, decoded only as far as asked for."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start = file, start
        file.seek(start)
        first = file.read(24)
        if first[:2] != b"\x1f\x8b":
            raise ValueError(f"no gzip member at byte {start}")
        self.length = struct.unpack("<I", first[16:20])[0] if first[3] & 4 and first[12:14] == b"sl" else None
        self.unpacker, self.text = zlib.decompressobj(31), b""
        self.rest = first

    def more(self, size: int) -> None:
        """Decode the next `size` bytes of the file."""
        piece = self.rest or self.file.read(size)
        self.rest = b""
        if not piece:
            raise ValueError(f"the record at byte {self.start} is cut off")
        self.text += self.unpacker.decompress(piece)

    def until(self, mark: bytes, at: int = 0) -> int:
        """Where the first `mark` after `at` ends."""
        while (found := self.text.find(mark, at)) < 0:
            if self.unpacker.eof:
                raise ValueError(f"the record at byte {self.start} has no end of headers")
            self.more(1024)
        return found + len(mark)

    def all(self) -> bytes:
        pieces = [self.text]
        while not self.unpacker.eof:
            self.text = b""
            self.more(_PIECE)
            pieces.append(self.text)
        self.text = b"".join(pieces)
        return self.text

    def end(self) -> int:
        if self.length is not None:
            return self.start + self.length
        self.all()
        return self.file.tell() - len(self.unpacker.unused_data)


# --- reading ----------------------------------------------------------------------------

@dataclass
class WarcFiles(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans tasks over whole files and reads records, headers first."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take on every test of a header field for one value or a list; Spark keeps the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                self.wanted.append((column, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[WarcFiles]:
        fs, path = filesystem(self.path)
        found = fs.get_file_info(pafs.FileSelector(path, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.base_name.endswith(".warc.gz") and f.base_name[0] not in "._")
        groups, room = [], 0
        for name, size in files:
            if not groups or size > room:
                groups.append(WarcFiles([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(name)
            room -= size
        return groups or [WarcFiles([])]

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as file:
                at, size = 0, file.size()
                while at < size:
                    member = _Member(file, at)
                    row = self._row(member)
                    if row:
                        rows.append(row)
                        held += 300 + len(row["payload"] or b"")
                        if held > BATCH_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    at = member.end()
        yield _batch(rows)

    def _row(self, member: _Member) -> dict | None:
        body = member.until(b"\r\n\r\n")
        fields = _fields(member.text[:body])
        row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        for column in ENCLOSED:
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if any(row[column] not in values for column, values in self.wanted):
            return None
        row |= {"payload": None, "payload_bytes": None}
        length = int(fields.get("content-length", 0))
        if not fields.get("content-type", "").startswith("application/http"):
            row["payload_bytes"] = length
            start = body
        else:
            start = member.until(b"\r\n\r\n", body)
            http = _fields(member.text[body:start])
            row["payload_bytes"] = int(http.get("content-length", length - (start - body)))
        if self.with_payload and row["type"] != "revisit":
            payload = member.all()[start:body + length]
            if row["payload_digest"] and payload_digest(payload) != row["payload_digest"]:
                raise ValueError(f"the payload of {row['record_id']} does not match its digest")
            row["payload"] = payload
        return row


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = [(c.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string())) for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema(types))


# --- writing ----------------------------------------------------------------------------

@dataclass
class WrittenFile(WriterCommitMessage):
    """A file that waits for the whole write to succeed."""

    pending: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    """Writes a file for each task; files get their names when all tasks have succeeded."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        fs, path = filesystem(self.path)
        fs.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        done = WrittenFile(f"{path}/_{name}", f"{path}/{name}")
        with fs.open_output_stream(done.pending, compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    for row in batch.slice(start, 256).to_pylist():
                        out.write(record_bytes(row))
        return done

    def commit(self, messages: list[WrittenFile | None]) -> None:
        fs, _ = filesystem(self.path)
        for message in filter(None, messages):
            fs.move(message.pending, message.final)

    def abort(self, messages: list[WrittenFile | None]) -> None:
        fs, _ = filesystem(self.path)
        for message in filter(None, messages):
            fs.delete_file(message.pending)


class WarcSource(DataSource):
    """The format ``warc``.  Option ``payload=false`` leaves payloads undecoded and null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URL, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# --- pages ------------------------------------------------------------------------------

def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload as archives write it: upper-case base32."""
    digest = F.sha1(payload)
    # ten hexadecimal digits are eight of base 32
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """A WARC record for each row of `page_id`, `url`, `html`.

    Of equal payloads the one with the largest id is written in full, and the others become
    revisits of it; payloads below `min_revisit_bytes` are always written.  A null html is an
    empty payload, and a null id yields to any other.  Rows that repeat the largest id are all
    written.  Other columns are not read.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("same", F.sha2("payload", 256))
    last = rows.groupBy("same").agg(F.max("page_id").alias("last_id"))
    again = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("last_id"))
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")))
    return rows.join(last, "same").select(
        F.when(again, "revisit").otherwise("response").alias("type"), urn("page_id").alias("record_id"),
        F.col("url").alias("uri"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(again, urn("last_id")).alias("refers_to"), sha1_base32(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"))


def run_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records by page."""
    register(spark)
    archive = scratch_folder(spark, "warc")
    page_records(read(spark, folder, "pages")).write.format("warc").mode("append").save(archive)
    page = lambda column: F.expr(f"try_cast(substring({column}, 10) as long)")
    return spark.read.format("warc").load(archive).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
