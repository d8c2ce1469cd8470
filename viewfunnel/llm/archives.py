"""Converting legacy ARC web archives to WARC.

An ARC file begins with a version block that names the fields of every later
header line; each header line ends with the length of the content behind it.
The converter reads the lines by those fields, and synthesises what WARC asks
for beyond them: record identifiers, ISO timestamps, record types and payload
digests.  A payload met before is stored once; later records revisit it.

Files may be gzip-compressed or plain and lie on any store that
``pyarrow.fs`` knows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.session import materialize, share_package

# Shorter payloads are stored again each time: a revisit saves nothing.
SHORTEST_REVISITED = 100
COMPRESSION = 3

ARC_FIELDS = {
    "URL": "url",
    "IP-address": "ip",
    "Archive-date": "date",
    "Content-type": "kind",
    "Archive-length": "length",
}


@dataclass
class ArcRecord:
    place: int
    url: str
    ip: str
    date: str
    kind: str
    content: bytes

    @property
    def payload(self) -> bytes:
        """The content without its HTTP header, if it has one."""
        return self.content.partition(b"\r\n\r\n")[2] if self.content.startswith(b"HTTP/") else self.content

    @property
    def http_header(self) -> bytes:
        return self.content[: len(self.content) - len(self.payload)]


def opened(path: str) -> BinaryIO:
    """A file to read from the start, unpacked if it is compressed."""
    files, place = fs.FileSystem.from_uri(path)
    raw = io.BufferedReader(files.open_input_file(place), 1 << 20)
    return gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


def read_arc(file: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2 in order, numbered from 0.

    A URL may hold spaces, so fields are counted from the line's end.
    """
    opening = file.readline().decode("utf-8", "replace").split()
    if not opening:
        return
    if not opening[0].startswith("filedesc:"):
        raise ValueError("an ARC file begins with its version block")
    _version, names, *_ = file.read(int(opening[-1])).decode("utf-8", "replace").split("\n", 2)
    fields = [ARC_FIELDS.get(name, name) for name in names.split()]
    place = 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        held = dict(zip(fields, values, strict=True))
        content = file.read(int(held["length"]))
        if len(content) < int(held["length"]):
            raise ValueError(f"record {place} ends before its declared length")
        yield ArcRecord(place, held["url"], held["ip"], held["date"], held["kind"], content)
        place += 1


def record_id(file: str, place: int) -> str:
    """The same identifier whenever a record of a file is converted."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file.rpartition("/")[2]}#{place}')}"


def warc_record(record: ArcRecord, own_id: str, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header only."""
    d = record.date.ljust(14, "0")
    http = bool(record.http_header)
    block = record.http_header if refers_to else record.content
    header = {
        "WARC-Type": "revisit" if refers_to else "response" if http else "resource",
        "WARC-Record-ID": f"<{own_id}>",
        "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(record.payload),
        "Content-Type": "application/http;msgtype=response" if http else record.kind,
        "Content-Length": len(block),
    }
    if refers_to:
        header["WARC-Refers-To"] = f"<{refers_to}>"
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of a WARC file."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record begins with its version")
        header = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        yield header, file.read(int(header["content-length"]))


def convert_archives(files: DataFrame, folder: str) -> DataFrame:
    """Convert the ARC files listed in ``files`` (``file``, an URI or absolute
    path); return the WARC files written to ``folder``, as ``file``.

    Records with equal payloads of at least ``SHORTEST_REVISITED`` bytes are
    stored once, where the payload comes first in the order of file names and
    places in a file; the others refer to that record.  Only digests are
    shuffled.  A task writes each file under a new name and only finished ones
    are listed, so a task can be repeated.  An empty list gives an empty one.
    """
    share_package(files.sparkSession)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = [(file, r.place, hashlib.sha256(r.payload).digest(), len(r.payload)) for r in read_arc(opened(file))]
                names = ["file", "place", "digest", "size"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], ARC_INDEX)

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        for batch in batches:
            written = []
            for row in batch.to_pylist():
                revisits = {r["place"]: record_id(r["first"]["file"], r["first"]["place"]) for r in row["revisits"] or []}
                name = f"{row['file'].rpartition('/')[2].partition('.arc')[0]}-{uuid.uuid4().hex}.warc.gz"
                with store.open_output_stream(f"{place}/{name}", compression=None) as out:
                    for r in read_arc(opened(row["file"])):
                        digest = hashlib.sha256(r.payload).hexdigest()
                        record = warc_record(r, record_id(row["file"], r.place), digest, revisits.get(r.place))
                        out.write(gzip.compress(record, COMPRESSION))
                written.append(f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": pa.array(written, pa.string())})

    listed = files.select("file").distinct().transform(materialize)
    tasks = max(1, listed.count())
    index = listed.repartition(tasks).mapInArrow(indexed, "file string, place long, digest binary, size long").transform(materialize)
    long = index.where(F.col("size") >= SHORTEST_REVISITED)
    firsts = long.groupBy("digest").agg(F.min(F.struct("file", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = long.join(firsts, "digest").where("first.file <> file OR first.place <> place")
    revisits = repeats.groupBy("file").agg(F.collect_list(F.struct("place", "first")).alias("revisits"))
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    work = listed.join(revisits, "file", "left").repartition(tasks)
    return work.mapInArrow(converted, "file string").transform(materialize)


ARC_INDEX = pa.schema([("file", pa.string()), ("place", pa.int64()), ("digest", pa.binary()), ("size", pa.int64())])

WARC_COLUMNS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, http_header string"


def archived_records(files: DataFrame) -> DataFrame:
    """The records of the WARC files listed in ``files`` (``WARC_COLUMNS``).

    A stored payload's digest and length are taken from its bytes and must
    agree with the record's header; a revisit's come from its header.
    """
    share_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = []
                for header, block in read_warc(opened(file)):
                    http, mark, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    digest, size = header["warc-payload-digest"].partition(":")[2], int(header["warc-payload-length"])
                    kind = header["warc-type"]
                    if kind != "revisit" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"{header['warc-record-id']} in {file} doesn't match its digest")
                    refers_to = header.get("warc-refers-to", "").strip("<>") or None
                    rows.append((header["warc-record-id"].strip("<>"), kind, refers_to, digest, size, http.decode("latin-1")))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]
                names = [column.split()[0] for column in WARC_COLUMNS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return files.repartition(max(1, files.count())).mapInArrow(read, WARC_COLUMNS)


def records_with_originals(files: DataFrame, field: str) -> DataFrame:
    """The records of the listed WARC files by what their HTTP header says in
    ``field``: ``value, payload_bytes, payload_digest, record_type, original``.

    ``original`` is the value of the record that a revisit refers to, NULL for
    others.  A record without the field has an empty value.
    """
    value = F.regexp_extract("http_header", rf"(?im)^{field}:[ \t]*([^\r\n]*)", 1)
    records = archived_records(files).withColumn("value", value).drop("http_header").transform(materialize)
    # Only records that are referred to are looked up, and only by revisits.
    stored = records.where("record_type <> 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("value").alias("original"))
    columns = ["value", "payload_bytes", "payload_digest", "record_type"]
    revisits = records.where("record_type = 'revisit'").join(stored, "refers_to", "left").select(*columns, "original")
    return records.where("record_type <> 'revisit'").select(*columns, F.lit(None).cast("string").alias("original")).union(revisits)
