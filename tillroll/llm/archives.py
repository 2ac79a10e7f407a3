"""Convert legacy ARC web archives into WARC files, and read WARC files back.

An ARC file starts with a version block that names the fields of each record's
header line. A record is that line, then as many bytes as it declares. The
converter reads both versions of the line and writes equivalent WARC records:
identifiers derived from file and offset, ISO timestamps, record types from
the content, and SHA-1 digests. Payloads that occur again become revisits of
one response and are stored once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize, scratch_path

#: Header fields by version, for archives without a version block.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length".split(),
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}
#: Payloads shorter than this are always stored, since a revisit would save nothing.
LEAST_REVISITED = 1000


@dataclass
class ArcRecord:
    """One ARC record: its header fields by name, its place in the file, and its content."""

    fields: dict[str, str]
    offset: int
    content: bytes
    truncated: bool = False

    @property
    def url(self) -> str:
        return self.fields["URL"]

    @property
    def date(self) -> str:
        """ISO 8601 time of capture; missing parts of short dates are the earliest possible."""
        d = re.sub("[^0-9]", "", self.fields.get("Archive-date", ""))[:14]
        d += "00000101000000"[len(d) :]
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"

    def split(self) -> tuple[bytes, bytes]:
        """HTTP headers with their final blank line, and payload; no headers if it is not an HTTP response."""
        if self.content.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", self.content)):
            return self.content[: end.end()], self.content[end.end() :]
        return b"", self.content


def _stream(data: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """All records of an ARC file, compressed or not, the version block first.

    A header line has as many fields as its version names; spaces inside a
    URL are kept. Lines that are no header are skipped up to the next one, and
    a last record that ends early is marked as truncated.
    """
    stream, names, at = _stream(data), ARC_FIELDS["1"], 0
    while line := stream.readline():
        begin, at = at, at + len(line)
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        want = ARC_FIELDS["1"] if parts[0].startswith("filedesc:") else names
        if len(parts) < len(want) or not parts[-1].isdigit() or ":" not in parts[0]:
            continue
        fields = dict(zip(want, [" ".join(parts[: len(parts) - len(want) + 1]), *parts[len(parts) - len(want) + 1 :]]))
        content = stream.read(length := int(parts[-1]))
        at += len(content)
        if parts[0].startswith("filedesc:"):
            lines = content.decode("utf-8", "replace").split("\n")
            names = lines[1].split() if len(lines) > 1 and lines[1].startswith("URL ") else ARC_FIELDS.get(lines[0][:1], names)
        yield ArcRecord(fields, begin, content, len(content) < length)


def record_id(archive: str, offset: int) -> str:
    """The same WARC identifier for the same ARC record, whenever it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def to_warc(record: ArcRecord, archive: str, response: dict | None = None) -> bytes:
    """The WARC record equivalent to ``record``; a revisit if ``response`` (id, url and date) has its payload."""
    headers, payload = record.split()
    if record.url.startswith("filedesc:"):
        kind, mime = "warcinfo", "text/plain"
    elif headers:
        kind, mime = ("revisit" if response else "response"), "application/http; msgtype=response"
    else:
        kind, mime, response = "resource", record.fields.get("Content-type", "application/octet-stream"), None
    block = headers if response else record.content
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(archive, record.offset)}", f"WARC-Date: {record.date}"]
    if kind == "warcinfo":
        lines.append(f"WARC-Filename: {record.url.removeprefix('filedesc://')}")
    else:
        lines += [f"WARC-Target-URI: {record.url}", f"WARC-IP-Address: {record.fields.get('IP-address', '0.0.0.0')}", f"WARC-Payload-Digest: {_sha1(payload)}"]
    if response:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {response['id']}", f"WARC-Refers-To-Target-URI: {response['url']}", f"WARC-Refers-To-Date: {response['date']}"]
    if record.truncated:
        lines.append("WARC-Truncated: unspecified")
    lines += [f"WARC-Block-Digest: {_sha1(block)}", f"Content-Type: {mime}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("archive"), "content")


def arc_records(spark: SparkSession, path: str) -> DataFrame:
    """What is known of each captured page in the ARC files in ``path``, without the payloads."""
    names = ["archive", "offset", "id", "url", "date", "http", "bytes", "digest"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(*batch.columns):
                rows = []
                for r in read_arc(data.as_py()):
                    if not r.url.startswith("filedesc:"):
                        headers, payload = r.split()
                        rows.append((archive.as_py(), r.offset, record_id(archive.as_py(), r.offset), r.url, r.date, bool(headers), len(payload), hashlib.sha1(payload).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.string()]
    return _archives(spark, path).mapInArrow(read, "archive string, offset long, id string, url string, date string, http boolean, bytes long, digest string")


def convert_archives(spark: SparkSession, source: str, target: str, prefer: Column | None = None) -> None:
    """Write WARC files to ``target`` for all ARC files in ``source``.

    Of HTTP responses with equal payloads of at least ``LEAST_REVISITED``
    bytes, the one with the largest ``prefer`` (an expression over the columns
    of :func:`arc_records`; by default the latest) stays a response, ties by
    identifier, and the others become its revisits. Payloads are never
    shuffled one by one: each archive gets the list of its own revisits. An
    archive is read whole by one task, so its size bounds the memory.
    """
    known = materialize(arc_records(spark, source).where((F.col("bytes") >= LEAST_REVISITED) & F.col("http")).select(
        "archive", "offset", "id", "url", "date", "digest", (prefer if prefer is not None else F.col("date")).alias("prefer")))
    kept = known.groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("prefer", "id", "url", "date")).alias("response")).where("n > 1")
    revisits = known.join(materialize(kept), "digest").where("id <> response.id").groupBy("archive").agg(
        F.collect_list(F.struct("offset", F.col("response.id").alias("id"), F.col("response.url").alias("url"), F.col("response.date").alias("date"))).alias("revisits"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data, list_ in zip(*batch.columns):
                again, rows, held = {r["offset"]: r for r in list_.as_py() or ()}, [], 0
                for record in read_arc(data.as_py()):
                    rows.append(to_warc(record, archive.as_py(), again.get(record.offset))[:-1])  # the writer ends each row with a line break
                    held += len(rows[-1])
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["record"])
                        rows, held = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["record"])

    whole = _archives(spark, source).join(revisits, "archive", "left").select("archive", "content", "revisits")
    whole.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(target)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file, by the declared lengths."""
    stream = _stream(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def warc_captures(spark: SparkSession, path: str) -> DataFrame:
    """Each response, revisit and resource in the WARC files in ``path``.

    ``bytes`` and ``digest`` (hexadecimal SHA-1) are those of the full
    payload. For stored payloads they are taken from the payload itself, for
    revisits from their headers. ``refers_to_url`` is null except for revisits.
    """
    names = ["id", "type", "url", "date", "bytes", "digest", "refers_to_url"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(1):
                rows = []
                for h, block in read_warc(data.as_py()):
                    if h["warc-type"] not in ("response", "revisit", "resource"):
                        continue
                    http, payload = ArcRecord({}, 0, block).split()
                    if h["warc-type"] == "revisit":
                        length = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
                        size, digest = int(length[1]) if length else None, base64.b32decode(h["warc-payload-digest"].removeprefix("sha1:")).hex()
                    else:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((h["warc-record-id"], h["warc-type"], h["warc-target-uri"], h["warc-date"], size, digest, h.get("warc-refers-to-target-uri")))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64() if n == "bytes" else pa.string()) for k, n in enumerate(names)], names=names)

    return _archives(spark, path).mapInArrow(read, "id string, type string, url string, date string, bytes long, digest string, refers_to_url string")


def convert_and_read(spark: SparkSession, source: str, prefer: Column | None = None) -> DataFrame:
    """Convert the ARC files in ``source`` into a new scratch folder and return what its WARC files hold."""
    target = scratch_path(spark, "warc")
    convert_archives(spark, source, target, prefer)
    return warc_captures(spark, target)
