"""Web archives in seekable Zstandard bundles.

Pages become WARC records.  A bundle holds frames of some records each that
decompress on their own, and ends with a seek table in a skippable frame, so any
Zstandard tool reads the whole file and a reader of one record decompresses one
frame.  The index maps each record to its bundle, frame and offset in the frame.
Pages with the payload of an earlier one are stored as revisits, without it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.llm.components import broadcast_if_small, stored

#: Bytes of records after which a frame is closed, and bytes of frames after which a bundle is.
FRAME_BYTES = 1 << 19
BUNDLE_BYTES = 1 << 30
#: Smaller payloads are always stored: a revisit would save nothing.
MIN_REVISIT_BYTES = 100

_TABLE_MAGIC, _SKIPPABLE = 0x8F92EAB1, 0x184D2A5E
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, offset long, length long"


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    digest = hashlib.sha256(payload).hexdigest()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if refers_to is not None else head + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        fields.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written; ``entries`` has the compressed and plain size of each frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        self._file, self.entries, self.end = system.open_output_stream(path, compression=None), [], 0

    def add(self, frame: bytes) -> tuple[int, int]:
        packed = zstandard.ZstdCompressor(level=3).compress(frame)
        self._file.write(packed)
        self.entries.append((len(packed), len(frame)))
        start, self.end = self.end, self.end + len(packed)
        return start, len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *x) for x in self.entries) + struct.pack("<IBI", len(self.entries), 0, _TABLE_MAGIC)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._file.close()


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """Start, compressed and plain size of every frame, from the end of a bundle."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        found, start = [], 0
        for packed, plain in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
            found.append((start, packed, plain))
            start += packed
    return found


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, frame, waiting = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            start, packed = bundle.add(bytes(frame))
            ids, offsets, lengths = zip(*waiting)
            n = len(waiting)
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([bundle.path] * n), pa.array([start] * n, pa.int64()), pa.array([packed] * n, pa.int64()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["page_id", "bundle", "frame_start", "frame_bytes", "offset", "length"])
            frame.clear()
            waiting.clear()
            return out

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)) if len(batch) else []:
                bundle = bundle or _Bundle(folder)
                record = _record(*row, date)
                waiting.append((row[0], len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    yield flush()
                    if bundle.end >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if waiting:
            yield flush()
        if bundle:
            bundle.close()
    return write


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write every page as a record into bundles below ``folder``, which all
    executors must reach, and return the stored index (see INDEX).

    A null page body is an empty payload; a null url is left out of the record.
    Of equal payloads of at least 100 bytes the page with the smallest id is
    stored and the others refer to it; rows without an id are always stored.
    Each attempt of a task writes bundles of its own and the index names those of
    the attempts that succeeded, so a lost executor leaves at most unused files.
    """
    pages = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    large = pages.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
    digests = large.select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = stored(digests.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct())
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.join(broadcast_if_small(revisits), "page_id", "left").select("page_id", "url", "html", "refers_to")
    fs_, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith(("/", "file:")) else f"/{folder}")
    fs_.create_dir(path, recursive=True)
    return stored(records.mapInArrow(_write(folder, date), INDEX))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, frame = (None, None), (None, None, b"")
    for batch in batches:
        rows, size = [], 0
        for bundle, start, packed, offset, length in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame_start", "frame_bytes", "offset", "length"))):
            if opened[0] != bundle:
                system, path = fs.FileSystem.from_uri(bundle)
                opened = (bundle, system.open_input_file(path))
            if frame[:2] != (bundle, start):
                frame = (bundle, start, zstandard.ZstdDecompressor().decompress(opened[1].read_at(packed, start)))
            fields, payload = parse_record(frame[2][offset:offset + length])
            rows.append((_page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                         fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload))
            size += len(payload)
            if size > 1 << 24:
                yield _records(rows)
                rows, size = [], 0
        yield _records(rows)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      ["page_id", "record_type", "refers_to", "payload_digest", "payload"])


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the given rows of an index name, each frame once:
    page_id, record_type, refers_to, payload_digest as written, and payload
    (empty for a revisit)."""
    return (index.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "offset")
            .mapInArrow(_read, "page_id long, record_type string, refers_to long, payload_digest string, payload binary"))


def digest_records(records: DataFrame) -> DataFrame:
    """Size and SHA-256 of every record's payload, a revisit's taken from the record it refers to."""
    read = stored(records.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                 F.sha2("payload", 256).alias("payload_digest")))
    revisits = read.where("record_type = 'revisit'")
    named = read.join(broadcast_if_small(revisits.select(F.col("refers_to").alias("page_id")).distinct()), "page_id", "left_semi")
    target = named.select(F.col("page_id").alias("target"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    found = (revisits.join(broadcast_if_small(target), F.col("refers_to") == F.col("target"))
             .select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"))
    return read.where("record_type = 'response'").select(*found.columns).unionByName(found)
