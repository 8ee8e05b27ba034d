"""WARC records in ZIP packages: written once, then read by ranges without unpacking.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz`` with one gzip member
per record, and ``indexes/index.cdxj`` with each record's place. The reader finds both through the
central directory, also where sizes need ZIP64, and then reads only the bytes of records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from functools import partial
from io import BytesIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.llm.stored import Workspace

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 32_000_000  # of records per package, before the next is begun
READ_BYTES = 8_000_000  # of records per range read
RECORD_DATE = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has the same HTTP header as the page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {RECORD_DATE}",
             f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _package(records: bytes, index: list[str]) -> bytes:
    target = BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as package:
        for name, data in ((DATA, records), (INDEX, "".join(index).encode())):
            with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(data)
    return target.getvalue()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages as packages. A task that runs again writes others under new names."""
    store, base = fs.FileSystem.from_uri(folder)
    records, index, start = BytesIO(), [], 0
    written: list[tuple[str, int]] = []

    def close() -> None:
        nonlocal records, index
        if index:
            path = f"{base}/{uuid.uuid4().hex}.wacz"
            data = _package(records.getvalue(), index)
            with store.open_output_stream(path) as file:
                file.write(data)
            written.append((path, len(data)))
        records, index = BytesIO(), []

    for batch in batches:
        for row in batch.to_pylist():
            start = records.tell()
            page = _record(row["page_id"], row["url"] or "", (row["html"] or "").encode(), row["refers_to"])
            records.write(gzip.compress(page, compresslevel=1, mtime=0))
            place = {"url": row["url"] or "", "offset": start, "length": records.tell() - start, "filename": "data.warc.gz"}
            index.append(f"{row['page_id']} {RECORD_DATE} {json.dumps(place)}\n")
            if records.tell() >= PACKAGE_BYTES:
                close()
    close()
    if written:
        paths, sizes = zip(*written, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(sizes, pa.int64())], names=["path", "size"])


def write_packages(pages: DataFrame, work: Workspace) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as packages; return their ``path`` and ``size``."""
    folder = work.path("packages")
    # Hadoop makes the folder, so that the tasks find it on any store.
    path = work.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(work.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    folder = folder if ":" in folder else f"file://{folder}"
    rows = pages.select("page_id", "url", "html", "refers_to")
    return work.keep(rows.mapInArrow(partial(_write, folder=folder), "path string, size long"), "written")


def members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of a ZIP file, read from its central directory."""
    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, offset = struct.unpack("<H2I", tail[end + 10:end + 20])
    locator = tail_start + end - 20
    if locator >= 0 and (found := at(locator, 20))[:4] == b"PK\x06\x07":
        record = at(struct.unpack("<Q", found[8:16])[0], 56)
        count, length, offset = struct.unpack("<3Q", record[32:56])
    directory, position, places = at(offset, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[position + 10:position + 12])
        packed, full, name_length, extra_length, comment_length = struct.unpack("<2I3H", directory[position + 20:position + 34])
        header, = struct.unpack("<I", directory[position + 42:position + 46])
        name = directory[position + 46:position + 46 + name_length].decode()
        extra = directory[position + 46 + name_length:position + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, width = struct.unpack("<2H", extra[:4])
            if kind == 1:  # ZIP64: only the fields that are full in the entry itself
                wide = list(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + width:]
        if method == 0:
            own_name, own_extra = struct.unpack("<2H", at(header + 26, 4))
            places[name] = (header + 30 + own_name + own_extra, packed)
        position += 46 + name_length + extra_length + comment_length
    return places


def _plan(batches: Iterator[pa.RecordBatch], store_uri: str) -> Iterator[pa.RecordBatch]:
    """Ranges of neighbouring records, from each package's index."""
    store, _ = fs.FileSystem.from_uri(store_uri)
    for batch in batches:
        for row in batch.to_pylist():
            with store.open_input_file(row["path"]) as file:
                places = members(file, row["size"])
                start, length = places[INDEX]
                file.seek(start)
                lines = file.read(length).decode().split("\n")[:-1]
            found = sorted((x["offset"], x["length"]) for x in (json.loads(line.split(" ", 2)[2]) for line in lines))
            ranges: list[list[int]] = []
            for offset, length in found:
                if ranges and offset + length - ranges[-1][0] <= READ_BYTES:
                    ranges[-1].append(length)
                else:
                    ranges.append([offset, length])
            yield pa.RecordBatch.from_pylist(
                [{"path": row["path"], "start": places[DATA][0] + x[0], "lengths": x[1:]} for x in ranges],
                pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}, rest


def parse_record(data: bytes) -> dict:
    """The page of one record: ids, url, the length and digest of the whole payload, and the payload itself.

    A revisit has no payload; its length and digest stand in its headers.
    """
    warc, rest = _headers(data)
    http, payload = _headers(rest[:int(warc["content-length"])])
    revisit = warc["warc-type"] == "revisit"
    refers_to = warc.get("warc-refers-to")
    return {
        "page_id": int(warc["warc-record-id"][10:-1]), "url": warc["warc-target-uri"],
        "payload_bytes": int(http["content-length"]) if revisit else len(payload),
        "payload_digest": warc["warc-payload-digest"][5:] if revisit else payload_digest(payload),
        "record_type": warc["warc-type"], "refers_to": int(refers_to[10:-1]) if refers_to else None,
        "payload": None if revisit else payload}


_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_COLUMNS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch], store_uri: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(store_uri)
    schema = pa.schema([_COLUMNS.field(x) for x in columns])
    for batch in batches:
        for row in batch.to_pylist():
            with store.open_input_file(row["path"]) as file:
                file.seek(row["start"])
                data = file.read(sum(row["lengths"]))
            found, at = [], 0
            for length in row["lengths"]:
                record = parse_record(gzip.decompress(data[at:at + length]))
                found.append({x: record[x] for x in columns})
                at += length
            yield pa.RecordBatch.from_pylist(found, schema)


def read_packages(packages: DataFrame, store_uri: str, columns: list[str]) -> DataFrame:
    """Read the records of packages (``path``, ``size``) by ranges; ``columns`` as in :func:`parse_record`."""
    ranges = packages.mapInArrow(partial(_plan, store_uri=store_uri), "path string, start long, lengths array<long>")
    kinds = dict(x.split(" ") for x in _RECORD.split(", "))
    return ranges.repartition("path", "start").mapInArrow(
        partial(_read, store_uri=store_uri, columns=columns), ", ".join(f"{x} {kinds[x]}" for x in columns))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record, read the packages back and list the records.

    Reads ``page_id`` (a distinct integer), ``url`` and ``html``; other columns are ignored. The
    payload is the html in UTF-8, empty for null. Of equal payloads of at least ``least_bytes``,
    the one with the smallest page_id is a response and the others are revisits of it.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to`` and ``url``.
    """
    work = Workspace(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    text = F.coalesce("html", F.lit(""))
    digests = work.keep(pages.where(F.octet_length(text) >= least_bytes)
                        .select("page_id", F.unhex(F.sha1(text)).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = work.keep(digests.join(first.where("copies > 1"), "digest").where("page_id != refers_to")
                         .select("page_id", "refers_to"), "revisits")
    packages = write_packages(pages.join(revisits, "page_id", "left"), work)
    uri = work.root if ":" in work.root else f"file://{work.root}"
    return read_packages(packages, uri, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
