"""Landed files on a file system: their listing, their checksums and their lines.

Spark's file sources skip names that start with ``_`` or ``.``, but such files must load like any
other. So tasks list folders and read files through Arrow's file systems. No task holds a whole
file: it is read in blocks, and a large plain file is cut at line ends into ranges that other tasks
can read. A file that starts with the bytes 1F 8B is gzip, whatever its name; it may have several
members, and one task unpacks it as it reads.

A file's checksum tells whether its bytes were loaded before, so it is taken before any line is
parsed. That pass also finds the ranges and the number of their first lines.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20  # read at once
RANGE_BYTES = 64 << 20  # of a plain file, for one task
GZIP_START = b"\x1f\x8b"

# Columns of a landing that each of its lines carries.
LANDING_COLUMNS = ["file_id", "path", "content_key", "last_modified"]


def open_root(root: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of ``root`` and the path of ``root`` in it."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if root.startswith("/"):
        return arrow_fs.LocalFileSystem(), root.rstrip("/")
    filesystem, path = arrow_fs.FileSystem.from_uri(root)
    return filesystem, path.rstrip("/")


_FOUND = "path string, is_folder boolean, size_bytes long, last_modified timestamp"


def _list(batches: Iterator[pa.RecordBatch], root: str, below: bool) -> Iterator[pa.RecordBatch]:
    """Replace each folder by what it holds, with all levels below it if ``below``; keep files as they are."""
    filesystem, base = open_root(root)
    kind = pa.timestamp("us", tz="UTC")
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if not row["is_folder"]:
                rows.append(row)
                continue
            selector = arrow_fs.FileSelector(f"{base}/{row['path']}", allow_not_found=True, recursive=below)
            for found in filesystem.get_file_info(selector):
                is_folder = found.type == arrow_fs.FileType.Directory
                if not (is_folder and below):
                    rows.append({"path": found.path[len(base):].lstrip("/"), "is_folder": is_folder,
                                 "size_bytes": found.size, "last_modified": found.mtime})
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"path": pa.string(), "is_folder": pa.bool_(),
                                                          "size_bytes": pa.int64(), "last_modified": kind}))


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file under ``root/prefix``: ``path`` from ``root``, ``feed`` (its first part), size and time.

    Tasks list the folders: two levels one by one, then each folder with all below it.
    """
    found = spark.createDataFrame([(prefix.strip("/"), True, None, None)], _FOUND)
    parts = spark.sparkContext.defaultParallelism
    for below in (False, False, True):
        found = found.mapInArrow(partial(_list, root=root, below=below), _FOUND).repartition(parts, "path")
    return found.where("not is_folder").select(
        "path", F.split("path", "/").getItem(0).alias("feed"), "size_bytes", "last_modified")


def _blocks(stream, end: int | None = None) -> Iterator[bytes]:
    """The bytes of ``stream`` up to position ``end``."""
    while True:
        size = BLOCK_BYTES if end is None else min(BLOCK_BYTES, end - stream.tell())
        block = stream.read(size) if size else b""
        if not block:
            return
        yield block


def _inspect_file(filesystem: arrow_fs.FileSystem, path: str, range_bytes: int) -> tuple[str, bool, list[dict]]:
    """Checksum, whether the file is gzip, and the ranges in which its lines can be read."""
    checksum, zipped, size, lines = hashlib.md5(), False, 0, 0
    starts = [(0, 1)]
    with filesystem.open_input_stream(path, compression=None) as stream:
        for block in _blocks(stream):
            if size == 0:
                zipped = block.startswith(GZIP_START)
            checksum.update(block)
            if not zipped:
                while at := block.find(b"\n", max(starts[-1][0] + range_bytes - size, 0)) + 1:
                    starts.append((size + at, lines + block.count(b"\n", 0, at) + 1))
                lines += block.count(b"\n")
            size += len(block)
    ends = [start for start, _ in starts[1:]] + [size]
    ranges = [{"start": start, "end": end, "first_line": line}
              for (start, line), end in zip(starts, ends, strict=True) if end > start]
    return checksum.hexdigest(), zipped, ranges


_RANGE = pa.struct({"start": pa.int64(), "end": pa.int64(), "first_line": pa.int64()})


def _inspect(batches: Iterator[pa.RecordBatch], root: str, range_bytes: int) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_root(root)
    for batch in batches:
        found = [_inspect_file(filesystem, f"{base}/{path}", range_bytes) for path in batch.column("path").to_pylist()]
        columns = [pa.array([x[i] for x in found], kind)
                   for i, kind in enumerate((pa.string(), pa.bool_(), pa.list_(_RANGE)))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                         names=[*batch.schema.names, "content_key", "is_gzip", "ranges"])


def inspect_files(root: str, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add to each file of :func:`list_files` the MD5 of its stored bytes, as ``content_key``, and its ranges.

    ``file_id`` names the path with this content.
    """
    columns = "path string, feed string, size_bytes long, last_modified timestamp"
    return (files.select("path", "feed", "size_bytes", "last_modified").mapInArrow(
        partial(_inspect, root=root, range_bytes=range_bytes),
        columns + ", content_key string, is_gzip boolean, ranges array<struct<start long, end long, first_line long>>")
        .withColumn("file_id", F.xxhash64("path", "content_key")))


def _pieces(filesystem: arrow_fs.FileSystem, path: str, zipped: bool, start: int, end: int) -> Iterator[bytes]:
    """Whole lines, many at once, each with its line end but for the last one of a file."""
    rest = b""
    with filesystem.open_input_file(path) as stored:
        stored.seek(start)
        # read1 gives what is unpacked so far, so lines before a damage are not lost.
        blocks = iter(partial(gzip.GzipFile(fileobj=stored).read1, BLOCK_BYTES), b"") if zipped else _blocks(stored, end)
        try:
            for block in blocks:
                cut = block.rfind(b"\n") + 1
                if cut:
                    yield rest + block[:cut]
                    rest = block[cut:]
                else:
                    rest += block
        except (EOFError, gzip.BadGzipFile, zlib.error):
            rest += b"\x00"  # damaged: what could not be unpacked becomes one bad line
    if rest:
        yield rest


def _text(lines: list[bytes]) -> pa.Array:
    try:
        return pa.array(lines, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", errors="replace") for x in lines], pa.string())


def _read(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_root(root)
    for batch in batches:
        for i, row in enumerate(batch.select(["path", "is_gzip", "start", "end", "first_line"]).to_pylist()):
            number = row["first_line"]
            for piece in _pieces(filesystem, f"{base}/{row['path']}", row["is_gzip"], row["start"], row["end"]):
                lines = piece.replace(b"\r\n", b"\n").removesuffix(b"\n").split(b"\n")
                same = pa.array([i] * len(lines))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x).take(same) for x in LANDING_COLUMNS),
                     pa.array(range(number, number + len(lines)), pa.int32()), _text(lines)],
                    names=[*LANDING_COLUMNS, "line_no", "raw"])
                number += len(lines)


def read_lines(root: str, files: DataFrame) -> DataFrame:
    """Every line of the inspected ``files`` with its number and the columns of its landing.

    Lines end in LF or CR LF. Bytes that are no UTF-8 are replaced.
    """
    ranges = files.select(*LANDING_COLUMNS, "is_gzip", F.explode("ranges").alias("range")).select(
        *LANDING_COLUMNS, "is_gzip", "range.*")
    parts = files.sparkSession.sparkContext.defaultParallelism * 4
    return ranges.repartition(parts, "path", "start").mapInArrow(
        partial(_read, root=root),
        "file_id long, path string, content_key string, last_modified timestamp, line_no int, raw string")
