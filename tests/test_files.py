"""Landed files on disk: listed, checked and loaded from their bytes."""

import gzip
import hashlib
import os
from urllib.parse import quote

import pytest

from reviewyard.operators import quality
from reviewyard.plans.build import Warehouse
from reviewyard.sources import files

# Made-up records under odd names; damaged, empty, misnamed and two-member files.
FILES = {
    "reviews/2024/a.json": b'{"review_id":"r1"}\n{"review_id":"r2"} x\n',
    "reviews/2024/_b part+1 %20é.json.gz": gzip.compress(b'{"review_id":"r3"}\r\n{"review_id":"r4"}'),
    "reviews/.hidden/named plain.json": gzip.compress(b'{"review_id":"r5"}\n') + gzip.compress(b'{"review_id":"r6"}\n'),
    "reviews/2024/10/01/deep/damaged.gz": gzip.compress(b'{"review_id":"r7"}\n' * 90_000)[:-2000],
    "business/plain.gz": b'{"business_id":"b1"}',
    "users/empty.json": b"",
    "users/not utf-8.json": b'{"user_id":"\xff"}\n\n',
}


@pytest.fixture()
def folder(scratch):
    for path, content in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/up/{path}"), exist_ok=True)
        with open(f"{scratch}/up/{path}", "wb") as file:
            file.write(content)
    return f"{scratch}/up"


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_listing_finds_every_file(spark, folder, scheme):
    root = scheme + quote(folder) if scheme else folder
    found = {r.path: r for r in files.inspect_files(root, files.list_files(spark, root)).collect()}
    assert {p: (r.content_key, r.size_bytes, r.feed, r.is_gzip) for p, r in found.items()} == {
        p: (hashlib.md5(x).hexdigest(), len(x), p.split("/")[0], x.startswith(b"\x1f\x8b")) for p, x in FILES.items()}
    assert files.list_files(spark, root, "reviews/2024").count() == 3


def test_load_from_bytes(spark, folder, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    entries = {r.path: r for r in warehouse.load_files(folder).collect()}
    counts = {p: (r.lines_loaded, r.lines_rejected) for p, r in entries.items()}
    loaded, rejected = counts.pop("reviews/2024/10/01/deep/damaged.gz")
    assert loaded > 0 and rejected == 1
    assert counts == {
        "reviews/2024/a.json": (1, 1), "reviews/2024/_b part+1 %20é.json.gz": (2, 0), "reviews/.hidden/named plain.json": (2, 0),
        "business/plain.gz": (1, 0), "users/empty.json": (0, 0), "users/not utf-8.json": (1, 1)}
    assert warehouse.load_files(folder).count() == 0
    with open(f"{folder}/business/plain.gz", "ab") as file:
        file.write(b'\n{"business_id":"b2"}')
    assert [r.lines_loaded for r in warehouse.load_files(folder).collect()] == [2]
    listing = spark.createDataFrame([(p, hashlib.md5(x).hexdigest()) for p, x in FILES.items()] + [("users/gone", "x")],
                                    "path string, content_key string")
    assert [(r.path, r.lines_loaded) for r in quality.changed_files(warehouse.ledger(), listing).collect()] == [
        ("business/plain.gz", 2)]


@pytest.mark.parametrize("range_bytes", [1, 7, 40, 10_000])
def test_ranges_of_a_plain_file_hold_each_line_once(scratch, monkeypatch, range_bytes):
    monkeypatch.setattr(files, "BLOCK_BYTES", 16)
    lines = [b"x" * (i * 7 % 50) for i in range(60)]
    with open(f"{scratch}/plain", "wb") as file:
        file.write(b"\r\n".join(lines))
    filesystem, base = files.open_root(scratch)
    _, _, ranges = files._inspect_file(filesystem, f"{base}/plain", range_bytes)
    found = []
    for part in ranges:
        assert part["first_line"] == len(found) + 1
        text = b"".join(files._pieces(filesystem, f"{base}/plain", False, part["start"], part["end"]))
        found += text.removesuffix(b"\n").split(b"\n")
    assert [x.removesuffix(b"\r") for x in found] == lines
    assert len(ranges) > 5 or range_bytes > 100
