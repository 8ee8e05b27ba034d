"""Shards of nearly equal bytes: best-fit-decreasing bin packing of groups that stay whole.

Groups of one size are interchangeable. So the packing needs only the number of groups of each size,
a list that grows no faster than the square root of all bytes. Every group then takes the place that
its rank among those of its size was given.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewyard.llm.stored import Workspace

# Rows that one task numbers.
NUMBERED_ROWS = 5000


def best_fit(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Pack groups, given as falling sizes and the number of each: (size, groups, bin) in order of packing.

    Each group enters the fullest bin with room for it. Open bins are kept in order of the room they
    have left, so the tightest fit is found by bisection. It stays the tightest for groups of the same
    size until it is full. A size above the capacity gets a bin of its own.
    """
    room: list[tuple[int, int]] = []
    packed = []
    for size, groups in sizes:
        while groups:
            at = bisect_left(room, (size, -1))
            left, shard = room.pop(at) if at < len(room) else (max(capacity, size), len(room))
            fitting = min(groups, left // size)
            insort(room, (left - fitting * size, shard))
            packed.append((size, fitting, shard))
            groups -= fitting
    return packed


def pack(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Pack groups as :func:`best_fit` does, into ``shards`` bins with the least capacity that suffices.

    A group above an even share takes a bin alone, and the others share the bins that are left.
    """
    alone, rest, total = [], list(sizes), sum(size * groups for size, groups in sizes)
    while rest and len(alone) < shards - 1 and rest[0][0] * (shards - len(alone)) >= total:
        size, groups = rest[0]
        alone.append((size, 1, len(alone)))
        rest[:1] = [(size, groups - 1)] if groups > 1 else []
        total -= size
    bins = shards - len(alone)
    low = -(-total // bins)
    high = 2 * low + max((size for size, _ in rest), default=0)
    while low < high:
        middle = (low + high) // 2
        if max((shard for _, _, shard in best_fit(rest, middle)), default=0) < bins:
            high = middle
        else:
            low = middle + 1
    return alone + [(size, groups, len(alone) + shard) for size, groups, shard in best_fit(rest, low)]


def _numbered(rows: DataFrame, key: str, order: str, name: str, most: int) -> DataFrame:
    """Number the rows of each ``key`` from 0. The largest key has ``most`` rows, which many tasks share."""
    parts = max(1, -(-most // NUMBERED_ROWS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy(key, "part").agg(F.count("*").alias("held"))
             .select(key, "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy(key, "part").orderBy(order)) - 1
    return (rows.withColumn("place", place).join(first, [key, "part"])
            .withColumn(name, F.col("first") + F.col("place")).drop("part", "place", "first"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put documents into shards of nearly equal bytes; equal texts share a shard.

    Reads ``doc_id`` (a distinct integer) and ``text``; other columns are ignored. A document's
    size is its text's UTF-8 bytes plus 16; a null text has none and counts as empty.

    Returns per document ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place
    within the shard, without gaps from 0.
    """
    work = Workspace(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = work.keep(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")), "sizes")
    groups = work.keep(rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "groups")
    sizes = sorted(((x.bytes, x.groups) for x in groups.groupBy("bytes").agg(F.count("*").alias("groups")).collect()), reverse=True)
    taken, runs = dict.fromkeys((size for size, _ in sizes), 0), []
    for size, number, shard in pack(sizes, shards):
        runs.append((size, taken[size], taken[size] + number, shard))
        taken[size] += number
    columns = zip(*runs, strict=True) if runs else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
    bins = docs.sparkSession.createDataFrame(pa.table(
        [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=["bytes", "since", "until", "shard"]))
    ranked = _numbered(groups, "bytes", "digest", "rank", max((number for _, number in sizes), default=0))
    homes = work.keep(ranked.join(bins, "bytes").where("rank >= since and rank < until").select("digest", "shard", "rows"), "homes")
    most = homes.groupBy("shard").agg(F.sum("rows").alias("rows")).agg(F.max("rows")).first()[0] or 0
    dealt = rows.join(homes.select("digest", "shard"), "digest").select("doc_id", "size", "text_crc32", "shard")
    return _numbered(dealt, "shard", "doc_id", "slot", most).select("doc_id", "size", "text_crc32", "shard", "slot")
