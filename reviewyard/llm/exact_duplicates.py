"""Exact duplicates: an immutable snapshot's filters screen the texts of a new batch.

A snapshot holds one row per distinct text, cut into buckets by digest, and a binary fuse filter
per bucket. New texts that no filter knows need no look at the snapshot. The few others join the
snapshot's rows by digest and are compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewyard.llm import fuse_filter
from reviewyard.llm.stored import Workspace

# Distinct texts per filter: half a megabyte of filter, built within one task.
BUCKET_TEXTS = 500_000


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts (``digest``, ``keep_id``, ``copies``) and a filter per bucket of digests."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    whole = b"".join(x[:8] for x in digests.to_pylist())
    return np.frombuffer(whole, ">u8").astype(np.uint64)


def _build(texts: pa.Table) -> pa.Table:
    keys = np.unique(_keys(texts.column("digest")))
    return pa.table({"bucket": texts.column("bucket")[:1], "filter": pa.array([fuse_filter.build(keys)], pa.binary())})


def _screen(texts: pa.Table, filters: pa.Table) -> pa.Table:
    known = filters.column("filter")[0].as_py() if filters.num_rows else b""
    return texts.drop_columns(["bucket"]).filter(pa.array(fuse_filter.may_hold(known, _keys(texts.column("digest")))))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def take_snapshot(work: Workspace, texts: DataFrame, batch_texts: int = 0) -> Snapshot:
    """Freeze distinct texts and build their filters.

    There are enough buckets for a batch of ``batch_texts`` too, however small the snapshot is.
    """
    texts = work.keep(texts, "snapshot")
    buckets = max(1, -(-max(texts.count(), batch_texts) // BUCKET_TEXTS))
    filters = (texts.select("digest", _bucket(buckets).alias("bucket"))
               .groupBy("bucket").applyInArrow(_build, "bucket int, filter binary"))
    return Snapshot(texts, work.keep(filters, "filters"), buckets)


def known_texts(work: Workspace, batch: DataFrame, snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """Texts of ``batch`` that the snapshot holds: ``digest``, its ``first_id`` and the ``keep_id`` there.

    ``batch`` has one row per distinct text (``digest``, ``first_id``), so no bucket can be hot.
    """
    positive = (batch.select("digest", "first_id", _bucket(snapshot.buckets).alias("bucket")).groupBy("bucket")
                .cogroup(snapshot.filters.groupBy("bucket"))
                .applyInArrow(_screen, "digest binary, first_id long"))
    same = work.keep(positive.join(snapshot.texts.select("digest", "keep_id"), "digest"), "same")
    needed = work.pick(docs, same.select(F.explode(F.array("first_id", "keep_id")).alias("doc_id")))
    text = needed.select("doc_id", normalised(F.col("text")).alias("text"))
    return (same.join(text.toDF("first_id", "new_text"), "first_id")
            .join(text.toDF("keep_id", "old_text"), "keep_id")
            .where("new_text = old_text").select("digest", "first_id", "keep_id"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find texts that are equal but for the length of white space.

    Reads ``doc_id`` (a distinct integer) and ``text``; other columns are ignored, and a null text
    counts as empty. The documents with the lower half of the ids are the snapshot, the others
    arrive as a new batch. Duplicates within either are grouped by digest.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest doc_id with that text),
    ``group_size``, ``kept`` (whether it is the one that stays) and ``text_sha256``.
    """
    work = Workspace(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = work.keep(docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")), "digests")
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        middle = 0
    else:
        middle = (low + high) // 2

    def distinct(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("digest").agg(F.min("doc_id").alias(name), F.count("*").alias("copies"))

    batch = work.keep(distinct(digests.where(F.col("doc_id") > middle), "first_id"), "batch")
    snapshot = take_snapshot(work, distinct(digests.where(F.col("doc_id") <= middle), "keep_id"), batch.count())
    known = known_texts(work, batch, snapshot, docs)
    placed = batch.join(known.drop("first_id"), "digest", "left").select(
        "digest", F.coalesce("keep_id", "first_id").alias("keep_id"), "copies")
    groups = (snapshot.texts.unionByName(placed).groupBy("digest", "keep_id")
              .agg(F.sum("copies").alias("group_size")).where("group_size > 1"))
    return digests.join(groups, "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
