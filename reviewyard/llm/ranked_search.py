"""Ranked lexical search: hashed max-sketches name the documents worth scoring exactly.

A sketch folds the terms of a document into a hashed vector; each place keeps the most occurrences
of any term that falls there. As more occurrences never score less, looking up an item's terms in
the sketch gives an upper bound of its score. The documents with the highest bounds are scored
exactly first. Their scores set a threshold per item, and only documents whose bound reaches it
are scored as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewyard.llm import arrow_text
from reviewyard.llm.stored import Workspace

PLACE_BITS = 16  # of a sketch; only places in use are stored
MOST_COUNTED = 255  # occurrences that a place can hold; from there on, a document's length stands for them
BLOCK_ITEMS = 500  # items looked up together
LOOKUPS = 2_000_000  # values handled at once
SALTS = 64

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text number of every term."""
    data, offsets = arrow_text.flat(texts)
    starts, ends, owner = arrow_text.runs(_IN_TERM[data], offsets)
    return arrow_text.hash_spans(data, starts, ends), owner


def _counted(owner: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of text number and term, in this order, and how often each occurs."""
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    return owner[first], terms[first], np.diff(np.append(first, len(owner)))


@dataclass(frozen=True)
class Postings:
    """Sorted keys, and for each of them the items that hold it with a weight."""

    keys: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, items: np.ndarray, weights: np.ndarray) -> Postings:
        order = np.argsort(keys, kind="stable")
        found, first = np.unique(keys[order], return_index=True)
        return cls(found, np.append(first, len(order)), items[order], weights[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are held, and where."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = np.flatnonzero(self.keys[at] == keys)
        return held, at[held]

    def scores(self, owner: np.ndarray, at: np.ndarray, impacts: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Per text and item, the sum of weights times impacts."""
        total = np.zeros(shape[0] * shape[1], np.int64)
        counts = self.first[at + 1] - self.first[at]
        ends = np.cumsum(counts)
        start = 0
        while start < len(at):
            end = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + LOOKUPS)), start + 1)
            part, size = slice(start, end), counts[start:end]
            places = arrow_text.spread(self.first[at[part]], size)
            total += arrow_text.exact_sums(np.repeat(owner[part], size) * shape[1] + self.items[places],
                                           np.repeat(impacts[part], size) * self.weights[places], len(total))
            start = end
        return total.reshape(shape)


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds per unit of weight, by its occurrences and the length of the document."""
        stretch = 25 + 75 * lengths * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * stretch)

    def weight(self, documents: int) -> int:
        """The weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * documents + 1)))


class Best:
    """The best documents per item met so far: highest score, then smallest doc_id."""

    def __init__(self, size: int):
        self.size = size
        self.rows = (np.zeros(0, np.int64),) * 3

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        text, item = np.nonzero(scores > 0)
        new = item, scores[text, item], doc_ids[text]
        item, score, doc_id = (np.concatenate(x) for x in zip(self.rows, new, strict=True))
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[place < self.size]
        self.rows = item[place < self.size], score[order], doc_id[order]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in self.rows], names=["item", "score", "doc_id"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_text.slices(batches, "text"):
        terms, owner = _terms(batch.column("text"))
        length = np.bincount(owner, minlength=batch.num_rows)
        owner, terms, counts = _counted(owner, terms)
        place = (terms >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        cell, where = np.unique((owner << PLACE_BITS) | place, return_inverse=True)
        most = np.zeros(len(cell), np.int64)
        np.maximum.at(most, where, np.minimum(counts, MOST_COUNTED))
        packed = (((cell & ((1 << PLACE_BITS) - 1)) << 8) | most).astype(np.int32)
        ends = np.searchsorted(cell, np.arange(batch.num_rows + 1) << PLACE_BITS) * 4
        sketches = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length), sketches],
                                         names=["doc_id", "length", "sketch"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """The sketch of every document (``doc_id``, ``text``) and its number of terms, ``length``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch, "doc_id long, length long, sketch binary")


def _holders(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents of the task hold each of the sorted ``terms``."""
    none = np.zeros(0, np.int64)
    postings = Postings(terms, none, none, none)
    total = np.zeros(len(terms), np.int64)
    for batch in arrow_text.slices(batches, "text"):
        found, owner = _terms(batch.column("text"))
        held, at = postings.find(found)
        total += np.bincount(np.unique(owner[held] * len(terms) + at) % len(terms), minlength=len(terms))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "documents"])


def _bounds(batches: Iterator[pa.RecordBatch], corpus: Corpus, postings: Postings,
            items: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Upper bounds of all scores, and the documents they belong to."""
    for batch in arrow_text.slices(batches, "sketch"):
        for start in range(0, batch.num_rows, max(1, LOOKUPS // items)):
            part = batch.slice(start, max(1, LOOKUPS // items))
            data, offsets = arrow_text.flat(part.column("sketch"))
            packed = data.view(np.int32).astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets) // 4)
            held, at = postings.find(packed >> 8)
            lengths = part.column("length").to_numpy()[owner[held]]
            counts = packed[held] & 255
            counts = np.where(counts == MOST_COUNTED, lengths, counts)
            scores = postings.scores(owner[held], at, corpus.impacts(counts, lengths), (part.num_rows, items))
            yield scores, part.column("doc_id").to_numpy()


def _highest_bounds(batches: Iterator[pa.RecordBatch], size: int, **lookup) -> Iterator[pa.RecordBatch]:
    best = Best(size)
    for scores, doc_ids in _bounds(batches, **lookup):
        best.add(scores, doc_ids)
    yield best.batch()


def _reaching(batches: Iterator[pa.RecordBatch], threshold: np.ndarray, **lookup) -> Iterator[pa.RecordBatch]:
    """Documents that may score at least the threshold of any item."""
    for scores, doc_ids in _bounds(batches, **lookup):
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids[(scores >= threshold).any(axis=1)])], names=["doc_id"])


def _exact(batches: Iterator[pa.RecordBatch], corpus: Corpus, postings: Postings, items: int,
           size: int) -> Iterator[pa.RecordBatch]:
    """The best documents of the task by their true scores."""
    best = Best(size)
    for whole in arrow_text.slices(batches, "text"):
        for start in range(0, whole.num_rows, max(1, LOOKUPS // items)):
            batch = whole.slice(start, max(1, LOOKUPS // items))
            terms, owner = _terms(batch.column("text"))
            length = np.bincount(owner, minlength=batch.num_rows)
            held, at = postings.find(terms)
            owner, at, counts = _counted(owner[held], at)
            best.add(postings.scores(owner, at, corpus.impacts(counts, length[owner]), (batch.num_rows, items)),
                     batch.column("doc_id").to_numpy())
    yield best.batch()


def _leaders(rows: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of every item with their ``rank``; each task sends at most ``size`` rows an item."""
    for keys in ([F.col("item"), F.pmod("doc_id", F.lit(SALTS))], [F.col("item")]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return rows


_ROWS = "item long, score long, doc_id long"


def _search_block(work: Workspace, docs: DataFrame, sketches: DataFrame, corpus: Corpus, texts: list[str],
                  size: int) -> DataFrame:
    """The best documents for each of ``texts``, which are numbered from 0 as ``item``."""
    hashes, item = _terms(pa.array(texts, pa.string()))
    item, hashes, repeats = _counted(item, hashes)
    terms, number = np.unique(hashes, return_inverse=True)
    holders = np.zeros(len(terms), np.int64)
    for row in (docs.select("text").mapInArrow(partial(_holders, terms=terms), "term long, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect() if len(terms) else ()):
        holders[row.term] = row.documents
    weights = np.array([corpus.weight(int(x)) for x in holders], np.int64)[number] * repeats
    by_term = Postings.of(hashes, item, weights)
    by_place = Postings.of((hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64), item, weights)
    lookup = dict(corpus=corpus, postings=by_place, items=len(texts))

    def exact(ids: DataFrame, name: str) -> DataFrame:
        scored = work.pick(docs, ids).mapInArrow(
            partial(_exact, corpus=corpus, postings=by_term, items=len(texts), size=size), _ROWS)
        return work.keep(_leaders(scored, size), name)

    highest = sketches.mapInArrow(partial(_highest_bounds, size=size, **lookup), _ROWS)
    ahead = work.keep(_leaders(highest, size).select("doc_id").distinct(), "ahead")
    first = exact(ahead, "first")
    threshold = np.ones(len(texts), np.int64)
    for row in first.where(F.col("rank") == size).collect():
        threshold[row.item] = row.score
    reaching = sketches.mapInArrow(partial(_reaching, threshold=threshold, **lookup), "doc_id long")
    others = exact(reaching.join(ahead, "doc_id", "left_anti"), "others")
    return _leaders(first.unionByName(others).drop("rank"), size)


def search_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Rank all documents for each item by the terms they share.

    Reads ``doc_id`` (a distinct integer) and ``text`` of ``docs``, and ``item_id`` and ``text`` of
    ``items``; other columns are ignored. Terms are runs of letters, digits and characters beyond
    ASCII, with A to Z taken as a to z. They are told apart by 64-bit hashes. Null and empty texts
    have no terms: such a document is never found, such an item finds nothing. Rows of ``items``
    with the same ``item_id`` are one item with all their distinct texts.

    Returns each item's ``size`` best documents with a score above 0: ``item_id``, ``rank``,
    ``doc_id`` and ``score``. Equal scores rank by ``doc_id``.

    Items are looked up in blocks of about ``BLOCK_ITEMS``; the driver and the tasks hold one block.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = work.keep(sketch_documents(docs), "sketches")
    sizes = sketches.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    kind = items.schema["item_id"].dataType.simpleString()
    items = work.keep(items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
                      .where("text != ''"), "items")
    blocks = -(-items.count() // BLOCK_ITEMS) if sizes[0] else 0
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        found = _search_block(work, docs, sketches, Corpus(*sizes), [x.text for x in rows], size)
        names = spark.createDataFrame([(i, x.item_id) for i, x in enumerate(rows)], f"item long, item_id {kind}")
        out = out.unionByName(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return out
