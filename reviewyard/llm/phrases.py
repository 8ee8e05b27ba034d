"""Phrases whose words occur together more often than apart, counted with weighted acyclic automata.

Tasks sort the word sequences of their texts and build automata that return their counts, one per
range of prefixes. The automata of a range are united by adding counts. A sequence can't be more
frequent than its parts, so words and pairs below the least count are left out before longer
sequences are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewyard.llm import arrow_text
from reviewyard.llm.count_automaton import CountAutomaton, summed, union
from reviewyard.llm.stored import Workspace

RANGE_WORDS = 800_000  # words of the corpus per range of prefixes
SPREAD_WORDS = RANGE_WORDS // 20  # sequences that begin with a word this frequent are spread over all ranges
TASK_PHRASES = 700_000  # sequences that a task gathers before it builds automata
# Frequent words and pairs pass a bit table. It has 16 bits for each of them up to this size, 16 MB.
# Beyond it, more rare sequences are counted in vain, with the same result.
MOST_BITS = 27

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The code of every word, its start and end, and whether the next word follows it without a break.

    Codes are 64-bit hashes of the word and its language. The language's hash is scrambled once more, so
    that the word "en" in German texts and the word "de" in English ones differ.
    """
    data, offsets = arrow_text.flat(batch.column("text"))
    starts, ends, owner = arrow_text.runs(~_BETWEEN[data], offsets)
    langs = batch.column("lang").dictionary_encode()
    seeds = arrow_text.mix(np.array([arrow_text.hash_text(x) for x in langs.dictionary.to_pylist()], np.uint64))
    codes = arrow_text.mix(arrow_text.hash_spans(data, starts, ends) ^ seeds[langs.indices.to_numpy()][owner])
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    joined = np.zeros(len(starts), dtype=bool)
    joined[:-1] = (owner[1:] == owner[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
    return codes.view(np.int64), starts, ends, joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_text.slices(batches, "text"):
        codes, starts, ends, _ = _words(batch)
        found, first, counts = np.unique(codes, return_index=True, return_counts=True)
        data, offsets = arrow_text.flat(batch.column("text"))
        size = ends[first] - starts[first]
        letters = arrow_text.lower(data[arrow_text.spread(starts[first], size)])
        texts = pa.StringArray.from_buffers(len(found), pa.py_buffer(
            np.append(0, np.cumsum(size)).astype(np.int32)), pa.py_buffer(letters))
        owner = np.searchsorted(offsets, starts[first], side="right") - 1
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner)), pa.array(found), texts,
                                          pa.array(counts)], names=["lang", "code", "word", "count"])


class BitTable:
    """A set of codes that may seem to hold a few others as well."""

    def __init__(self, bits: int, words: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << (bits - 6), np.uint64)
        self.table[words] = values

    @classmethod
    def of(cls, codes: DataFrame) -> BitTable:
        """Mark the column ``code``; at most 2**21 words of 64 bits reach the driver."""
        bits = min(max(codes.count() * 16, 64).bit_length(), MOST_BITS)
        place = F.shiftrightunsigned("code", 64 - bits)
        words = codes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.call_function(
            "shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("marks")).toArrow()
        return cls(bits, words.column("at").to_numpy(), words.column("marks").to_numpy().view(np.uint64))

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes.view(np.uint64) >> self.shift
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One code for two neighbouring words."""
    return first ^ (second >> 1)


def _pair_code(first: str, second: str) -> Column:
    return F.col(first).bitwiseXOR(F.shiftright(second, 1))


@dataclass(frozen=True)
class Ranges:
    """Divides sequences evenly into ``count`` ranges, by their first word.

    So the automata of a range share the arcs of their first words, however many ranges there are. Only
    sequences that begin with one of the ``spread`` words, the most frequent ones, go by their first two words.
    """

    count: int
    spread: BitTable

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        word = first.view(np.uint64)
        both = arrow_text.mix(word ^ arrow_text.mix(second.view(np.uint64)))
        code = np.where(self.spread.holds(first), both, word) >> np.uint64(33)
        return ((code * np.uint64(self.count)) >> np.uint64(31)).astype(np.int32)


def _with_range(batches: Iterator[pa.RecordBatch], ranges: Ranges) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        number = ranges.of(*(batch.column(x).to_numpy() for x in ("word1", "word2")))
        yield batch.append_column("range", pa.array(number))


def _by_range(phrases: np.ndarray, counts: np.ndarray, ranges: Ranges) -> Iterator[pa.RecordBatch]:
    """An automaton for each range of prefixes."""
    phrases, counts = summed(phrases, counts)
    number = ranges.of(phrases[:, 0], phrases[:, 1])
    order = np.argsort(number, kind="stable")
    found, start = np.unique(number[order], return_index=True)
    parts = [order[a:b] for a, b in zip(start, np.append(start[1:], len(order)), strict=True)]
    built = [CountAutomaton.build(phrases[x], counts[x]).to_bytes() for x in parts]
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(built, pa.binary())], names=["range", "automaton"])


def _count_phrases(batches: Iterator[pa.RecordBatch], length: int, frequent: BitTable, ranges: Ranges) -> Iterator[pa.RecordBatch]:
    """Count sequences of ``length`` words whose words (for pairs) or pairs (for triples) are frequent."""
    gathered, size = [], 0
    for batch in arrow_text.slices(batches, "text"):
        codes, _, _, joined = _words(batch)
        if length == 2:
            good = frequent.holds(codes)
            start = np.flatnonzero(joined[:-1] & good[:-1] & good[1:])
        else:
            pair = joined[:-1] & frequent.holds(_pair(codes[:-1], codes[1:]))
            start = np.flatnonzero(pair[:-1] & pair[1:])
        phrases, counts = summed(np.stack([codes[start + i] for i in range(length)], axis=1), np.ones(len(start), np.int64))
        gathered.append((phrases, counts))
        size += len(phrases)
        if size > TASK_PHRASES:
            yield from _by_range(*map(np.concatenate, zip(*gathered, strict=True)), ranges)
            gathered, size = [], 0
    if size:
        yield from _by_range(*map(np.concatenate, zip(*gathered, strict=True)), ranges)


def _unite(group: pa.Table, least: int) -> pa.Table:
    """Add up the automata of a range and keep the frequent sequences."""
    whole = union([CountAutomaton.from_bytes(x) for x in group.column("automaton").to_pylist()])
    phrases, counts = whole.phrases()
    kept = counts >= least
    automaton = CountAutomaton.build(phrases[kept], counts[kept]).to_bytes() if kept.any() else None
    return pa.table({"range": group.column("range")[:1], "automaton": pa.array([automaton], pa.binary())})


def _accepted(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("automaton").to_pylist():
            phrases, counts = CountAutomaton.from_bytes(data).phrases()
            yield pa.RecordBatch.from_arrays([*map(pa.array, phrases.T.copy()), pa.array(counts)],
                                             names=[*(f"word{i + 1}" for i in range(length)), "a"])


def _look_up(parts: pa.Table, automata: pa.Table) -> pa.Table:
    """The counts of the pairs ``word1``, ``word2``, read from the automaton of their range."""
    wanted = np.stack([parts.column(x).to_numpy() for x in ("word1", "word2")], axis=1)
    counts = np.zeros(len(wanted), np.int64)
    if automata.num_rows and len(wanted):
        counts = CountAutomaton.from_bytes(automata.column("automaton")[0].as_py()).look_up(wanted)
    return parts.select(["word1", "word2", "longest"]).append_column("f", pa.array(counts))


def _frequent(work: Workspace, texts: DataFrame, length: int, marked: BitTable, ranges: Ranges, least: int) -> DataFrame:
    """One automaton per range with the frequent sequences of ``length`` words."""
    counted = texts.mapInArrow(partial(_count_phrases, length=length, frequent=marked, ranges=ranges),
                               "range int, automaton binary")
    united = counted.groupBy("range").applyInArrow(lambda group: _unite(group, least), "range int, automaton binary")
    return work.keep(united.where("automaton is not null"), f"frequent-{length}")


def mine_phrases(docs: DataFrame, least: int = 10, covered: int = 50, size: int = 2000) -> DataFrame:
    """Find phrases of two or three words per language, best first.

    Reads ``text`` and ``lang``; other columns are ignored, a null or empty text has no words and a
    null language is ``und``. With A to Z taken as a to z, texts break at ``.,;:!?`` and line ends
    into pieces, and pieces at spaces and tabs into words. Repeated rows count each time. Words are
    told apart by 64-bit hashes.

    A phrase must occur ``least`` times (``a``). Cut in two parts that occur ``l`` and ``r`` times,
    it scores ``1000000 * a * a div (l * r)``; the cut with the lowest score counts, the earlier one
    of equals. A pair is dropped if a phrase of three words with at least ``covered`` percent of its
    occurrences holds it.

    Returns the first ``size`` phrases of each language by score, then ``a``, then the phrase's
    bytes: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``.
    """
    work = Workspace(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = work.keep(texts.mapInArrow(_count_words, "lang string, code long, word string, count long")
                      .groupBy("lang", "code", "word").agg(F.sum("count").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    known = words.where(F.col("f") >= least)
    ranges = Ranges(max(1, -(-(words.agg(F.sum("f")).first()[0] or 0) // RANGE_WORDS)),
                    BitTable.of(words.where(F.col("f") >= SPREAD_WORDS).select("code")))

    pairs = _frequent(work, texts, 2, BitTable.of(known.select("code")), ranges, least)
    found = pairs.select("automaton").mapInArrow(partial(_accepted, length=2), "word1 long, word2 long, a long")
    marked = BitTable.of(found.select(_pair_code("word1", "word2").alias("code")))
    triples = work.keep(_frequent(work, texts, 3, marked, ranges, least).select("automaton").mapInArrow(
        partial(_accepted, length=3), "word1 long, word2 long, word3 long, a long"), "triples")

    # Each pair within a triple goes to the automaton of its range, which knows its count.
    inner = triples.select("word1", "word2", "a").unionByName(
        triples.select(F.col("word2").alias("word1"), F.col("word3").alias("word2"), "a"))
    inner = (inner.groupBy("word1", "word2").agg(F.max("a").alias("longest"))
             .mapInArrow(partial(_with_range, ranges=ranges), "word1 long, word2 long, longest long, range int"))
    parts = work.keep(inner.groupBy("range").cogroup(pairs.groupBy("range")).applyInArrow(
        _look_up, "word1 long, word2 long, longest long, f long"), "parts")

    def named(number: int) -> DataFrame:
        return known.select(F.col("code").alias(f"word{number}"), F.col("word").alias(f"text{number}"),
                            F.col("f").alias(f"f{number}"), *(["lang"] if number == 1 else []))

    alone = (found.join(parts.select("word1", "word2", "longest"), ["word1", "word2"], "left")
             .where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True))))
    front = parts.select("word1", "word2", F.col("f").alias("front"))
    back = parts.select(F.col("word1").alias("word2"), F.col("word2").alias("word3"), F.col("f").alias("back"))
    none = F.lit(None).cast("long")
    rows = (triples.join(front, ["word1", "word2"]).join(back, ["word2", "word3"])
            .select("word1", "word2", "word3", "a", "front", "back")
            .unionByName(alone.select("word1", "word2", none.alias("word3"), "a", none.alias("front"), none.alias("back")))
            .join(named(1), "word1").join(named(2), "word2").join(named(3), "word3", "left"))

    def cut(left: str, right: str, place: int) -> Column:
        wide = "cast({} as decimal(14, 0))"  # counts below 10**14; their products need more than 64 bits
        score = F.expr(f"(1000000 * {wide.format('a')} * {wide.format('a')}) div ({wide.format(left)} * {wide.format(right)})")
        return F.struct(score.alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))

    best = F.when(F.col("word3").isNull(), cut("f1", "f2", 1)).otherwise(
        F.array_min(F.array(cut("f1", "back", 1), cut("front", "f3", 2))))
    scored = rows.select("lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "a", best.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
