"""Near-duplicate texts: compressed MinHash registers find candidates, full shingle sets decide.

Each text becomes the set of its word shingles. One hash per shingle picks a register and a
value; a register keeps the least value as a count of leading zeros and a few mantissa bits.
Texts that agree on a whole band of registers are candidates. Their registers give a first
estimate of the Jaccard similarity, and pairs that may reach the threshold are confirmed on
their full sets.

Groups of copies may be huge, so pairs are never listed within a group:

1. Texts with equal sets are one node.
2. In each bucket of a band, every node is compared with the smallest one.
3. Only nodes that are still apart from the main component of those they met are then compared
   with the others, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.llm import arrow_text
from reviewyard.llm.arrow_text import mix
from reviewyard.llm.components import connected_components, merge_components
from reviewyard.llm.stored import Workspace

BANDS = 32
ROWS = 5  # a pair of similarity 0.8 misses all 32 bands of 5 registers in 3 of a million cases
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
# Different minima agree by chance when their leading zeros (about one in three) and mantissa do.
CHANCE = 1 / 3 / 2**MANTISSA_BITS
# Estimates may lie this many standard deviations below the threshold.
DEVIATIONS = 5

_SALTS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a batch."""
    data, offsets = arrow_text.flat(batch.column("text"))
    starts, ends, owner = arrow_text.words(data, offsets)
    hashes = arrow_text.hash_spans(data, starts, ends)
    count = np.bincount(owner, minlength=batch.num_rows)
    first = np.concatenate([[0], np.cumsum(count)])
    windows = max(len(hashes) - width + 1, 0)
    shingles = hashes[:windows].copy()
    for i in range(1, width):
        shingles = mix(shingles * np.uint64(3) + hashes[i:i + windows])
    for i in range(batch.num_rows):
        if count[i] >= width:
            yield np.unique(shingles[first[i]:first[i + 1] - width + 1])
        else:
            whole = hashes[first[i]:first[i] + min(count[i], 1)]
            for j in range(first[i] + 1, first[i + 1]):
                whole = mix(whole * np.uint64(3) + hashes[j])
            yield whole


def _least_values(shingles: np.ndarray) -> np.ndarray:
    """The least value per register; registers that no shingle picks take a hash of their own."""
    high = (shingles >> np.uint64(32)) * np.uint64(REGISTERS)
    low = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(32)
    register = ((high + low) >> np.uint64(32)).astype(np.int64)
    new = np.ones(len(register), dtype=bool)
    new[1:] = register[1:] != register[:-1]  # shingles are sorted, so the first is the least
    values = np.zeros(REGISTERS, np.uint64)
    values[register[new]] = shingles[new] * np.uint64(REGISTERS)
    picked = np.zeros(REGISTERS, dtype=bool)
    picked[register[new]] = True
    empty = np.flatnonzero(~picked)
    step = max(1, 2_000_000 // len(shingles))
    for at in range(0, len(empty), step):
        some = empty[at:at + step]
        values[some] = mix(shingles[:, None] ^ _SALTS[some]).min(axis=0)
    return values


def _compress(values: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of 64-bit values, as one 16-bit register."""
    mantissa, exponent = np.frexp(values.astype(np.float64))
    fraction = ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    return np.clip(((64 - exponent.astype(np.int64)) << MANTISSA_BITS) + fraction, 0, 65535).astype(np.uint16)


_SIGNATURE = ("doc_id long, n_shingles long, set_sum long, set_mix long, registers binary, "
              "bits0 long, bits1 long, bits2 long, bands array<long>")


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in arrow_text.slices(batches, "text"):
        size, total, mixed = (np.zeros(batch.num_rows, np.uint64) for _ in range(3))
        values = np.zeros((batch.num_rows, REGISTERS), np.uint64)
        for i, shingles in enumerate(shingle_sets(batch, width)):
            size[i] = len(shingles)
            if len(shingles):
                total[i], mixed[i] = shingles.sum(), mix(shingles).sum()
                values[i] = _least_values(shingles)
        registers = _compress(values)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(3) + registers[:, row::ROWS])
        bits = np.zeros((batch.num_rows, 192), np.uint8)
        bits[:, :REGISTERS] = registers & 1
        bits = np.packbits(bits, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), *(pa.array(x.view(np.int64)) for x in (size, total, mixed)),
            pa.array([x.tobytes() for x in registers], pa.binary()),
            *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(3)),
            arrow_text.list_array(pa.array(bands.view(np.int64).ravel()), np.full(batch.num_rows, BANDS)),
        ], names=["doc_id", "n_shingles", "set_sum", "set_mix", "registers", "bits0", "bits1", "bits2", "bands"])


def _may_reach(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose registers allow the wanted similarity."""
    wanted = percent / 100
    for batch in batches:
        if batch.num_rows == 0:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b"))
        agree = (a == b).mean(axis=1)
        estimate = (agree - CHANCE) / (1 - CHANCE)
        seen = np.minimum(batch.column("least").to_numpy(), REGISTERS)
        slack = DEVIATIONS * np.sqrt(wanted * (1 - wanted) / seen)
        yield batch.select(["a", "b"]).filter(pa.array(estimate >= wanted - slack))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in arrow_text.slices(batches, "text"):
        sets = list(shingle_sets(batch, width))
        values = pa.array(np.concatenate(sets).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), arrow_text.list_array(values, [len(x) for x in sets])],
            names=["doc_id", "shingles"])


def _confirmed(work: Workspace, pairs: DataFrame, nodes: DataFrame, docs: DataFrame,
               width: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full shingle sets reach the threshold."""
    side = {x: nodes.select(F.col("doc_id").alias(x), F.col("registers").alias(f"registers_{x}"),
                            F.col("n_shingles").alias(f"n_{x}")) for x in "ab"}
    sized = pairs.join(side["a"], "a").join(side["b"], "b").where(
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    likely = work.keep(
        sized.select("a", "b", F.least("n_a", "n_b").alias("least"), "registers_a", "registers_b")
        .mapInArrow(partial(_may_reach, percent=percent), "a long, b long"), "likely")
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = work.keep(work.pick(docs, needed)
                     .mapInArrow(partial(_sets, width=width), "doc_id long, shingles array<long>"), "sets")
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _links_apart(work: Workspace, stars: DataFrame, nodes: DataFrame, found: DataFrame, docs: DataFrame,
                 width: int, percent: int) -> DataFrame:
    """Links between nodes that met in a bucket but share no component yet.

    All nodes that were compared with the same one form a group. The joins compare within it, but
    return only nodes with a likely partner, and then only links that full sets confirm.
    """
    wanted = percent / 100
    members = stars.select(F.col("a").alias("group"), F.col("b").alias("node"))
    members = members.unionByName(stars.select(F.col("a").alias("group"), F.col("a").alias("node")).distinct())
    labelled = (members.join(found, "node", "left")
                .select("group", "node", F.coalesce("component", "node").alias("component")))
    main = (labelled.groupBy("group")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                 F.min(F.struct("node", "component"))["component"].alias("main"))
            .where("low != high").select("group", "main"))
    rows = work.keep(labelled.join(main, "group").join(
        nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bits0", "bits1", "bits2"), "node"), "apart")

    differ = sum((F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(3)), F.lit(0))
    least = F.least("x.n_shingles", "y.n_shingles")
    # A register that differs flips its bit half of the time.
    spread = F.sqrt(wanted * (1 - wanted) / 4 / F.least(least, F.lit(REGISTERS)) + (1 - wanted) / 4 / REGISTERS)
    likely = ((F.col("x.group") == F.col("y.group")) & (F.col("x.component") != F.col("y.component"))
              & (100 * least >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
              & (differ <= REGISTERS * ((1 - wanted) / 2 + DEVIATIONS * spread)))
    near = work.keep(rows.alias("x").join(rows.alias("y"), likely, "left_semi"), "near")
    sets = work.pick(docs, near.select(F.col("node").alias("doc_id"))).mapInArrow(
        partial(_sets, width=width), "doc_id long, shingles array<long>")
    full = near.join(sets.withColumnRenamed("doc_id", "node"), "node")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    same = (100 + percent) * common >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    links = full.where("component != main").alias("x").join(full.alias("y"), likely & once & same)
    return links.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` (a distinct integer) and ``text``; other columns are ignored. Words are runs
    without white space, with A to Z taken as a to z. A text of fewer than ``width`` words is one
    shingle. Texts that are null or hold no word have no shingles and stay alone.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over such links, itself included) and ``kept`` (whether it is its own).
    """
    work = Workspace(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = work.keep(docs.mapInArrow(partial(_signatures, width=width), _SIGNATURE), "signatures")
    same = ["n_shingles", "set_sum", "set_mix"]
    groups = (signed.where("n_shingles > 0").groupBy(*same)
              .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    groups = work.keep(groups, "groups")
    nodes = signed.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    rows = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    stars = work.keep(rows.join(shared.where("first != last").select("bucket", "first"), "bucket")
                      .where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), "stars")
    links = work.keep(_confirmed(work, stars, nodes, docs, width, percent), "links")
    found = connected_components(work, links, "a", "b")
    rest = _links_apart(work, stars, nodes, found, docs, width, percent)
    found = merge_components(work, found, rest, "a", "b")

    moved = (groups.join(found, "node", "left").where("copies > 1 or component is not null")
             .select(*same, F.coalesce("component", "node").alias("component")))
    out = signed.select("doc_id", *same).join(moved, same, "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                      (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))
