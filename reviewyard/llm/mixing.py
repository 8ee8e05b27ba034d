"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality weight. In the order of these
keys, documents enter the mix until the source's budget is used up; the one at which it ends enters
if at least half of it fits. A source whose target exceeds
its size is taken whole first, as often as it fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewyard.llm.stored import Workspace

# Keys fall into this many steps per source. Only the step in which a budget ends is sorted.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """The share of characters that are no symbols, from 0.1 to 1."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(symbols, F.lit(0.0)))


def fill_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight, where no target passes ``most`` times its source's size.

    What a full source can't take is shared again among the others, until none is above.
    """
    targets = [0.0] * len(sizes)
    active = [i for i, size in enumerate(sizes) if size > 0]
    while active:
        share = budget / sum(weights[i] for i in active)
        full = [i for i in active if share * weights[i] >= most * sizes[i]]
        if not full:
            for i in active:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            budget -= targets[i]
        active = [i for i in active if i not in full]
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """Choose how often each document enters the mix.

    Reads ``doc_id`` (a distinct integer), ``text`` and ``source``; other columns are ignored. A
    document's size is its number of words, 0 for a null text. Sources in code point order, null
    last, take ``weights`` in turn. Together they get ``share`` times all words, and none gets more
    than ``most`` times its own. Keys depend on ``doc_id`` and ``seed`` only, so reruns agree.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (the source's), ``taken`` (words the
    mix takes, repeats counted) and ``copies`` (how often the document is taken).

    The driver holds one row per source.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    uniform = (F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52
    rows = work.keep(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
        (-F.log(uniform) / quality_weight(F.col("text"))).alias("key")), "sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda x: (x.source is None, x.source or ""))
    sizes = [x.size for x in found]
    turns = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = fill_targets(sizes, turns, share * sum(sizes), most)
    plan = []
    for number, (row, target) in enumerate(zip(found, targets, strict=True)):
        epochs = int(target // row.size) if row.size else 0
        plan.append((row.source, number, row.size, float(target), epochs, float(target - epochs * row.size)))
    sources = spark.createDataFrame(
        plan, "name string, number int, source_size long, target double, epochs int, budget double")

    keyed = (rows.join(sources, rows.source.eqNullSafe(sources.name))
             .withColumn("step", F.floor((1 - F.exp(-F.col("key"))) * STEPS).cast("int")))
    before = Window.partitionBy("number").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    last = (keyed.groupBy("number", "budget", "step").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .where("before <= budget and before + words > budget")
            .select("number", F.col("step").alias("last_step"), "before"))
    last = work.keep(last, "last")
    placed = keyed.join(last, "number", "left")
    running = F.sum("size").over(
        Window.partitionBy("number").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    ending = (placed.where("step = last_step").withColumn("running", running)
              .where("before + running - size / 2 <= budget").select("doc_id", F.lit(1).alias("fits")))
    part = F.when(F.col("last_step").isNull() | (F.col("step") < F.col("last_step")), 1).otherwise(F.coalesce("fits", F.lit(0)))
    copies = F.col("epochs") + F.when(F.col("budget") > 0, part).otherwise(0)
    return (placed.join(ending, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken"),
                    copies.cast("int").alias("copies")))
