"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of insults, their nearness to words that address the reader, capitals,
punctuation and disguised spellings. Besides a fixed list of insults, words and word stems that
mark toxic texts are learned from the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.llm import arrow_text
from reviewyard.llm.stored import Workspace

TRAINING_ROWS = 12_000  # labelled rows used at most; a third of them only calibrates
LEARNED_WORDS = 60
INSULT_WEIGHT = 20  # without labels, one insult in 50 words scores a third
STEM_BYTES = (4, 5, 6)
NEAR_WORDS = 5

# Common insults in English, German, French and Spanish.
INSULTS = """
arrogant ass asshole bastard bitch bozo clown coward cretin cunt damn disgusting dumb
dumbass dunce fool fuck fucking garbage idiot idiotic idiots imbecile jerk liar loser
losers lunatic maggot moron moronic morons parasite pathetic pig pigs prick psycho retard scum
scumbag shit shithead shut slut sucker suck sucks stupid stupidity swine thug trash twat ugly useless vermin
weirdo whore worthless wretch
abschaum arsch arschloch bloed blöd depp dreck dumm dummkopf ekelhaft erbärmlich fresse hure idioten miststück
schlampe schwein trottel versager verpiss wertlos widerlich wichser
abruti bouffon connard connasse crétin dégueulasse enculé idiote imbécile merde minable ordure pourriture pute
raté salaud salope stupide
asqueroso basura cabrón cretino escoria estúpido gilipollas idiota imbécil inútil mierda patético perdedor puta
""".split()

# Words that address the reader, in the same languages.
SECOND_PERSON = """
you your yours yourself youre u ur ya du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos
tú ti usted ustedes tus eres vosotros
""".split()

FEATURES = ["insults", "insult_density", "learned", "learned_density", "near_reader", "disguised", "mixed_words",
            "capitals", "punctuation", "exclamations", "words"]

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
# Digits and signs that stand for letters.
_PLAIN = np.arange(256, dtype=np.uint8)
for _sign, _letter in zip("013457@$!", "oieastasi", strict=True):
    _PLAIN[ord(_sign)] = ord(_letter)
_SIGN = _PLAIN != np.arange(256)


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.array([arrow_text.hash_text(x) for x in words], np.uint64))


_INSULTS, _SECOND_PERSON = _hashes(INSULTS), _hashes(SECOND_PERSON)


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of every word (first column) and of its stems; a short word is its own stem."""
    hashes = arrow_text.SpanHashes(data)
    return np.stack([hashes(starts, ends), *(hashes(starts, np.minimum(starts + x, ends)) for x in STEM_BYTES)], axis=1)


def _near(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether another place lies within ``NEAR_WORDS`` words."""
    if not len(others):
        return np.zeros(len(places), dtype=bool)
    after = np.searchsorted(others, places)
    return ((np.abs(others[np.minimum(after, len(others) - 1)] - places) <= NEAR_WORDS)
            | (np.abs(others[np.maximum(after - 1, 0)] - places) <= NEAR_WORDS))


def features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` per text; ``learned`` holds hashes of learned words and stems."""
    data, offsets = arrow_text.flat(texts)
    size = len(texts)

    def per_text(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=size).astype(float)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return np.diff(total[offsets]).astype(float)

    starts, ends, owner = arrow_text.runs(_LETTER[data], offsets)
    terms = _terms(data, starts, ends)
    hashes = terms[:, 0]
    insult, marked = np.isin(hashes, _INSULTS), np.isin(terms, learned).any(axis=1)
    place = np.arange(len(owner)) + owner * (NEAR_WORDS + 1)  # texts lie apart
    near = _near(place[insult | marked], place[np.isin(hashes, _SECOND_PERSON)])

    from_, to, whose = arrow_text.runs((_LETTER | _SIGN)[data], offsets)
    signs, letters = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_SIGN, _LETTER))
    mixed = (signs[to] > signs[from_]) & (letters[to] > letters[from_])
    plain = arrow_text.hash_spans(_PLAIN[data], from_[mixed], to[mixed])
    disguised = np.isin(plain, _INSULTS) | np.isin(plain, learned)

    words = np.maximum(per_text(owner), 1)
    length = np.maximum(np.diff(offsets), 1)
    insults, marks = per_text(owner[insult]), per_text(owner[marked])
    return np.stack([
        insults, insults / words, marks, marks / words, per_text(owner[insult | marked][near]),
        per_text(whose[mixed][disguised]), per_text(whose[mixed]) / words, bytes_of(_CAPITAL) / length,
        bytes_of(_PUNCTUATION) / length, bytes_of(np.arange(256) == ord("!")) / length, np.log1p(words)], axis=1)


def _feature_batches(batches: Iterator[pa.RecordBatch], learned: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in arrow_text.slices(batches, "text"):
        rows = features(batch.column("text"), learned)
        lists = arrow_text.list_array(pa.array(rows.ravel()), np.full(len(rows), len(FEATURES)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "features"])


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and stems of each text, as hashes."""
    for batch in arrow_text.slices(batches, "text"):
        data, offsets = arrow_text.flat(batch.column("text"))
        starts, ends, owner = arrow_text.runs(_LETTER[data], offsets)
        terms = _terms(data, starts, ends)
        first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        found = [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(toxic)],
                                         names=["word", "toxic"])


def _learn_words(sample: DataFrame) -> np.ndarray:
    """Hashes of words and stems that many toxic texts hold and few others do."""
    counts = sample.groupBy("toxic").count().collect()
    known = {x["toxic"]: x["count"] for x in counts}
    if len(known) < 2:
        return np.zeros(0, np.uint64)
    words = (sample.select("text", "toxic").mapInArrow(_word_batches, "word long, toxic int").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    share = F.col("toxic") / known[1]
    odds = F.log(share / ((F.col("clean") + 0.5) / known[0]))
    best = (words.where((F.col("toxic") >= 3) & (share >= 0.02) & (odds > 2))
            .orderBy(F.desc(share * odds), "word").limit(LEARNED_WORDS).collect())
    return np.unique(np.array([x["word"] for x in best], np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text from 0 to 1; higher means that a label of 1 is likelier.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``toxic`` (0 or 1, else ignored)
    of ``labels``; other columns are ignored. At most ``TRAINING_ROWS`` labelled rows, chosen by a
    hash of doc_id, are learned from: half of each label, or all of the rarer one and more of the
    other. A null text counts as empty. Without two labels of each kind, the listed insults alone
    make the score.

    Returns ``doc_id`` and ``score``.
    """
    work = Workspace(docs.sparkSession)
    turn = F.xxhash64(F.col("doc_id").cast("long"), F.lit(5))
    labelled = work.keep(labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
                         .agg(F.max("toxic").cast("int").alias("toxic")), "labelled")
    total = {0: 0, 1: 0} | {x["toxic"]: x["count"] for x in labelled.groupBy("toxic").count().collect()}
    taken = {x: min(total[x], max(TRAINING_ROWS // 2, TRAINING_ROWS - total[1 - x])) for x in total}
    # Each row stands for as many labels as it was drawn from, so that scores keep to the true shares.
    clean, toxic = (labelled.where(F.col("toxic") == x).orderBy(turn, "doc_id").limit(taken[x])
                    .withColumn("weight", F.lit(total[x] / max(taken[x], 1))) for x in (0, 1))
    chosen = F.broadcast(work.keep(clean.unionByName(toxic), "labels"))
    sample = work.keep(docs.select("doc_id", "text").join(chosen, "doc_id"), "sample")
    # A third of each label only calibrates.
    part = F.xxhash64("doc_id")
    ends = {x["toxic"]: x["end"] for x in sample.groupBy("toxic").agg(F.percentile_approx(part, 1 / 3).alias("end")).collect()}
    fit = part > F.when(F.col("toxic") == 1, ends.get(1, 0)).otherwise(ends.get(0, 0))
    learned = _learn_words(sample)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def with_features(rows: DataFrame) -> DataFrame:
        found = rows.select("doc_id", "text").mapInArrow(
            partial(_feature_batches, learned=learned), f"doc_id {kind}, features array<double>")
        return found.withColumn("features", array_to_vector("features"))

    rows = with_features(sample).join(sample.select("doc_id", "toxic", "weight", fit.alias("fit")), "doc_id")
    rows = work.keep(rows.select("fit", "features", "weight", F.col("toxic").cast("double").alias("label")), "features").coalesce(4)
    known = {(x["fit"], x["label"]): x["count"] for x in rows.groupBy("fit", "label").count().collect()}
    if any(known.get((part, label), 0) == 0 for part in (True, False) for label in (0.0, 1.0)):
        value = dict(zip(FEATURES, (F.get(vector_to_array("features"), i) for i in range(len(FEATURES))), strict=True))
        signs = value["insults"] + 2 * value["near_reader"] + 2 * value["disguised"]
        density = signs / F.exp(value["words"])
        return with_features(docs).select("doc_id", (1 - F.exp(-INSULT_WEIGHT * density)).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=3, seed=3).fit(rows.where("fit"))
    margin = vector_to_array("probability")[1]
    held = trees.transform(rows.where("not fit")).select("label", "weight", margin.alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score", weightCol="weight").fit(held)
    scored = trees.transform(with_features(docs)).select("doc_id", margin.alias("margin"))
    return calibration.transform(scored).select("doc_id", "score")
