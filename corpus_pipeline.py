"""Prepare a corpus for training: drop toxic and repeated documents, mix the sources and encode the text.

Each stage reads the documents that the stage before it kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard.llm.exact_duplicates import exact_duplicates
from reviewyard.llm.jobs import TOXIC_SCORE, held_out, piece_model
from reviewyard.llm.mixing import mix_sources
from reviewyard.llm.near_duplicates import near_duplicates
from reviewyard.llm.pieces import encode_documents
from reviewyard.llm.stored import Workspace
from reviewyard.llm.toxicity import score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return Workspace(docs.sparkSession).pick(docs, rejected.select("doc_id"), inside=False)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return _without(docs, score_toxicity(docs, labels).where(F.col("score") >= TOXIC_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the mix of sources asks for; a document taken twice is there twice."""
    work = Workspace(spark)
    copies = work.keep(mix_sources(docs).select("doc_id", "copies"), "copies")
    most = copies.agg(F.max("copies")).first()[0] or 0
    taken = [work.pick(docs, copies.where(F.col("copies") >= turn)) for turn in range(1, most + 1)]
    return reduce(DataFrame.unionAll, taken, docs.limit(0))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text into SentencePiece ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
