"""Each operator over its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard.llm.archives import archive_pages
from reviewyard.llm.exact_duplicates import exact_duplicates
from reviewyard.llm.main_text import extract_main_text
from reviewyard.llm.mixing import mix_sources
from reviewyard.llm.near_duplicates import near_duplicates
from reviewyard.llm.neighbours import nearest_neighbours
from reviewyard.llm.phrases import mine_phrases
from reviewyard.llm.pieces import encode_documents
from reviewyard.llm.ranked_search import search_documents
from reviewyard.llm.secrets import KINDS, find_secrets
from reviewyard.llm.sharding import shard_documents
from reviewyard.llm.text_scores import score_texts
from reviewyard.llm.toxicity import score_toxicity

TOXIC_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores it."""
    return encode_documents(_table(spark, folder, "documents"), piece_model())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), width=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """WARC records of all pages, read back from their packages."""
    return archive_pages(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by rule, and all spans as text."""
    kinds = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"])))
        return F.array_join(F.transform(
            ordered, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:  # a second parameter of the lambda would receive the place in the array
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])]
    return find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for checks and never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = score_toxicity(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes."""
    return shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand closest phrases of each language."""
    return mine_phrases(_table(spark, folder, "documents"))


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    return score_texts(_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
