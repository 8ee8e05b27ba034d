"""Prepare feeds for loading: valid records, minified, in numbered gzip JSON Lines chunks.

Spark writes the chunks in parallel with a per-file record cap; the files
are then given gap-free names ``<feed>_part_0001.json.gz`` upward. Gzip is
not splittable, so bounded chunks keep a later load parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard import fs

DEFAULT_MAX_RECORDS = 100_000


def write_chunks(spark: SparkSession, records: DataFrame, out_dir: str, prefix: str,
                 max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Write the ``json`` column of ``records`` as gzip chunks; return the chunk manifest.

    The manifest has one row per chunk: chunk_name, records and size_mib
    (compressed size in MiB, 2 places).
    """
    if max_records <= 0:
        raise ValueError(f"max_records must be positive, got {max_records}")
    base = out_dir.rstrip("/")
    staging = f"{base}/_staging-{prefix}-{uuid.uuid4().hex[:8]}"
    (
        records.select("json")
        .write.option("maxRecordsPerFile", max_records)
        .option("compression", "gzip")
        .text(staging)
    )
    written = (
        spark.read.text(staging)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .count()
        .where(F.col("count") > 0)
        .orderBy("file_name")
    )
    # One name per written file: a listing of file names, not of records.
    names = [row.file_name for row in written.select("file_name").collect()]
    for n, name in enumerate(names, start=1):
        fs.rename(spark, f"{staging}/{name}", f"{base}/{prefix}_part_{n:04d}.json.gz")
    return chunk_manifest(spark, base, prefix)


def chunk_manifest(spark: SparkSession, out_dir: str, prefix: str) -> DataFrame:
    """Per chunk file of ``prefix``: record count and compressed size in MiB."""
    chunks = spark.read.text(f"{out_dir.rstrip('/')}/{prefix}_part_*.json.gz")
    return (
        chunks.groupBy(
            F.col("_metadata.file_name").alias("chunk_name"),
            F.col("_metadata.file_size").alias("_bytes"),
        )
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "chunk_name",
            "records",
            F.round(F.col("_bytes") / F.lit(1024 * 1024), 2).cast("double").alias("size_mib"),
        )
    )
