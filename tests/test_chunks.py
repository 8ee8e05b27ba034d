"""Feed chunks: bounded, gap-free names, and the same bag of records."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from reviewyard.sources.chunks import write_chunks


def test_chunk_laws(spark, scratch):
    records = spark.range(53).repartition(3).select(
        F.to_json(F.struct(F.col("id"), F.lit("x y").alias("s"))).alias("json"))
    manifest = write_chunks(spark, records, f"{scratch}/out", "reviews", max_records=7).collect()
    names = sorted(r.chunk_name for r in manifest)
    assert names == [f"reviews_part_{n:04d}.json.gz" for n in range(1, len(names) + 1)]
    assert sum(r.records for r in manifest) == 53
    assert all(1 <= r.records <= 7 for r in manifest)
    seen = []
    for name in names:
        with gzip.open(os.path.join(scratch, "out", name), "rt") as fh:
            seen += [json.loads(line)["id"] for line in fh]
    assert sorted(seen) == list(range(53))


def test_refuses_non_positive_cap(spark, scratch):
    records = spark.range(3).select(F.col("id").cast("string").alias("json"))
    with pytest.raises(ValueError):
        write_chunks(spark, records, f"{scratch}/out", "users", max_records=0)
