"""The corpus pipeline: every stage keeps the columns of documents, and its decisions take effect."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.select("text").distinct().count() == before
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("not restored").count() == 0 and encoded.count() > 0


@pytest.mark.parametrize("name", [x for x, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_extra_columns_and_take_empty_tables(spark, data_dir, name):
    """Columns named like those that the stages add themselves come out as they went in."""
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = os.path.join(data_dir, "sf0.001")
    extra = ["copies", "turn", "score", "kept", "digest", "picked_word", "size"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({x: F.concat(F.lit(x), "doc_id") for x in extra})
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() > 0
    assert kept.where(F.concat(*extra) != F.concat(*(F.concat(F.lit(x), "doc_id") for x in extra))).count() == 0
    assert stage(spark, docs.limit(0), folder).count() == 0
