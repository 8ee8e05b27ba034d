"""Quality reports on small landings with repeated, reordered and changed records."""

import datetime as dt

from pyspark.sql import functions as F

from reviewyard.operators import quality
from reviewyard.operators.bronze import bronze_rows
from reviewyard.sources.landing import FEEDS

from conftest import make_landing


def _landing(spark):
    return make_landing(spark, [
        ("reviews", "reviews/a.json", "k1", None, [
            '{"review_id":"r1","stars":4.0,"text":"a  b"}',
            '{"text": "a  b", "stars": 4, "review_id": "r1"}',
            '{"review_id":"r1","stars":5.0,"text":"a  b"}',
            '{"review_id":"r2","stars":3,"extra":1,"Review_ID":"x"}',
            '{"review_id":null}', '{"review_id":null}', '{"no_id":1}', '[]', 'null', '', '{bad',
        ]),
        ("reviews", "reviews/b.json", "k2", None, [
            '{"review_id":"r2","stars":3,"extra":2}',
            '{"review_id":"R2","stars":3}',
        ]),
        ("business", "business/a.json", "k3", None, ['{"business_id":"b1","photos":[1]}']),
        ("users", "users/a.json", "k4", None, ['{"user_id":"u1","friends":"None"}']),
    ])


def _raw(spark, landing):
    return {feed: bronze_rows(landing.feed_files(feed), landing.feed_lines(feed), dt.datetime(2024, 1, 1))
            for feed in FEEDS}


def test_duplicate_record_report(spark):
    got = {(r.feed, r.record_id): (r.copies, r.versions)
           for r in quality.duplicate_record_report(_raw(spark, _landing(spark))).collect()}
    # r1: two spellings of one value plus a changed one; r2: a changed counter; NULL ids are not ids.
    assert got == {("reviews", "r1"): (3, 2), ("reviews", "r2"): (2, 2)}


def test_equal_values_have_one_canonical_text(spark):
    groups = [["12345678901", "1.2345678901e10", "12345678901.0"], ["0.00001", "1e-5", "1.0E-5"], ["0", "0.0", "0e7"],
              ["-150", "-1.5e2"], ['"1.50"'], ['"a\\\\\\"1.0"'], ["[1.0, -2, true]", "[1,-2.0,true]"],
              ['{"b":10,"a":"x 1.0"}', '{"a":"x 1.0", "b":1e1}'], ["1.5"], ["15"]]
    rows = [(i, text) for i, group in enumerate(groups) for text in group]
    found = spark.createDataFrame(rows, "number int, text string").groupBy("number").agg(
        F.collect_set(quality.canonical_json(F.parse_json("text"))).alias("texts")).collect()
    assert all(len(x.texts) == 1 for x in found)
    assert len({x.texts[0] for x in found}) == len(groups)


def test_unknown_key_report(spark):
    got = {(r.feed, r.key): r.records
           for r in quality.unknown_key_report(_raw(spark, _landing(spark))).collect()}
    assert got == {("reviews", "extra"): 2, ("reviews", "Review_ID"): 1, ("reviews", "no_id"): 1,
                   ("business", "photos"): 1}


def test_feed_quality_summary(spark):
    got = {r.feed: (r.lines, r.rejected_lines, r.non_object_values, r.missing_id, r.null_id, r.silver_rows)
           for r in quality.feed_quality_summary(_landing(spark)).collect()}
    assert got["reviews"] == (13, 2, 2, 1, 2, 8)
    assert got["business"] == (1, 0, 0, 0, 0, 1)


def test_rejected_line_kinds(spark):
    landing = make_landing(spark, [
        # Made-up broken lines of each kind.
        ("reviews", "reviews/a.json", "k1", None, ["", "  \t ", '{"a":1} junk', '{"a":1}{"b":2}',
                                                    '{"a":', "NaN", '{"review_id":"r"}']),
        ("reviews", "reviews/b.json", "k2", None, ["", '{"review_id":"r2"}']),
        ("reviews", "reviews/a.json", "k1", None, ["", "  \t ", '{"a":1} junk']),
    ])
    got = {(r.feed, r.kind): (r.lines, r.files)
           for r in quality.rejected_line_kinds(landing).collect()}
    assert got == {("reviews", "blank"): (3, 2), ("reviews", "trailing_text"): (2, 1),
                   ("reviews", "malformed"): (2, 1)}


def test_canonical_json_leaves_strings_alone(spark):
    from pyspark.sql import functions as F

    from reviewyard.operators.quality import canonical_json

    rows = [('{"a":"rated ,5.0, ok","b":4.0}',), ('{"b": 4, "a":"rated ,5.0, ok"}',), ('{"a":"rated ,5, ok","b":4.50}',)]
    frame = spark.createDataFrame(rows, "raw string").select(canonical_json(F.parse_json("raw")).alias("text"))
    assert [r.text for r in frame.collect()] == [
        '{"a":"rated ,5.0, ok","b":4e0}', '{"a":"rated ,5.0, ok","b":4e0}', '{"a":"rated ,5, ok","b":45e-1}']
