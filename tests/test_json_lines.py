"""Line validation and minifying: exactly one JSON value per line."""

import json

from pyspark.sql import functions as F

from reviewyard.functions.json import minified, parsed_value

VALID = ['{"a":1}', '  {"a":1}  ', '\t[1,2]', '[]', 'null', '"s"', '42', '-1.5e3', 'true',
         '{"a":1,"a":2}', '{"k":"caf\\u00e9 \\ud83d\\ude00"}', '{"nested":{"x":[1,{"y":null}]}}']
INVALID = ['', '   ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":', '1, 2', '[1,2]]', 'NaN',
           '{"a":1}, {"b":2}', "{'a':1}", '{"a":1', 'nul']


def test_valid_and_invalid_lines(spark):
    rows = [(r,) for r in VALID + INVALID]
    got = dict(
        (r.raw, r.ok)
        for r in spark.createDataFrame(rows, "raw string")
        .select("raw", parsed_value(F.col("raw")).isNotNull().alias("ok"))
        .collect()
    )
    assert all(got[r] for r in VALID)
    assert not any(got[r] for r in INVALID)


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([('{"id":"x","n":1,"n":2}',)], "raw string")
    v = df.select(parsed_value(F.col("raw")).alias("v"))
    assert v.select(F.variant_get("v", "$.n", "int")).first()[0] == 2


def test_null_line_is_a_value_not_missing(spark):
    df = spark.createDataFrame([("null",)], "raw string")
    row = df.select(parsed_value(F.col("raw")).alias("v")).select(
        F.col("v").isNotNull().alias("present"), F.is_variant_null("v").alias("json_null")
    ).first()
    assert row.present and row.json_null


def test_minify_round_trips_values(spark):
    lines = ['{"b": 1,  "a" : [1, 2, {"c": "x  y"}]}', '{"k": "caf\\u00e9", "k": "last"}',
             '  "  spaced string "  ', '{"n": 4.0, "m": -0.5}']
    out = (
        spark.createDataFrame([(r,) for r in lines], "raw string")
        .select("raw", minified(parsed_value(F.col("raw"))).alias("json"))
        .collect()
    )
    for row in out:
        assert json.loads(row.json) == json.loads(row.raw)
        outside = "".join(part for i, part in enumerate(row.json.split('"')) if i % 2 == 0)
        assert " " not in outside
