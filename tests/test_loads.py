"""Raw loads: ledger, idempotence, re-uploads, resume, replace and quarantine."""

import datetime as dt

from pyspark.sql import functions as F

from reviewyard.operators.bronze import LEDGER_SCHEMA, RAW_COLUMNS, RawTable
from reviewyard.operators.quality import load_error_report, pending_files
from reviewyard.plans.build import Warehouse

from conftest import make_landing

REVIEW = '{{"review_id":"{0}","stars":3}}'


def _landing(spark):
    # Made-up review files: one with bad lines, an identical re-upload, a changed re-upload.
    return make_landing(spark, [
        ("reviews", "reviews/a.json", "k1", None, [REVIEW.format("r1"), "", "{bad", REVIEW.format("r1")]),
        ("reviews", "reviews/b.json", "k2", None, [REVIEW.format("r2")]),
        ("reviews", "reviews/a.json", "k1", None, [REVIEW.format("r1"), "", "{bad", REVIEW.format("r1")]),
        ("reviews", "reviews/b.json", "k3", None, [REVIEW.format("r2"), REVIEW.format("r3")]),
        ("reviews", "reviews/_hidden name.json", "k4", None, ["   ", "[1] x"]),
    ])


def test_load_skips_bad_lines_and_repeat_uploads(spark, scratch):
    landing = _landing(spark)
    table = RawTable(spark, scratch, "reviews_raw")
    entries = table.load(landing.feed_files("reviews"), landing.feed_lines("reviews"),
                         dt.datetime(2024, 6, 1))
    assert table.table().columns == RAW_COLUMNS
    assert table.table().count() == 2 + 1 + 2
    by_path = {(r.path, r.content_key): r for r in entries.collect()}
    assert set(by_path) == {("reviews/a.json", "k1"), ("reviews/b.json", "k2"),
                            ("reviews/b.json", "k3"), ("reviews/_hidden name.json", "k4")}
    assert by_path[("reviews/a.json", "k1")].outcome == "PARTIALLY_LOADED"
    assert by_path[("reviews/_hidden name.json", "k4")].outcome == "LOAD_FAILED"
    rejects = {(r._stg_file_name, r._stg_line_no) for r in table.quarantine().collect()}
    assert rejects == {("reviews/a.json", 2), ("reviews/a.json", 3),
                       ("reviews/_hidden name.json", 1), ("reviews/_hidden name.json", 2)}
    # The identical re-upload keeps the first landing's modification time.
    ts = {r._stg_file_load_ts for r in table.table().where("_stg_file_md5 = 'k1'").collect()}
    assert len(ts) == 1


def test_second_load_appends_nothing(spark, scratch):
    landing = _landing(spark)
    table = RawTable(spark, scratch, "reviews_raw")
    table.load(landing.feed_files("reviews"), landing.feed_lines("reviews"))
    before = table.table().count()
    again = table.load(landing.feed_files("reviews"), landing.feed_lines("reviews"))
    assert table.table().count() == before
    assert again.where(F.col("lines_loaded") > 0).count() == 0


def test_replace_forgets_rows_and_ledger(spark, scratch):
    landing = _landing(spark)
    table = RawTable(spark, scratch, "reviews_raw")
    table.load(landing.feed_files("reviews"), landing.feed_lines("reviews"))
    table.replace()
    assert table.table().count() == 0 and table.ledger().count() == 0
    assert table.table().columns == RAW_COLUMNS
    table.load(landing.feed_files("reviews"), landing.feed_lines("reviews"))
    assert table.table().count() == 5


def test_resume_with_history(spark, scratch):
    landing = _landing(spark)
    history = spark.createDataFrame(
        [("reviews/a.json", "k1", "LOADED"), ("reviews/b.json", "k2", "LOAD_FAILED"),
         ("reviews/b.json", "k9", "LOADED"), ("reviews/gone.json", "k0", "LOADED")],
        "path string, content_key string, status string")
    wh = Warehouse(spark, scratch)
    entries = wh.load_raw(landing, history=history, feeds=("reviews",))
    loaded = {(r.path, r.content_key) for r in entries.collect()}
    assert loaded == {("reviews/b.json", "k2"), ("reviews/b.json", "k3"),
                      ("reviews/_hidden name.json", "k4")}
    reasons = {(r.path, r.reason) for r in pending_files(landing.files, history.withColumn(
        "entry_id", F.lit(1))).collect()}
    assert reasons == {("reviews/b.json", "failed"), ("reviews/_hidden name.json", "new")} | {
        ("reviews/b.json", "changed")}
    assert wh.load_raw(landing, history=history, feeds=("reviews",)).count() == 0


def test_load_error_report_statuses(spark):
    landing = _landing(spark)
    got = {r.file_id: (r.lines_parsed, r.lines_loaded, r.lines_rejected, r.status)
           for r in load_error_report(landing).collect()}
    assert sorted(got.values()) == sorted([
        (4, 2, 2, "PARTIALLY_LOADED"), (1, 1, 0, "LOADED"), (4, 2, 2, "SKIPPED"),
        (2, 2, 0, "LOADED"), (2, 0, 2, "LOAD_FAILED")])


def test_own_ledger_counts_as_history(spark, scratch):
    """Files with bad lines are loaded too, so a new table that trusts the ledger loads nothing."""
    landing = _landing(spark)
    files, lines = landing.feed_files("reviews"), landing.feed_lines("reviews")
    first = RawTable(spark, f"{scratch}/one", "reviews_raw")
    first.load(files, lines)
    second = RawTable(spark, f"{scratch}/two", "reviews_raw")
    second.load(files, lines, history=first.ledger())
    assert second.table().count() == 0
    assert pending_files(landing.files, first.ledger()).count() == 0


def test_an_empty_ledger_takes_no_tasks(spark, scratch):
    """Spark leaves an empty table out of its plans, so a first load starts no Python workers for it."""
    ledger = RawTable(spark, scratch, "reviews_raw").ledger()
    assert ledger.schema == LEDGER_SCHEMA
    spark.sparkContext.setJobGroup("empty ledger", "")
    try:
        assert ledger.collect() == []
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("empty ledger")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
