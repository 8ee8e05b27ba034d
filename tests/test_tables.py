"""Named tables: appends and replacements are whole, repeats change nothing, earlier versions stay readable."""

import datetime as dt

import pytest

from reviewyard import fs
from reviewyard.operators.quality import traced_records
from reviewyard.plans import jobs, reports
from reviewyard.plans.build import Warehouse
from reviewyard.tables import StoredTable

from conftest import make_landing


def _numbers(spark, names):
    return spark.createDataFrame([(int(x),) for x in names], "n int")


def _held(table, version=None):
    return sorted(r.n for r in table.read(version).collect())


def test_follow_adds_new_inputs_only(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    with pytest.raises(FileNotFoundError):
        table.read()
    seen = []

    def derive(names):
        seen.append(names)
        return _numbers(spark, names)

    assert table.follow(["1", "2"], derive) and table.follow(["1", "2", "3"], derive)
    assert not table.follow(["3", "2", "1"], derive)
    assert seen == [["1", "2"], ["3"]] and _held(table) == [1, 2, 3] and _held(table, 1) == [1, 2]
    table.follow(["7"], derive)  # the others are gone, so all is derived anew
    assert _held(table) == [7]
    table.follow([], derive)
    assert _held(table) == [] and table.version == 4


def test_a_stopped_commit_is_taken_up(spark, scratch, monkeypatch):
    table = StoredTable(spark, f"{scratch}/t")
    table.follow(["1"], lambda names: _numbers(spark, names))
    write = fs.write_text
    monkeypatch.setattr(fs, "write_text", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.follow(["1", "2"], lambda names: _numbers(spark, names))
    assert _held(table) == [1]
    monkeypatch.setattr(fs, "write_text", write)
    table.follow(["1", "2"], lambda names: _numbers(spark, names))
    assert _held(table) == [1, 2]
    query = table.stream().writeStream.format("memory").queryName("held").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.n for r in spark.table("held").collect()) == [1, 2]


def test_versions_are_compared_without_reading_rows_twice(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")

    def compared():
        return [(sorted(r.n for r in rows.collect()), early, late) for rows, early, late in table.versions(1)]

    table.follow(["1", "1"], lambda names: _numbers(spark, names))
    table.follow(["1", "2"], lambda names: _numbers(spark, names))
    assert compared() == [([], True, False), ([1, 1], True, True), ([2], False, True)]
    table.replace(_numbers(spark, ["1"]))
    assert compared() == [([1, 1], True, False), ([], True, True), ([1], False, True)]


def test_records_without_an_id_are_traced_together(spark):
    def ids(*found):
        return spark.createDataFrame([(x,) for x in found], "id string")

    rows = traced_records({"t": [(ids("a", None), True, False), (ids("b", "b", None), True, True), (ids("a", "c"), False, True)]})
    assert {tuple(r) for r in rows.collect()} == {("t", "a", 1, 1), ("t", None, 2, 1), ("t", "b", 2, 2), ("t", "c", 0, 1)}


def _landing(spark, more=()):
    return make_landing(spark, [
        ("business", "business/a", "a", None, ['{"business_id":"b1"}']),
        ("users", "users/a", "b", None, ['{"user_id":"u1","member_since":"2023-12-31","review_count":30}',
                                         '{"user_id":"u1","member_since":"2023-12-31","review_count":30}',
                                         '{"user_id":"u2","member_since":"2010-06-01","review_count":0}', '{"user_id":"u3"}']),
        ("reviews", "reviews/a", "c", None, ['{"review_id":"r1"}', '{"review_id":null}']), *more])


def test_refresh_appends_and_replacing_resets(spark, scratch):
    Warehouse(spark, scratch).full_build(_landing(spark), "2024-12-31")
    wh = Warehouse(spark, scratch)
    more = _landing(spark, [("reviews", "reviews/b", "d", None, ['{"review_id":"r1"}', '{"review_id":"r2"}'])])
    parts = wh.stored("gold", "fact_review").part_names()
    for _ in range(2):
        wh.load_raw(more)
        wh.refresh("2024-12-31")
    assert wh.stored("gold", "fact_review").version == 2
    assert wh.stored("gold", "fact_review").part_names()[:1] == parts
    assert sorted(str(r.review_id) for r in wh.table("gold", "fact_review").collect()) == ["None", "r1", "r1", "r2"]
    assert wh.stored("gold", "dim_user").version == 1
    state = wh.state_path("review_id_current", "reviews")
    wh.replace_raw("reviews")
    assert wh.table("silver", "review").count() == wh.table("gold", "fact_review").count() == 0
    assert wh.table("gold", "dim_business").count() == 1 and wh.state_path("review_id_current", "reviews") != state
    wh.load_raw(more)
    wh.refresh("2024-12-31")
    assert wh.table("gold", "fact_review").count() == 4


def test_a_new_day_replaces_the_users(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.full_build(_landing(spark), "2024-12-31")
    wh.refresh("2025-01-01")
    assert wh.stored("gold", "dim_user").manifest()["facts"] == {"as_of": "2025-01-01"}
    changes = reports.user_label_changes(wh.table("silver", "user"), "2024-12-31", "2025-01-01").collect()
    assert [r.user_id for r in changes] == ["u1", "u1"]
    days = {r.user_id: r.tenure_days for r in wh.table("gold", "dim_user").collect()}
    assert days["u1"] == (dt.date(2025, 1, 1) - dt.date(2023, 12, 31)).days


def test_refresh_in_place_equals_one_build(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.warehouse_refresh_in_place(spark, folder).collect()
    assert all(0 <= r.rows_before <= r.rows_after and r.rows_after > 0 for r in rows)
    whole = {r.table_name: r.row_count for r in jobs.gold_full_build(spark, folder).collect()}
    for name in ("dim_business", "dim_user", "fact_review"):
        found = [r for r in rows if r.table_name == name]
        assert sum(r.rows_after for r in found) == whole[name]
        assert 0 < sum(r.rows_before for r in found)
    assert any(r.rows_before < r.rows_after for r in rows)
