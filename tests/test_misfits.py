"""Setting aside records that cannot be typed, on small made-up lines."""

import json

import pytest

from conftest import make_landing
from reviewyard.operators.misfits import fitting, set_aside
from reviewyard.plans.build import Warehouse

GOOD = [
    ("business", {"business_id": "b1", "stars": 4.5, "latitude": "-33.5", "is_open": 1, "attributes": [1], "hours": "any"}),
    ("business", {"business_id": 7, "name": True, "review_count": "12", "stars": None}),
    ("users", {"user_id": "u1", "member_since": "2012-02-29", "average_stars": 3.999, "fans": 2.5}),
    ("reviews", {"review_id": "r1", "date": "2020-01-31 23:59:59", "stars": 4.0, "text": 5}),
    ("reviews", {"review_id": "r2", "date": None, "unread": {"a": 1}}),
]
BAD = [
    ("business", {"name": "no id"}, ["business_id"]),
    ("business", {"business_id": None, "stars": "good", "city": {"a": 1}}, ["business_id", "city", "stars"]),
    ("business", {"business_id": "b", "stars": 9.96, "latitude": 1234, "review_count": True}, ["latitude", "review_count", "stars"]),
    ("business", {"business_id": "b", "is_open": " 1", "review_count": "1e3"}, ["is_open", "review_count"]),
    ("business", [1, 2], ["business_id"]),
    ("business", "text", ["business_id"]),
    ("business", None, ["business_id"]),
    ("users", {"user_id": ["u"], "fans": 1e19, "member_since": 2012}, ["fans", "member_since", "user_id"]),
    ("reviews", {"review_id": "r", "date": "2021-02-29"}, ["date"]),
    ("reviews", {"review_id": "r", "date": "2021-02-28 24:00:00", "cool": ""}, ["cool", "date"]),
    ("reviews", {"review_id": "r", "date": "2021-02-28\n", "stars": "5\n"}, ["date", "stars"]),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    lines = {feed: [json.dumps(x[1]) for x in [*GOOD, *BAD] if x[0] == feed] for feed in ("business", "users", "reviews")}
    lines["reviews"].append(lines["reviews"][-1])
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("misfits")))
    wh.load_raw(make_landing(spark, [(feed, f"{feed}/a", feed, None, rows) for feed, rows in lines.items()]))
    wh.build_silver(set_misfits_aside=True)
    return wh


def test_records_that_fit_become_silver_rows(built):
    assert {r.business_id for r in built.table("silver", "business").collect()} == {"b1", "7"}
    assert [r.fans for r in built.table("silver", "user").collect()] == [3]
    assert {(r.review_id, r.review_text) for r in built.table("silver", "review").collect()} == {("r1", "5"), ("r2", None)}


def test_others_are_set_aside_with_their_bad_keys(built):
    found = built.misfits().selectExpr("feed", "to_json(raw_data) as record", "bad_keys", "line_no").collect()
    expected = [(feed, record, keys) for feed, record, keys in [*BAD, BAD[-1]]]
    assert sorted(((r.feed, json.loads(r.record), r.bad_keys) for r in found), key=json.dumps) == sorted(expected, key=json.dumps)
    assert len({(r.feed, r.line_no) for r in found}) == len(found)


def test_repeating_the_build_changes_nothing(built):
    before = built.misfits().count()
    built.build_silver(set_misfits_aside=True)
    assert built.misfits().count() == before and built.table("silver", "review").count() == 2


def test_keys_are_tested_once_for_each_record(built):
    raw = built.raw["reviews"].rows()
    for rows in (fitting(raw, "reviews"), set_aside(raw, "reviews")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
        testing = [line for line in plan if "SchemaOfVariant" in line]
        assert len(testing) == 1 and "Project" in testing[0]
