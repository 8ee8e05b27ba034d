"""Typing raw records into silver tables: the semantic traps of each feed."""

import datetime as dt
from decimal import Decimal

import pytest

from reviewyard.operators.bronze import bronze_rows
from reviewyard.operators.silver import silver_business, silver_review, silver_user

from conftest import make_landing

LOADED = dt.datetime(2024, 6, 1)


def _silver(spark, feed, lines, fn):
    landing = make_landing(spark, [(feed, f"{feed}/a.json", "k1", None, lines)])
    return fn(bronze_rows(landing.feed_files(feed), landing.feed_lines(feed), LOADED))


def test_review_typing(spark):
    lines = [
        '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":4.0,'
        '"date":"2018-07-07 22:09:11","text":"Good tea and quiet tables","useful":3,"funny":1,"cool":3}',
        '{"review_id":"r2","stars":4.5,"text":"","useful":-1}',
        '{"review_id":"r3","stars":0.0,"text":"two  spaces"}',
        '{"review_id":"r4","stars":6.0,"text":"line\\nbreak","date":"2003-12-31"}',
        '{"review_id":null,"stars":1}',
        '{"user_id":"no id"}',
        '[]',
        '{"review_id":"r5","text":"emoji \\ud83d\\ude00 caf\\u00e9"}',
    ]
    rows = {r.review_id: r for r in _silver(spark, "reviews", lines, silver_review).collect()}
    assert set(rows) == {"r1", "r2", "r3", "r4", "r5", None}
    r1 = rows["r1"]
    assert (r1.stars, r1.review_date, r1.review_text_length, r1.review_word_count) == (
        4, dt.date(2018, 7, 7), 25, 5)
    assert (r1.total_votes, r1.has_engagement) == (7, True)
    assert r1._source_file == "reviews/a.json" and r1._loaded_at == LOADED
    assert rows["r2"].stars == 5 and rows["r2"].review_word_count == 1
    assert rows["r2"].useful_votes == -1 and rows["r2"].funny_votes == 0
    assert rows["r2"].has_engagement is False and rows["r2"].review_date is None
    assert rows["r3"].review_word_count == 3 and rows["r3"].stars == 0
    assert rows["r4"].review_word_count == 1 and rows["r4"].stars == 6
    assert rows["r5"].review_text_length == len("emoji \U0001F600 café")
    assert rows["r5"].stars is None


def test_business_typing(spark):
    lines = [
        '{"business_id":"b1","name":"Copper Kettle","stars":4.5,"review_count":120,"is_open":1,'
        '"latitude":40.123456789,"longitude":-75.76543215,"attributes":{"WiFi":"free"},'
        '"categories":"Cafes, Bookstores","hours":{"Monday":"8:00-17:00"}}',
        '{"business_id":"b2","is_open":0,"categories":"a , b,,c","hours":null}',
        '{"business_id":"b3","is_open":2,"categories":""}',
        '{"business_id":"b4"}',
    ]
    rows = {r.business_id: r for r in _silver(spark, "business", lines, silver_business).collect()}
    b1 = rows["b1"]
    assert b1.categories == ["Cafes", "Bookstores"] and b1.is_open is True
    assert b1.latitude == Decimal("40.1234568") and b1.longitude == Decimal("-75.7654322")
    assert b1.stars == Decimal("4.5") and b1.review_count == 120
    assert rows["b2"].categories == ["a ", "b", "c"] and rows["b2"].is_open is False
    assert rows["b2"].hours is not None and rows["b2"].attributes is None
    assert rows["b3"].categories == [] and rows["b3"].is_open is False
    assert rows["b4"].categories is None and rows["b4"].is_open is None


def test_uncastable_value_fails(spark):
    with pytest.raises(Exception):
        _silver(spark, "business", ['{"business_id":"b1","stars":"x"}'], silver_business).collect()


def test_user_typing(spark):
    lines = [
        '{"user_id":"u1","name":"Sam","review_count":324,"member_since":"2014-12-31 09:00:00",'
        '"useful":5,"fans":80,"average_stars":3.9149,"compliment_hot":4,"compliment_note":6,'
        '"friends":"u2, u3","elite":"2018,2019"}',
        '{"user_id":"u2","friends":"None","elite":""}',
        '{"user_id":"u3","friends":"","elite":"2019,20,20"}',
        '{"user_id":"u4"}',
    ]
    rows = {r.user_id: r for r in _silver(spark, "users", lines, silver_user).collect()}
    u1 = rows["u1"]
    assert (u1.friend_count, u1.elite_years, u1.is_elite) == (2, ["2018", "2019"], True)
    assert u1.total_compliments == 10 and u1.average_stars == Decimal("3.91")
    assert u1.member_since == dt.date(2014, 12, 31) and u1.funny_votes_sent == 0
    assert (rows["u2"].friend_count, rows["u2"].is_elite, rows["u2"].elite_years) == (1, False, [])
    assert rows["u3"].friend_count == 0 and rows["u3"].elite_years == ["2019", "20", "20"]
    u4 = rows["u4"]
    assert u4.friend_count is None and u4.is_elite is None and u4.review_count is None
    assert u4.fans == 0 and u4.average_stars is None


def test_open_flag_is_rounded(spark):
    values = ["1", "1.0", "1.4", "0.5", "1.5", "0.4", "0", "2", "null"]
    lines = [f'{{"business_id":"{i}","is_open":{value}}}' for i, value in enumerate(values)]
    rows = _silver(spark, "business", lines, silver_business).orderBy("business_id").collect()
    assert [r.is_open for r in rows] == [True, True, True, True, False, False, False, False, None]
