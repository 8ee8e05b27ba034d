"""Gold derivations: tiers, scores, flags and the calendar."""

import datetime as dt
from decimal import Decimal

from reviewyard.operators import gold
from reviewyard.operators.bronze import bronze_rows
from reviewyard.operators.silver import silver_business, silver_review, silver_user

from conftest import make_landing


def _rows(spark, feed, lines, typed, derive, key):
    landing = make_landing(spark, [(feed, f"{feed}/a.json", "k", None, lines)])
    raw = bronze_rows(landing.feed_files(feed), landing.feed_lines(feed), dt.datetime(2024, 6, 1))
    return {r[key]: r for r in derive(typed(raw)).collect()}


def test_dim_business(spark):
    lines = [
        '{"business_id":"b1","stars":4.5,"review_count":120,"is_open":1,"attributes":{"WiFi":"free"},'
        '"categories":"Cafes, Bookstores","hours":{"Monday":"8:00-17:00"}}',
        '{"business_id":"b2","stars":1.5,"review_count":1000,"categories":"Barbers","hours":null}',
        '{"business_id":"b3","stars":4.0,"review_count":9,"categories":""}',
        '{"business_id":"b4","review_count":99,"categories":"Spanish, Dance Clubs, Auto Repair"}',
    ]
    rows = _rows(spark, "business", lines, silver_business, gold.dim_business, "business_id")
    b1 = rows["b1"]
    assert (b1.primary_category, b1.category_count) == ("Cafes", 2)
    assert (b1.is_restaurant, b1.is_retail, b1.is_service, b1.is_nightlife) == (True, True, False, False)
    assert b1.star_rating_category == "Excellent (4.5-5.0)"
    assert b1.review_volume_tier == "Medium (100-999)"
    assert b1.has_attributes and b1.has_hours
    b2 = rows["b2"]
    assert b2.is_restaurant and b2.is_nightlife and not b2.is_retail
    assert b2.star_rating_category == "Poor (1.0-1.9)" and b2.review_volume_tier == "High (1000+)"
    assert b2.has_hours and not b2.has_attributes
    b3 = rows["b3"]
    assert b3.primary_category is None and b3.category_count == 0
    assert (b3.is_restaurant, b3.is_nightlife) == (False, False)
    assert b3.star_rating_category == "Very Good (4.0-4.4)" and b3.review_volume_tier == "Very Low (0-9)"
    b4 = rows["b4"]
    assert b4.star_rating_category == "No Rating" and b4.review_volume_tier == "Low (10-99)"
    assert b4.is_service and b4.is_nightlife


def test_dim_business_null_categories(spark):
    rows = _rows(spark, "business", ['{"business_id":"b5"}'], silver_business, gold.dim_business,
                 "business_id")
    b5 = rows["b5"]
    assert b5.is_restaurant is None and b5.category_count == 0 and b5.primary_category is None


def test_dim_user(spark):
    lines = [
        '{"user_id":"u1","review_count":324,"member_since":"2014-12-31 09:00:00","useful":5,'
        '"fans":80,"compliment_hot":4,"compliment_note":6,"friends":"u2, u3","elite":"2018,2019"}',
        '{"user_id":"u2","review_count":324,"fans":0,"compliment_hot":48,'
        '"friends":"' + ", ".join(f"f{i}" for i in range(208)) + '","member_since":"2024-03-01"}',
        '{"user_id":"u3","review_count":5,"friends":"a","member_since":"2023-12-31"}',
        '{"user_id":"u4","review_count":5}',
    ]
    rows = _rows(spark, "users", lines, silver_user,
                 lambda users: gold.dim_user(users, dt.date(2024, 12, 31)), "user_id")
    u1 = rows["u1"]
    assert (u1.tenure_years, u1.tenure_bucket) == (10, "Veteran (10+ years)")
    assert u1.user_influence_score == Decimal("100.00") and u1.user_engagement_tier == "Medium Influence"
    assert u1.review_frequency_category == "Active (12-49/year)"
    assert (u1.friend_count, u1.elite_year_count, u1.total_votes_sent) == (2, 2, 5)
    u2 = rows["u2"]
    assert u2.user_influence_score == Decimal("100.00") and u2.user_engagement_tier == "Medium Influence"
    assert u2.review_frequency_category == "New User" and u2.tenure_bucket == "New (< 1 year)"
    assert rows["u3"].tenure_years == 1 and rows["u3"].tenure_bucket == "Established (1-2 years)"
    u4 = rows["u4"]
    assert u4.user_influence_score is None and u4.user_engagement_tier == "Low Influence"
    assert u4.tenure_bucket == "New (< 1 year)"
    assert u4.review_frequency_category == "Occasional (< 4/year)" and u4.elite_year_count == 0


def test_year_boundary_counts_one_year(spark):
    lines = ['{"user_id":"u","member_since":"2023-12-31 23:00:00","review_count":1,"friends":""}']
    landing = make_landing(spark, [("users", "users/a.json", "k", None, lines)])
    raw = bronze_rows(landing.feed_files("users"), landing.feed_lines("users"), dt.datetime(2024, 6, 1))
    row = gold.dim_user(silver_user(raw), dt.date(2024, 1, 1)).first()
    assert (row.tenure_days, row.tenure_years, row.tenure_bucket) == (1, 1, "Established (1-2 years)")


def test_fact_review(spark):
    lines = [
        '{"review_id":"r1","stars":4.0,"date":"2018-07-07 22:09:11",'
        '"text":"Good tea and quiet tables","useful":3,"funny":1,"cool":3}',
        '{"review_id":"r2","stars":4.5,"funny":1,"text":"' + " ".join(["w"] * 200) + '"}',
        '{"review_id":"r3","stars":0,"useful":20}',
        '{"review_id":"r4","stars":6,"cool":-1}',
        '{"review_id":"r5"}',
    ]
    rows = _rows(spark, "reviews", lines, silver_review, gold.fact_review, "review_id")
    r1 = rows["r1"]
    assert (r1.review_date_key, r1.review_year, r1.review_quarter, r1.review_year_month) == (
        20180707, 2018, 3, "2018-07")
    assert r1.star_category == "4 Stars - Good" and r1.is_positive and not r1.is_negative
    assert r1.engagement_score == Decimal("5.00") and r1.engagement_tier == "Medium Engagement"
    assert r1.review_length_category == "Very Short (< 20 words)"
    r2 = rows["r2"]
    assert r2.stars == 5 and r2.engagement_score == Decimal("0.50")
    assert r2.engagement_tier == "Low Engagement" and r2.review_length_category == "Very Long (200+ words)"
    r3 = rows["r3"]
    assert r3.star_category == "No Rating" and r3.is_negative and r3.engagement_tier == "High Engagement"
    r4 = rows["r4"]
    assert r4.star_category == "No Rating" and r4.is_positive and r4.engagement_tier == "No Engagement"
    r5 = rows["r5"]
    assert r5.is_positive is None and r5.is_neutral is None and r5.review_date_key is None
    assert r5.review_length_category == "Very Short (< 20 words)"


def test_dim_date(spark):
    cal = gold.dim_date(spark, dt.date(2024, 12, 31))
    assert cal.count() == 8036
    last = cal.orderBy("date_key", ascending=False).first()
    assert last.date_value == dt.date(2025, 12, 31)
    sat = cal.where("date_key = 20180707").first()
    assert (sat.day_of_week, sat.day_name, sat.is_weekend, sat.month_name) == (6, "Sat", True, "Jul")
    sun = cal.where("date_key = 20180708").first()
    assert sun.day_of_week == 0 and sun.is_weekend and not sun.is_weekday
    assert sat.year_quarter == "2018-Q3" and sat.week_of_year == 27
    later = gold.dim_date(spark, dt.date(2035, 1, 1))
    assert later.where("date_value in ('2034-06-01', '2036-01-01')").count() == 2
    assert gold.calendar_end() > dt.datetime.now(dt.timezone.utc).date()


def test_stage_functions_take_parameters(spark):
    df = spark.createDataFrame([(["Tea House", "Books"],), ([],), (None,)], "categories array<string>")
    flagged = gold.business_type_flags(df, {"is_tea": ["tea"], "is_book": ["book"]}).collect()
    assert [(r.is_tea, r.is_book) for r in flagged] == [(True, True), (False, False), (None, None)]
    profiled = gold.business_category_profile(df).collect()
    assert [(r.primary_category, r.category_count) for r in profiled] == [("Tea House", 2), (None, 0), (None, 0)]
    words = spark.createDataFrame([(5,), (30,)], "review_word_count int")
    out = gold.review_length_bucket(words, buckets=[(10, "long")]).select("review_length_category")
    assert [r[0] for r in out.collect()] == ["Very Short (< 20 words)", "long"]
