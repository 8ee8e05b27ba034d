"""Dashboard tables, user history and friend scores on small made-up landings."""

import datetime as dt
import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from conftest import make_landing
from reviewyard.operators import silver
from reviewyard.operators.friends import friend_influence_rank
from reviewyard.operators.user_history import UserHistory
from reviewyard.plans import marts
from reviewyard.plans.build import LayerPlans


def _plans(spark, *landings):
    return LayerPlans(spark, make_landing(spark, list(landings)), as_of=dt.date(2024, 12, 31))


def _review(number, business, date, stars, user="u1", **more):
    return json.dumps({"review_id": f"r{number}", "business_id": business, "user_id": user,
                       "date": date, "stars": stars, **more})


def test_detail_mart_keeps_every_review_and_takes_the_latest_delivery(spark):
    p = _plans(
        spark,
        ("business", "business/a", "a", None, ['{"business_id":"b1","name":"Old","is_open":1}']),
        ("business", "business/b", "b", None, ['{"business_id":"b1","name":"New","is_open":0,"categories":"Bars, Food"}',
                                               '{"business_id":null,"name":"Nobody"}']),
        ("users", "users/a", "c", None, ['{"user_id":"u1","name":"Ann","member_since":"2010-01-01"}']),
        ("reviews", "reviews/a", "d", None, [
            _review(1, "b1", "2024-06-01", 4), _review(1, "b1", "2024-06-01", 4), _review(2, None, None, 3, user="x"),
            _review(3, "b1", "1999-01-01", None)]))
    mart = marts.review_detail_mart(p.fact_review(), p.silver_business(True), p.silver_user(True), p.dim_date(), p.as_of)
    rows = sorted((r.review_id, r.year_quarter, r.is_weekend, r.business_name, r.primary_category, r.is_open,
                   r.user_name, r.tenure_bucket is None) for r in mart.collect())
    known = ("New", "Bars", False, "Ann", False)
    assert rows == [("r1", "2024-Q2", True, *known), ("r1", "2024-Q2", True, *known),
                    ("r2", None, None, None, None, None, None, True), ("r3", None, None, *known)]


def test_rating_trend_spans_twelve_calendar_months(spark):
    p = _plans(spark, ("reviews", "reviews/a", "a", None, [
        _review(1, "b", "2020-01-31", 1), _review(2, "b", "2020-12-01", 5), _review(3, "b", "2020-12-09", None),
        _review(4, "b", "2021-01-01", 3), _review(5, "c", "2021-01-01", None), _review(6, None, "2021-01-01", 3)]))
    rows = sorted(map(tuple, marts.business_rating_trend(p.fact_review()).collect()))
    assert rows == [("b", dt.date(2020, 1, 1), 1, 1.0, 1.0), ("b", dt.date(2020, 12, 1), 2, 3.0, 3.0),
                    ("b", dt.date(2021, 1, 1), 1, 4.0, 3.0), ("c", dt.date(2021, 1, 1), 1, None, None)]


def test_script_needs_more_than_half_of_the_letters(spark):
    texts = ["né 123 😀", "abдж", "abcдж", "日本語", "123 !", "", None]
    lines = [(_review(n, "b", "2020-01-01", 1, text=text),) for n, text in enumerate(texts)]
    reviews = marts.unlanded_reviews(spark.createDataFrame([*lines, ("{broken",), ("[]",)], "raw string"))
    rows = sorted(map(tuple, marts.review_text_language_mix(reviews).collect()))
    assert rows == [(2020, "Latin", 2, 0.5), (2020, "other", 2, 0.5)]


def test_profile_counts_nulls_and_distinct_values(spark):
    table = spark.sql("""select * from values (1, array('a'), parse_json('null')), (2, array(), null),
                         (2, null, parse_json('1')), (null, array('a'), null) as t(number, list, tree)""")
    rows = [tuple(r) for r in marts.table_profiles({("silver", "t"): table}).collect()]
    assert rows == [("silver", "t", "number", 1, "int", 4, 1, 2), ("silver", "t", "list", 2, "array<string>", 4, 1, 2),
                    ("silver", "t", "tree", 3, "variant", 4, 2, None)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_history_does_not_depend_on_the_order_of_loads(spark, scratch, order):
    def user(fans):
        return json.dumps({"user_id": "u", "name": "Ann", "fans": fans})

    history = UserHistory(spark, f"{scratch}/history")
    landings = [("users", "users/a", "a", 1, [user(9), user(1)]), ("users", "users/b", "b", 2, [user(2)]),
                ("users", "users/c", "c", 3, [user(1)])]
    rows = _plans(spark, *landings).silver_user(keep_source=True)
    for number in order:
        part = rows.where(rows._source_file == landings[number][1])
        history.update(part)
        found = history.update(part)  # a repeat changes nothing
    at = [dt.datetime(2024, 5, 1, 12, minute) for minute in (1, 2, 3)]
    got = found.orderBy("version_no").selectExpr(
        "version_no", "fans", "cast(valid_from as timestamp_ntz)", "cast(valid_to as timestamp_ntz)", "is_current")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, at[0], at[1], False), (2, 2, at[1], at[2], False), (3, 1, at[2], None, True)]


def test_friend_scores_solve_the_equation(spark, scratch):
    friends = {"a": "b, c,b , a", "b": "c", "c": "None", "d": "c,a,stranger", "e": None, "f": "a"}
    lines = [json.dumps({"user_id": u, "friends": f}) for u, f in friends.items()]
    raw = _plans(spark, ("users", "users/a", "a", None, [*lines, lines[0], '{"user_id":null,"friends":"a"}'])).raw("users")
    names = {"a": "bc", "b": "c", "c": "", "d": "ca", "e": "", "f": "a"}
    size = len(names)
    step = np.array([[(v in names[u]) / len(names[u]) if names[u] else 1 / size for u in names] for v in names])
    exact = np.linalg.solve(np.eye(size) - 0.85 * step, np.full(size, 0.15 / size))
    got = {r.user_id: r for r in friend_influence_rank(raw, f"{scratch}/friends").collect()}
    assert {u: r.friends_named for u, r in got.items()} == {u: len(n) for u, n in names.items()}
    assert [got[u].friend_score for u in names] == pytest.approx(exact, rel=0.01)


def test_typed_reviews_outside_the_landing_area_have_the_silver_columns(spark):
    lines = spark.createDataFrame([(_review(1, "b", "2020-01-01", 1),)], "raw string")
    landed = _plans(spark, ("reviews", "reviews/a", "a", None, [])).raw("reviews")
    assert marts.unlanded_reviews(lines).columns == silver.silver_review(landed).columns


def test_praise_words_equal_a_plain_count(spark):
    draw = random.Random(4)
    vocabulary = ["Great", "great", "slow", "café", "e\u0301t", "don't", "7up", "straße", "ÉTÉ", "the", "…"]
    businesses = {"b1": "Bars", "b2": "Bars", "b3": "Food, Bars", "b4": "Spas", "b5": None}
    reviews = [(b, draw.choice([1, 2, 3, 4, 5, None]), " ".join(["the", *draw.choices(vocabulary, k=draw.randrange(6))]))
               for b in draw.choices([*businesses, "nobody", None], k=150) if b != "b4"]
    reviews += [("b4", 5, "only praise"), ("b1", 5, None), ("b1", 1, "")]
    p = _plans(
        spark,
        ("business", "business/a", "a", None, [json.dumps({"business_id": b, "categories": "Old"}) for b in businesses]),
        ("business", "business/b", "b", None, [json.dumps({"business_id": b, "categories": c}) for b, c in businesses.items()]),
        ("reviews", "reviews/a", "c", None, [_review(n, b, "2024-06-01", stars, text=text)
                                             for n, (b, stars, text) in enumerate(reviews)]))
    found = {(r.primary_category, r.side, r["rank"]): (r.word, r.score, r.positive_reviews, r.negative_reviews)
             for r in marts.category_praise_words(p.fact_review(), p.silver_business(True), most=3).collect()}
    total, count = Counter(), Counter()
    for business, stars, text in reviews:
        category = (businesses.get(business) or "").split(",")[0]
        if category and text is not None and stars not in (None, 3):
            total[category, stars > 3] += 1
            letters = "".join(x if x.isalpha() or x == "\u0301" else " " for x in text)
            count.update((category, word, stars > 3) for word in {x.lower() for x in letters.split()})
    expected = {}
    for category in ("Bars", "Food"):
        good, bad, scores = total[category, True], total[category, False], []
        for word in {w for c, w, _ in count if c == category}:
            a, b = count[category, word, True], count[category, word, False]
            q = (a + b) / (good + bad)
            if q < 1:
                scores.append((round((a / good - b / bad) / math.sqrt(q * (1 - q) * (1 / good + 1 / bad)), 6), word, a, b))
        for side, sign in (("praise", 1), ("complaint", -1)):
            best = sorted((x for x in scores if x[0] * sign > 0), key=lambda x: (-abs(x[0]), x[1]))[:3]
            expected |= {(category, side, rank): (word, pytest.approx(score, abs=2e-6), a, b)
                         for rank, (score, word, a, b) in enumerate(best, start=1)}
    assert len(expected) > 8 and found == expected
