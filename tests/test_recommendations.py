"""Recommendations on small made-up ratings."""

import numpy as np
import pytest

from reviewyard.operators.recommendations import best_unrated, recommend_businesses

FACT = "user_id string, business_id string, stars bigint"


@pytest.mark.parametrize("block", [3, 1000])
def test_best_unrated_equals_scoring_every_pair(spark, scratch, block):
    draw = np.random.default_rng(5)
    users, businesses = draw.normal(size=(30, 4)).astype(np.float32), draw.normal(size=(40, 4)).astype(np.float32)
    offsets = draw.normal(size=40)
    rated = {(u, b) for u in range(30) for b in range(40) if draw.random() < 0.3 or (u == 0 and b > 2)}
    found = best_unrated(
        spark.createDataFrame([(u, x.tolist()) for u, x in enumerate(users)], "user int, user_factors array<float>"),
        spark.createDataFrame([(b, float(o), x.tolist()) for b, (o, x) in enumerate(zip(offsets, businesses, strict=True))],
                              "business int, business_offset double, business_factors array<float>"),
        spark.createDataFrame(list(rated), "user int, business int"), f"{scratch}/best", wanted=5, block=block)
    best = {}
    for row in found.collect():
        best.setdefault(row.user, {})[row.business] = row.score
    scores = users.astype(float) @ businesses.astype(float).T + offsets
    for user in range(30):
        left = sorted((b for b in range(40) if (user, b) not in rated), key=lambda b: -scores[user, b])[:5]
        assert best.get(user, {}) == pytest.approx({b: scores[user, b] for b in left})


def test_a_user_of_strong_taste_keeps_no_others_waiting(spark, scratch):
    """Only users whose best five a later business could enter meet more than the first block."""
    users = [(u, [0.01, 0.0]) for u in range(29)] + [(29, [0.0, 10.0])]
    businesses = [(b, 4 - b / 10, [1.0, 0.0] if b % 2 else [0.0, 1.0 if b < 10 else 1.05]) for b in range(40)]
    best_unrated(spark.createDataFrame(users, "user int, user_factors array<float>"),
                 spark.createDataFrame(businesses, "business int, business_offset double, business_factors array<float>"),
                 spark.createDataFrame([], "user int, business int"), f"{scratch}/strong", wanted=5, block=10)
    assert [x.user for x in spark.read.parquet(f"{scratch}/strong/met-1").collect()] == [29]


def test_users_get_what_others_of_their_taste_like(spark, scratch):
    rows = []
    for user in range(40):
        for business in range(24):
            if (user * 7 + business * 5) % 4:
                rows.append((f"u{user}", f"b{business}", 5 if user % 2 == business % 2 else 1))
    odd = [("u0", "b1", 1), (None, "b1", 5), ("u1", None, 5), ("u2", "b2", None), ("only", "b0", 4)]
    open_ones = spark.createDataFrame([(f"b{b}",) for b in range(20)] + [("unrated",), ("b3",)], "business_id string")
    best, error = recommend_businesses(spark.createDataFrame(rows + odd, FACT), open_ones, f"{scratch}/all")
    rated, found = {(u, b) for u, b, _ in rows}, {}
    for row in sorted(best.collect(), key=lambda x: x["rank"]):
        found.setdefault(row.user_id, []).append((row.business_id, row.predicted_stars))
    assert set(found) == {u for u, _ in rated} | {"only"}
    for user, given in found.items():
        names, stars = [b for b, _ in given], [s for _, s in given]
        left = {f"b{b}" for b in range(20)} - {b for u, b in rated | {("only", "b0")} if u == user}
        assert set(names) <= left and len(set(names)) == len(names) == min(10, len(left))
        assert stars == sorted(stars, reverse=True) and all(1 <= s <= 5 for s in stars)
        if user != "only":
            alike = [int(b[1:]) % 2 == int(user[1:]) % 2 for b in names]
            assert alike == sorted(alike, reverse=True)
    error = error.first()
    assert error.ratings > 20 and error.model_error < 0.6 * error.mean_error


def test_no_ratings_give_no_recommendations(spark, scratch):
    best, error = recommend_businesses(spark.createDataFrame([("u", "b", None)], FACT),
                                       spark.createDataFrame([("b",)], "business_id string"), f"{scratch}/none")
    assert best.count() == 0 and error.first().model_error is None
