"""Businesses that a reviewer would probably rate highly, learned from all star ratings.

A rating is predicted as the mean of all ratings, plus an offset of the user, plus one of the
business, plus the product of two factor vectors. The offsets are damped means; the factors come
from alternating least squares over what the offsets leave unexplained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewyard.tables import stored_rows

FACTORS = 8
PENALTY = 0.6  # on the length of factor vectors; keeps them near zero where ratings show no pattern
DAMPING = 25  # ratings of average worth that every user and business starts with
FIRST_BLOCK, LARGEST_BLOCK = 2_000, 32_000  # businesses compared with all users at a time
CELLS = 4_000_000  # scores held at once by a task

RECOMMENDED = "user_id string, rank int, business_id string, predicted_stars double"


def user_ratings(fact: DataFrame) -> DataFrame:
    """The mean of each user's stars for each business."""
    return (fact.where("user_id is not null and business_id is not null and stars is not null")
            .groupBy("user_id", "business_id").agg(F.avg("stars").alias("rating")))


def numbered(rows: DataFrame, name: str, path: str) -> DataFrame:
    """``rows`` with their place from 0 in the column ``name``, in their present order.

    Rows are written with their place within each partition. Only the sizes of partitions pass one task.
    """
    placed = stored_rows(rows.withColumn("_place", F.monotonically_increasing_id()), path)
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), part == F.col("_part")).select(
        *rows.columns, (F.col("_before") + within).cast("int").alias(name))


@dataclass(frozen=True)
class RatingModel:
    """What was learned: ``users`` and ``businesses`` hold an offset and a factor vector each."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``predicted``; a user or business without ratings counts as average."""
        product = F.aggregate(F.zip_with("user_factors", "business_factors", lambda x, y: (x * y).cast("double")),
                              F.lit(0.0), lambda total, x: total + x)
        known = [F.coalesce(x, F.lit(0.0)) for x in (F.col("user_offset"), F.col("business_offset"), product)]
        return (pairs.join(self.users, "user", "left").join(self.businesses, "business", "left")
                .select(*pairs.columns, in_range(sum(known, F.lit(self.mean))).alias("predicted")))


def in_range(stars: Column) -> Column:
    return F.least(F.greatest(stars, F.lit(1.0)), F.lit(5.0))


def learn_ratings(ratings: DataFrame, path: str) -> RatingModel | None:
    """Learn from rows of ``user``, ``business`` (both numbers) and ``rating``; None if there are none."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None

    def offsets(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + DAMPING)).alias(f"{key}_offset"))

    rows = ratings.select("user", "business", (F.col("rating") - mean).alias("left"))
    businesses = stored_rows(offsets(rows, "business"), f"{path}/business_offsets")
    rows = rows.join(businesses, "business").withColumn("left", F.col("left") - F.col("business_offset"))
    users = stored_rows(offsets(rows, "user"), f"{path}/user_offsets")
    rows = rows.join(users, "user").select("user", "business", (F.col("left") - F.col("user_offset")).alias("left"))
    model = ALS(rank=FACTORS, regParam=PENALTY, seed=1, userCol="user", itemCol="business", ratingCol="left").fit(rows)

    def with_factors(found: DataFrame, key: str, factors: DataFrame) -> DataFrame:
        return stored_rows(found.join(factors.toDF(key, f"{key}_factors"), key), f"{path}/{key}")

    return RatingModel(mean, with_factors(users, "user", model.userFactors),
                       with_factors(businesses, "business", model.itemFactors))


def held_out_error(ratings: DataFrame, path: str) -> DataFrame:
    """Root mean square error over a random tenth of the ratings, learned from the others.

    One row: ``ratings`` in that tenth, ``model_error``, and ``mean_error`` of always predicting the
    others' mean. Errors are NULL if either part is empty.
    """
    tenth = F.pmod(F.xxhash64("user", "business"), F.lit(10)) == 0
    model = learn_ratings(ratings.where(~tenth), path)
    held = ratings.where(tenth)
    missing = F.lit(None).cast("double")
    tried = model.predict(held) if model else held.withColumn("predicted", missing)

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - guess) ** 2))

    return tried.agg(F.count(F.lit(1)).alias("ratings"), error(F.col("predicted")).alias("model_error"),
                     error(F.lit(model.mean) if model else missing).alias("mean_error"))


def _length(factors: str) -> Column:
    return F.sqrt(F.aggregate(factors, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _better(batches: Iterator[pd.DataFrame], offsets: np.ndarray, factors: np.ndarray, start: int,
            wanted: int, lengths: list[float], reach: list[float] | None) -> Iterator[pd.DataFrame]:
    """Each user's best places so far, after looking at the businesses from ``start`` on.

    ``reach`` is the most that a later business could score with a user whose factors have each of
    ``lengths``. As the maximum of straight lines, it lies below the chords between them.
    """
    step = max(1, CELLS // max(1, len(offsets)))
    places = np.arange(start, start + len(offsets))
    for batch in batches:
        for first in range(0, len(batch), step):
            users = batch.iloc[first:first + step].copy()
            tastes = np.stack(users["user_factors"]).astype(np.float64)
            scores = tastes @ factors.T + offsets
            found_places, found_scores = [], []
            for row, rated, known, known_scores in zip(scores, users["rated"], users["places"], users["scores"], strict=True):
                if rated is not None:
                    row[np.asarray(rated, np.int64) - start] = -np.inf
                top = np.argpartition(-row, wanted - 1)[:wanted] if len(row) > wanted else np.arange(len(row))
                top = top[row[top] > -np.inf]
                every, at = np.concatenate([known_scores, row[top]]), np.concatenate([known, places[top]])
                order = np.lexsort((at, -every))[:wanted]
                found_places.append(at[order].astype(np.int32))
                found_scores.append(every[order])
            users["places"], users["scores"] = found_places, found_scores
            if reach is None:
                users["open"] = False
            else:
                most = np.interp(np.linalg.norm(tastes, axis=1), lengths, reach)
                users["open"] = [len(x) < wanted or x[-1] < y for x, y in zip(found_scores, most, strict=True)]
            yield users[["user", "user_factors", "places", "scores", "open"]]


def best_unrated(users: DataFrame, businesses: DataFrame, ratings: DataFrame, path: str, wanted: int,
                 block: int = FIRST_BLOCK) -> DataFrame:
    """Each user's ``wanted`` unrated businesses with the highest offset plus factor product, exactly.

    Businesses are ordered by the most that they could score with a user whose factors are of median
    length. All users meet the first block of them; those whose last place a later business could still
    take, given the length of their own factors, meet the next, larger one, and so on. A block is
    broadcast, and its size is fixed. So is the part of a user's ratings that a task holds: those within
    the block.

    Returns ``user``, ``business`` and ``score``.
    """
    length = _length("user_factors")
    spread, longest = users.agg(F.percentile_approx(length, [0.5, 0.1, 0.25, 0.75, 0.9, 0.99]), F.max(length)).first()
    median, *others = spread or [0.0]
    lengths = sorted({0.0, median, *others, longest or 0.0})

    def reach(user_length: float) -> Column:
        return F.col("business_offset") + user_length * F.col("length")

    sized = businesses.withColumn("length", _length("business_factors")).orderBy(F.desc(reach(median)))
    ordered = stored_rows(numbered(sized, "place", f"{path}/sorted"), f"{path}/ordered")
    rated = stored_rows(ratings.join(ordered.select("business", "place"), "business").select("user", "place"), f"{path}/rated")
    none = F.array()
    waiting = users.select("user", "user_factors", none.cast("array<int>").alias("places"), none.cast("array<double>").alias("scores"))
    results, start, turn = [], 0, 0
    while True:
        here = ordered.where(F.col("place").between(start, start + block - 1)).orderBy("place").select(
            "business_offset", "business_factors").collect()
        if not here:
            break
        later = list(ordered.where(F.col("place") >= start + block).agg(*[F.max(reach(x)) for x in lengths]).first())
        left = None if later[0] is None else later
        seen = rated.where(F.col("place").between(start, start + block - 1)).groupBy("user").agg(
            F.collect_list("place").alias("rated"))
        offsets = np.array([x.business_offset for x in here])
        factors = np.array([x.business_factors for x in here], np.float64)

        def look(batches, offsets=offsets, factors=factors, start=start, left=left):
            return _better(batches, offsets, factors, start, wanted, lengths, left)

        met = stored_rows(waiting.join(seen, "user", "left").mapInPandas(
            look, "user int, user_factors array<float>, places array<int>, scores array<double>, open boolean"), f"{path}/met-{turn}")
        results.append(met.where("not open"))
        waiting = met.where("open").drop("open")
        start, turn, block = start + block, turn + 1, min(block * 4, max(block, LARGEST_BLOCK))
        if left is None or waiting.isEmpty():
            break
    if not results:
        return ratings.select("user", "business", F.lit(0.0).alias("score")).limit(0)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    pairs = found.select("user", F.explode(F.arrays_zip("places", "scores")).alias("x")).select("user", "x.places", "x.scores")
    return pairs.join(ordered, F.col("places") == F.col("place")).select("user", "business", F.col("scores").alias("score"))


def recommend_businesses(fact: DataFrame, open_businesses: DataFrame, path: str, wanted: int = 10) -> tuple[DataFrame, DataFrame]:
    """For every user with a rating, the ``wanted`` best open businesses that they have not rated.

    ``fact`` has ``user_id``, ``business_id`` and ``stars``; ``open_businesses`` has the
    ``business_id`` of each candidate, of which only those with a rating count. Rows without a user,
    business or stars are ignored; repeated ones go into the mean. Users have fewer rows only if fewer
    businesses remain, and none if they rated all. ``path`` is shared storage for the tables between steps.

    Returns the recommendations and the error report of :func:`held_out_error`.
    """
    named = stored_rows(user_ratings(fact), f"{path}/named")
    users = stored_rows(numbered(named.select("user_id").distinct(), "user", f"{path}/user_places"), f"{path}/user_numbers")
    businesses = stored_rows(numbered(named.select("business_id").distinct(), "business", f"{path}/business_places"),
                             f"{path}/business_numbers")
    ratings = stored_rows(named.join(users, "user_id").join(businesses, "business_id").select("user", "business", "rating"),
                          f"{path}/ratings")
    report = held_out_error(ratings, f"{path}/trial")
    model = learn_ratings(ratings, f"{path}/model")
    if model is None:
        return fact.sparkSession.createDataFrame([], RECOMMENDED), report
    candidates = businesses.join(open_businesses.select("business_id").distinct(), "business_id", "left_semi")
    best = best_unrated(model.users, model.businesses.join(candidates, "business", "left_semi"), ratings, f"{path}/best", wanted)
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "business"))
    stars = in_range(F.lit(model.mean) + F.col("user_offset") + F.col("score"))
    return (best.withColumn("rank", rank).join(model.users.select("user", "user_offset"), "user")
            .join(users, "user").join(businesses, "business")
            .select("user_id", "rank", "business_id", stars.alias("predicted_stars"))), report
