"""Standing in the friend network: a member counts more if well-connected members name them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.functions.variant import has_key, vget

DAMPING = 0.85
TOLERANCE = 5e-4  # greatest relative growth of a score in the last step
STEPS_PER_WRITE = 4


def named_friends(raw_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members, and the distinct pairs of members of which the first names the second."""
    users = raw_users.where(has_key("raw_data", "user_id")).select(
        vget("raw_data", "user_id", "string").alias("user_id"),
        vget("raw_data", "friends", "string").alias("friends"),
    ).where(F.col("user_id").isNotNull())
    members = users.select("user_id").distinct()
    friends = F.transform(F.split("friends", ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    pairs = (users.select("user_id", F.explode(friends).alias("friend_id"))
             .where("friend_id != 'None' and friend_id != user_id").distinct())
    return members, pairs.join(members.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")


def friend_influence_rank(raw_users: DataFrame, folder: str) -> DataFrame:
    """Score every member; the scores add up to 1.

    Members who name nobody spread their score evenly over all. That adds the same amount to
    everyone, so it drops out: the steps solve ``s = 1 + 0.85 * (shares received)``, and the
    result is divided by its sum. Scores only grow, until no score grows by more than
    ``TOLERANCE``. ``folder`` is shared storage for the tables between steps.
    """
    spark = raw_users.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    members, pairs = named_friends(raw_users)
    pairs = stored(pairs, "pairs")
    named = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends_named"))
    start = members.join(named, "user_id", "left").select(
        "user_id", F.coalesce("friends_named", F.lit(0)).cast("bigint").alias("friends_named"),
        F.lit(1.0).alias("score"), F.lit(0.0).alias("growth"))
    scores = stored(start, "scores-0")
    write, growing = 0, True
    while growing:
        write += 1
        for _ in range(STEPS_PER_WRITE):
            given = scores.where("friends_named > 0").select("user_id", (F.col("score") / F.col("friends_named")).alias("part"))
            received = (pairs.join(given, "user_id").groupBy(F.col("friend_id").alias("user_id"))
                        .agg(F.sum("part").alias("received")))
            after = 1 + DAMPING * F.coalesce("received", F.lit(0.0))
            scores = scores.join(received, "user_id", "left").select(
                "user_id", "friends_named", after.alias("score"), (after / F.col("score") - 1).alias("growth"))
        scores = stored(scores, f"scores-{write}")
        growing = (scores.agg(F.max("growth")).first()[0] or 0.0) > TOLERANCE
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("user_id", "friends_named", (F.col("score") / F.lit(total)).alias("friend_score"))
