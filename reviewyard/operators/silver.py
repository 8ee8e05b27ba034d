"""Silver tables: raw variant records typed into declared columns.

Each function maps raw rows to silver rows one to one, keeping only
records that have the feed's id key (a JSON null id stays, as a NULL id).
Casts are strict: a value that cannot be cast fails the job. Nothing here
shuffles, so the same functions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.functions.text import category_tokens, char_count, tokens, word_count
from reviewyard.functions.variant import has_key, vget, vint, vint0, vsub

R = "raw_data"

COMPLIMENTS = [
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
]


def _lineage() -> list:
    return [
        F.col("_stg_file_name").alias("_source_file"),
        F.col("_copy_data_ts").alias("_loaded_at"),
    ]


# Source-line columns kept on request, to pick the latest version of a record.
SOURCE_COLUMNS = ("_stg_file_load_ts", "_stg_file_id", "_stg_line_no")


def _with_source(raw: DataFrame, keep_source: bool) -> list:
    if keep_source and "_stg_file_id" in raw.columns:
        return [F.col(c) for c in SOURCE_COLUMNS]
    return []


def silver_business(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed business records with tokenised categories."""
    return raw.where(has_key(R, "business_id")).select(
        vget(R, "business_id", "string").alias("business_id"),
        vget(R, "name", "string").alias("business_name"),
        vget(R, "address", "string").alias("address"),
        vget(R, "city", "string").alias("city"),
        vget(R, "state", "string").alias("state"),
        vget(R, "postal_code", "string").alias("postal_code"),
        vget(R, "latitude", "decimal(10,7)").alias("latitude"),
        vget(R, "longitude", "decimal(11,7)").alias("longitude"),
        vget(R, "stars", "decimal(2,1)").alias("stars"),
        vint(R, "review_count").alias("review_count"),
        (vint(R, "is_open") == 1).alias("is_open"),
        vsub(R, "attributes").alias("attributes"),
        category_tokens(vget(R, "categories", "string")).alias("categories"),
        vsub(R, "hours").alias("hours"),
        *_lineage(),
        *_with_source(raw, keep_source),
    )


def silver_review(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed review records with text metrics and vote totals."""
    typed = raw.where(has_key(R, "review_id")).select(
        vget(R, "review_id", "string").alias("review_id"),
        vget(R, "user_id", "string").alias("user_id"),
        vget(R, "business_id", "string").alias("business_id"),
        vint(R, "stars").alias("stars"),
        vget(R, "date", "date").alias("review_date"),
        vget(R, "text", "string").alias("review_text"),
        vint0(R, "useful").alias("useful_votes"),
        vint0(R, "funny").alias("funny_votes"),
        vint0(R, "cool").alias("cool_votes"),
        *_lineage(),
        *_with_source(raw, keep_source),
    )
    total = F.col("useful_votes") + F.col("funny_votes") + F.col("cool_votes")
    out = typed.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "review_date",
        "review_text",
        char_count(F.col("review_text")).cast("int").alias("review_text_length"),
        word_count(F.col("review_text")).cast("int").alias("review_word_count"),
        "useful_votes",
        "funny_votes",
        "cool_votes",
        total.alias("total_votes"),
        (total > 0).alias("has_engagement"),
        "_source_file",
        "_loaded_at",
        *[c for c in SOURCE_COLUMNS if c in typed.columns],
    )
    return out


def silver_user(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed user records with compliment totals, friend counts and elite years."""
    compliments = [vint0(R, name).alias(name) for name in COMPLIMENTS]
    typed = raw.where(has_key(R, "user_id")).select(
        vget(R, "user_id", "string").alias("user_id"),
        vget(R, "name", "string").alias("user_name"),
        vint(R, "review_count").alias("review_count"),
        vget(R, "member_since", "date").alias("member_since"),
        vint0(R, "useful").alias("useful_votes_sent"),
        vint0(R, "funny").alias("funny_votes_sent"),
        vint0(R, "cool").alias("cool_votes_sent"),
        vint0(R, "fans").alias("fans"),
        vget(R, "average_stars", "decimal(3,2)").alias("average_stars"),
        *compliments,
        F.array_size(tokens(vget(R, "friends", "string"))).cast("int").alias("friend_count"),
        tokens(vget(R, "elite", "string")).alias("elite_years"),
        *_lineage(),
        *_with_source(raw, keep_source),
    )
    total = reduce(add, [F.col(name) for name in COMPLIMENTS])
    head = ["user_id", "user_name", "review_count", "member_since", "useful_votes_sent",
            "funny_votes_sent", "cool_votes_sent", "fans", "average_stars", *COMPLIMENTS]
    return typed.select(
        *head,
        total.alias("total_compliments"),
        "friend_count",
        "elite_years",
        (F.array_size("elite_years") > 0).alias("is_elite"),
        "_source_file",
        "_loaded_at",
        *[c for c in SOURCE_COLUMNS if c in typed.columns],
    )


SILVER_BY_FEED = {
    "business": silver_business,
    "users": silver_user,
    "reviews": silver_review,
}
