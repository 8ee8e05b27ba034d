"""Reports over the star schema.

Inputs are gold (or silver) DataFrames, so a report runs the same over
freshly derived or stored tables. Joins to the calendar broadcast it: it
grows by one row a day. Joins from the review fact to
businesses or users aggregate the fact by key first, so a business or user
holding a large share of all reviews adds one row per group, not a hot
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewyard.functions.aggregates import mean, percent_2dp, share
from reviewyard.operators import gold
from reviewyard.operators.gold import CALENDAR_START, calendar_end


def _on_calendar(fact: DataFrame, dim_date: DataFrame, *cols: str) -> DataFrame:
    """Fact rows joined to the bounded calendar on the date key (map-side)."""
    cal = F.broadcast(dim_date.select(F.col("date_key").alias("review_date_key"), *cols))
    return fact.join(cal, "review_date_key", "inner")


# Reports over businesses ---------------------------------------------------

def top_rated_businesses(dim_business: DataFrame, min_reviews: int = 100, k: int = 10) -> DataFrame:
    """Open businesses with at least ``min_reviews`` reviews, best stored rating first; top ``k``.

    Unrated businesses sort first; ties go by review count, then id.
    """
    return (
        dim_business.where(F.col("is_open") & (F.col("current_review_count") >= min_reviews))
        .orderBy(
            F.col("current_stars").desc_nulls_first(),
            F.col("current_review_count").desc_nulls_first(),
            F.col("business_id").asc_nulls_last(),
        )
        .limit(k)
        .select("business_name", "city", "state", "primary_category", "current_stars",
                "current_review_count", "star_rating_category")
    )


def category_performance(dim_business: DataFrame, min_businesses: int = 10, k: int = 20) -> DataFrame:
    """Per primary category: distinct businesses, rating, reviews and open share; top ``k``."""
    per = (
        dim_business.where(F.col("primary_category").isNotNull())
        .groupBy("primary_category")
        .agg(
            F.count_distinct("business_id").alias("business_count"),
            mean("current_stars").alias("avg_rating"),
            F.sum("current_review_count").alias("total_reviews"),
            F.count_if(F.col("is_open")).alias("open_count"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return (
        per.where(F.col("business_count") >= min_businesses)
        .orderBy(F.col("business_count").desc(), F.col("primary_category").asc())
        .limit(k)
        .select("primary_category", "business_count", "avg_rating", "total_reviews", "open_count",
                percent_2dp(F.col("open_count"), F.col("_rows")).alias("open_pct"))
    )


def category_performance_approx(dim_business: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Every primary category with a HyperLogLog estimate of its distinct businesses.

    The estimate merges per partition, so it needs no second shuffle on the
    business id; the other measures are exact.
    """
    return (
        dim_business.where(F.col("primary_category").isNotNull())
        .groupBy("primary_category")
        .agg(
            F.approx_count_distinct("business_id", rsd).alias("approx_business_count"),
            mean("current_stars").alias("avg_rating"),
            F.sum("current_review_count").alias("total_reviews"),
            F.count_if(F.col("is_open")).alias("open_count"),
        )
    )


def open_business_ranking(dim_business: DataFrame) -> DataFrame:
    """All open businesses by stored rating then review count (NULL first), then id."""
    return (
        dim_business.where(F.col("is_open"))
        .orderBy(
            F.col("current_stars").desc_nulls_first(),
            F.col("current_review_count").desc_nulls_first(),
            F.col("business_id").asc_nulls_last(),
        )
        .select("primary_category", "business_name", "current_stars", "current_review_count")
    )


def city_business_summary(dim_business: DataFrame) -> DataFrame:
    """Per (state, city) as stored: businesses, open ones, mean rating, total reviews."""
    return dim_business.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open")).alias("open_businesses"),
        mean("current_stars").alias("avg_stars"),
        F.sum("current_review_count").alias("total_reviews"),
    )


BUSINESS_TYPES = [
    ("restaurant", "is_restaurant"),
    ("retail", "is_retail"),
    ("service", "is_service"),
    ("nightlife", "is_nightlife"),
]


def business_type_summary(dim_business: DataFrame) -> DataFrame:
    """Per type flag: businesses flagged, open ones and their mean rating.

    One pass over the table: each flag is a conditional aggregate, and the
    four results are unpivoted afterwards.
    """
    aggs = []
    for name, flag in BUSINESS_TYPES:
        on = F.coalesce(F.col(flag), F.lit(False))
        stars = F.when(on, F.col("current_stars"))
        aggs += [
            F.count_if(on).alias(f"{name}_n"),
            F.count_if(on & F.col("is_open")).alias(f"{name}_open"),
            F.sum(stars).alias(f"{name}_sum"),
            F.count(stars).alias(f"{name}_cnt"),
        ]
    wide = dim_business.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("business_type"),
            F.col(f"{name}_n").alias("businesses"),
            F.col(f"{name}_open").alias("open_businesses"),
            F.try_divide(F.col(f"{name}_sum").cast("double"),
                         F.col(f"{name}_cnt").cast("double")).alias("avg_stars"),
        )
        for name, _ in BUSINESS_TYPES
    ])
    return wide.select(F.inline(rows))


def category_top_businesses(current_dim: DataFrame, k: int = 5) -> DataFrame:
    """Per primary category, the ``k`` best open businesses (one row per business).

    ``current_dim`` is the business dimension of each business's current
    version. The rank filter lets Spark keep only ``k`` rows per category in
    each partition before the shuffle, so a huge category stays cheap.
    """
    order = Window.partitionBy("primary_category").orderBy(
        F.col("current_stars").desc_nulls_first(),
        F.col("current_review_count").desc_nulls_first(),
        F.col("business_id").asc_nulls_last(),
    )
    return (
        current_dim.where(F.col("is_open") & F.col("primary_category").isNotNull())
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("primary_category", "rank", "business_id", "business_name", "current_stars",
                "current_review_count")
    )


# Reports over users --------------------------------------------------------

def user_engagement_by_tenure(dim_user: DataFrame) -> DataFrame:
    """Per (engagement tier, tenure bucket): users, mean reviews and mean influence."""
    return (
        dim_user.groupBy("user_engagement_tier", "tenure_bucket")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            mean("total_reviews").alias("avg_reviews"),
            mean("user_influence_score").alias("avg_influence_score"),
        )
        .orderBy(F.col("user_engagement_tier").asc(), F.col("tenure_bucket").asc())
    )


def elite_user_comparison(dim_user: DataFrame) -> DataFrame:
    """Per is_elite value (true, false, NULL): distinct users and per-row means."""
    return dim_user.groupBy("is_elite").agg(
        F.count_distinct("user_id").alias("user_count"),
        mean("total_reviews").alias("avg_reviews"),
        mean("average_stars_given").alias("avg_stars_given"),
        mean("fan_count").alias("avg_fans"),
        mean("user_influence_score").alias("avg_influence_score"),
    )


def engagement_tier_summary(dim_user: DataFrame) -> DataFrame:
    """Per engagement tier: rows and mean influence score."""
    return dim_user.groupBy("user_engagement_tier").agg(
        F.count(F.lit(1)).alias("user_count"),
        mean("user_influence_score").alias("avg_influence_score"),
    )


def user_tenure_cohorts(dim_user: DataFrame) -> DataFrame:
    """Per sign-up year (NULL its own cohort): users, mean reviews, elite users, mean influence."""
    return dim_user.groupBy(F.year("member_since").alias("member_year")).agg(
        F.count(F.lit(1)).alias("users"),
        mean("total_reviews").alias("avg_reviews"),
        F.count_if(F.col("is_elite")).alias("elite_users"),
        mean("user_influence_score").alias("avg_influence_score"),
    )


def top_influencers(dim_user: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest influence score, ranked from 1.

    A distributed top-k selects the rows; only those ``k`` rows are ranked.
    """
    order = [
        F.col("user_influence_score").desc(),
        F.col("user_id").asc(),
        F.col("total_reviews").desc_nulls_last(),
        F.col("user_name").asc_nulls_first(),
    ]
    top = (
        dim_user.where(F.col("user_id").isNotNull() & F.col("user_influence_score").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", "user_name", "user_influence_score", "user_engagement_tier",
    )


def elite_year_counts(silver_user: DataFrame) -> DataFrame:
    """Users per elite-year token, a row counting once per distinct token it holds."""
    return (
        silver_user.select(F.explode(F.array_distinct("elite_years")).alias("elite_year"))
        .groupBy("elite_year")
        .agg(F.count(F.lit(1)).alias("users"))
    )


# Reports over reviews ------------------------------------------------------

def quarterly_review_trends(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar (year, quarter): reviews, mean rating, positive and negative counts, engagement."""
    return (
        _on_calendar(fact, dim_date, "year", "quarter")
        .groupBy("year", "quarter")
        .agg(
            F.count("review_id").alias("total_reviews"),
            mean("stars").alias("avg_rating"),
            F.count_if(F.col("is_positive")).alias("positive_reviews"),
            F.count_if(F.col("is_negative")).alias("negative_reviews"),
            mean("engagement_score").alias("avg_engagement"),
        )
        .orderBy("year", "quarter")
    )


def weekend_review_patterns(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekend against weekday: reviews, mean rating, mean word count, mean votes."""
    return (
        _on_calendar(fact, dim_date, "is_weekend")
        .groupBy("is_weekend")
        .agg(
            F.count("review_id").alias("review_count"),
            mean("stars").alias("avg_rating"),
            mean("review_word_count").alias("avg_word_count"),
            mean("total_votes").alias("avg_votes"),
        )
    )


def monthly_review_trends(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar month: reviews, mean rating and share of rated reviews that are positive."""
    return (
        _on_calendar(fact, dim_date, "year_month")
        .groupBy("year_month")
        .agg(
            F.count("review_id").alias("reviews"),
            mean("stars").alias("avg_rating"),
            share(F.count_if(F.col("is_positive")), F.count("stars")).alias("positive_share"),
        )
        .orderBy("year_month")
    )


def day_of_week_review_patterns(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per day of week (0 Sunday): reviews, mean rating and mean votes."""
    return (
        _on_calendar(fact, dim_date, "day_of_week", "day_name")
        .groupBy("day_of_week", "day_name")
        .agg(
            F.count("review_id").alias("reviews"),
            mean("stars").alias("avg_rating"),
            mean("total_votes").alias("avg_votes"),
        )
    )


def quarterly_review_volume(fact: DataFrame) -> DataFrame:
    """Per review (year, quarter), undated and pre-calendar reviews included."""
    return (
        fact.groupBy("review_year", "review_quarter")
        .agg(F.count(F.lit(1)).alias("total_reviews"), mean("stars").alias("avg_rating"))
        .orderBy(F.col("review_year").asc_nulls_last(), F.col("review_quarter").asc_nulls_last())
    )


def review_length_distribution(fact: DataFrame) -> DataFrame:
    """Reviews cross-counted by length and star category."""
    return fact.groupBy("review_length_category", "star_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean("review_word_count").alias("avg_word_count"),
    )


def engagement_by_star_category(fact: DataFrame) -> DataFrame:
    """Per star category: reviews, engaged reviews, mean engagement and high-engagement count."""
    return fact.groupBy("star_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("has_engagement")).alias("engaged_reviews"),
        mean("engagement_score").alias("avg_engagement_score"),
        F.count_if(F.col("engagement_tier") == "High Engagement").alias("high_engagement"),
    )


def calendar_dropped_reviews(fact: DataFrame, as_of: dt.date | str | None = None,
                             start: dt.date = CALENDAR_START) -> DataFrame:
    """Fact rows the calendar join drops, by reason: no date, before it, after it."""
    end = calendar_end(as_of)
    d = F.col("review_date")
    reason = (
        F.when(d.isNull(), "no_date")
        .when(d < F.lit(start), "before_calendar")
        .when(d > F.lit(end), "after_calendar")
    )
    return (
        fact.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def distinct_reviewers_approx(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per business: exact review rows and a HyperLogLog estimate of distinct reviewers.

    Sketches merge per partition, so a business with a tenth of all reviews
    sends one sketch per partition, not its rows.
    """
    return (
        fact.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.approx_count_distinct("user_id", rsd).alias("approx_reviewers"),
        )
    )


# Reports across feeds ------------------------------------------------------

def category_quarterly_trends(fact: DataFrame, dim_date: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Per (primary category, year, quarter) of the reviewed business: reviews and mean rating.

    Reviews are first summed per (business, quarter), which bounds the rows
    any one business contributes to the join.
    """
    per_business = (
        _on_calendar(fact.where(F.col("business_id").isNotNull()), dim_date, "year", "quarter")
        .groupBy("business_id", "year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("stars").alias("_stars"),
            F.count("stars").alias("_rated"),
        )
    )
    cats = current_dim.where(F.col("primary_category").isNotNull()).select(
        "business_id", "primary_category"
    )
    return (
        per_business.join(cats, "business_id", "inner")
        .groupBy("primary_category", "year", "quarter")
        .agg(
            F.sum("_n").alias("reviews"),
            F.try_divide(F.sum("_stars").cast("double"), F.sum("_rated").cast("double")).alias(
                "avg_rating"
            ),
        )
    )


def business_rating_drift(current: DataFrame, fact: DataFrame) -> DataFrame:
    """Per current business: stored rating against the mean of its loaded reviews."""
    per_business = (
        fact.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.sum("stars").alias("_stars"),
            F.count("stars").alias("_rated"),
        )
    )
    joined = current.select("business_id", F.col("current_stars").alias("stored_stars")).join(
        per_business, "business_id", "left"
    )
    avg = F.try_divide(F.col("_stars").cast("double"), F.col("_rated").cast("double"))
    return joined.select(
        "business_id",
        "stored_stars",
        F.coalesce("review_rows", F.lit(0).cast("bigint")).alias("review_rows"),
        avg.alias("avg_review_stars"),
        (avg - F.col("stored_stars").cast("double")).alias("drift"),
    )


def user_activity_drift(dim_user: DataFrame, fact: DataFrame) -> DataFrame:
    """Per user: claimed review count against reviews loaded and businesses reviewed."""
    claimed = (
        dim_user.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("total_reviews").alias("claimed_reviews"))
    )
    loaded = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("loaded_reviews"),
            F.count_distinct("business_id").alias("distinct_businesses"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return claimed.join(loaded, "user_id", "left").select(
        "user_id",
        "claimed_reviews",
        F.coalesce("loaded_reviews", zero).alias("loaded_reviews"),
        F.coalesce("distinct_businesses", zero).alias("distinct_businesses"),
    )


def elite_reviewer_share(fact: DataFrame, silver_user: DataFrame) -> DataFrame:
    """Per review year: reviews, reviews by elite users and their share."""
    elite = (
        silver_user.where(F.col("is_elite") & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("_elite", F.lit(True))
    )
    per_user = (
        fact.where(F.col("review_year").isNotNull())
        .groupBy("review_year", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_user.join(elite, "user_id", "left")
    return (
        joined.groupBy("review_year")
        .agg(
            F.sum("_n").alias("reviews"),
            F.coalesce(F.sum(F.when(F.col("_elite"), F.col("_n"))), F.lit(0).cast("bigint")).alias(
                "elite_reviews"
            ),
        )
        .withColumn("elite_share", share(F.col("elite_reviews"), F.col("reviews")))
    )


def orphan_review_report(fact: DataFrame, silver_business: DataFrame, silver_user: DataFrame) -> DataFrame:
    """Business and user ids named by reviews that no loaded record carries, with review counts."""
    def missing(kind: str, col: str, known: DataFrame) -> DataFrame:
        named = (
            fact.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("reviews"))
        )
        ids = known.where(F.col(col).isNotNull()).select(F.col(col).alias("missing_id")).distinct()
        return named.join(ids, "missing_id", "left_anti").select(
            F.lit(kind).alias("kind"), "missing_id", "reviews"
        )

    return missing("business", "business_id", silver_business).unionByName(
        missing("user", "user_id", silver_user)
    )


def user_label_changes(silver_user: DataFrame, old_day: dt.date | str, new_day: dt.date | str) -> DataFrame:
    """Users whose tenure or review frequency has another label on ``new_day`` than on ``old_day``.

    Users without a sign-up date have no such labels and never change.
    """
    def labelled(users: DataFrame, day: dt.date | str, name: str) -> DataFrame:
        out = gold.user_review_frequency(gold.user_tenure(users, day))
        return out.withColumnsRenamed({x: f"{name}_{x}" for x in ("tenure_bucket", "review_frequency_category")}).drop(
            "tenure_days", "tenure_years")

    both = labelled(labelled(silver_user.select("user_id", "member_since", "review_count"), old_day, "old"), new_day, "new")
    same = [F.col(f"old_{x}").eqNullSafe(F.col(f"new_{x}")) for x in ("tenure_bucket", "review_frequency_category")]
    return both.where(F.col("member_since").isNotNull() & ~(same[0] & same[1])).select(
        "user_id", "member_since", "old_tenure_bucket", "new_tenure_bucket",
        "old_review_frequency_category", "new_review_frequency_category")
