"""Gold star schema: business and user dimensions, the calendar and the review fact.

All derivations are row-wise projections (no shuffle), so they run the same
on batch and streaming DataFrames. Scores use exact decimals: with floats,
a score of exactly 100 can come out as 99.999... and change tier.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard.functions import labels as L
from reviewyard.functions.labels import ladder

CALENDAR_START = dt.date(2004, 1, 1)


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


def as_of_day(as_of: dt.date | str | None) -> dt.date:
    """The given day, or today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def _contains_any(haystack: Column, words: list[str]) -> Column:
    tests = [haystack.contains(F.lit(word)) for word in words]
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out


def business_category_profile(df: DataFrame, categories: str = "categories") -> DataFrame:
    """Add primary_category (first token or NULL), all_categories and category_count (0 for NULL)."""
    cats = F.col(categories)
    return df.withColumns({
        "primary_category": F.get(cats, 0),
        "all_categories": cats,
        "category_count": F.coalesce(F.array_size(cats), F.lit(0)).cast("int"),
    })


def business_type_flags(df: DataFrame, keywords: dict[str, list[str]] | None = None,
                        categories: str = "categories") -> DataFrame:
    """Add one flag per type: any keyword as a case-insensitive substring of the categories.

    Flags are not exclusive; a NULL category list gives NULL, an empty one false.
    """
    cats = F.col(categories)
    joined = F.lower(F.array_join(cats, " || "))
    flags = {
        name: F.when(cats.isNull(), F.lit(None).cast("boolean")).otherwise(_contains_any(joined, words))
        for name, words in (keywords or L.BUSINESS_TYPE_KEYWORDS).items()
    }
    return df.withColumns(flags)


def business_tiers(df: DataFrame, stars: str = "stars", reviews: str = "review_count",
                   rating_bands=L.STAR_RATING_BANDS, volume_tiers=L.REVIEW_VOLUME_TIERS) -> DataFrame:
    """Add star_rating_category and review_volume_tier."""
    s = F.col(stars)
    rating = F.when(s.isNull(), L.NO_RATING).otherwise(ladder(s, rating_bands, L.STAR_RATING_LOWEST))
    return df.withColumns({
        "star_rating_category": rating,
        "review_volume_tier": ladder(F.col(reviews), volume_tiers, L.REVIEW_VOLUME_LOWEST),
    })


def dim_business(silver: DataFrame, keywords: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per silver business row: categories profile, type flags, tiers, presence flags."""
    kinds = list((keywords or L.BUSINESS_TYPE_KEYWORDS))
    shaped = business_tiers(business_type_flags(business_category_profile(silver), keywords))
    return shaped.select(
        "business_id", "business_name", "address", "city", "state", "postal_code",
        "latitude", "longitude", "primary_category", "all_categories", "category_count",
        *kinds,
        F.col("stars").alias("current_stars"),
        "star_rating_category",
        F.col("review_count").alias("current_review_count"),
        "review_volume_tier",
        "is_open",
        F.col("attributes").isNotNull().alias("has_attributes"),
        F.col("hours").isNotNull().alias("has_hours"),
    )


def influence_score(fans: Column, compliments: Column, reviews: Column, friends: Column) -> Column:
    """0.4 fans + 0.3 compliments + 0.2 reviews + 0.1 friends, exact, unrounded."""
    def d(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    return (
        _dec("0.4") * d(fans)
        + _dec("0.3") * d(compliments)
        + _dec("0.2") * d(reviews)
        + _dec("0.1") * d(friends)
    )


def user_tenure(df: DataFrame, as_of: dt.date | str | None = None,
                since: str = "member_since", buckets=L.TENURE_BUCKETS) -> DataFrame:
    """Add tenure_days, tenure_years (difference of calendar years) and tenure_bucket."""
    day = F.lit(as_of_day(as_of))
    years = (F.year(day) - F.year(F.col(since))).cast("int")
    return df.withColumns({
        "tenure_days": F.datediff(day, F.col(since)).cast("int"),
        "tenure_years": years,
    }).withColumn("tenure_bucket", ladder(F.col("tenure_years"), buckets, L.TENURE_LOWEST))


def user_influence(df: DataFrame, tiers=L.INFLUENCE_TIERS) -> DataFrame:
    """Add user_influence_score (exact, 2 places) and user_engagement_tier (on the unrounded score)."""
    score = influence_score(F.col("fans"), F.col("total_compliments"), F.col("review_count"),
                            F.col("friend_count"))
    staged = df.withColumn("_score", score)
    return staged.withColumns({
        "user_influence_score": F.round(F.col("_score"), 2).cast("decimal(26,2)"),
        "user_engagement_tier": ladder(F.col("_score"), tiers, L.INFLUENCE_LOWEST),
    }).drop("_score")


def user_review_frequency(df: DataFrame, bands=L.REVIEW_FREQUENCY) -> DataFrame:
    """Add review_frequency_category from reviews per year of tenure (needs ``tenure_years``)."""
    years = F.col("tenure_years")
    per_year = F.try_divide(F.col("review_count").cast("double"), years.cast("double"))
    frequency = F.when(years == 0, L.REVIEW_FREQUENCY_NEW).otherwise(
        ladder(per_year, bands, L.REVIEW_FREQUENCY_LOWEST))
    return df.withColumn("review_frequency_category", frequency)


def dim_user(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per silver user row: tenure, influence, review frequency and totals as of ``as_of``."""
    shaped = user_review_frequency(user_influence(user_tenure(silver, as_of)))
    return shaped.select(
        "user_id", "user_name", "member_since", "tenure_days", "tenure_years", "tenure_bucket",
        F.col("review_count").alias("total_reviews"),
        F.col("average_stars").alias("average_stars_given"),
        "friend_count",
        F.col("fans").alias("fan_count"),
        "is_elite",
        F.coalesce(F.array_size("elite_years"), F.lit(0)).cast("int").alias("elite_year_count"),
        F.col("total_compliments").alias("total_compliments_received"),
        "useful_votes_sent", "funny_votes_sent", "cool_votes_sent",
        (F.col("useful_votes_sent") + F.col("funny_votes_sent") + F.col("cool_votes_sent")).alias(
            "total_votes_sent"),
        "user_influence_score", "user_engagement_tier", "review_frequency_category",
    )


def calendar_end(as_of: dt.date | str | None = None) -> dt.date:
    """Last calendar day: a year after ``as_of``."""
    day = as_of_day(as_of)
    try:
        return day.replace(year=day.year + 1)
    except ValueError:
        return day.replace(year=day.year + 1, day=28)


def dim_date(
    spark: SparkSession,
    as_of: dt.date | str | None = None,
    start: dt.date = CALENDAR_START,
) -> DataFrame:
    """One row per day from ``start`` to a year after ``as_of``.

    Sunday is day 0 and the weekend is days 0 and 6; weeks are ISO weeks.
    It grows by 366 rows a year at most, so it is always safe to broadcast.
    """
    end = calendar_end(as_of)
    days = (end - start).days + 1
    d = F.col("date_value")
    dow = (F.dayofweek(d) - 1).cast("int")
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_value"))
    return base.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias(
            "year_quarter"
        ),
        F.dayofyear(d).alias("day_of_year"),
    )


def engagement_score(useful: Column, funny: Column, cool: Column) -> Column:
    """useful + 0.5 funny + 0.5 cool, exact, unrounded."""
    def d(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    return d(useful) + _dec("0.5") * d(funny) + _dec("0.5") * d(cool)


def review_date_parts(df: DataFrame, date: str = "review_date") -> DataFrame:
    """Add review_date_key (yyyyMMdd as an integer), year, quarter, month and 'yyyy-MM'."""
    d = F.col(date)
    return df.withColumns({
        "review_date_key": F.date_format(d, "yyyyMMdd").cast("int"),
        "review_year": F.year(d),
        "review_quarter": F.quarter(d),
        "review_month": F.month(d),
        "review_year_month": F.date_format(d, "yyyy-MM"),
    })


def review_sentiment(df: DataFrame, stars: str = "stars") -> DataFrame:
    """Add star_category (by equality) and the positive, negative and neutral flags."""
    s = F.col(stars)
    label = None
    for value, text in L.STAR_CATEGORIES:
        label = F.when(s == F.lit(value), text) if label is None else label.when(s == F.lit(value), text)
    return df.withColumns({
        "star_category": label.otherwise(L.NO_RATING),
        "is_positive": s >= 4,
        "is_negative": s <= 2,
        "is_neutral": s == 3,
    })


def review_length_bucket(df: DataFrame, words: str = "review_word_count",
                         buckets=L.LENGTH_BUCKETS) -> DataFrame:
    """Add review_length_category by word count."""
    return df.withColumn("review_length_category", ladder(F.col(words), buckets, L.LENGTH_LOWEST))


def review_engagement(df: DataFrame, tiers=L.ENGAGEMENT_TIERS) -> DataFrame:
    """Add engagement_score (exact, 2 places) and engagement_tier; the lowest band is > 0."""
    staged = df.withColumn(
        "_score", engagement_score(F.col("useful_votes"), F.col("funny_votes"), F.col("cool_votes")))
    score = F.col("_score")
    tier = None
    for threshold, text in tiers:
        tier = F.when(score >= threshold, text) if tier is None else tier.when(score >= threshold, text)
    tier = tier.when(score > 0, L.ENGAGEMENT_LOW).otherwise(L.ENGAGEMENT_NONE)
    return staged.withColumns({
        "engagement_score": F.round(score, 2).cast("decimal(26,2)"),
        "engagement_tier": tier,
    }).drop("_score")


def fact_review(silver: DataFrame) -> DataFrame:
    """One row per silver review row: date parts, sentiment, length bucket, engagement.

    No dimension is looked up, so ids unknown to the other feeds stay.
    """
    shaped = review_engagement(review_length_bucket(review_sentiment(review_date_parts(silver))))
    return shaped.select(
        "review_id", "user_id", "business_id", "review_date_key", "review_date", "review_year",
        "review_quarter", "review_month", "review_year_month", "stars", "star_category",
        "is_positive", "is_negative", "is_neutral", "review_text", "review_text_length",
        "review_word_count", "review_length_category", "useful_votes", "funny_votes",
        "cool_votes", "total_votes", "has_engagement", "engagement_score", "engagement_tier",
    )
