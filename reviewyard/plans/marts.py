"""Wide and long tables for dashboards: review details, rating trends, text scripts, column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewyard.functions.aggregates import share
from reviewyard.functions.json import with_parsed
from reviewyard.operators import gold, silver
from reviewyard.operators.current_state import latest_versions

BUSINESS_DETAILS = ["business_name", "city", "state", "primary_category", "is_open"]
USER_DETAILS = ["user_name", "tenure_bucket", "user_engagement_tier", "is_elite"]


def review_detail_mart(fact: DataFrame, silver_business: DataFrame, silver_user: DataFrame,
                       dim_date: DataFrame, as_of=None) -> DataFrame:
    """Every review with its day, its business and its author, as of their latest delivery.

    The silver tables carry their source lines. A review without a match keeps its row, with NULLs.
    Only the columns shown are shuffled, never the text; AQE splits the reviews of a hot business or user.
    """
    businesses = latest_versions(gold.business_category_profile(silver_business), "business_id", BUSINESS_DETAILS)
    users = latest_versions(gold.user_influence(gold.user_tenure(silver_user, as_of)), "user_id", USER_DETAILS)
    days = dim_date.select(F.col("date_key").alias("review_date_key"), "year_quarter", "is_weekend")
    reviews = fact.select("review_id", "review_date", "review_date_key", "stars", "total_votes",
                          "engagement_tier", "business_id", "user_id")
    return (
        reviews.join(F.broadcast(days), "review_date_key", "left")
        .join(businesses.select("business_id", *BUSINESS_DETAILS), "business_id", "left")
        .join(users.select("user_id", *USER_DETAILS), "user_id", "left")
        .select("review_id", "review_date", "year_quarter", "is_weekend", "stars", "total_votes",
                "engagement_tier", "business_id", *BUSINESS_DETAILS, "user_id", *USER_DETAILS)
    )


def business_rating_trend(fact: DataFrame) -> DataFrame:
    """Per business and month with reviews: their number, and the mean stars of twelve months and to date.

    Reviews are summed per month first, so a business adds one row a month to the windows.
    """
    months = (
        fact.where("business_id is not null and review_date is not null")
        .groupBy("business_id", F.trunc("review_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("_stars"), F.count("stars").alias("_rated"))
    )
    ordered = Window.partitionBy("business_id").orderBy(F.year("month") * 12 + F.month("month"))

    def mean(window) -> F.Column:
        return share(F.sum("_stars").over(window), F.sum("_rated").over(window))

    return months.select("business_id", "month", "reviews",
                         mean(ordered.rangeBetween(-11, 0)).alias("rating_12_months"),
                         mean(ordered.rangeBetween(Window.unboundedPreceding, 0)).alias("rating_to_date"))


def category_praise_words(fact: DataFrame, silver_business: DataFrame, most: int = 20) -> DataFrame:
    """Per primary category, the words that set positive reviews apart from negative ones, and the reverse.

    A word counts once per review. ``score`` is the difference between its shares in positive and
    negative reviews, in standard errors of that difference. Categories need reviews of both kinds.

    Reviews meet their category before their words are counted. So a task counts the words of
    categories, far fewer than those of single businesses. ``silver_business`` carries its source lines.
    """
    both = [F.count_if("is_positive").alias("positive"), F.count_if("is_negative").alias("negative")]
    sums = [F.sum("positive").alias("positive"), F.sum("negative").alias("negative")]
    categories = latest_versions(gold.business_category_profile(silver_business), "business_id", ["primary_category"]).select(
        "business_id", "primary_category").where("primary_category is not null")
    judged = fact.where("business_id is not null and review_text is not null and (is_positive or is_negative)")
    totals = (judged.groupBy("business_id").agg(*both).join(categories, "business_id").groupBy("primary_category").agg(*sums)
              .where("positive > 0 and negative > 0").toDF("primary_category", "all_positive", "all_negative"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    counts = (judged.select("business_id", "is_positive", "is_negative", "review_text").join(categories, "business_id")
              .select("primary_category", "is_positive", "is_negative", F.explode(words).alias("word"))
              .groupBy("primary_category", "word").agg(*both).join(totals, "primary_category"))
    p, n, all_p, all_n = (F.col(x).cast("double") for x in ("positive", "negative", "all_positive", "all_negative"))
    found = (p + n) / (all_p + all_n)
    score = F.round((p / all_p - n / all_n) / F.sqrt(found * (1 - found) * (1 / all_p + 1 / all_n)), 6)
    scored = (counts.where("positive + negative < all_positive + all_negative").withColumn("score", score).where("score != 0")
              .withColumn("side", F.when(F.col("score") > 0, "praise").otherwise("complaint")))
    order = Window.partitionBy("primary_category", "side").orderBy(F.desc(F.abs("score")), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "primary_category", "side", "rank", "word", "score", F.col("positive").alias("positive_reviews"),
        F.col("negative").alias("negative_reviews"))


def unlanded_reviews(lines: DataFrame) -> DataFrame:
    """Silver reviews of lines (``raw``) that were delivered outside the landing area."""
    parsed = with_parsed(lines.select("raw")).where("is_valid")
    return silver.silver_review(parsed.select(
        "raw_data", F.lit(None).cast("string").alias("_stg_file_name"),
        F.lit(None).cast("timestamp").alias("_copy_data_ts")))


def review_text_language_mix(reviews: DataFrame) -> DataFrame:
    """Per review year, texts by script: 'Latin' if most letters are Latin, else 'other'.

    Texts without letters don't count. Undated reviews form a year of their own (NULL).
    """
    letters = F.regexp_count("review_text", F.lit(r"\p{L}"))
    latin = F.regexp_count("review_text", F.lit(r"[\p{L}&&\p{IsLatin}]"))
    counted = reviews.select(F.year("review_date").alias("review_year"), letters.alias("letters"), latin.alias("latin"))
    per_script = (
        counted.where("letters > 0")
        .groupBy("review_year", F.when(F.col("latin") * 2 > F.col("letters"), "Latin").otherwise("other").alias("script"))
        .agg(F.count(F.lit(1)).alias("texts"))
    )
    year = Window.partitionBy("review_year")
    return per_script.withColumn("share", share(F.col("texts"), F.sum("texts").over(year)))


def column_profile(table: DataFrame, layer: str, name: str) -> DataFrame:
    """One row per column: type, missing values and estimated distinct values, in one pass over the table.

    Distinct values come from a sketch of the values' hashes, with a standard error of 1.6 %.
    Variants have no such number.
    """
    def distinct(field: T.StructField) -> F.Column:
        if isinstance(field.dataType, T.VariantType):
            return F.lit(None).cast("bigint")
        value = F.col(field.name)
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value))))

    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"), distinct(field).alias("approx_distinct"))
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.agg(F.array(*columns).alias("columns")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline("columns"))


def table_profiles(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """The column profiles of several tables, keyed by layer and name."""
    return reduce(DataFrame.unionByName, (column_profile(df, *key) for key, df in tables.items()))
