"""Runnable jobs: each takes a session and the folder holding the landing tables.

The folder holds ``landed_files``, ``business_lines``, ``user_lines``,
``review_lines`` and ``load_history`` as Parquet. Report jobs derive the
layers lazily (one plan each); jobs that must write tables do so under a
fresh folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard.operators import quality
from reviewyard.operators.bronze import RAW_COLUMNS, line_counts
from reviewyard.operators.current_state import (
    BUSINESS_STATE,
    REVIEW_STATE,
    CurrentStateTable,
    latest_versions,
    present,
)
from reviewyard.operators import silver as silver_ops
from reviewyard.operators.friends import friend_influence_rank as rank_friends
from reviewyard.operators.recommendations import recommend_businesses
from reviewyard.operators.user_history import UserHistory
from reviewyard.plans import marts, reports
from reviewyard.plans.build import GOLD_SOURCES, LayerPlans, Warehouse
from reviewyard.plans.build import table_preview as preview
from reviewyard.session import configure_session, work_root
from reviewyard.sources.landing import landing_list as list_landings
from reviewyard.sources.landing import FEEDS, Landing, read_history, read_landing
from reviewyard.sources.chunks import DEFAULT_MAX_RECORDS, write_chunks
from reviewyard.functions.json import minified

AS_OF = dt.date(2024, 12, 31)
RECOMPUTE_AS_OF = dt.date(2025, 6, 30)


def _plans(spark: SparkSession, folder: str) -> LayerPlans:
    return LayerPlans.from_folder(spark, folder, as_of=AS_OF)


def _warehouse(spark: SparkSession) -> Warehouse:
    configure_session(spark)
    return Warehouse(spark, work_root(spark))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_history(spark, folder)


# Reports over the derived layers ------------------------------------------

def quarterly_review_trends(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.quarterly_review_trends(p.fact_review(), p.dim_date())


def weekend_review_patterns(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.weekend_review_patterns(p.fact_review(), p.dim_date())


def monthly_review_trends(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.monthly_review_trends(p.fact_review(), p.dim_date())


def day_of_week_review_patterns(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.day_of_week_review_patterns(p.fact_review(), p.dim_date())


def quarterly_review_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_review_volume(_plans(spark, folder).fact_review())


def review_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_length_distribution(_plans(spark, folder).fact_review())


def engagement_by_star_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.engagement_by_star_category(_plans(spark, folder).fact_review())


def calendar_dropped_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calendar_dropped_reviews(_plans(spark, folder).fact_review(), AS_OF)


def distinct_reviewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_reviewers_approx(_plans(spark, folder).fact_review())


def top_rated_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_rated_businesses(_plans(spark, folder).dim_business())


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance(_plans(spark, folder).dim_business())


def category_performance_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance_approx(_plans(spark, folder).dim_business())


def open_business_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_business_ranking(_plans(spark, folder).dim_business())


def city_business_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_business_summary(_plans(spark, folder).dim_business())


def business_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_type_summary(_plans(spark, folder).dim_business())


def category_top_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_top_businesses(_plans(spark, folder).current_dim_business())


def user_engagement_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_engagement_by_tenure(_plans(spark, folder).dim_user())


def elite_user_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elite_user_comparison(_plans(spark, folder).dim_user())


def engagement_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.engagement_tier_summary(_plans(spark, folder).dim_user())


def user_tenure_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_tenure_cohorts(_plans(spark, folder).dim_user())


def top_influencers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_influencers(_plans(spark, folder).dim_user())


def elite_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elite_year_counts(_plans(spark, folder).silver_user())


def category_quarterly_trends(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.category_quarterly_trends(p.fact_review(), p.dim_date(), p.current_dim_business())


def business_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    current = latest_versions(
        p.silver_business(keep_source=True).withColumnRenamed("stars", "current_stars"),
        "business_id", ["current_stars"],
    )
    return reports.business_rating_drift(current, p.fact_review())


def user_activity_drift(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.user_activity_drift(p.dim_user(), p.fact_review())


def elite_reviewer_share(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.elite_reviewer_share(p.fact_review(), p.silver_user())


def orphan_review_report(spark: SparkSession, folder: str) -> DataFrame:
    p = _plans(spark, folder)
    return reports.orphan_review_report(p.fact_review(), p.silver_business(), p.silver_user())


# Landing and quality checks ------------------------------------------------

def landing_list(spark: SparkSession, folder: str, prefix: str | None = "reviews/") -> DataFrame:
    configure_session(spark)
    return list_landings(read_landing(spark, folder).files, prefix)


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return quality.load_error_report(read_landing(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return quality.pending_files(read_landing(spark, folder).files, _history(spark, folder))


def feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return quality.feed_quality_summary(read_landing(spark, folder))


def rejected_line_kinds(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return quality.rejected_line_kinds(read_landing(spark, folder))


def jsonl_minify(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return quality.jsonl_minify(read_landing(spark, folder))


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_record_report(_plans(spark, folder).raw_by_feed())


def unknown_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_key_report(_plans(spark, folder).raw_by_feed())


def landing_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily arrival counts over every landing (the batch form of the arrival monitor)."""
    configure_session(spark)
    landing = read_landing(spark, folder)
    per_file = line_counts(quality.classified_lines(landing).select("file_id", "is_valid"))
    return quality.landing_daily_arrivals(landing.files, per_file)


def jsonl_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every line, writing valid lines and a quarantine of rejects side by side."""
    configure_session(spark)
    out = f"{work_root(spark)}/validated"
    classified = quality.classified_lines(read_landing(spark, folder))
    classified.select(
        "feed", "line_id", "file_id", "line_no", "is_valid",
        F.when(F.col("is_valid"), F.col("raw_data")).alias("raw_data"),
        F.when(~F.col("is_valid"), F.col("raw")).alias("raw"),
    ).write.partitionBy("is_valid").parquet(out)
    stored = spark.read.schema(
        "feed string, line_id bigint, file_id bigint, line_no int, raw_data variant, raw string, "
        "is_valid boolean"
    ).parquet(out)
    return stored.select("feed", "line_id", "file_id", "line_no", "is_valid")


def feed_prepare_split(spark: SparkSession, folder: str,
                       max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Write each feed's valid records, minified, as gzip chunks; list the chunks.

    Rejected lines are written to a quarantine beside the chunks.
    """
    if max_records <= 0:
        raise ValueError(f"max_records must be positive, got {max_records}")
    configure_session(spark)
    root = work_root(spark)
    classified = quality.classified_lines(read_landing(spark, folder))
    classified.where(~F.col("is_valid")).select("feed", "line_id", "file_id", "line_no", "raw") \
        .write.parquet(f"{root}/rejected")
    manifests = []
    for feed in FEEDS:
        records = classified.where(F.col("is_valid") & (F.col("feed") == feed)).select(
            minified(F.col("raw_data")).alias("json"))
        manifest = write_chunks(spark, records, f"{root}/chunks", feed, max_records)
        manifests.append(manifest.select(F.lit(feed).alias("feed"), "*"))
    out = manifests[0]
    for part in manifests[1:]:
        out = out.unionByName(part)
    return out


# Jobs that write tables ----------------------------------------------------

def _bronze_load(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder), feeds=(feed,))
    return wh.raw[feed].table()


def bronze_load_business(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_load(spark, folder, "business")


def bronze_load_users(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_load(spark, folder, "users")


def bronze_load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_load(spark, folder, "reviews")


def load_uploaded_files(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Load every file under ``root`` into the raw tables and check its MD5 against a ``listing``.

    ``listing`` has ``path`` (from ``root``) and ``content_key``. Returns all loaded rows with their
    feed and whether the file's MD5 is the listed one. The warehouse's table ``bronze.changed_files``
    reports the files for which it isn't.
    """
    wh = _warehouse(spark)
    wh.load_files(root)
    wh.write_table("bronze", "changed_files", quality.changed_files(wh.ledger(), listing))
    rows = reduce(DataFrame.unionByName, [
        wh.raw[feed].table().select(F.lit(feed).alias("feed"), "raw_data", "_stg_file_name", "_stg_file_md5") for feed in FEEDS])
    listed = listing.select(F.col("path").alias("_stg_file_name"), F.col("content_key").alias("listed_key"))
    return rows.join(listed, "_stg_file_name", "left").select(
        "feed", "raw_data", "_stg_file_name", "_stg_file_md5",
        F.col("_stg_file_md5").eqNullSafe(F.col("listed_key")).alias("content_key_matches"))


def bronze_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a stopped load: load what ``load_history`` does not record as loaded."""
    wh = _warehouse(spark)
    entries = wh.load_raw(read_landing(spark, folder), history=_history(spark, folder))
    return entries.select("file_id", "feed", "path", "content_key", "lines_loaded", "lines_rejected")


def bronze_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw reviews table, reset what was built from it, and reload it."""
    wh = _warehouse(spark)
    landing = read_landing(spark, folder)
    wh.load_raw(landing, feeds=("reviews",))
    wh.build_silver(feeds=("reviews",))
    wh.build_gold(names=("fact_review",))
    wh.replace_raw("reviews")
    wh.load_raw(landing, feeds=("reviews",))
    return wh.raw["reviews"].table().select(*RAW_COLUMNS)


def _silver(spark: SparkSession, folder: str, feed: str, name: str) -> DataFrame:
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder), feeds=(feed,))
    wh.build_silver(feeds=(feed,))
    return wh.table("silver", name)


def silver_business(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "business", "business")


def silver_user(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "users", "user")


def silver_review(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "reviews", "review")


def silver_build_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Build all silver tables, setting aside what cannot be typed; list those records."""
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder))
    wh.build_silver(set_misfits_aside=True)
    return wh.misfits().select("feed", "file_id", "line_no", "bad_keys")


def table_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of the freshly built silver review table."""
    return preview(silver_review(spark, folder), n)


def _gold(spark: SparkSession, folder: str, feed: str, name: str) -> DataFrame:
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder), feeds=(feed,))
    wh.build_silver(feeds=(feed,))
    wh.build_gold(AS_OF, names=(name,))
    return wh.table("gold", name)


def dim_business(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "business", "dim_business")


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "users", "dim_user")


def fact_review(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "reviews", "fact_review")


def dim_user_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension as of the default date, then replace it as of a later one."""
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder), feeds=("users",))
    wh.build_silver(feeds=("users",))
    wh.build_gold(AS_OF, names=("dim_user",))
    return wh.build_dim_user(RECOMPUTE_AS_OF)


def gold_full_build(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark)
    return wh.full_build(read_landing(spark, folder), AS_OF)


def _current_state(spark: SparkSession, folder: str, feed: str, id_col: str,
                   payload: list[str], rename: dict[str, str]) -> DataFrame:
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder), feeds=(feed,))
    rows = silver_ops.SILVER_BY_FEED[feed](wh.raw[feed].rows(), keep_source=True)
    for old, new in rename.items():
        rows = rows.withColumnRenamed(old, new)
    state = CurrentStateTable(spark, wh.state_path(f"{id_col}_current", feed), id_col, payload)
    merged = state.merge(rows)
    return present(merged, id_col, payload)


def business_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return _current_state(spark, folder, "business", "business_id", BUSINESS_STATE,
                          {"stars": "current_stars", "review_count": "current_review_count"})


def review_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return _current_state(spark, folder, "reviews", "review_id", REVIEW_STATE, {})


def file_lineage_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder))
    wh.build_silver()
    raw = {feed: wh.raw[feed].rows() for feed in wh.raw}
    silver_tables = {"business": wh.table("silver", "business"),
                     "users": wh.table("silver", "user"),
                     "reviews": wh.table("silver", "review")}
    return quality.file_lineage_counts(wh.ledger(), raw, silver_tables)


def review_detail_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide review table and return it."""
    p, wh = _plans(spark, folder), _warehouse(spark)
    wh.write_table("gold", "review_detail", marts.review_detail_mart(
        p.fact_review(), p.silver_business(keep_source=True), p.silver_user(keep_source=True), p.dim_date(), AS_OF))
    return wh.table("gold", "review_detail")


def business_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return marts.business_rating_trend(_plans(spark, folder).fact_review())


def category_praise_words(spark: SparkSession, folder: str) -> DataFrame:
    """What reviewers praise and complain about in each category."""
    p = _plans(spark, folder)
    return marts.category_praise_words(p.fact_review(), p.silver_business(keep_source=True))


def review_text_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Scripts of all review texts, those of new markets included."""
    columns = ["review_date", "review_text"]
    landed = _plans(spark, folder).silver_review().select(columns)
    lines = spark.read.schema("line_id bigint, raw string").parquet(f"{folder}/market_review_lines.parquet")
    return marts.review_text_language_mix(landed.unionByName(marts.unlanded_reviews(lines).select(columns)))


def friend_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    return rank_friends(_plans(spark, folder).raw("users"), work_root(spark))


def business_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten open businesses for every reviewer; ``gold.recommendation_error`` says how well ratings are predicted."""
    p, wh = _plans(spark, folder), _warehouse(spark)
    current = latest_versions(p.silver_business(keep_source=True), "business_id", ["is_open"])
    best, error = recommend_businesses(p.fact_review(), current.where("is_open"), f"{wh.root}/recommending")
    wh.write_table("gold", "recommendation_error", error)
    wh.write_table("gold", "business_recommendations", best)
    return wh.table("gold", "business_recommendations")


def warehouse_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then profile every column of its silver and gold tables."""
    wh = _warehouse(spark)
    wh.load_raw(read_landing(spark, folder))
    wh.build_silver()
    wh.build_gold(AS_OF)
    return marts.table_profiles({(layer, name): wh.table(layer, name) for layer, name in wh.all_tables()
                                 if layer != "bronze" and name != "dim_date"})


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the users an earlier run had loaded, then the other landings, updating the history after each."""
    wh = _warehouse(spark)
    landing = read_landing(spark, folder)
    history = UserHistory(spark, wh.state_path("user_history", "users"))
    files = landing.feed_files("users")
    loaded = _history(spark, folder).where("status = 'LOADED'").select("path", "content_key").distinct()
    known: list[str] = []
    for arrived in (files.join(loaded, ["path", "content_key"], "left_semi"), files):
        wh.raw["users"].load(arrived, landing.feed_lines("users"))
        loads = wh.raw["users"].loads()
        history.update(silver_ops.silver_user(wh.raw["users"].rows_of([x for x in loads if x not in known]), keep_source=True))
        known = loads
    return history.table()


def warehouse_refresh_in_place(spark: SparkSession, folder: str, split: str = "2024-10-01") -> DataFrame:
    """Build the warehouse from the landings before ``split``, refresh it with the others, and trace every record.

    Each run opens the warehouse anew and finds its tables by layer and name.
    """
    root = work_root(spark)
    landing = read_landing(spark, folder)
    first = Landing(landing.files.where(F.col("last_modified") < F.lit(split).cast("timestamp")), landing.lines)
    wh = Warehouse(spark, root)
    wh.full_build(first, AS_OF)
    before = {name: wh.stored("gold", name).version for name in GOLD_SOURCES}
    later = Warehouse(spark, root)
    later.load_raw(landing)
    later.refresh(AS_OF)
    return quality.traced_records({name: later.stored("gold", name).versions(before[name]) for name in GOLD_SOURCES})
