"""Checks over the landing area and the loaded layers.

Each check is a grouped count; per-record work stays in the map stage and
the shuffles carry one row per group and partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.functions.json import minified, with_parsed
from reviewyard.functions.variant import has_key, is_object, vsub
from reviewyard.operators.bronze import line_counts, load_status
from reviewyard.sources.landing import FEEDS, Landing, first_landings, with_repeat_flag


def classified_lines(landing: Landing) -> DataFrame:
    """Every line of every feed with ``is_valid`` and its parsed value."""
    return with_parsed(landing.all_lines())


def jsonl_validate(landing: Landing) -> DataFrame:
    """One row per line: feed, line_id, file_id, line_no and whether it is one JSON value."""
    return classified_lines(landing).select("feed", "line_id", "file_id", "line_no", "is_valid")


def jsonl_minify(landing: Landing) -> DataFrame:
    """One row per valid line: its value re-serialised as compact JSON."""
    return (
        classified_lines(landing)
        .where(F.col("is_valid"))
        .select("feed", "line_id", minified(F.col("raw_data")).alias("json"))
    )


def load_error_report(landing: Landing) -> DataFrame:
    """Per landing: lines parsed, loaded and rejected, and the load status.

    An identical re-upload is ``SKIPPED`` but still reports its counts.
    """
    counts = line_counts(classified_lines(landing).select("file_id", "is_valid"))
    zero = F.lit(0).cast("bigint")
    files = with_repeat_flag(landing.files)
    out = files.join(counts, "file_id", "left").select(
        "file_id",
        "feed",
        "path",
        F.coalesce("lines_parsed", zero).alias("lines_parsed"),
        F.coalesce("lines_loaded", zero).alias("lines_loaded"),
        F.coalesce("lines_rejected", zero).alias("lines_rejected"),
        "is_repeat",
    )
    status = F.when(F.col("is_repeat"), "SKIPPED").otherwise(
        load_status(F.col("lines_loaded"), F.col("lines_rejected"))
    )
    return out.withColumn("status", status).drop("is_repeat")


def rejected_line_kinds(landing: Landing) -> DataFrame:
    """Per feed, rejected lines of first landings by kind, with the files they occur in.

    Kinds: ``blank`` (empty or white space only); ``trailing_text`` (a JSON
    value followed by more text, a second value included); ``malformed``
    (no complete JSON value: truncated or not JSON at all).
    """
    loaded = first_landings(landing.files).select("file_id")
    rejected = classified_lines(landing).join(loaded, "file_id").where(~F.col("is_valid"))
    raw = F.col("raw")
    kind = (
        F.when(F.trim(raw, F.lit(" \t\r\n")) == "", "blank")
        .when(F.try_parse_json(raw).isNotNull(), "trailing_text")
        .otherwise("malformed")
    )
    return rejected.groupBy("feed", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_id").alias("files"),
    )


def pending_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Landings a resumed load still has to load, with the reason: failed, changed or new."""
    hist = history.select("path", "content_key", "status")
    same = hist.groupBy("path", "content_key").agg(
        F.count_if(F.col("status") == "LOADED").alias("_loaded"),
        F.count(F.lit(1)).alias("_entries"),
    )
    by_path = hist.groupBy("path").agg(F.count(F.lit(1)).alias("_path_entries"))
    todo = (
        first_landings(files)
        .join(same, ["path", "content_key"], "left")
        .where(F.coalesce(F.col("_loaded"), F.lit(0)) == 0)
        .join(by_path, "path", "left")
    )
    reason = (
        F.when(F.col("_entries") > 0, "failed")
        .when(F.col("_path_entries") > 0, "changed")
        .otherwise("new")
    )
    return todo.select("file_id", "feed", "path", reason.alias("reason"))


def feed_quality_summary(landing: Landing) -> DataFrame:
    """Per feed, over lines of first landings: lines, rejects, non-objects, missing and null ids."""
    loaded = first_landings(landing.files).select("file_id")
    parts = []
    for feed, (_, _, id_key, _) in FEEDS.items():
        lines = with_parsed(landing.feed_lines(feed).join(loaded, "file_id"))
        v = F.col("raw_data")
        obj = is_object(v)
        keyed = has_key(v, id_key)
        parts.append(
            lines.agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(~F.col("is_valid")).alias("rejected_lines"),
                F.count_if(F.col("is_valid") & ~obj).alias("non_object_values"),
                F.count_if(obj & ~keyed).alias("missing_id"),
                F.count_if(obj & keyed & F.is_variant_null(vsub(v, id_key))).alias("null_id"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn(
        "silver_rows",
        F.col("lines") - F.col("rejected_lines") - F.col("non_object_values") - F.col("missing_id"),
    )


def _number_by_value(number: F.Column) -> F.Column:
    """Significant digits and a power of ten: ``1500``, ``1.50e3`` and ``1500.0`` all give ``15e2``."""
    fraction = F.regexp_extract(number, r"\.(\d+)", 1)
    power = F.coalesce(F.regexp_extract(number, r"[eE]\+?(-?\d+)", 1).try_cast("int"), F.lit(0))
    digits = F.ltrim(F.concat(F.regexp_extract(number, r"^-?(\d+)", 1), fraction), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    power = power - F.length(fraction) + F.length(digits) - F.length(kept)
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return F.when(kept == "", "0").otherwise(F.concat(sign, kept, F.lit("e"), power.cast("string")))


def canonical_json(value: F.Column) -> F.Column:
    """JSON text equal for equal values: sorted keys, no spacing, numbers by value however they are spelled."""
    token = r'("(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*|[^"\d-]+)'
    parts = F.transform(F.regexp_extract_all(minified(value), F.lit(token), 1),
                        lambda x: F.when(x.rlike(r"^-?\d"), _number_by_value(x)).otherwise(x))
    return F.array_join(parts, "")


def duplicate_record_report(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Ids occurring in two or more silver rows of a feed, with copies and distinct versions.

    ``raw_by_feed`` maps each feed to its raw rows; silver keeps exactly the
    rows with the id key, so the count runs on the raw values directly.
    Versions are told apart by the md5 of their canonical JSON, so the
    shuffle carries a 32-character hash per record, not the record.
    """
    parts = []
    for feed, raw in raw_by_feed.items():
        id_key = FEEDS[feed][2]
        v = F.col("raw_data")
        rows = raw.where(has_key(v, id_key)).select(
            F.variant_get(v, f"$.{id_key}", "string").alias("record_id"),
            F.md5(canonical_json(v)).alias("_json"),
        ).where(F.col("record_id").isNotNull())
        parts.append(
            rows.groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_json").alias("versions"))
            .where(F.col("copies") >= 2)
            .select(F.lit(feed).alias("feed"), "record_id", "copies", "versions")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Keys each feed's silver table reads.
KNOWN_KEYS = {
    "business": ["business_id", "name", "address", "city", "state", "postal_code", "latitude",
                 "longitude", "stars", "review_count", "is_open", "attributes", "categories",
                 "hours"],
    "users": ["user_id", "name", "review_count", "member_since", "useful", "funny", "cool",
              "fans", "average_stars", "friends", "elite", "compliment_hot", "compliment_more",
              "compliment_profile", "compliment_cute", "compliment_list", "compliment_note",
              "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
              "compliment_photos"],
    "reviews": ["review_id", "user_id", "business_id", "stars", "date", "text", "useful",
                "funny", "cool"],
}


def unknown_key_report(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and top-level key the silver schema does not read: raw records having it."""
    parts = []
    for feed, raw in raw_by_feed.items():
        keys = F.map_keys(F.try_variant_get(F.col("raw_data"), "$", "map<string,variant>"))
        parts.append(
            raw.select(F.explode(keys).alias("key"))
            .where(~F.col("key").isin(KNOWN_KEYS[feed]))
            .groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(feed).alias("feed"), "key", "records")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def file_lineage_counts(ledger: DataFrame, raw_by_feed: dict[str, DataFrame],
                        silver_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per loaded (feed, path): loads, raw rows and silver rows it contributed."""
    loads = ledger.groupBy("feed", "path").agg(F.count(F.lit(1)).alias("loads"))
    raw_parts, silver_parts = [], []
    for feed in FEEDS:
        raw_parts.append(
            raw_by_feed[feed].groupBy(F.col("_stg_file_name").alias("path"))
            .agg(F.count(F.lit(1)).alias("raw_rows"))
            .withColumn("feed", F.lit(feed))
        )
        silver_parts.append(
            silver_by_feed[feed].groupBy(F.col("_source_file").alias("path"))
            .agg(F.count(F.lit(1)).alias("silver_rows"))
            .withColumn("feed", F.lit(feed))
        )
    raw_counts = raw_parts[0].unionByName(raw_parts[1]).unionByName(raw_parts[2])
    silver_counts = silver_parts[0].unionByName(silver_parts[1]).unionByName(silver_parts[2])
    zero = F.lit(0).cast("bigint")
    return (
        loads.join(raw_counts, ["feed", "path"], "left")
        .join(silver_counts, ["feed", "path"], "left")
        .select(
            "feed", "path", "loads",
            F.coalesce("raw_rows", zero).alias("raw_rows"),
            F.coalesce("silver_rows", zero).alias("silver_rows"),
        )
    )


def landing_daily_arrivals(files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Per feed and UTC day of modification: landings, lines, valid and rejected lines.

    ``per_file`` holds ``file_id``, ``lines_parsed`` and ``lines_loaded``.
    """
    zero = F.lit(0).cast("bigint")
    joined = files.join(per_file, "file_id", "left")
    return (
        joined.groupBy("feed", F.to_date("last_modified").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.coalesce(F.sum("lines_parsed"), zero).alias("lines"),
            F.coalesce(F.sum("lines_loaded"), zero).alias("valid_lines"),
        )
        .withColumn("rejected_lines", F.col("lines") - F.col("valid_lines"))
    )


def traced_records(versions: dict[str, list[tuple[DataFrame, bool, bool]]]) -> DataFrame:
    """Per table and record id, the rows in an earlier and in a later version of the table.

    The id is each table's first column; all rows without one are counted together. ``versions``
    maps table names to their rows, each with whether the earlier and the later version hold them.
    """
    parts = [
        rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("record_id"),
                    F.lit(int(early)).alias("early"), F.lit(int(late)).alias("late"))
        for name, found in versions.items() for rows, early, late in found
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "record_id")
            .agg(F.sum("early").alias("rows_before"), F.sum("late").alias("rows_after")))


def changed_files(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Loaded files whose bytes have another MD5 than the ``listing`` says, also those without a valid line."""
    listed = listing.select("path", F.col("content_key").alias("listed_key"))
    return ledger.join(listed, "path").where(~F.col("content_key").eqNullSafe(F.col("listed_key"))).select(
        "feed", "path", "listed_key", F.col("content_key").alias("stored_key"), "lines_loaded", "lines_rejected")
