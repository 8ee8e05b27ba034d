"""The landing area: a listing of landed files and the lines they hold.

A landing is one arrival of a file: ``file_id``, ``path``, ``feed``,
``size_bytes``, ``last_modified`` and ``content_key`` (equal keys mean equal
bytes). A path can land again, with the same or new content. Lines carry
``file_id``, ``line_no`` and the ``raw`` text. The same shapes come from
real files through :mod:`reviewyard.sources.files`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Feed name -> (lines table, raw table, id key, silver table).
FEEDS = {
    "business": ("business_lines", "business_raw", "business_id", "business"),
    "users": ("user_lines", "users_raw", "user_id", "user"),
    "reviews": ("review_lines", "reviews_raw", "review_id", "review"),
}

LANDING_COLUMNS = ["file_id", "path", "feed", "size_bytes", "last_modified", "content_key"]
LINE_COLUMNS = ["line_id", "file_id", "line_no", "raw"]

# Declared schemas: reading with them skips Parquet schema inference.
LANDING_SCHEMA = ("file_id bigint, path string, feed string, size_bytes bigint, "
                  "last_modified timestamp, content_key string")
LINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, raw string"
HISTORY_SCHEMA = ("entry_id bigint, path string, content_key string, loaded_at timestamp, "
                  "status string")


@dataclass(frozen=True)
class Landing:
    """Landed files and their lines, one lines DataFrame per feed."""

    files: DataFrame
    lines: dict[str, DataFrame]

    def feed_files(self, feed: str) -> DataFrame:
        return self.files.where(F.col("feed") == feed)

    def feed_lines(self, feed: str) -> DataFrame:
        return self.lines[feed]

    def all_lines(self) -> DataFrame:
        """Lines of every feed with a ``feed`` column."""
        parts = [
            self.lines[feed].select(F.lit(feed).alias("feed"), *LINE_COLUMNS)
            for feed in FEEDS
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read the landing listing and line tables stored as Parquet in ``folder``."""
    files = spark.read.schema(LANDING_SCHEMA).parquet(f"{folder}/landed_files.parquet")
    lines = {
        feed: spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/{table}.parquet")
        for feed, (table, _, _, _) in FEEDS.items()
    }
    return Landing(files, lines)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of an earlier load run (``load_history``)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/load_history.parquet")


def arrival_order() -> list:
    return [F.col("last_modified").asc(), F.col("file_id").asc()]


def first_landings(files: DataFrame) -> DataFrame:
    """Landings not preceded, by last_modified then file_id, by one with the same path and content.

    An identical re-upload is dropped; a changed re-upload stays.
    """
    first = Window.partitionBy("path", "content_key").orderBy(*arrival_order())
    return (
        files.withColumn("_arrival", F.row_number().over(first))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def with_repeat_flag(files: DataFrame) -> DataFrame:
    """Add ``is_repeat``: true for an identical re-upload of an earlier landing."""
    first = Window.partitionBy("path", "content_key").orderBy(*arrival_order())
    return files.withColumn("is_repeat", F.row_number().over(first) > 1)


def landing_list(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """Landings whose path starts with ``prefix`` (case-sensitive, untrimmed); all without one."""
    out = files if prefix is None else files.where(F.col("path").startswith(F.lit(prefix)))
    return out.select("file_id", "path", "size_bytes", "content_key", "last_modified")
