"""The warehouse layers derived lazily from the landing area.

:class:`LayerPlans` wires sources -> raw -> silver -> gold as one Catalyst
plan per report, so a report reads only the feed and columns it needs and
nothing is materialised in between. :class:`Warehouse` stores the same
layers as tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard.functions.json import with_parsed
from reviewyard.operators import gold, silver
from reviewyard.operators.bronze import RawTable, bronze_rows, load_time, raw_rows
from reviewyard.operators.current_state import current_silver_rows
from reviewyard.operators.misfits import fitting, set_aside
from reviewyard.session import configure_session
from reviewyard.sources.files import inspect_files, list_files, read_lines
from reviewyard.sources.landing import FEEDS, Landing, first_landings, read_landing
from reviewyard.tables import StoredTable


class LayerPlans:
    """Raw, silver and gold DataFrames of one landing area, computed on demand."""

    def __init__(self, spark: SparkSession, landing: Landing,
                 loaded_at: dt.datetime | None = None, as_of: dt.date | str | None = None):
        self.spark = spark
        self.landing = landing
        self.loaded_at = load_time(loaded_at)
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "LayerPlans":
        configure_session(spark)
        return cls(spark, read_landing(spark, folder), **kwargs)

    def raw(self, feed: str) -> DataFrame:
        return bronze_rows(self.landing.feed_files(feed), self.landing.feed_lines(feed),
                           self.loaded_at)

    def raw_by_feed(self) -> dict[str, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def silver(self, feed: str, keep_source: bool = False) -> DataFrame:
        """Silver rows of all first landings.

        Lines are parsed and typed before they meet the listing. So if the listing is too large to
        broadcast, the join moves only the columns that a report reads, not the raw text.
        """
        unplaced = {name: F.lit(None).cast(kind) for name, kind in
                    (("path", "string"), ("content_key", "string"), ("last_modified", "timestamp"))}
        rows = raw_rows(with_parsed(self.landing.feed_lines(feed).withColumns(unplaced)), self.loaded_at)
        typed = silver.SILVER_BY_FEED[feed](rows, keep_source=True)
        landings = first_landings(self.landing.feed_files(feed)).select(
            F.col("file_id").alias("_stg_file_id"), F.col("path").alias("_source_file"),
            F.col("last_modified").alias("_stg_file_load_ts"))
        placed = typed.drop("_source_file", "_stg_file_load_ts").join(landings, "_stg_file_id")
        return placed.select([c for c in typed.columns if keep_source or c not in silver.SOURCE_COLUMNS])

    def silver_business(self, keep_source: bool = False) -> DataFrame:
        return self.silver("business", keep_source)

    def silver_user(self, keep_source: bool = False) -> DataFrame:
        return self.silver("users", keep_source)

    def silver_review(self, keep_source: bool = False) -> DataFrame:
        return self.silver("reviews", keep_source)

    def dim_business(self) -> DataFrame:
        return gold.dim_business(self.silver_business())

    def dim_user(self, as_of: dt.date | str | None = None) -> DataFrame:
        return gold.dim_user(self.silver_user(), as_of or self.as_of)

    def fact_review(self) -> DataFrame:
        return gold.fact_review(self.silver_review())

    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.as_of)

    def current_dim_business(self) -> DataFrame:
        """The business dimension of each business's latest delivery, one row per id."""
        winners = current_silver_rows(self.silver_business(keep_source=True), "business_id")
        return gold.dim_business(winners)


def table_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table, any ones, as a check after loading."""
    return df.limit(n)


SILVER_NAMES = {feed: FEEDS[feed][3] for feed in FEEDS}
RAW_NAMES = {feed: FEEDS[feed][1] for feed in FEEDS}


GOLD_SOURCES = {"dim_business": "business", "dim_user": "users", "fact_review": "reviews"}
# Gold tables whose rows depend on their silver row only, so new rows can be appended.
GOLD_BY_ROW = {"dim_business": gold.dim_business, "fact_review": gold.fact_review}


class Warehouse:
    """Raw, silver and gold tables stored under one root folder, found by layer and name.

    Builds and refreshes write the same tables. Each silver and gold table knows the loads it was
    made from, so only new loads are processed, and replacing a raw table resets all that follows it.
    """

    GOLD = ["dim_business", "dim_user", "dim_date", "fact_review"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.raw = {feed: RawTable(spark, f"{self.root}/bronze", RAW_NAMES[feed]) for feed in FEEDS}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def state_path(self, name: str, feed: str) -> str:
        """Where a table that keeps its own state belongs; replacing the feed's raw table starts a new one."""
        return f"{self.path('gold', name)}/gen-{self.raw[feed].generation:06d}"

    def stored(self, layer: str, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(layer, name))

    def write_table(self, layer: str, name: str, df: DataFrame) -> None:
        """Replace a table; earlier versions stay on storage and nothing is deleted."""
        self.stored(layer, name).replace(df)

    def table(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        if layer == "bronze":
            feed = next(f for f, n in RAW_NAMES.items() if n == name)
            return self.raw[feed].table()
        return self.stored(layer, name).read(version)

    # Loading -----------------------------------------------------------
    def load_raw(self, landing: Landing, loaded_at: dt.datetime | None = None,
                 history: DataFrame | None = None, feeds=tuple(FEEDS)) -> DataFrame:
        """Append newly landed files of each feed; return this run's ledger entries."""
        stamp = load_time(loaded_at)
        return reduce(DataFrame.unionByName, [
            self.raw[feed].load(landing.feed_files(feed), landing.feed_lines(feed), stamp, history)
            for feed in feeds
        ])

    def load_files(self, root: str, prefix: str = "", loaded_at: dt.datetime | None = None) -> DataFrame:
        """Append the lines of all new files under ``root/prefix``; return this run's ledger entries.

        The first folder below ``root`` names the feed. A file whose bytes were loaded from the same
        path before is left out.
        """
        stamp = load_time(loaded_at)
        self.write_table("bronze", "landed_files", inspect_files(root, list_files(self.spark, root, prefix)))
        files = self.table_of_files()
        return reduce(DataFrame.unionByName, [
            self.raw[feed].load(files.where(F.col("feed") == feed), partial(read_lines, root), stamp) for feed in FEEDS])

    def table_of_files(self) -> DataFrame:
        """The files that :meth:`load_files` found last, with the checksums of their bytes."""
        return self.stored("bronze", "landed_files").read()

    def replace_raw(self, feed: str) -> None:
        """Empty a raw table and its ledger, and reset the silver and gold tables built from it."""
        self.raw[feed].replace()
        if self.stored("silver", SILVER_NAMES[feed]).version:
            self.build_silver((feed,))
        for name, source in GOLD_SOURCES.items():
            if source == feed and self.stored("gold", name).version:
                self.build_gold(self.stored("gold", name).manifest()["facts"].get("as_of"), (name,))

    def ledger(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.raw[feed].ledger() for feed in FEEDS])

    # Building ----------------------------------------------------------
    def build_silver(self, feeds=tuple(FEEDS), set_misfits_aside: bool = False) -> None:
        """Bring silver tables up to date with their raw tables.

        A value that does not fit its column fails the build. With ``set_misfits_aside``, records with
        such values or without an id go to :meth:`misfits` instead.
        """
        for feed in feeds:
            raw, name = self.raw[feed], SILVER_NAMES[feed]

            def typed(loads: list[str], feed=feed, raw=raw) -> DataFrame:
                rows = raw.rows_of(loads)
                return silver.SILVER_BY_FEED[feed](fitting(rows, feed) if set_misfits_aside else rows)

            if set_misfits_aside:
                self.stored("quarantine", name).follow(
                    raw.loads(), lambda loads, feed=feed, raw=raw: set_aside(raw.rows_of(loads), feed))
            self.stored("silver", name).follow(raw.loads(), typed)

    def misfits(self) -> DataFrame:
        """Records of all feeds that :meth:`build_silver` set aside."""
        return reduce(DataFrame.unionByName, [self.stored("quarantine", name).read() for name in SILVER_NAMES.values()])

    def build_gold(self, as_of: dt.date | str | None = None, names=tuple(GOLD)) -> None:
        """Bring gold tables up to date with silver; ``dim_user`` and ``dim_date`` are as of ``as_of``, or today."""
        for name in names:
            table = self.stored("gold", name)
            if name in GOLD_BY_ROW:
                source = self.stored("silver", SILVER_NAMES[GOLD_SOURCES[name]])
                table.follow(source.part_names(), lambda parts, name=name, source=source: GOLD_BY_ROW[name](
                    source.read_parts(parts)))
            elif name == "dim_user":
                self.build_dim_user(as_of)
            elif table.manifest()["facts"].get("as_of") != str(gold.as_of_day(as_of)):
                table.replace(gold.dim_date(self.spark, as_of), facts={"as_of": str(gold.as_of_day(as_of))})

    def build_dim_user(self, as_of: dt.date | str | None = None) -> DataFrame:
        """Replace the whole user dimension if its day or its users have changed.

        No row of an earlier day is read, and readers never see a mix of two days.
        """
        table, users = self.stored("gold", "dim_user"), self.stored("silver", "user")
        day, parts = str(gold.as_of_day(as_of)), users.part_names()
        found = table.manifest()
        if found["schema"] is None or found["facts"].get("as_of") != day or set(found["sources"]) != set(parts):
            table.replace(gold.dim_user(users.read(), day), parts, {"as_of": day})
        return table.read()

    def refresh(self, as_of: dt.date | str | None = None, feeds=tuple(FEEDS)) -> None:
        """Process what the raw tables have gained; the calendar is only built if it is missing."""
        self.build_silver(feeds)
        self.build_gold(as_of, [name for name, feed in GOLD_SOURCES.items() if feed in feeds])
        if not self.stored("gold", "dim_date").version:
            self.build_gold(as_of, ["dim_date"])

    def row_counts(self, tables: list[tuple[str, str]]) -> DataFrame:
        """(layer, table_name, row_count) per table, counted by Spark."""
        return reduce(DataFrame.unionByName, [
            self.table(layer, name).groupBy().count().select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
            for layer, name in tables
        ])

    def all_tables(self) -> list[tuple[str, str]]:
        return (
            [("bronze", RAW_NAMES[f]) for f in FEEDS]
            + [("silver", SILVER_NAMES[f]) for f in FEEDS]
            + [("gold", name) for name in self.GOLD]
        )

    def full_build(self, landing: Landing, as_of: dt.date | str | None = None,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
        """Load new landings, bring silver and gold up to date, and report each table's row count."""
        self.load_raw(landing, loaded_at)
        self.build_silver()
        self.build_gold(as_of)
        return self.row_counts(self.all_tables())
