"""Incremental refresh: a stream loads what lands, and a clock keeps silver and gold up to date.

* Raw ingest reads the landing stream and, per micro-batch, appends the valid lines of landings not
  yet in the table's ledger (``RawTable.load``: rows and ledger commit together by one rename). A
  replayed micro-batch finds its files in the ledger and adds nothing, so the load is exactly-once
  even when Spark retries a batch.
* Silver and gold are the warehouse's own tables. A refresh appends what new loads contribute; it
  can be repeated or stopped at any moment (see :mod:`reviewyard.tables`).
* ``dim_user`` depends on the day, so it is replaced in full when its users or the day change. The
  clock fires whether or not anything lands, so the day is followed on quiet days too.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewyard.operators.bronze import load_time
from reviewyard.operators.gold import as_of_day
from reviewyard.plans.build import GOLD_SOURCES, SILVER_NAMES, Warehouse
from reviewyard.sources.landing import FEEDS
from reviewyard.streaming.sources import LineFetcher, adaptive, landing_stream


class RawIngest:
    """The ``foreachBatch`` body that loads a micro-batch of landings into the raw tables."""

    def __init__(self, warehouse: Warehouse, fetchers: dict[str, LineFetcher],
                 feeds=tuple(FEEDS)):
        self.warehouse = warehouse
        self.fetchers = fetchers
        self.feeds = feeds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamp = load_time()
        # Only the ids of a micro-batch's landings pass through the driver.
        listed = adaptive(batch).select("feed", "file_id").collect()
        for feed in self.feeds:
            ids = sorted({row.file_id for row in listed if row.feed == feed})
            if ids:
                files = batch.where(F.col("feed") == feed)
                self.warehouse.raw[feed].load(files, self.fetchers[feed](ids), stamp)


def follow_clock(warehouse: Warehouse, every: str, today: Callable[[], dt.date | str] = lambda: as_of_day(None),
                 feeds=tuple(FEEDS)) -> StreamingQuery:
    """Refresh silver and gold once per ``every`` (for example "1 hour"), as of the day that ``today`` gives then.

    Spark's rate source always has new rows, so the trigger fires without new landings. A refresh
    that finds neither new loads nor a new day writes nothing.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        warehouse.refresh(today(), feeds)

    return (warehouse.spark.readStream.format("rate").load().writeStream.foreachBatch(refresh)
            .option("checkpointLocation", warehouse.path("_checkpoints", f"clock-{uuid.uuid4().hex}"))
            .trigger(processingTime=every).start())


class Refresh:
    """Keeps one warehouse current from a landing listing folder."""

    def __init__(self, warehouse: Warehouse, listing_dir: str,
                 fetchers: dict[str, LineFetcher], files_per_trigger: int = 1):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.listing_dir = listing_dir
        self.fetchers = fetchers
        self.files_per_trigger = files_per_trigger

    def checkpoint(self, name: str, *feeds: str) -> str:
        """Checkpoints belong to the raw generations of their feeds; replacing any of them resets them."""
        generations = "-".join(f"g{self.wh.raw[feed].generation:06d}" for feed in feeds)
        return self.wh.path("_checkpoints", f"{name}-{generations}")

    def start_raw(self, feeds=tuple(FEEDS), every: str | None = None,
                  body=None) -> StreamingQuery:
        """Start raw ingest; ``body`` replaces the batch function (it must call RawIngest).

        Without ``every``, the stream stops once all landings so far are loaded.
        """
        writer = (
            landing_stream(self.spark, self.listing_dir, self.files_per_trigger)
            .writeStream.foreachBatch(body or RawIngest(self.wh, self.fetchers, feeds))
            .option("checkpointLocation", self.checkpoint("raw_" + "_".join(feeds), *feeds))
        )
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    def catch_up_raw(self, feeds=tuple(FEEDS)) -> None:
        self.start_raw(feeds).awaitTermination()

    def start(self, every: str, today: Callable[[], dt.date | str] = lambda: as_of_day(None)) -> list[StreamingQuery]:
        """Load landings and refresh silver and gold continuously, once per ``every``."""
        return [self.start_raw(every=every), follow_clock(self.wh, every, today)]

    def run(self, feeds=tuple(FEEDS), as_of: dt.date | str | None = None) -> DataFrame:
        """Process everything landed so far and report each maintained table's row count."""
        self.catch_up_raw(feeds)
        self.wh.refresh(as_of, feeds)
        tables = [("silver", SILVER_NAMES[f]) for f in feeds]
        tables += [("gold", name) for name, feed in GOLD_SOURCES.items() if feed in feeds]
        return self.wh.row_counts(tables).select("table_name", "row_count")
