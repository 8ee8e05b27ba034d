"""Streaming reports kept current as new fact rows and landings arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewyard import fs
from reviewyard.functions.json import with_parsed
from reviewyard.operators.bronze import line_counts
from reviewyard.operators.quality import landing_daily_arrivals
from reviewyard.streaming.sources import LineFetcher, adaptive


def quarterly_trends_stream(fact_stream: DataFrame, dim_date: DataFrame, out_dir: str,
                            checkpoint: str) -> StreamingQuery:
    """Fold new fact rows into per-(year, quarter) running sums kept in the state store.

    The calendar is a bounded static table joined map-side. Each trigger
    writes the updated report as a new snapshot folder; the newest complete
    snapshot is the report.
    """
    cal = F.broadcast(dim_date.select(F.col("date_key").alias("review_date_key"), "year", "quarter"))
    sums = (
        fact_stream.join(cal, "review_date_key", "inner")
        .groupBy("year", "quarter")
        .agg(
            F.count("review_id").alias("total_reviews"),
            F.sum("stars").alias("_stars"),
            F.count("stars").alias("_rated"),
            F.count_if(F.col("is_positive")).alias("positive_reviews"),
            F.count_if(F.col("is_negative")).alias("negative_reviews"),
            F.sum("engagement_score").alias("_engagement"),
            F.count("engagement_score").alias("_engaged"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.select(
            "year", "quarter", "total_reviews",
            F.try_divide(F.col("_stars").cast("double"), F.col("_rated").cast("double")).alias("avg_rating"),
            "positive_reviews", "negative_reviews",
            F.try_divide(F.col("_engagement").cast("double"), F.col("_engaged").cast("double")).alias(
                "avg_engagement"),
        )
        target = f"{out_dir}/v-{batch_id:09d}"
        if not fs.exists(batch.sparkSession, target):
            staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
            report.write.parquet(staging)
            fs.rename(batch.sparkSession, staging, target)

    return (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame | None:
    found = [n for n in fs.list_dirs(spark, out_dir, "v-")
             if fs.exists(spark, f"{out_dir}/{n}/_SUCCESS")]
    return spark.read.parquet(f"{out_dir}/{found[-1]}") if found else None


class DailyArrivals:
    """``foreachBatch`` body that adds each micro-batch of landings to per-day arrival counts.

    Counts per (feed, day) are sums, so a new batch is merged by adding its
    counts to the stored ones; each merge writes a new version folder keyed
    by batch id, so a replayed batch rewrites its own version instead of
    adding twice.
    """

    KEYS = ["feed", "arrival_day"]
    SUMS = ["landings", "lines", "valid_lines", "rejected_lines"]

    def __init__(self, spark: SparkSession, out_dir: str, fetchers: dict[str, LineFetcher]):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.fetchers = fetchers

    def _committed(self) -> list[str]:
        return [n for n in fs.list_dirs(self.spark, self.out_dir, "v-")
                if fs.exists(self.spark, f"{self.out_dir}/{n}/_SUCCESS")]

    def current(self) -> DataFrame | None:
        found = self._committed()
        return self.spark.read.parquet(f"{self.out_dir}/{found[-1]}") if found else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"v-{batch_id:09d}"
        target = f"{self.out_dir}/{name}"
        if fs.exists(self.spark, target):
            return  # a replayed batch whose merge was already committed
        earlier = [n for n in self._committed() if n < name]
        listed = adaptive(batch).select("feed", "file_id").collect()
        parts = []
        for feed, fetch in self.fetchers.items():
            ids = sorted({row.file_id for row in listed if row.feed == feed})
            if not ids:
                continue
            files = batch.where(F.col("feed") == feed)
            per_file = line_counts(with_parsed(fetch(ids)).select("file_id", "is_valid"))
            parts.append(landing_daily_arrivals(files, per_file))
        if not parts:
            return
        fresh = parts[0]
        for part in parts[1:]:
            fresh = fresh.unionByName(part)
        if earlier:
            old = self.spark.read.parquet(f"{self.out_dir}/{earlier[-1]}")
            fresh = old.unionByName(fresh).groupBy(*self.KEYS).agg(
                *[F.sum(c).alias(c) for c in self.SUMS]
            )
        staging = f"{self.out_dir}/_staging-{uuid.uuid4().hex}"
        fresh.write.parquet(staging)
        fs.rename(self.spark, staging, target)
