"""The history of every user: each version of the profile and the period in which it was valid.

A landing that arrives late may carry an old state of a user and so split an earlier version. The
table therefore keeps what every landing said about a user (its observations) and derives the
versions from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewyard import fs

PROFILE = ["user_name", "review_count", "fans", "average_stars", "is_elite"]


def observations(silver: DataFrame) -> DataFrame:
    """What each landing says last about each user; ``silver`` carries its source line."""
    return (
        silver.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("_stg_file_id").alias("file_id"))
        .agg(F.max_by(F.struct(F.col("_stg_file_load_ts").alias("seen_at"), *PROFILE),
                      "_stg_line_no").alias("seen"))
        .select("user_id", "file_id", "seen.*")
    )


def versions(observed: DataFrame) -> DataFrame:
    """Successive equal observations of a user as one version; NULL equals NULL."""
    per_user = Window.partitionBy("user_id").orderBy("seen_at", "file_id")
    profile = F.struct(*PROFILE)
    first = F.lag(F.lit(True)).over(per_user).isNull()
    starts = observed.withColumn("_new", first | ~F.lag(profile).over(per_user).eqNullSafe(profile)).where("_new")
    next_start = F.lead("seen_at").over(per_user)
    return starts.select(
        "user_id", F.row_number().over(per_user).alias("version_no"), *PROFILE,
        F.col("seen_at").alias("valid_from"), next_start.alias("valid_to"),
        F.lead(F.lit(True)).over(per_user).isNull().alias("is_current"),
    )


class UserHistory:
    """The stored history under ``path``; each update adds landings and writes a new version of it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self, part: str) -> list[str]:
        found = fs.list_dirs(self.spark, f"{self.path}/{part}", "v-")
        return [f"{self.path}/{part}/{v}" for v in found
                if fs.exists(self.spark, f"{self.path}/{part}/{v}/_SUCCESS")]

    def _write(self, part: str, rows: DataFrame) -> None:
        number = len(fs.list_dirs(self.spark, f"{self.path}/{part}", "v-")) + 1
        rows.write.parquet(f"{self.path}/{part}/v-{number:06d}-{uuid.uuid4().hex[:8]}")

    def update(self, silver: DataFrame) -> DataFrame:
        """Add the landings of ``silver`` that the history lacks and return the whole history.

        The result depends only on which landings were added, not on their order.
        """
        known = self._stored("observations")
        if known:
            files = self.spark.read.parquet(*known).select(F.col("file_id").alias("_stg_file_id")).distinct()
            silver = silver.join(files, "_stg_file_id", "left_anti")
        self._write("observations", observations(silver))
        self._write("history", versions(self.spark.read.parquet(*self._stored("observations"))))
        return self.table()

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self._stored("history")[-1])
