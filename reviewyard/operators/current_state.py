"""Current state: one row per record id, the version from the latest landing winning.

Deliveries repeat and change. The winner for an id is the row from the
loaded landing with the greatest modification time, then file id, then
line number. ``max_by`` over that order is a mergeable aggregate: Spark
reduces each partition to one candidate per id before the shuffle, so a
much-repeated id costs one row per partition.

:class:`CurrentStateTable` keeps the merged state on storage and folds new
rows into it (an upsert): each merge writes a new version folder, and
readers take the newest complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewyard import fs

ORDER = "_version_order"


def version_order() -> Column:
    return F.struct(
        F.col("_stg_file_load_ts").alias("last_modified"),
        F.col("_stg_file_id").alias("file_id"),
        F.col("_stg_line_no").alias("line_no"),
    )


def latest_versions(silver: DataFrame, id_col: str, payload: list[str]) -> DataFrame:
    """Per non-NULL id: the winning row's ``payload``, its order key and the number of versions.

    ``silver`` carries the source-line columns (``keep_source=True``).
    """
    body = F.struct(*[F.col(c) for c in payload])
    return (
        silver.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(
            F.max_by(body, version_order()).alias("_winner"),
            F.max(version_order()).alias(ORDER),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(id_col, ORDER, "versions", "_winner.*")
    )


def merge_versions(state: DataFrame, id_col: str, payload: list[str]) -> DataFrame:
    """Fold rows shaped like ``latest_versions`` output into one row per id."""
    body = F.struct(*[F.col(c) for c in payload])
    return (
        state.groupBy(id_col)
        .agg(
            F.max_by(body, F.col(ORDER)).alias("_winner"),
            F.max(ORDER).alias(ORDER),
            F.sum("versions").alias("versions"),
        )
        .select(id_col, ORDER, "versions", "_winner.*")
    )


def present(state: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """The published shape: id, source file and line of the winner, versions, values."""
    return state.select(
        id_col,
        F.col(f"{ORDER}.file_id").alias("source_file_id"),
        F.col(f"{ORDER}.line_no").alias("source_line_no"),
        "versions",
        *columns,
    )


BUSINESS_STATE = ["current_stars", "current_review_count", "is_open"]
REVIEW_STATE = ["user_id", "business_id", "stars", "review_date", "useful_votes",
                "funny_votes", "cool_votes"]


def current_silver_rows(silver: DataFrame, id_col: str) -> DataFrame:
    """The whole winning silver row per id (all columns), for dimensions of current records."""
    payload = [c for c in silver.columns if c != id_col]
    return latest_versions(silver, id_col, payload).drop(ORDER, "versions")


class CurrentStateTable:
    """A current-state table keyed by ``id_col``, updated in place by merges."""

    def __init__(self, spark: SparkSession, path: str, id_col: str, payload: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.id_col = id_col
        self.payload = payload

    def _versions(self) -> list[str]:
        return [
            name for name in fs.list_dirs(self.spark, self.path, "v-")
            if fs.exists(self.spark, f"{self.path}/{name}/files/_SUCCESS")
        ]

    def _read(self, part: str) -> DataFrame | None:
        found = self._versions()
        return self.spark.read.parquet(f"{self.path}/{found[-1]}/{part}") if found else None

    def state(self) -> DataFrame | None:
        return self._read("rows")

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge silver rows (with their source line); a known id is replaced if the new row is later.

        Source files that were merged before are left out, so a repeated merge changes nothing.
        """
        old, merged_files = self.state(), self._read("files")
        if merged_files is not None:
            rows = rows.join(merged_files, "_stg_file_id", "left_anti")
        merged = latest_versions(rows, self.id_col, self.payload)
        files = rows.select("_stg_file_id").distinct()
        if old is not None:
            merged = merge_versions(old.unionByName(merged), self.id_col, self.payload)
            files = files.unionByName(merged_files)
        target = f"{self.path}/v-{len(self._versions()) + 1:06d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("error").parquet(f"{target}/rows")
        files.write.mode("error").parquet(f"{target}/files")  # completes the version
        return self.spark.read.parquet(f"{target}/rows")
