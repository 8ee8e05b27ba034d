"""Streaming inputs: a growing landing listing, and the lines of a batch of landings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewyard import fs
from reviewyard.session import configure_session

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("content_key", T.StringType()),
    ]
)

# A stream that starts on a long listing catches up in about this many micro-batches.
CATCH_UP_BATCHES = 6

# A function from the file ids of a micro-batch to the lines of those files.
LineFetcher = Callable[[list[int]], DataFrame]


def landing_stream(spark: SparkSession, listing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landings as a stream: each new Parquet file in ``listing_dir`` holds newly landed files.

    Listing files are taken oldest first, ``files_per_trigger`` per micro-batch. Every micro-batch has
    a fixed cost, so if many listing files are there at the start, each takes an equal share of them.
    ``maxFileAge`` is lifted so a late listing file is never skipped.
    """
    share = -(-fs.count_entries(spark, listing_dir) // CATCH_UP_BATCHES)
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", max(files_per_trigger, share))
        .option("maxFileAge", "36500d")
        .parquet(listing_dir)
    )


def adaptive(batch: DataFrame) -> DataFrame:
    """A micro-batch whose queries adapt to its size, as those of tables do.

    Streams run in a session of their own, in which Spark turns this off. Each shuffle of a few
    landings would then take as many tasks as one of a large table.
    """
    configure_session(batch.sparkSession)
    return batch


def table_lines(lines: DataFrame) -> LineFetcher:
    """Fetch lines from a lines table keyed by ``file_id``.

    A micro-batch names a bounded set of files, so their ids are passed as a
    literal filter that reaches the Parquet scan (row-group pruning when the
    table is clustered by file).
    """
    def fetch(ids: list[int]) -> DataFrame:
        return lines.where(F.col("file_id").isin(ids))

    return fetch
