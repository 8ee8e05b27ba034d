"""Raw (bronze) loads: valid lines of newly landed files, with file audit columns.

Each raw row is one valid line: ``raw_data`` (the parsed JSON value of any
type), ``_stg_file_name`` (landing path), ``_stg_file_load_ts`` (the file's
modification time), ``_stg_file_md5`` (content key) and ``_copy_data_ts``
(load time, one value per run). Two lineage columns, ``_stg_file_id`` and
``_stg_line_no``, name the source line. Bad lines are skipped and counted;
the rest of their file still loads.

A :class:`RawTable` keeps a ledger of loaded (path, content_key) pairs. Each
load is written into a staging folder - rows, rejected lines and ledger
entries together - and committed by one rename, so a load either happens
whole or not at all, and a rerun skips what is in the ledger.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewyard import fs
from reviewyard.functions.json import with_parsed
from reviewyard.sources.landing import first_landings
from reviewyard.tables import no_rows, stored_rows

RAW_COLUMNS = ["raw_data", "_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts"]
LINEAGE_COLUMNS = ["_stg_file_id", "_stg_line_no"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_data", T.VariantType()),
        T.StructField("_stg_file_name", T.StringType()),
        T.StructField("_stg_file_load_ts", T.TimestampType()),
        T.StructField("_stg_file_md5", T.StringType()),
        T.StructField("_copy_data_ts", T.TimestampType()),
        T.StructField("_stg_file_id", T.LongType()),
        T.StructField("_stg_line_no", T.IntegerType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("_stg_file_id", T.LongType()),
        T.StructField("_stg_line_no", T.IntegerType()),
        T.StructField("_stg_file_name", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("content_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("lines_parsed", T.LongType()),
        T.StructField("lines_loaded", T.LongType()),
        T.StructField("lines_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """The single load timestamp of a run (UTC, naive for Spark's TimestampType)."""
    stamp = at or dt.datetime.now(dt.timezone.utc)
    if stamp.tzinfo is not None:
        stamp = stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return stamp


def validated_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given landings, parsed, with an ``is_valid`` flag and landing columns.

    The listing is joined to the lines on ``file_id``; one file's lines are
    bounded by its size, so no join key is hot.
    """
    listing = files.select("file_id", "path", "content_key", "last_modified")
    return with_parsed(lines.join(listing, "file_id"))


def raw_rows(validated: DataFrame, loaded_at: dt.datetime, keep_rejects: bool = False) -> DataFrame:
    """Valid lines as raw rows with audit and lineage columns.

    With ``keep_rejects`` invalid lines stay too, with their ``raw`` text
    and ``valid`` false, so one write can store rows and rejects together.
    """
    kept = validated if keep_rejects else validated.where(F.col("is_valid"))
    extra = (
        [F.when(~F.col("is_valid"), F.col("raw")).alias("raw"), F.col("is_valid").alias("valid")]
        if keep_rejects
        else []
    )
    return kept.select(
        F.col("raw_data"),
        F.col("path").alias("_stg_file_name"),
        F.col("last_modified").alias("_stg_file_load_ts"),
        F.col("content_key").alias("_stg_file_md5"),
        F.lit(load_time(loaded_at)).cast("timestamp").alias("_copy_data_ts"),
        F.col("file_id").alias("_stg_file_id"),
        F.col("line_no").cast("int").alias("_stg_line_no"),
        *extra,
    )


def load_status(loaded: F.Column, rejected: F.Column) -> F.Column:
    return (
        F.when(rejected == 0, "LOADED")
        .when(loaded == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )


def line_counts(validated: DataFrame) -> DataFrame:
    """Per file: lines parsed, loaded and rejected (partial aggregation before the shuffle)."""
    return validated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_parsed"),
        F.count_if(F.col("is_valid")).alias("lines_loaded"),
    ).withColumn("lines_rejected", F.col("lines_parsed") - F.col("lines_loaded"))


def file_report(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts per landing, zero for a landing without lines."""
    zero = F.lit(0).cast("bigint")
    out = files.join(counts, "file_id", "left")
    return out.select(
        *[c for c in files.columns],
        F.coalesce("lines_parsed", zero).alias("lines_parsed"),
        F.coalesce("lines_loaded", zero).alias("lines_loaded"),
        F.coalesce("lines_rejected", zero).alias("lines_rejected"),
    ).withColumn("status", load_status(F.col("lines_loaded"), F.col("lines_rejected")))


def bronze_rows(files: DataFrame, lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The raw table a first load of these landings produces, as one lazy plan."""
    return raw_rows(validated_lines(first_landings(files), lines), loaded_at)


class RawTable:
    """An append-only raw table with a load ledger, stored under ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.base = f"{self.root}/{name}"
        self.staging = f"{self.root}/_staging/{name}"

    @property
    def generation(self) -> int:
        """Replacing the table starts a new generation; readers see only the newest."""
        found = fs.list_dirs(self.spark, self.base, "gen-")
        return int(found[-1][len("gen-"):]) if found else 1

    @property
    def path(self) -> str:
        return f"{self.base}/gen-{self.generation:06d}"

    # Reading -----------------------------------------------------------
    def _loads(self) -> list[str]:
        return fs.list_dirs(self.spark, self.path, "load-")

    def loads(self) -> list[str]:
        """Names of all committed loads; those of an earlier generation never return."""
        return [f"gen-{self.generation:06d}/{name}" for name in self._loads()]

    def rows_of(self, loads: list[str]) -> DataFrame:
        """Raw rows of some loads, with lineage columns."""
        folders = [f"{self.base}/{name}/lines/valid=true" for name in loads]
        folders = [x for x in folders if fs.exists(self.spark, x)]
        if not folders:
            return no_rows(self.spark, RAW_SCHEMA)
        return self.spark.read.schema(RAW_SCHEMA).parquet(*folders)

    @property
    def rows_glob(self) -> str:
        return f"{self.path}/load-*/lines/valid=true"

    def _read(self, schema: T.StructType, glob: str) -> DataFrame:
        if not fs.matches(self.spark, glob):
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(glob)

    def rows(self) -> DataFrame:
        """All raw rows, with lineage columns."""
        return self._read(RAW_SCHEMA, self.rows_glob)

    def table(self) -> DataFrame:
        """The raw table with its five declared columns."""
        return self.rows().select(*RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected lines with their file and line number."""
        return self._read(QUARANTINE_SCHEMA, f"{self.path}/load-*/lines/valid=false")

    def ledger(self) -> DataFrame:
        """One entry per landing loaded, with its line counts.

        ``status`` is LOADED for every committed landing; ``outcome`` tells whether lines were rejected.
        """
        return self._read(LEDGER_SCHEMA, f"{self.path}/load-*/files")

    def loaded_keys(self) -> DataFrame:
        """(path, content_key) pairs this table has processed.

        A file whose lines were all rejected counts too: loading the same
        bytes again would reject them again. A load that did not commit left
        no entry, so its files are retried.
        """
        return self.ledger().select("path", "content_key").distinct()

    # Writing -----------------------------------------------------------
    def pending(self, files: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Landings still to load: first arrivals not in the ledger nor loaded per ``history``.

        ``history`` is a ledger of an earlier run; only its LOADED entries count.
        """
        done = self.loaded_keys()
        if history is not None:
            done = done.unionByName(
                history.where(F.col("status") == "LOADED").select("path", "content_key")
            )
        return first_landings(files).join(done, ["path", "content_key"], "left_anti")

    def load(
        self,
        files: DataFrame,
        lines: DataFrame | Callable[[DataFrame], DataFrame],
        loaded_at: dt.datetime | None = None,
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Append the valid lines of landings not yet loaded; return their ledger entries.

        ``lines`` holds the lines of all ``files``, or reads those of the
        landings it is given, each with the columns of its landing.
        ``history`` is an earlier ledger (path, content_key, status); its
        LOADED entries count as loaded too. If there is nothing to load,
        nothing is committed.
        """
        stamp = load_time(loaded_at)
        stage = f"{self.staging}/{uuid.uuid4().hex}"
        # One row per landing, used by both writes. A cached table would keep every partition of the
        # shuffle behind it, so a few landings would take as many tasks as a long listing.
        todo = stored_rows(self.pending(files, history), f"{stage}-pending")
        if todo.isEmpty():
            return no_rows(self.spark, LEDGER_SCHEMA)
        validated = with_parsed(lines(todo)) if callable(lines) else validated_lines(todo, lines)
        # One pass over the new lines: valid rows and rejects land side by side.
        written = raw_rows(validated, stamp, keep_rejects=True)
        written.write.mode("error").partitionBy("valid").parquet(f"{stage}/lines")
        counts = line_counts(
            self.spark.read.schema("_stg_file_id bigint, valid boolean")
            .parquet(f"{stage}/lines")
            .select(F.col("_stg_file_id").alias("file_id"), F.col("valid").alias("is_valid"))
        )
        entries = file_report(
            todo.select("file_id", "feed", "path", "content_key", "last_modified"), counts
        ).withColumnRenamed("status", "outcome").withColumns(
            {"status": F.lit("LOADED"), "loaded_at": F.lit(stamp).cast("timestamp")})
        entries.select(*LEDGER_SCHEMA.fieldNames()).write.mode("error").parquet(f"{stage}/files")
        target = f"{self.path}/load-{len(self._loads()) + 1:06d}-{uuid.uuid4().hex[:8]}"
        fs.rename(self.spark, stage, target)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{target}/files")

    def replace(self) -> None:
        """Empty the table and forget its ledger, keeping the declared schema.

        A new, empty generation becomes current; earlier rows and ledger
        entries are no longer read.
        """
        fs.mkdirs(self.spark, f"{self.base}/gen-{self.generation + 1:06d}")
