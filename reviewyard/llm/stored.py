"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.session import work_root


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` that holds one run's tables.

    Every executor can read them, so a lost executor costs no more than its running tasks.
    """

    def __init__(self, spark):
        self.spark = spark
        self.root = work_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` once and return the written table, without the work that led to it."""
        path = self.path(name)
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def pick(self, rows: DataFrame, ids: DataFrame, inside: bool = True) -> DataFrame:
        """Rows whose ``doc_id`` is among those of ``ids``, or with ``inside`` false the others.

        The ids become words of 64 bits, a small fraction of the ids themselves. So Spark can
        broadcast them where it would have to shuffle the texts for a join by id.
        """
        def bit(doc_id):
            return doc_id.cast("long").bitwiseAND(F.lit(63)).cast("int")

        words = ids.where("doc_id is not null").groupBy(F.shiftright(F.col("doc_id").cast("long"), 6).alias("picked_word"))
        words = self.keep(words.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("doc_id"))))
                                    .alias("picked_bits")), "picked")
        found = rows.join(words, F.shiftright(rows.doc_id.cast("long"), 6) == words.picked_word, "left")
        picked = F.call_function("shiftright", words.picked_bits, bit(rows.doc_id)).bitwiseAND(F.lit(1)) == 1
        return found.where(F.coalesce(picked, F.lit(False)) == F.lit(inside)).select(*(rows[x] for x in rows.columns))
