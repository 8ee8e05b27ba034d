"""Named tables of a warehouse: folders of Parquet files and manifests that say which of them count.

Each commit writes its rows as one part and then a manifest, a small file that names all parts of
the table. Readers take the newest manifest, so they never see half a commit, and every earlier
version stays readable. The manifest also names the inputs that the parts were made from. So a
refresh knows which inputs are new, and one that is repeated changes nothing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewyard import fs


def stored_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new folder and return them from there, without the work that led to them."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table. Spark leaves it out of plans, while one made from a Python list would start Python workers."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(x.dataType).alias(x.name) for x in schema])


class StoredTable:
    """One table under ``path``; a single writer at a time may change it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that was never built."""
        names = [x for x in fs.list_files(self.spark, f"{self.path}/manifests") if x.endswith(".json")]
        return int(names[-1].split(".")[0]) if names else 0

    def manifest(self, version: int | None = None) -> dict:
        """``epoch``, ``schema``, ``parts``, ``sources`` and ``facts`` of a version, the newest by default."""
        version = self.version if version is None else version
        if not version:
            return {"epoch": 0, "schema": None, "parts": [], "sources": [], "facts": {}}
        return json.loads(fs.read_text(self.spark, f"{self.path}/manifests/{version:09d}.json"))

    def _rows(self, manifest: dict) -> str:
        return f"{self.path}/rows-{manifest['epoch']:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        manifest = self.manifest(version)
        if manifest["schema"] is None:
            raise FileNotFoundError(f"{self.path} has not been built")
        return self._read(manifest["schema"], [f"{self._rows(manifest)}/{x}" for x in manifest["parts"]])

    def _read(self, schema: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(schema)
        return self.spark.read.schema(schema).parquet(*folders) if folders else no_rows(self.spark, schema)

    def part_names(self) -> list[str]:
        """The parts of the newest version, as inputs of another table's :meth:`follow`."""
        manifest = self.manifest()
        return [f"{manifest['epoch']:06d}/{x}" for x in manifest["parts"]]

    def read_parts(self, names: list[str]) -> DataFrame:
        """The rows of some parts of this table."""
        return self._read(self.manifest()["schema"], [f"{self.path}/rows-{x}" for x in names])

    def versions(self, earlier: int) -> list[tuple[DataFrame, bool, bool]]:
        """The rows of an ``earlier`` and of the newest version, and whether each of the two holds them.

        Parts that both versions have are there once, so comparing versions reads no row twice.
        """
        old, new = self.manifest(earlier), self.manifest()
        before, after = [{f"{self._rows(x)}/{part}" for part in x["parts"]} for x in (old, new)]
        return [(self._read(old["schema"], sorted(before - after)), True, False),
                (self._read(new["schema"], sorted(before & after)), True, True),
                (self._read(new["schema"], sorted(after - before)), False, True)]

    def stream(self) -> DataFrame:
        """The rows as a stream that goes on with every append; a replaced table needs a new stream."""
        manifest = self.manifest()
        return (self.spark.readStream.schema(StructType.fromJson(manifest["schema"])).option("maxFileAge", "36500d")
                .parquet(f"{self._rows(manifest)}/*"))

    def _commit(self, manifest: dict, rows: DataFrame, sources: Iterable[str], facts: dict) -> None:
        """Add ``rows`` as a part of ``manifest``.

        The part is named after its inputs. If an earlier attempt stored it but stopped before the
        manifest, it is used as it is.
        """
        sources = sorted(sources)
        known = json.dumps([manifest["epoch"], sources]) if sources else uuid.uuid4().hex
        part = f"part-{hashlib.sha256(known.encode()).hexdigest()[:24]}"
        target = f"{self._rows(manifest)}/{part}"
        if not fs.exists(self.spark, target):
            staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
            rows.write.mode("error").parquet(staged)
            fs.rename(self.spark, staged, target)
        new = {"epoch": manifest["epoch"], "schema": rows.schema.jsonValue(), "parts": [*manifest["parts"], part],
               "sources": sorted({*manifest["sources"], *sources}), "facts": facts}
        fs.write_text(self.spark, f"{self.path}/manifests/{self.version + 1:09d}.json", json.dumps(new))

    def replace(self, rows: DataFrame, sources: Iterable[str] = (), facts: dict | None = None) -> None:
        """Make ``rows`` the whole table."""
        epoch = self.manifest()["epoch"] + 1
        while fs.exists(self.spark, f"{self.path}/rows-{epoch:06d}"):  # left by an attempt that stopped
            epoch += 1
        self._commit({"epoch": epoch, "parts": [], "sources": []}, rows, sources, facts or {})

    def follow(self, inputs: Iterable[str], derive: Callable[[list[str]], DataFrame]) -> bool:
        """Bring the table up to date with its ``inputs``; return whether it changed.

        ``derive`` gives the rows that some inputs contribute. Only new inputs are derived and their
        rows appended. If an input is gone, as its table was replaced, all rows are derived anew.
        """
        inputs, manifest = list(inputs), self.manifest()
        known = set(manifest["sources"])
        if manifest["schema"] is None or not known <= set(inputs):
            self.replace(derive(inputs), inputs)
            return True
        new = [x for x in inputs if x not in known]
        if new:
            self._commit(manifest, derive(new), new, manifest["facts"])
        return bool(new)
