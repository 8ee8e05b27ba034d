"""Typed access to top-level keys of a variant record.

A JSON ``null`` is a variant null, not a SQL NULL, until it is cast; the
presence tests below therefore look at the uncast variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else f"$['{key}']"


def vget(record: Column | str, key: str, spark_type: str) -> Column:
    """Value of ``key`` cast strictly to ``spark_type``; a bad value fails the job."""
    col = F.col(record) if isinstance(record, str) else record
    return F.variant_get(col, _path(key), spark_type)


def vint(record: Column | str, key: str) -> Column:
    """Integer value of ``key`` rounded half away from zero.

    Reading a variant straight to bigint truncates 4.5 to 4; going through
    decimal(38,0) rounds it to 5.
    """
    return vget(record, key, "decimal(38,0)").cast("bigint")


def vint0(record: Column | str, key: str) -> Column:
    """``vint`` with 0 for an absent key or a JSON null."""
    return F.coalesce(vint(record, key), F.lit(0).cast("bigint"))


def vsub(record: Column | str, key: str) -> Column:
    """The subtree under ``key``; SQL NULL only when the key is absent."""
    return vget(record, key, "variant")


def has_key(record: Column | str, key: str) -> Column:
    """True when the record is an object holding ``key`` (JSON null included)."""
    return vsub(record, key).isNotNull()


def is_object(record: Column | str) -> Column:
    col = F.col(record) if isinstance(record, str) else record
    return F.coalesce(F.schema_of_variant(col).startswith("OBJECT"), F.lit(False))
