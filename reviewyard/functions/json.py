"""Strict JSON Lines parsing with Spark's variant parser.

A line is valid when it holds exactly one JSON value with only white space
around it. ``try_parse_json`` alone accepts trailing text (``{"a":1} junk``),
so the line is parsed inside a two-element array whose second element is
the line's own md5: only a line that is exactly one value yields an array
of two elements ending in that hash. A line cannot contain its own hash,
so no invalid line can pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _wrapped(raw: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), F.md5(raw), F.lit('"]')))


def _unwrap(wrapped: Column, raw: Column) -> Column:
    # Only a line that is exactly one value leaves the hash as the second element.
    ok = F.variant_get(wrapped, "$[1]", "string") == F.md5(raw)
    return F.when(F.coalesce(ok, F.lit(False)), F.variant_get(wrapped, "$[0]", "variant"))


def parsed_value(raw: Column) -> Column:
    """The line's JSON value as a variant, or SQL NULL when the line is invalid.

    A valid ``null`` line gives a variant null, which is not SQL NULL.
    """
    return _unwrap(_wrapped(raw), raw)


def with_parsed(lines, raw_col: str = "raw", value_col: str = "raw_data"):
    """Add the parsed variant and an ``is_valid`` flag to a DataFrame of lines.

    The parse runs once per line: it is produced by a one-row generator, so
    filters on the value (validity, id presence) stay above it instead of
    being pushed down with a copy of the parse in each predicate.
    """
    raw = F.col(raw_col)
    parsed = lines.select("*", F.explode(F.array(_wrapped(raw))).alias("_wrapped"))
    # A second one-row generator makes the unwrapped record a plain column, so
    # the filters and typed reads below share one copy of it.
    unwrapped = parsed.select(
        *[F.col(c) for c in lines.columns],
        F.explode(F.array(_unwrap(F.col("_wrapped"), raw))).alias(value_col),
    )
    return unwrapped.withColumn("is_valid", F.col(value_col).isNotNull())


def minified(value: Column) -> Column:
    """Compact JSON text of a variant: no white space outside strings."""
    return F.to_json(value)
