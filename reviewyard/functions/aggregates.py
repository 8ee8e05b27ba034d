"""Aggregates with fixed numeric semantics.

Means are the exact sum of the non-NULL values divided by their count, as
a double; NULL when there are none. Summing exactly first keeps the result
independent of how rows are split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places, in exact integer arithmetic."""
    num = F.lit(20000) * part.cast("bigint") + whole.cast("bigint")
    den = F.lit(2) * whole.cast("bigint")
    hundredths = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    return F.when(whole > 0, (hundredths / F.lit(100)).cast("decimal(38,2)"))
