"""Records that cannot be typed: no id, or a value that does not fit its silver column.

The strict casts of the silver tables fail on such a value. Finding it beforehand lets a build set the
record aside and go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewyard.functions.variant import vsub
from reviewyard.operators.silver import COMPLIMENTS, R

# What each key that a silver table reads may hold. Keys left out, such as attributes and hours, take any value.
TEXT, DATE, WHOLE = "text", "date", "bigint"
EXPECTED = {
    "business": {
        "business_id": TEXT, "name": TEXT, "address": TEXT, "city": TEXT, "state": TEXT, "postal_code": TEXT,
        "categories": TEXT, "latitude": "decimal(10,7)", "longitude": "decimal(11,7)", "stars": "decimal(2,1)",
        "review_count": WHOLE, "is_open": WHOLE,
    },
    "users": {
        "user_id": TEXT, "name": TEXT, "friends": TEXT, "elite": TEXT, "member_since": DATE,
        "average_stars": "decimal(3,2)",
        **dict.fromkeys(["review_count", "useful", "funny", "cool", "fans", *COMPLIMENTS], WHOLE),
    },
    "reviews": {
        "review_id": TEXT, "user_id": TEXT, "business_id": TEXT, "text": TEXT, "date": DATE,
        **dict.fromkeys(["stars", "useful", "funny", "cool"], WHOLE),
    },
}
IDS = {"business": "business_id", "users": "user_id", "reviews": "review_id"}

_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _fits(value: Column, expected: str) -> Column:
    """Whether a value other than null can become ``expected``."""
    kind = F.schema_of_variant(value)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    if expected == TEXT:
        return ~nested
    is_text, text = kind == "STRING", F.try_variant_get(value, "$", "string")
    if expected == DATE:
        return is_text & text.rlike(_DAY) & F.substring(text, 1, 10).try_cast("date").isNotNull()
    number = F.try_variant_get(value, "$", "decimal(38,0)" if expected == WHOLE else expected)
    return ~nested & (kind != "BOOLEAN") & (~is_text | text.rlike(_NUMBER)) & number.try_cast(expected).isNotNull()


def bad_keys(feed: str) -> Column:
    """The keys, in ascending order, for which a raw record of ``feed`` cannot be typed.

    A missing or null id is one; other keys may be missing or null. A value that is no object has no
    keys, so it is the id.
    """
    def bad(key: str, expected: str) -> Column:
        value = vsub(R, key)
        kind = F.schema_of_variant(value)
        # Most values have the kind that fits as it is, and need no other test.
        usual = kind == {TEXT: "STRING", WHOLE: "BIGINT"}.get(expected, expected.upper())
        return (F.when(F.lit(expected != DATE) & usual, F.lit(False))
                .when(value.isNull() | F.is_variant_null(value), F.lit(key == IDS[feed]))
                .otherwise(~F.coalesce(_fits(value, expected), F.lit(False))))

    # Unlike array_compact, array_remove is compiled by Spark, and so are all tests in it.
    found = [F.when(bad(key, expected), F.lit(key)).otherwise("") for key, expected in sorted(EXPECTED[feed].items())]
    return F.array_remove(F.array(*found), "")


def fitting(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows that the feed's silver table can take.

    Spark moves strict casts of a stored record into the scan, before any filter. A one-row generator
    gives the record anew, so only records that fit are cast.
    """
    record = F.when(F.size("bad_keys") == 0, F.col(R))
    others = [c for c in raw.columns if c != R]
    return (raw.withColumn("bad_keys", bad_keys(feed))
            .select(*others, F.explode(F.array(record)).alias(R)).where(F.col(R).isNotNull()))


def set_aside(raw: DataFrame, feed: str) -> DataFrame:
    """The other raw rows, with the place of their line, the keys to blame and the record itself.

    The keys come from a one-row generator, as a filter on them would otherwise repeat all tests.
    """
    return (raw.withColumn("bad_keys", bad_keys(feed))
            .select(F.lit(feed).alias("feed"), F.col("_stg_file_id").alias("file_id"), F.col("_stg_line_no").alias("line_no"),
                    F.explode(F.array("bad_keys")).alias("bad_keys"), R).where(F.size("bad_keys") > 0))
