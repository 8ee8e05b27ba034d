"""Tokenising and counting over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Comma-separated tokens with empty ones dropped; '' gives []; NULL stays NULL."""
    return F.array_remove(F.split(text, ","), "")


def category_tokens(text: Column) -> Column:
    """Category list: white space after each comma removed, then ``tokens``."""
    return tokens(F.regexp_replace(text, r",\s*", ","))


def word_count(text: Column) -> Column:
    """Number of single space characters plus one; tabs and newlines do not separate."""
    return F.array_size(F.split(text, " ", -1))


def char_count(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(text)
