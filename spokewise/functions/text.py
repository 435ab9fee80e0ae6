"""Tokenisation of free text for model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words of a text in any Unicode script, or an empty array for null."""
    words = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return array_distinct(words)
