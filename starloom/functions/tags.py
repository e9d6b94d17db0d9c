"""Cashtag and hashtag extraction as array-valued column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cashtag: '$' and a maximal run of 1 to 6 ASCII letters (longer runs are not tags).
CASHTAG_PATTERN = r"\$([A-Za-z]{1,6})(?![A-Za-z])"


def cashtags(text: Column) -> Column:
    """Distinct upper-cased cashtags of a text, as an array (empty for null)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda t: F.upper(t)))


def hashtags(tag_list: Column) -> Column:
    """Distinct lower-cased tags of a white-space separated hashtag list.

    A token is a tag when it starts with ``#`` and has at least one more
    character; the tag is the rest of the token in lower case.
    """
    tokens = F.split(F.coalesce(tag_list, F.lit("")), r"\s+")
    tags = F.filter(tokens, lambda t: t.startswith("#") & (F.length(t) > 1))
    return F.array_distinct(F.transform(tags, lambda t: F.lower(F.substring(t, 2, 1 << 30))))
