"""Keyword tokens for sale search.

After lower-casing, each Han character is one token and each maximal run of
other letters and digits is one token; everything else separates tokens.  The
keyword is tokenized by the same Spark expression as the searched text, so both
sides follow one rule; Catalyst folds the keyword side to a constant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression evaluated by Spark: a Han character, or a run of
# letters and digits that are not Han.
TOKEN_PATTERN = r"(\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+)"


def tokens(text: Column) -> Column:
    """ARRAY<STRING> of the tokens of a text column (null for null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1)


def _keyword(keyword: str | None) -> Column:
    return F.array_distinct(tokens(F.lit(keyword or "")))


def matches_all(text: Column, keyword: str | None) -> Column:
    """Every keyword token is among the text's tokens.

    An empty keyword (no tokens) matches every row; otherwise a null text
    matches nothing.
    """
    kw = _keyword(keyword)
    return (F.size(kw) == 0) | F.coalesce(F.size(F.array_except(kw, tokens(text))) == 0, F.lit(False))


def matches_any(text: Column, keyword: str | None) -> Column:
    """The text shares at least one token with the keyword."""
    return F.coalesce(F.arrays_overlap(_keyword(keyword), tokens(text)), F.lit(False))
