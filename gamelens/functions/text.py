"""Text cleaning of review and catalogue fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole values a CSV reader with default settings reads as missing: the empty string and
# the missing-value spellings of the upstream reader. "None" is deliberately not one of them.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Everything that is not a Unicode letter, a Unicode number (any kind, e.g. 1/2 as one
# character) or the underscore. Applied per code point, so emoji become a single space.
NON_WORD = r"[^\p{L}\p{N}_]"


def null_if_token(col: Column | str) -> Column:
    """NULL when the whole value equals a missing-value token; otherwise the value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_text(col: Column | str) -> Column:
    """Missing-value tokens to NULL, then each non-word code point to one space.

    Nothing is trimmed, collapsed or case-changed, so the length in code points is kept
    and cleaning twice equals cleaning once.
    """
    return F.regexp_replace(null_if_token(col), NON_WORD, " ")


def genre_tokens(col: Column | str) -> Column:
    """Comma-separated genre text as an array of distinct, space-trimmed, non-empty tokens."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.transform(F.split(c, ","), lambda t: F.btrim(t, F.lit(" ")))
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))
