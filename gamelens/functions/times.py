"""Time conversions: epoch seconds, month starts, release-date text and lake timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in release dates such as "May 5, 2010", January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
_NAMED = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") ([0-9]{1,2}), ([0-9]{4})\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds as a UTC instant; NULL stays NULL."""
    return F.timestamp_seconds(_c(col))


def month_start(col: Column | str) -> Column:
    """First instant of the UTC month of a timestamp (the session runs in UTC)."""
    return F.date_trunc("month", _c(col))


def _release_parts(text: Column) -> tuple[Column, Column, Column, Column]:
    """(matched, year, month, day) of text in one of the accepted release-date layouts."""
    iso, slash, named = (text.rlike(p) for p in (_ISO, _SLASH, _NAMED))

    def grab(pattern: str, idx: int) -> Column:
        return F.regexp_extract(text, pattern, idx).cast("int")

    month_of_name = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.regexp_extract(text, _NAMED, 1)).cast("int")
    year = (F.when(iso, grab(_ISO, 1)).when(slash, grab(_SLASH, 1))
            .when(named, grab(_NAMED, 3)))
    month = (F.when(iso, grab(_ISO, 2)).when(slash, grab(_SLASH, 2))
             .when(named, month_of_name))
    day = (F.when(iso, grab(_ISO, 3)).when(slash, grab(_SLASH, 3))
           .when(named, grab(_NAMED, 2)))
    return iso | slash | named, year, month, day


def _release_value(text: Column) -> Column:
    matched, y, m, d = _release_parts(text)
    stamp = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(matched, stamp)


def release_date_readable(col: Column | str) -> Column:
    """True when release-date text is NULL, empty, or a real date in an accepted layout.

    Accepted layouts, each as the whole text: yyyy-MM-dd; yyyy/M/d with one- or two-digit
    month and day; "MMM d, yyyy" with an English month abbreviation. No trimming, no case
    folding; impossible dates such as 2021/02/31 are unreadable.
    """
    text = _c(col)
    return text.isNull() | (text == F.lit("")) | _release_value(text).isNotNull()


def parse_release_date(col: Column | str, on_error: str = "fail") -> Column:
    """Release-date text to midnight UTC of that date.

    NULL and "" give NULL. Unreadable text fails the job (`on_error="fail"`) or gives
    NULL (`on_error="null"`).
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    text = _c(col)
    value = _release_value(text)
    if on_error == "null":
        return value
    bad = text.isNotNull() & (text != F.lit("")) & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unreadable release date: "), text))
                  .cast("timestamp")).otherwise(value)


def parse_lake_timestamp(col: Column | str) -> Column:
    """Lake timestamp text such as `2021-01-31 23:59:59+00:00` to that instant.

    Empty text is NULL; text that is not a timestamp fails the job.
    """
    text = _c(col)
    # The cast reads the usual text much faster than a pattern does.
    parsed = F.coalesce(F.try_to_timestamp(text),
                        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
                        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))
    return (F.when(text.isNull() | (text == F.lit("")), F.lit(None).cast("timestamp"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable timestamp: "), text))
                  .cast("timestamp"))
            .otherwise(parsed))
