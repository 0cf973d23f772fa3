"""Raw landed rows to the typed table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamelens import schemas
from gamelens.functions import (clean_text, epoch_to_timestamp, json_text, null_if_token,
                                parse_release_date)

_GAME_TEXT = ("name", "short_description", "developer", "publisher", "genre", "tags",
              "categories", "languages")


def with_timestamps(raw: DataFrame) -> DataFrame:
    """Replace the two epoch-second columns by UTC timestamp columns appended at the end."""
    return (raw.withColumns({
        "timestamp_created": epoch_to_timestamp("unix_timestamp_created"),
        "timestamp_updated": epoch_to_timestamp("unix_timestamp_updated"),
    }).drop("unix_timestamp_created", "unix_timestamp_updated"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Cleaned review text and UTC timestamps, other columns untouched (the lake form)."""
    return with_timestamps(raw.withColumn("review", clean_text("review")))


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows (epoch seconds, raw text) as rows of the typed reviews table."""
    return clean_reviews(raw).select(*schemas.REVIEW_COLUMNS)


def typed_games(entries: DataFrame, on_error: str = "null",
                nested_as_json: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue entries as rows of the typed ten-column games table.

    Nested `tags`/`categories` become compact JSON text (unless they already are text),
    text equal to a missing-value token becomes NULL, and release dates are parsed
    (unreadable text fails unless `on_error="null"`). `carry` names extra columns kept in
    front of the ten.
    """
    if nested_as_json:
        entries = entries.withColumns({"tags": json_text("tags"),
                                       "categories": json_text("categories")})
    cleaned = entries.withColumns({c: null_if_token(c) for c in _GAME_TEXT})
    return cleaned.select(
        *carry, "appid", *_GAME_TEXT[:-3], "tags", "categories", "languages",
        parse_release_date(null_if_token("release_date"), on_error).alias("release_date"),
    ).select(*carry, *schemas.GAME_COLUMNS)
